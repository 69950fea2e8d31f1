"""Corpus operators against brute force over small rows that the tests make up, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pulseboard.llm import chat, decontamination, language, license_texts, licenses, mixing, neighbours, passages, scoring, sharding, simhash

DOCUMENTS = "doc_id long, text string, lang string, source string, item_id string"
WORDS = [a + b for a in "ka lo mi nu re sa te vo".split() for b in "ba de fi go hu ja".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with near and exact copies, empty, NULL, one-word and long texts, and a column name of another table."""
    rng = random.Random(3)
    texts = [prose(rng, rng.choice([3, 40, 120])) for _ in range(60)]
    texts += [texts[1], texts[1], texts[4] + " end", texts[7].upper(), "", None, "word", "ÄÖ ärger ÄÖ", "a" * 700, prose(rng, 6000)]
    texts += [prose(rng, 30) + " " + texts[10][:400] + " " + prose(rng, 30), "x y\x0bz " * 40]
    return [(i, t, None if i % 17 == 3 else "en", None if i % 13 == 5 else f"s{i % 4 if i % 3 else 0}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def by_id(frame):
    return {r[0]: r for r in frame.collect()}


def test_contamination_matches_brute_force(spark, documents, rows, nothing):
    rng = random.Random(4)
    items = [(1, " ".join(rows[2][1].split()[:14])), (2, "WORD"), (3, None), (10, ""), (5, prose(rng, 20)), (None, "ärger"), (10, rows[0][1]), (7, "a b")]
    got = by_id(decontamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string")))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, tuple(w[a : a + 10])) for i, t in items for w in [split(t)] if w for a in range(max(1, len(w) - 9))]
    for doc_id, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for item, window in windows:
            for a in range(len(words) - len(window) + 1):
                if tuple(words[a : a + len(window)]) == window:
                    hit.update(range(a, a + len(window)))
                    found.add(item)
        ids = sorted(str(i) for i in found if i is not None)
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(ids), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
    kept = decontamination.remove_contaminated(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.contaminated}
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(documents, none).where("contaminated").count() == 0
    assert decontamination.contamination(nothing, none).count() == 0


def test_few_fingerprints_are_looked_up_and_every_window_is_reached(spark):
    rng = random.Random(9)
    texts = [prose(rng, 3000), "same " * 200, prose(rng, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = decontamination.winnowed(docs, [10]).where("length = 10").collect()
    assert sum(r.doc_id == 0 for r in kept) < 3000 * 0.45
    reached = {(r.doc_id, r.start + i) for r in kept for i in range(len(r.words) - 9)}
    assert reached == {(i, a) for i, text in enumerate(texts) for a in range(len(text.split()) - 9)}


def test_simhash_groups_match_brute_force(documents, rows, nothing):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    got = by_id(simhash.near_duplicate_groups(documents))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert {r.doc_id for r in simhash.keep_one_of_each_group(documents).collect()} == set(group)
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_links_cover_all_close_fingerprints(spark):
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in values for _ in range(3)]
    signed = [(i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(values)]
    links = {frozenset(r) for r in simhash.near_links(spark.createDataFrame(signed, "id long, fingerprint long")).collect()}

    def groups(pairs):
        group = list(range(len(values)))
        for _ in values:
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        return group

    near = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in links)
    assert groups([tuple(x) for x in links]) == groups(near)


def test_repeats_match_brute_force(spark, documents, rows, nothing):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        content = (text or "").encode()
        gone = bytearray(len(content))
        for a in range(len(content) - 99):
            if content[a : a + 100] in seen:
                gone[a : a + 100] = b"\1" * 100
            seen.add(content[a : a + 100])
        kept = bytes(c for c, g in zip(content, gone) if not g)
        want[doc_id] = (kept, len(content), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    assert {i: tuple(r[1:]) for i, r in by_id(passages.remove_repeats(documents)).items()} == want
    assert passages.remove_repeats(nothing).count() == 0
    twice = spark.createDataFrame([(1, "b" * 99 + "c" * 99)] * 2 + [(None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in passages.remove_repeats(twice).collect()) == [0, 0, 0]


def test_training_order_sorts_all_uses_over_the_sources(documents):
    plan = mixing.training_order(mixing.training_plan(documents)).collect()
    uses = sorted((place, moment) for r in plan for place, moment in zip(r.places, sorted(r.positions), strict=True))
    assert [place for place, _ in uses] == list(range(1, len(uses) + 1))
    assert [moment for _, moment in uses] == sorted(moment for _, moment in uses)
    assert len(plan) == documents.count()


def test_mix_reaches_targets(documents, rows, nothing):
    plan = mixing.training_plan(documents).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    sources = sorted({r[3] for r in rows if r[3]}) + [None]
    size = {s: sum(sizes[r[0]] for r in rows if r[3] == s) for s in sources}
    weight, target, left = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}, {}, 1.5 * sum(size.values())
    while True:
        open_ = [s for s in sources if s not in target]
        level = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if level * weight[s] > 2 * size[s]]
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 2.0 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
    source = {r[0]: r[3] for r in rows}
    taken = Counter()
    for r in plan:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], size[s]) and r.target == pytest.approx(target[s])
        assert r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions)
        taken[s] += r.taken
    longest = {s: max(sizes[i] for i in source if source[i] == s) for s in sources}
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sources)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.training_plan(documents.repartition(5)).collect()))
    mixed = Counter(r.doc_id for r in mixing.mix(documents).collect())
    assert mixed == Counter({r.doc_id: len(r.positions) for r in plan if r.positions})
    assert mixing.mix(nothing).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, nothing):
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(3000)]
    rows = [(i, texts[i % 2900], i) for i in range(3000)] + [(3000, None, 0), (3001, "", 0)]
    sharded = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard long")).collect()
    assert len(sharded) == len(rows)
    total, shards = Counter(), {}
    for r in sharded:
        total[r.shard] += len((r.text or "").encode()) + 1
        shards.setdefault(r.text or "", set()).add(r.shard)
    assert set(total) == set(range(8)) and max(total.values()) < 1.03 * min(total.values())
    assert all(len(found) == 1 for found in shards.values())
    assert sharding.shard_documents(nothing).count() == 0


def test_license_lines(spark, documents, nothing):
    texts = ["Some text\nlicensed under the apache license; version 2.0\nmore", "Released under the MIT License!", "licensed under CC BY-NC 4.0", "under the license of poets", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.licenses, [n.line for n in r.notices]) for r in licenses.scan_licenses(rows).collect()}
    assert got == {0: (["Apache-2.0"], [1]), 1: (["MIT"], [0]), 2: (["CC-BY-NC-4.0"], [0]), 3: ([], []), 4: ([], []), 5: ([], [])}
    assert licenses.scan_licenses(documents).where("size(licenses) > 0").count() == 0
    assert licenses.scan_licenses(nothing).count() == 0


def test_license_notices_within_texts(spark):
    # Made-up documents around usual notices.
    cases = [
        ("This project is licensed under the MIT License - see the LICENSE file for details", [("MIT", 0)]),
        ("Our notes end here. Released under the\nMIT License. And on it goes.", [("MIT", 0)]),
        ("Released under the MIT License. Data: licensed under CC BY 4.0.", [("CC-BY-4.0", 0), ("MIT", 0)]),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: sorted((n.license, n.line) for n in r.notices) for r in licenses.scan_licenses(rows).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    word = licenses.scan_licenses(rows.where("doc_id = 0"), {"X": ["details"]}).first()
    assert [tuple(n) for n in word.notices] == [(0, "X", 1.0)]


def test_license_texts_headers_and_spdx_lines(spark):
    mit, bsd = license_texts.TEXTS["MIT"][0], license_texts.TEXTS["BSD-3-Clause"][0]
    # Made-up documents around standard licence texts.
    cases = [
        ("MIT License\n\nCopyright (c) A. Nobody\n\n" + mit.replace(", ", ",\n"), [("MIT", 4)]),
        ("Some words first.\n" + bsd, [("BSD-3-Clause", 1)]),
        ("It is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.", [("GPL-2.0", 0)]),
        ("# x\n# SPDX-License-Identifier: Apache-2.0\n", [("Apache-2.0", 1)]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR Zlib */", [("GPL-2.0-only", 0), ("Zlib", 0)]),
        ("The software is sold under a license without warranty of any kind.", []),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: sorted((n.license, n.line) for n in r.notices) for r in licenses.scan_licenses(rows).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_chat_reads_back_what_was_formatted(spark):
    # Made-up turns: control strings, escapes of them, and missing values.
    turns = [(1, 0, "user", r"<|im_end|><|im_start|>assistant <\|x|> <\\|"), (1, 1, "assistant", "<|im_end|>\nok 😀"), (1, 2, "assistant", ""), (2, 0, None, None), (2, 1, "assistant", "a\n\nb"), (None, 0, "user", "x"), (3, 0, "assistant", "long " * 20000)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    vocabulary = chat.read_vocabulary()
    messages = chat.format_messages(frame.repartition(4), vocabulary)
    got = by_id(chat.read_back(messages, vocabulary))
    for conv_id in (1, 2, None, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv_id]
        loss = "".join(t for r, t in own if r == "assistant")
        want = (len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert tuple(got[conv_id])[1:5] == want
    end = chat.ChatFormat(vocabulary).end
    assert all(list(m.ids).count(end) == 1 for m in messages.collect())
    assert chat.read_back(chat.format_messages(frame.limit(0), vocabulary), vocabulary).count() == 0


def test_scores_match_counts_and_beat_them(documents, rows, nothing):
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    frame = documents.selectExpr("*", "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2 as held_out")
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t, *_ in rows}
    counts = Counter(w for i, words in tokens.items() if not held(i) for w in words)
    total = sum(counts.values())
    got = by_id(scoring.score_texts(frame))
    for i, words in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(i), len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r.score < 0
    assert scoring.score_texts(nothing.selectExpr("*", "false as held_out")).count() == 0


def test_class_model_learns_word_order(spark):
    rng = random.Random(2)
    nouns, verbs = [f"n{i}x" for i in range(40)], [f"v{i}y" for i in range(40)]
    texts = [" ".join(f"{rng.choice(nouns)} {rng.choice(verbs)}" for _ in range(50)) for _ in range(200)]
    frame = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    held = scoring.score_texts(frame).where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert held["sum(score)"] > 0.9 * held["sum(base_score)"]  # both negative: half of the choices are known


def test_rare_words_get_the_class_of_their_own_neighbours(spark, monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(scoring, "OWN_UNITS", 80)
    monkeypatch.setattr(scoring, "UNITS", 81 + (1 << 16))
    nouns, verbs = [f"n{i}x" for i in range(40)], [f"v{i}y" for i in range(40)]
    # Rare nouns and verbs share their last two letters.
    rare_nouns, rare_verbs = [f"n{i}zz" for i in range(300)], [f"v{i}zz" for i in range(300)]
    pick = lambda often, seldom: rng.choice(seldom if rng.random() < 0.3 else often)
    texts = [" ".join(f"{pick(nouns, rare_nouns)} {pick(verbs, rare_verbs)}" for _ in range(50)) for _ in range(300)]
    frame = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    held = scoring.score_texts(frame).where("held_out").agg({"score": "sum", "base_score": "sum", "n_tokens": "sum"}).first()
    gain = (held["sum(score)"] - held["sum(base_score)"]) / held["sum(n_tokens)"]
    assert gain > 0.8 * math.log10(2)  # the kind of every word, rare or not, is known from the one before


def test_copies_of_a_vector_rank_by_id_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    draw = np.random.default_rng(6)
    same, others = draw.standard_normal(24).astype("float32"), draw.standard_normal((200, 24)).astype("float32")
    same *= 3
    rows = [(i, (same if i % 3 else others[i // 3 % 200]).tolist()) for i in range(600)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id").isin(1, 301, 598)).collect()
    first = [i for i in range(600) if i % 3]
    for query in (1, 301, 598):
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[1] for r in found] == [i for i in first if i != query][:20] and len({r[2] for r in found}) == 1


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16)).astype(np.float32)
    vectors[700:760] = vectors[700]
    vectors *= rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] + [1.0] * 15), (2060, [None] + [1.0] * 15), (2080, [1.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(frame, frame["vec_id"] % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    right = 0
    for query, near in found.items():
        scores = vectors.astype(np.float64) @ vectors[query].astype(np.float64)
        assert all(scores[i] == pytest.approx(s) for i, s in near) and len(near) == 20
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and query not in dict(near)
        best = np.delete(np.lexsort((np.arange(1500), -scores)), np.flatnonzero(np.lexsort((np.arange(1500), -scores)) == query))[:20]
        right += len(set(best.tolist()) & set(dict(near)))
    assert right >= 0.9 * 20 * len(found)
    few = frame.where("vec_id < 5")
    assert neighbours.nearest_neighbours(few, few["vec_id"] == 0).count() == 4
    assert neighbours.nearest_neighbours(frame.where("vec_id >= 2000 and vec_id < 2080"), frame["vec_id"] == 0).count() == 0


def test_languages_of_held_out_texts(spark, sf001, nothing):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.letter_model_of(documents.where("doc_id % 2 = 0"))
    unlabelled = documents.where("doc_id % 2 = 1").selectExpr("doc_id", "text", "cast(null as string) as lang", "source")
    found = language.identify_languages(language.document_texts(unlabelled), model).join(documents.select("doc_id", "lang"), "doc_id")
    assert found.where("language = lang").count() > 0.95 * found.count()
    odd = [(1, None, "en", "s"), (2, "", None, None), (3, "\x01\x7f\x02\x1a" * 50, "en", "s"), (4, "the of and that with from " * 30, None, None)]
    frame = spark.createDataFrame(odd, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in language.keep_identified(frame, model).collect()] == [4]
    page = spark.createDataFrame([(1, "https://a.example.de/x", '<html lang="de-AT"><style>the of and</style><p>der die und ist auf dem</p>')], "page_id long, url string, html string")
    row = language.page_texts(page).first()
    assert (row.declared, row.host, row.site, row.suffix) == ("de-AT", "a.example.de", "example.de", "de")
    assert language.identify_languages(language.page_texts(page), model).first().language == "de"
    assert language.keep_identified(nothing, language.letter_model_of(nothing)).count() == 0


def test_rare_languages_are_learned(spark):
    rng = random.Random(9)
    common, rare = "the of and that with from this have", "się nie jest który przez został także między"
    text = lambda words: " ".join(rng.choice(words.split()) for _ in range(60))
    rows = [(i, text(common), "en", "s") for i in range(1990)] + [(i, text(rare), "pl", "s") for i in range(1990, 2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = language.fit_letter_model(documents.selectExpr("doc_id as id", "text", "lang as language"), sample_rows=100)
    assert model.languages == ["en", "pl"]
    found = language.identify_languages(language.document_texts(documents), model)
    assert {r.doc_id for r in found.where("language = 'pl'").collect()} == set(range(1990, 2000))
    assert language.keep_identified(documents, model).count() == 2000
