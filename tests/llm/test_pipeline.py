"""The corpus pipeline from end to end, and what its stages must not lose."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from pulseboard.llm import language, mixing, sharding
from pulseboard.sources.storage import new_run_dir, write_snapshot

WORDS = "the of and that with from this have which their there would about other".split()


def test_stages_keep_the_columns_and_most_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*documents.columns, "position", "shard"]
    assert result.select("doc_id").distinct().count() > 0.5 * documents.count()
    rows = result.select("shard", "position", "_metadata.file_name", "_metadata.row_index").collect()
    assert {r.shard for r in rows} == set(range(8)) and sorted(r.position for r in rows) == list(range(len(rows)))
    stored = [(r.shard, r.position) for r in sorted(rows, key=lambda r: (r.file_name, r.row_index))]
    assert stored == sorted(stored)


def test_a_written_mix_keeps_its_order(spark):
    rng = random.Random(3)
    # The first source weighs less towards the end of training, the third one more.
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(20)), f"s{i % 3}", -1) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, position long").repartition(7)
    mixed = write_snapshot(mixing.mix(documents), new_run_dir(spark, "mixed"))
    placed = mixing.training_positions(mixed).orderBy("position").collect()
    assert [r.position for r in placed] == list(range(len(placed)))
    third = len(placed) // 3
    early, late = Counter(r.source for r in placed[:third]), Counter(r.source for r in placed[-third:])
    assert early["s0"] > 1.3 * late["s0"] and late["s2"] > 1.5 * early["s2"]


def test_rows_that_repeat_an_id_are_mixed_as_planned(spark):
    rng = random.Random(4)
    rows = [(i % 40, " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 9))), f"s{i % 2}") for i in range(400)] + [(None, "a b", None)] * 5 + [(7, None, "s1")] * 3
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    planned = sum(len(r.positions) for r in mixing.training_plan(documents).collect())
    used = Counter(tuple(r) for r in mixing.mix(documents).collect())
    have = Counter(rows)
    assert sum(used.values()) == planned and all(n <= 2 * have[row] for row, n in used.items())


def test_languages_too_rare_to_learn_stay(spark):
    rng = random.Random(5)
    greek = "και το της που για από είναι στην".split()
    text = lambda words: " ".join(rng.choice(words) for _ in range(60))
    rows = [(i, text(WORDS), "en", "s", 1) for i in range(500)] + [(i, text(greek), "el", "s", 1) for i in range(500, 504)] + [(504, text(greek), None, "s", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, unknown_id int")
    kept = language.keep_identified(documents, language.letter_model_of(documents))
    assert {r.doc_id for r in kept.collect()} == set(range(504))


def test_heavy_copies_stay_in_one_shard(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 80))) for _ in range(400)]
    rows = [(i, texts[i % 400] if i < 1200 else "copied " * 30, i, "x") for i in range(1600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _inner long, _length string")
    sharded = sharding.shard_documents(documents).collect()
    shards: dict[str, set[int]] = {}
    for r in sharded:
        shards.setdefault(r.text, set()).add(r.shard)
    assert len(sharded) == 1600 and all(len(found) == 1 for found in shards.values())
    assert {s for found in shards.values() for s in found} <= set(range(8))
