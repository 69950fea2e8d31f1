"""The filter audit against running the filters one by one over rows that the test makes up."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pulseboard.llm import filter_audit

DOCUMENTS = "doc_id long, text string, lang string, quality string"


def failures(rows) -> dict[int, set[str]]:
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    found = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[doc_id] = {
            name for name, failed in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": first[text] < doc_id,
            }.items() if failed
        }
    return found


def run_filters(rows, labels) -> dict[tuple, list[int]]:
    fails, want = failures(rows), {}
    for part in {lang or "" for _, _, lang, _ in rows}:
        own = [doc_id for doc_id, _, lang, _ in rows if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                total[name] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(name in fails[i] for i in own) - len(gone), sum(fails[i] == {name} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
        for (of, order, step), counts in want.items():
            if of == part:
                counts.append(total[order[step - 1]])
    return want


def test_audit_matches_running_all_orders(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé😀") for _ in range(5))
    texts = [" ".join(word() for _ in range(rng.choice([5, 99, 100, 101, 150]))) for _ in range(60)]
    texts += [" ".join([word()] * 30 + [word() for _ in range(120)]) for _ in range(10)] + [t.upper() for t in texts[:10]] + [t + " #" for t in texts[5:20]]
    texts += [None, "", "", " \t\x0b", "ABCDEFGHI" + "a" * 81, "ABCDEFGHI" + "a" * 80, *texts[:30], *[texts[3]] * 40, "x" * 100000]
    rng.shuffle(texts)
    rows = [(i * 7, t, rng.choice(["en", "de", "", None]), "clash") for i, t in enumerate(texts)]
    labels = {i * 7: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(texts), 2)} | {-5: (1, 1)}
    labelled = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    found = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit_filters(documents, labelled).collect()}
    assert found == run_filters(rows, labels)
    assert filter_audit.audit_filters(documents.limit(0), labelled).count() == 0
    assert filter_audit.audit_filters(documents, labelled.limit(0)).agg({"good_lost": "sum"}).first()[0] == 0


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(None, "a", "en"), (2, "a", "en"), (2, "a", "en"), (3, "b", "en"), (None, "c", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    row = filter_audit.audit_filters(rows, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost) == (3, 2, 0)


def test_shares_are_those_of_the_average_order():
    weights = filter_audit.share_weights(3)
    value = {0: 0, 1: 5, 2: 7, 4: 1, 3: 9, 5: 6, 6: 7, 7: 10}
    shares = [sum(w * value[c] for c, w in enumerate(row)) for row in weights]
    average = [0, 0, 0]
    for order in permutations(range(3)):
        before = 0
        for i in order:
            average[i] += value[before | 1 << i] - value[before]
            before |= 1 << i
    assert [share * 6 for share in shares] == average
