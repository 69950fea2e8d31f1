"""Batch change jobs agree with a plain one-at-a-time application of the same rules."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import brute
from pulseboard.plans import changes

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_signups_matches_sequential_rules(spark, data_root, folder, out_dir):
    base = os.path.join(data_root, folder)
    new_rows = changes.register_signups(spark, base, out_dir)
    decided = spark.read.parquet(next(p for p in _runs(out_dir, "register_signups", "signups_decided")))
    got = {r["id"]: r["reason"] for r in decided.collect()}
    assert got == brute.signups(base)
    accepted = {i for i, reason in got.items() if reason is None}
    assert new_rows.select("requested_team", "email").distinct().count() == new_rows.count()
    ids = [r[0] for r in new_rows.select("id").collect()]
    assert len(set(ids)) == len(ids)
    stored_max = spark.read.parquet(f"{base}/registrations.parquet").agg(F.max("id")).first()[0] or 0
    assert min(ids, default=stored_max + 1) > stored_max
    assert {r[0] for r in new_rows.select("status").distinct().collect()} <= {"ausstehend"}
    assert (len(accepted) == 0) == (new_rows.count() == 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approvals_match_sequential_rules(spark, data_root, folder, out_dir):
    base = os.path.join(data_root, folder)
    got = changes.approve_registrations(spark, base, out_dir)
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    rows = sorted((tuple(r) for r in got.collect()), key=key)
    expected = sorted(brute.approvals(base), key=key)
    assert rows == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_renames_match_sequential_rules_and_keep_row_counts(spark, data_root, folder, out_dir):
    base = os.path.join(data_root, folder)
    decided = changes.apply_renames(spark, base, out_dir)
    assert {r["id"]: r["reason"] for r in decided.collect()} == brute.renames(base)
    run = os.path.dirname(next(_runs(out_dir, "apply_renames", "renames_decided")))
    for name in ("teams", "participants", "responses", "reminder_log", "registrations", "companies"):
        before = spark.read.parquet(f"{base}/{name}.parquet").count()
        assert spark.read.parquet(f"{run}/{name}").count() == before, name
    kept_tokens = spark.read.parquet(f"{run}/responses").select("id", "anon_token")
    original = spark.read.parquet(f"{base}/responses.parquet").select("id", "anon_token")
    assert kept_tokens.exceptAll(original).count() == 0


def _runs(out_dir, job, leaf):
    root = os.path.join(out_dir, job)
    for run in sorted(os.listdir(root)):
        yield os.path.join(root, run, leaf)


def greedy(items):
    """Brute force: accept an item unless an earlier accepted item holds one of its keys."""
    taken, accepted = set(), set()
    for item_id, keys in sorted(items, key=lambda x: x[0]):
        if not keys & taken:
            accepted.add(item_id)
            taken |= keys
    return accepted


@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_global_rank_is_a_dense_global_order(spark, partitions):
    from pulseboard.operators.ranking import global_rank

    rows = [(i, random.Random(i).random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(13)
    ranked = global_rank(df, [F.col("v").desc(), "id"], total="n", partitions=partitions).collect()
    expected = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert [r["id"] for r in sorted(ranked, key=lambda r: r["position"])] == expected
    assert sorted(r["position"] for r in ranked) == list(range(1, 3001))
    assert {r["n"] for r in ranked} == {3000}
