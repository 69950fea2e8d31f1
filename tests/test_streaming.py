"""Streams agree with their batch twins across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from pulseboard.plans.analytics import team_kpis
from pulseboard.sources.schemas import SCHEMAS
from pulseboard.sources.storage import runs_of
from pulseboard.streaming import ingest


def _split_by(spark, df, column, parts, folder):
    """Write ``df`` as ``parts`` files ordered by ``column``, each in its own write so files arrive in order."""
    ranked = df.withColumn("_q", F.ntile(parts).over(Window.orderBy(column, "id")))
    paths = []
    for q in range(1, parts + 1):
        path = os.path.join(folder, f"part-{q:03d}")
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, src_paths, feed_dir, upto):
    for p in src_paths[:upto]:
        target = os.path.join(feed_dir, os.path.basename(p))
        if not os.path.exists(target):
            spark.read.parquet(p).coalesce(1).write.parquet(target)


def test_state_expires_and_streamed_answers_count_elsewhere(spark, out_dir):
    # Made-up feed of two people over ten weeks, with retries and late rows.
    monday, week = dt.datetime(2024, 1, 1, 9), dt.timedelta(days=7)
    people = [("Anna", "T", None, True, "a"), ("Ben", "T", None, True, "b")]
    tables = {"participants": people, "responses": [(1, monday, "x", "T", 1, "passt", 1)], "submissions": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{out_dir}/tables/{name}.parquet")
    feed, runs = f"{out_dir}/feed", f"{out_dir}/runs"
    state, accepted, entries = f"{runs}/stream/1", set(), []
    for i in range(10):
        at = monday + i * week
        rows = [(10 * i + 1, at, at, "a", 4, "passt", 4), (10 * i + 2, at, at, "b", 2, "passt", 2), (10 * i + 3, at, at, "a", 1, "passt", 1)]
        if i:
            rows += [(10 * i - 9, at - week, at - week, "a", 4, "passt", 4)]  # a retry
            rows += [(10 * i + 4, at - week, at, "b", 5, "passt", 5)]  # late, and Ben has answered
        spark.createDataFrame(rows, SCHEMAS["submissions"]).coalesce(1).write.parquet(f"{feed}/{i}")
        got = ingest.stream_ingest_checkins(spark, [f"{out_dir}/tables", *runs_of(spark, runs)], source_path=f"{feed}/*", state_dir=state)
        accepted |= {10 * i + 1, 10 * i + 2}
        assert sorted(r.id for r in got.select("id").collect()) == sorted(accepted)
        stores = spark.read.format("statestore").load(f"{state}/checkpoint")
        entries.append(stores.count())
    assert max(entries[6:]) <= max(entries[:6]) and entries[-1] < 40
    kpis = team_kpis(spark, [f"{out_dir}/tables", *runs_of(spark, runs)]).collect()
    assert [(r.week_start, r.mood_avg, r.responses) for r in kpis] == [((monday + 9 * week).date(), 3.0, 2)]


def test_a_busy_week_is_decided_in_few_groups(spark, out_dir):
    # Made-up feed: 2,000 people answer twice in one week, and some of them leave a question out.
    monday, people = dt.datetime(2024, 1, 1, 9), 2000
    rows = [(i, monday, monday + dt.timedelta(seconds=i), f"t{i % people}", None if i % 50 == 0 else 4, "passt", 4) for i in range(2 * people)]
    tables = {"participants": [(f"P{i}", "T", None, True, f"t{i}") for i in range(people)], "responses": [], "submissions": rows}
    for name, table in tables.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(f"{out_dir}/tables/{name}.parquet")
    got = ingest.stream_ingest_checkins(spark, f"{out_dir}/tables", state_dir=f"{out_dir}/state")
    assert sorted(r.id for r in got.select("id").collect()) == [i for i in range(people) if i % 50]
    reasons = spark.read.parquet(f"{out_dir}/state/quarantine").groupBy("reason").count().collect()
    assert dict(map(tuple, reasons)) == {"incomplete": 80, "already_submitted": 1960}
    assert spark.read.format("statestore").load(f"{out_dir}/state/checkpoint").count() <= ingest.GROUPS
