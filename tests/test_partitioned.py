"""Responses stored partitioned by week give the same results, and time filters prune partitions."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from pulseboard.plans import analytics, changes
from pulseboard.sources.storage import write_by_week
from test_plans import plan

TABLES = ["submissions", "participants", "teams", "companies", "registrations", "reminder_log",
          "signups", "approvals", "renames", "deliveries", "viewers"]


@pytest.fixture(scope="module")
def by_week(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by_week"))
    write_by_week(spark.read.parquet(f"{sf001}/responses.parquet"), f"{folder}/responses.parquet")
    for name in TABLES:
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


JOBS = [
    (analytics, "weekly_team_metrics"), (analytics, "team_kpis"), (analytics, "filter_lookback"),
    (analytics, "org_dashboard_summary"), (analytics, "response_rate"), (analytics, "already_submitted"),
    (analytics, "dedupe_weekly"), (analytics, "audit_checkins"), (analytics, "participation_streaks"),
    (changes, "ingest_checkins"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_same_rows_as_unpartitioned(spark, sf001, by_week, module, name):
    flat = getattr(module, name)(spark, sf001)
    parted = getattr(module, name)(spark, by_week)
    assert_same_rows(parted.select(*flat.columns), flat.toPandas())


def test_lookback_prunes_week_partitions(spark, by_week):
    text = plan(analytics.filter_lookback(spark, by_week))
    assert "PartitionFilters: [isnotnull(week_start" in text and "(week_start" in text


def test_response_writers_keep_the_week_layout(spark, by_week, tmp_path):
    out = str(tmp_path)
    accepted = changes.ingest_checkins(spark, by_week, out)
    assert accepted.columns == ["id", "submitted_at", "anon_token", "team", "mood", "workload", "communication"]
    run = os.path.join(out, "ingest_checkins", os.listdir(os.path.join(out, "ingest_checkins"))[0])
    assert any(p.startswith("week_start=") for p in os.listdir(os.path.join(run, "responses_appended")))
    kept = changes.apply_response_deletions(spark, by_week, spark.createDataFrame([(1,)], "id bigint"), out)
    assert kept.count() == spark.read.parquet(f"{by_week}/responses.parquet").where("id <> 1").count()
