"""Maintenance jobs: idempotence, kept keys, and the reasons of rejected requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulseboard.operators import maintenance
from pulseboard.sources import Tables

TEAMS = "team string, company string, created_at timestamp_ntz"
COMPANIES = "company string, created_at timestamp_ntz"


def test_bootstrap_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    once = maintenance.bootstrap_hierarchy(t.teams, t.participants, t.companies)
    teams1 = once.teams.cache()
    twice = maintenance.bootstrap_hierarchy(teams1, t.participants, once.companies)
    key = ["team", "company"]
    assert twice.teams.select(*key).exceptAll(teams1.select(*key)).count() == 0
    assert teams1.select(*key).exceptAll(twice.teams.select(*key)).count() == 0
    assert twice.companies.select("company").exceptAll(once.companies.select("company")).count() == 0
    assert teams1.select("team").distinct().count() == teams1.count()
    untracked = t.participants.select("team").where("team IS NOT NULL AND team <> ''").distinct()
    assert untracked.join(teams1, "team", "left_anti").count() == 0


def test_upsert_keeps_stored_company_and_fills_missing(spark):
    now = dt.datetime(2024, 1, 1)
    teams = spark.createDataFrame([("A · X", "Other", now), ("B · Y", None, now), ("Solo", None, now)], TEAMS)
    companies = spark.createDataFrame([("Other", now)], COMPANIES)
    names = spark.createDataFrame([("A · X",), ("B · Y",), ("C · Z",), ("",), ("Solo",)], "team string")
    h = maintenance.upsert_teams(teams, companies, names)
    got = {r["team"]: r["company"] for r in h.teams.collect()}
    assert got == {"A · X": "Other", "B · Y": "B", "C · Z": "C", "Solo": None}
    assert {r[0] for r in h.companies.collect()} == {"Other", "A", "B", "C"}
    again = maintenance.upsert_teams(h.teams, h.companies, names)
    assert again.teams.count() == 4 and again.companies.count() == 4


def test_backfill_keeps_existing_tokens_and_fills_the_rest(spark, sf001):
    p = Tables(spark, sf001).participants
    out = maintenance.backfill_tokens(p).cache()
    assert out.where(F.col("token").isNull()).count() == 0
    assert out.select("token").distinct().count() == out.count()
    kept = p.where("token IS NOT NULL").join(out.select("pseudonym", "team", F.col("token").alias("t2")), ["pseudonym", "team"])
    assert kept.where(F.col("token") != F.col("t2")).count() == 0
    new = out.join(p.where("token IS NULL").select("pseudonym", "team"), ["pseudonym", "team"], "left_semi")
    assert new.where(~F.col("token").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0
    assert maintenance.backfill_tokens(out).exceptAll(out).count() == 0


def test_rename_chain_resolution(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        (1, "team", "A", "B", t0), (2, "team", "B", "C", t0 + dt.timedelta(minutes=1)),
        (3, "team", "X", "Y", t0), (4, "team", "Y", "X", t0 + dt.timedelta(minutes=1)),
        (5, "team", "P", "Q", t0), (6, "team", "P", "R", t0 + dt.timedelta(minutes=1)),  # latest link wins
        (7, "team", "S", "S", t0), (8, "company", "K", "L", t0),
        (9, "team", "M", "X", t0),  # runs into a cycle it is not part of
    ]
    renames = spark.createDataFrame(rows, "id bigint, kind string, old_name string, new_name string, requested_at timestamp_ntz")
    got = {r["old_name"]: (r["final_name"], r["hops"], r["in_cycle"]) for r in maintenance.resolve_rename_chains(renames).collect()}
    assert got == {
        "A": ("C", 2, False), "B": ("C", 1, False), "X": (None, None, True), "Y": (None, None, True),
        "P": ("R", 1, False), "M": (None, None, True),
    }


def test_add_companies_reasons(spark):
    now = dt.datetime(2024, 1, 1)
    companies = spark.createDataFrame([("Alt", now)], COMPANIES)
    req = spark.createDataFrame([(" Neu ", 1), ("", 2), ("Neu&Co", 3), ("Alt", 4), ("Neu", 5)], "company string, order int")
    result = maintenance.add_companies(companies, req)
    got = sorted((r["company"], r["reason"] or "") for r in result.decided.collect())
    assert got == sorted([("Neu", ""), ("", "empty"), ("Neu&Co", "bad_name"), ("Alt", "exists"), ("Neu", "exists")])
    assert {r[0] for r in result.tables["companies"].collect()} == {"Alt", "Neu"}
