"""Check-in ingest: accounting, idempotence, weekly uniqueness and privacy of stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulseboard.operators import checkins
from pulseboard.sources import Tables

RESPONSES = "id bigint, submitted_at timestamp_ntz, anon_token string, team string, mood int, workload string, communication int"


def test_every_submission_is_accepted_or_rejected_once(spark, sf001):
    t = Tables(spark, sf001)
    result = checkins.ingest_checkins(t.submissions, t.participants, t.responses)
    accepted = {r[0] for r in result.accepted.select("id").collect()}
    rejected = {r[0] for r in result.rejected.select("id").collect()}
    distinct_ids = {r[0] for r in t.submissions.select("id").distinct().collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == distinct_ids
    assert result.rejected.count() == len(rejected)


def test_rerunning_a_batch_against_its_own_output_accepts_nothing(spark, sf001):
    t = Tables(spark, sf001)
    first = checkins.ingest_checkins(t.submissions, t.participants, t.responses).accepted
    history = t.responses.unionByName(first)
    again = checkins.ingest_checkins(t.submissions, t.participants, history)
    assert again.accepted.count() == 0
    reasons = {r[0] for r in again.rejected.select("reason").distinct().collect()}
    assert "already_submitted" in reasons


def test_stored_rows_hold_no_token_pseudonym_or_email(spark, sf001):
    t = Tables(spark, sf001)
    accepted = checkins.ingest_checkins(t.submissions, t.participants, t.responses).accepted
    assert accepted.columns == ["id", "submitted_at", "anon_token", "team", "mood", "workload", "communication"]
    tokens = t.participants.select(F.col("token").alias("anon_token")).where(F.col("anon_token").isNotNull())
    assert accepted.join(tokens, "anon_token", "left_semi").count() == 0


def test_reasons_follow_their_order(spark):
    # Made-up roster and check-ins for the test.
    participants = spark.createDataFrame(
        [("Anna", "T · A", "a@x.de", True, "tok-a"), ("Ben", "T · A", "b@x.de", False, "tok-b"),
         ("Cem", "T · A", "c@x.de", None, "tok-c")],
        "pseudonym string, team string, email string, active boolean, token string",
    )
    ts = dt.datetime(2025, 1, 6, 9)
    subs = spark.createDataFrame(
        [
            (1, ts, ts, "tok-x", 3, "passt", 3),        # unknown token
            (2, ts, ts, None, 3, "passt", 3),           # NULL token
            (3, ts, ts, "TOK-A", 3, "passt", 3),        # tokens are case-sensitive
            (4, ts, ts, "tok-b", 3, "passt", 3),        # inactive
            (5, ts, ts, "tok-c", 3, "passt", 3),        # NULL active counts as inactive
            (6, ts, ts, "tok-a", None, "passt", 3),     # incomplete
            (7, ts, ts, "tok-a", 6, "passt", 3),        # out of range
            (8, ts, ts, "tok-a", 3, "Passt", 3),        # unknown workload code
            (9, ts + dt.timedelta(hours=1), ts, "tok-a", 4, "passt", 4),
            (10, ts, ts, "tok-a", 2, "zu_viel", 2),     # earliest valid of the week wins
            (10, ts, ts, "tok-a", 2, "zu_viel", 2),     # client retry of the same id
        ],
        "id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, token string, mood int, workload string, communication int",
    )
    history = spark.createDataFrame([], RESPONSES)
    result = checkins.ingest_checkins(subs, participants, history)
    reasons = {r["id"]: r["reason"] for r in result.rejected.collect()}
    assert reasons == {
        1: "unknown_token", 2: "unknown_token", 3: "unknown_token", 4: "inactive", 5: "inactive",
        6: "incomplete", 7: "invalid_answer", 8: "invalid_answer", 9: "already_submitted",
    }
    assert [r["id"] for r in result.accepted.collect()] == [10]


def test_dedupe_weekly_boundaries_and_null_tokens(spark):
    mon, sun = dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 7, 23, 59, 59)
    rows = [
        (1, sun, "t1", "A", 3, "passt", 3),
        (2, mon, "t1", "A", 4, "passt", 4),                               # earlier in the same week wins
        (3, sun, "t2", "A", 3, "passt", 3),
        (4, dt.datetime(2024, 1, 8, 0, 0, 0), "t2", "A", 3, "passt", 3),  # next Monday is a new week
        (5, mon, None, "A", 3, "passt", 3),
        (6, mon, None, "A", 3, "passt", 3),                               # NULL tokens never conflict
        (7, None, "t3", "A", 3, "passt", 3),
        (8, sun, "t4", "A", 1, "passt", 1),
        (9, sun, "t4", "A", 2, "passt", 2),                               # same time: smaller id wins
    ]
    df = spark.createDataFrame(rows, RESPONSES)
    assert sorted(r[0] for r in checkins.dedupe_weekly(df).select("id").collect()) == [2, 3, 4, 5, 6, 7, 8]
    flagged = {r["id"]: r["reason"] for r in checkins.quarantine_responses(df).collect()}
    assert flagged == {1: "repeat_in_week", 5: "missing_token", 6: "missing_token", 7: "missing_time", 9: "repeat_in_week"}
