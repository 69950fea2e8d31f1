"""What jobs leave alone, and streams over batches in which nothing is accepted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulseboard.functions.calendar import in_weeks
from pulseboard.operators.directory import company_team_choices, viewer_scopes
from pulseboard.operators.maintenance import backfill_tokens, upsert_teams
from pulseboard.plans import analytics, changes
from pulseboard.sources import Tables
from pulseboard.sources.schemas import SCHEMAS
from pulseboard.sources.storage import runs_of, write_by_week
from pulseboard.streaming import ingest


def test_upsert_keeps_missing_creation_times(spark):
    day = dt.datetime(2024, 1, 1)
    teams = spark.createDataFrame([("A · x", "A", None), ("B · y", None, day)], SCHEMAS["teams"])
    companies = spark.createDataFrame([("A", day)], SCHEMAS["companies"])
    names = spark.createDataFrame([("A · x",), ("C · z",)], "team string")
    got = {r.team: (r.company, r.created_at) for r in upsert_teams(teams, companies, names).teams.collect()}
    assert got["A · x"] == ("A", None) and got["B · y"] == (None, day)
    assert got["C · z"][0] == "C" and got["C · z"][1] is not None


def test_new_tokens_differ_and_old_ones_stay(spark):
    people = spark.createDataFrame([(f"P{i}", "T", None, True, "old" if i == 0 else None) for i in range(50)], SCHEMAS["participants"])
    tokens = [r.token for r in backfill_tokens(people).collect()]
    assert tokens[0] == "old" and len(set(tokens)) == 50 and all(len(t) == 36 for t in tokens[1:])


def test_stream_goes_on_after_batches_without_accepted_rows(spark, sf0001, out_dir):
    submissions = Tables(spark, sf0001).submissions
    feed, state = f"{out_dir}/feed", f"{out_dir}/state"

    def run():
        return ingest.stream_ingest_checkins(spark, sf0001, source_path=f"{feed}/*", state_dir=state).count()

    submissions.where("token IS NULL").write.parquet(f"{feed}/1")  # rejected as a whole
    assert run() == 0
    submissions.write.parquet(f"{feed}/2")
    accepted = run()
    assert accepted > 0
    submissions.write.parquet(f"{feed}/3")  # retries only
    assert run() == accepted
    assert run() == accepted


def test_export_and_empty_ingest_on_responses_by_week(spark, sf0001, out_dir):
    base = f"{out_dir}/tables"
    for name in SCHEMAS:
        table = getattr(Tables(spark, sf0001), name)
        if name == "responses":
            write_by_week(table, f"{base}/responses.parquet")
        else:
            (table.limit(0) if name == "submissions" else table).write.parquet(f"{base}/{name}.parquet")
    assert changes.export_tables(spark, base, out_dir=out_dir).count() == 5
    assert changes.ingest_checkins(spark, base, out_dir=out_dir).count() == 0


def test_scopes_have_one_row_per_admin(spark):
    viewers = spark.createDataFrame([(1, None, True), (2, "t", False), (3, "x", None)], SCHEMAS["viewers"])
    people = spark.createDataFrame([("P", "T", None, True, "t")], SCHEMAS["participants"])
    responses = spark.createDataFrame([(1, None, None, "T", 3, None, 3), (2, None, None, "Demo-Team", 3, None, 3)], SCHEMAS["responses"])
    got = sorted(viewer_scopes(viewers, people, responses).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, "all", None), (2, "team", "Demo-Team"), (2, "team", "T"), (3, "team", "Demo-Team")]


def test_jobs_read_what_earlier_runs_wrote(spark, out_dir):
    # Made-up sign-up, approval and check-in of one person.
    at = dt.datetime(2025, 1, 6, 9)
    batches = {
        "signups": [(7, at, "Anna", "anna@firm.de", "Anna", ["Firm · Core"], True)],
        "approvals": [(1, None)],
        "submissions": [(70, at, at, "key", 4, "passt", 5)],
    }
    base, runs = f"{out_dir}/tables", f"{out_dir}/runs"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(batches.get(name, []), schema).write.parquet(f"{base}/{name}.parquet")

    def stored():
        return [base, *runs_of(spark, runs)]

    assert changes.register_signups(spark, stored(), runs).count() == 1
    changes.approve_registrations(spark, stored(), runs, new_token=F.lit("key"))
    assert changes.ingest_checkins(spark, stored(), runs).count() == 1
    assert [(r.team, r.mood_avg) for r in analytics.team_kpis(spark, stored()).collect()] == [("Firm · Core", 4.0)]
    assert changes.ingest_checkins(spark, stored(), runs).count() == 0
    assert changes.register_signups(spark, stored(), runs).count() == 0


def test_positions_count_within_each_company(spark):
    day = dt.datetime(2024, 1, 1)
    teams = spark.createDataFrame([("B · 2", "B", day), ("A · 1", None, day), ("B · 1", "B", day), ("alone", None, day)], SCHEMAS["teams"])
    got = sorted(tuple(r) for r in company_team_choices(teams).collect())
    assert got == [("A", "A · 1", 1), ("B", "B · 1", 1), ("B", "B · 2", 2)]


def test_only_the_named_weeks_are_read(spark):
    rows = [(i, day, "a", "T", 3, "passt", 3) for i, day in enumerate([dt.datetime(2024, 1, 7, 23), dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 21, 23), dt.datetime(2024, 1, 22), dt.datetime(2025, 1, 6), None])]
    responses = spark.createDataFrame(rows, SCHEMAS["responses"])
    weeks = [dt.date(2024, 1, 8), dt.date(2024, 1, 15), dt.date(2025, 1, 6)]
    assert sorted(r.id for r in in_weeks(responses, weeks).collect()) == [1, 2, 4]
    assert in_weeks(responses, []).count() == 0
