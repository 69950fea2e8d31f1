"""Dashboard figures on small made-up tables, including each documented boundary case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import metrics, organisation

RESPONSES = "id bigint, submitted_at timestamp_ntz, anon_token string, team string, mood int, workload string, communication int"
TEAMS = "team string, company string, created_at timestamp_ntz"
PARTICIPANTS = "pseudonym string, team string, email string, active boolean, token string"
T0 = dt.datetime(2023, 12, 1)


def responses(spark, rows):
    return spark.createDataFrame(
        [(i + 1, ts, f"p{i}", team, mood, wl, comm) for i, (ts, team, mood, wl, comm) in enumerate(rows)], RESPONSES
    )


def test_weekly_kpis_span_gaps_and_skip_missing(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 0), "A", 4, "passt", 3),
        (dt.datetime(2024, 1, 7, 23, 59, 59), "A", 5, "zu_viel", 4),
        (dt.datetime(2024, 1, 15, 9), "A", 2, "zu_viel", 2),
        (dt.datetime(2024, 1, 16, 9), "A", 3, "other", 3),
        (dt.datetime(2024, 1, 17, 9), "A", None, "zu_wenig", 4),
    ]
    df = responses(spark, rows)
    weekly = {r["week_start"]: r for r in metrics.weekly_team_metrics(df).collect()}
    w1, w3 = weekly[dt.date(2024, 1, 1)], weekly[dt.date(2024, 1, 15)]
    assert (w1["mood_avg"], w1["communication_avg"], w1["workload_avg"], w1["responses"]) == (4.5, 3.5, 0.5, 2)
    assert (w3["mood_avg"], w3["communication_avg"], w3["workload_avg"], w3["responses"]) == (2.5, 3.0, 0.0, 2)
    kpi = metrics.team_dashboard(df).first()
    assert kpi["week_start"] == dt.date(2024, 1, 15)
    assert (kpi["mood_delta"], kpi["communication_delta"], kpi["workload_delta"]) == (-2.0, -0.5, -0.5)
    assert (kpi["workload_label"], kpi["mood_trend"], kpi["mood_text"], kpi["workload_text"]) == ("Ausgewogen", "down", "2.5", "+0.00")


def test_one_week_has_no_deltas(spark):
    df = responses(spark, [(dt.datetime(2024, 1, 2), "Solo", 3, "zu_viel", 3)])
    kpi = metrics.team_kpis(df).first()
    assert kpi["previous_week"] is None and kpi["mood_delta"] is None and kpi["workload_label"] == "Überlastet"


def _two_weeks(team, prev, last):
    rows = [(dt.datetime(2025, 1, 1, 9), team, m, "passt", 3) for m in prev]
    rows += [(dt.datetime(2025, 1, 8, 9), team, m, "passt", 3) for m in last]
    return rows


@pytest.mark.parametrize(
    "prev,last,delta,level",
    [
        ([4] * 5, [3] * 5, -1.0, "severe"),
        ([4] * 10, [3] * 7 + [4] * 3, -0.7000000000000002, "severe"),
        ([2] * 10, [1] * 7 + [2] * 3, -0.7, "mild"),
        ([3] * 5, [3] * 5, 0.0, "stable"),
        ([5] * 5, [1] * 4, None, "insufficient_data"),
    ],
)
def test_early_warning_levels(spark, prev, last, delta, level):
    scope = responses(spark, _two_weeks("T · A", prev, last))
    stats = organisation.collapsed_stats(scope)
    row = organisation.early_warning(organisation.team_trends(stats)).first()
    assert row["level"] == level
    assert row["delta"] == delta
    assert row["team_display"] == (None if delta is None else "T · A")


def test_early_warning_ties_go_to_first_name(spark):
    rows = _two_weeks("B", [4] * 5, [3] * 5) + _two_weeks("A", [4] * 5, [3] * 5)
    stats = organisation.collapsed_stats(responses(spark, rows))
    assert organisation.early_warning(organisation.team_trends(stats)).first()["team_display"] == "A"


def test_small_teams_fold_by_answers_not_people(spark):
    rows = [(dt.datetime(2025, 1, 6), "Two", 3, "passt", 3)] * 2 + [(dt.datetime(2025, 1, 6), "Three", 4, "passt", 3)] * 3
    scope = responses(spark, rows).withColumn("anon_token", F.lit("same"))
    got = {r["team"]: (r["answers"], r["team_display"]) for r in organisation.team_answer_counts(scope).collect()}
    assert got == {"Two": (2, "Sonstige"), "Three": (3, "Three")}


def test_filter_before_collapse_and_demo_under_fallback_company(spark):
    teams = spark.createDataFrame([("A · X", "A", T0), ("Demo-Team", None, T0), ("B · Y", None, T0)], TEAMS)
    rows = [(dt.datetime(2025, 1, 10), "A · X", 3, "passt", 3)] * 3 + [(dt.datetime(2024, 10, 1), "A · X", 3, "passt", 3)] * 5
    rows += [(dt.datetime(2025, 1, 10), "Demo-Team", 4, "passt", 4)] * 3 + [(dt.datetime(2025, 1, 10), "Gone", 4, "passt", 4)]
    rows += [(dt.datetime(2025, 1, 10), "B · Y", 2, "passt", 2)]
    scope = organisation.org_scope(responses(spark, rows), teams, "2025-01-13 00:00:00", 4)
    companies = {r["team"]: r["company"] for r in scope.select("team", "company").distinct().collect()}
    assert companies == {"A · X": "A", "Demo-Team": "Andere", "B · Y": "B"}
    names = {r["team"]: r["team_display"] for r in organisation.team_answer_counts(scope).collect()}
    assert names == {"A · X": "A · X", "Demo-Team": "Demo-Team", "B · Y": "Sonstige"}
    only_a = organisation.org_scope(responses(spark, rows), teams, "2025-01-13 00:00:00", 4, company="A")
    assert {r[0] for r in only_a.select("team").distinct().collect()} == {"A · X"}


def test_lookback_is_inclusive_and_unbounded_above(spark):
    rows = [(dt.datetime(2024, 12, 16, 0, 0, 0), "A", 3, "passt", 3), (dt.datetime(2024, 12, 15, 23, 59, 59), "A", 3, "passt", 3),
            (dt.datetime(2025, 2, 1), "A", 3, "passt", 3), (None, "A", 3, "passt", 3)]
    df = responses(spark, rows)
    assert sorted(r[0] for r in organisation.filter_lookback(df, "2025-01-13 00:00:00", 4).select("id").collect()) == [1, 3]
    assert organisation.filter_lookback(df, "2025-01-13 00:00:00", None).count() == 4


@pytest.mark.parametrize("answers,rate", [(0, 0.0), (2, 0.5), (6, 1.0)])
def test_response_rate_caps_at_one(spark, answers, rate):
    people = spark.createDataFrame([(f"P{i}", "A", None, True, None) for i in range(4)] + [("Q", "A", None, False, None)], PARTICIPANTS)
    teams = spark.createDataFrame([("A", "C", T0)], TEAMS)
    rows = [(dt.datetime(2024, 12, 30), "A", 3, "passt", 3)] * answers + [(dt.datetime(2024, 12, 1), "A", 3, "passt", 3)]
    scope = organisation.org_scope(responses(spark, rows), teams, "2025-01-01 00:00:00", 8)
    got = organisation.response_rate(scope, people, "2025-01-01 00:00:00").first()
    assert (got["active"], got["answers"], got["rate"]) == (4, answers, rate)


def test_exclude_demo_is_exact(spark):
    from pulseboard.operators.directory import exclude_demo

    df = spark.createDataFrame([("Demo-Team",), ("demo-team",), (" Demo-Team",), (None,), ("A",)], "team string")
    assert sorted((r[0] or "") for r in exclude_demo(df).collect()) == ["", " Demo-Team", "A", "demo-team"]


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from pulseboard.plans import analytics

    def snapshot():
        return (
            sorted(r[0] for r in analytics.filter_lookback(spark, sf0001).select("id").collect()),
            sorted(map(tuple, analytics.reminder_recency(spark, sf0001).collect()), key=str),
            sorted(r[0] for r in analytics.already_submitted(spark, sf0001).collect()),
            sorted(map(tuple, analytics.team_kpis(spark, sf0001).collect()), key=str),
        )

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
