"""Boundary cases of participation streaks, reminder effect and mood distribution on made-up rows."""

from __future__ import annotations

import datetime as dt

from pulseboard.operators.engagement import participation_streaks
from pulseboard.operators.metrics import mood_distribution, workload_mood_link

RESPONSES = "id bigint, submitted_at timestamp_ntz, anon_token string, team string, mood int, workload string, communication int"
PARTICIPANTS = "pseudonym string, team string, email string, active boolean, token string"


def test_streaks_across_gaps_and_the_current_week(spark):
    mondays = [dt.datetime(2024, 12, 2), dt.datetime(2024, 12, 9), dt.datetime(2024, 12, 23), dt.datetime(2024, 12, 30),
               dt.datetime(2025, 1, 6)]
    rows = [(i, m + dt.timedelta(hours=9), "p", "T", 3, "passt", 3) for i, m in enumerate(mondays)]
    rows += [(10, dt.datetime(2025, 1, 7, 9), "p", "T", 3, "passt", 3)]          # second answer in a week
    rows += [(11, dt.datetime(2024, 11, 4, 9), "q", "T", 3, "passt", 3)]          # long gone
    rows += [(12, dt.datetime(2025, 1, 13, 9), "r", "T", 3, "passt", 3)]          # at or after the cut: ignored
    got = {r["anon_token"]: r for r in participation_streaks(spark.createDataFrame(rows, RESPONSES), "2025-01-13 00:00:00").collect()}
    assert set(got) == {"p", "q"}
    p = got["p"]
    assert (p["weeks_answered"], p["longest_streak"], p["current_streak"]) == (5, 3, 3)
    assert (p["first_week"], p["last_week"]) == (dt.date(2024, 12, 2), dt.date(2025, 1, 6))
    assert (got["q"]["longest_streak"], got["q"]["current_streak"]) == (1, 0)


def test_mood_distribution_counts_each_value(spark):
    ts = dt.datetime(2025, 1, 7, 9)
    moods = [1, 1, 5, 5, 5, 3, 7, None]
    rows = [(i, ts, f"p{i}", "T", m, "passt", 3) for i, m in enumerate(moods)]
    r = mood_distribution(spark.createDataFrame(rows, RESPONSES)).first()
    assert [r[f"mood_{v}"] for v in range(1, 6)] == [2, 0, 1, 0, 3]
    assert r["answers"] == 7 and r["week_start"] == dt.date(2025, 1, 6)


def test_workload_mood_link_of_constant_series_is_unknown(spark):
    monday = dt.date(2024, 12, 2)
    rows = [(team, monday + dt.timedelta(weeks=i), mood, load) for team, series in {
        "constant": [(3.0, 0.0), (3.0, 0.0)], "one moves": [(3.0, 0.0), (4.0, 0.0)], "opposite": [(3.0, 0.0), (2.0, 1.0)], "short": [(3.0, 0.0)],
    }.items() for i, (mood, load) in enumerate(series)]
    weekly = spark.createDataFrame(rows, "team string, week_start date, mood_avg double, workload_avg double")
    got = {r.team: r.workload_mood_corr for r in workload_mood_link(weekly).collect()}
    assert round(got.pop("opposite"), 12) == -1
    assert got == {"constant": None, "one moves": None, "short": None}
