"""A hot key holding a third of all rows gives the same results as a brute-force computation."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from pulseboard.operators import checkins, directory, metrics

RESPONSES = "id bigint, submitted_at timestamp_ntz, anon_token string, team string, mood int, workload string, communication int"


@pytest.fixture(scope="module")
def hot(spark):
    # Made-up history: one person-week repeated 2000 times, one team with most rows.
    rng = random.Random(3)
    rows = []
    base = dt.datetime(2024, 3, 4, 8)
    for i in range(6000):
        if i < 2000:
            token, team, ts = "hot", "Big · Team", base + dt.timedelta(seconds=rng.randint(0, 400000))
        else:
            token = f"p{rng.randint(0, 300)}"
            team = "Big · Team" if rng.random() < 0.6 else f"T{rng.randint(0, 20)}"
            ts = base + dt.timedelta(days=rng.randint(0, 90), seconds=rng.randint(0, 86399))
        rows.append((i, ts, token, team, rng.randint(1, 5), rng.choice(["passt", "zu_viel", "zu_wenig", "x"]), rng.randint(1, 5)))
    df = spark.createDataFrame(rows, RESPONSES).repartition(12)
    pdf = pd.DataFrame(rows, columns=["id", "submitted_at", "anon_token", "team", "mood", "workload", "communication"])
    pdf["week_start"] = (pdf["submitted_at"] - pd.to_timedelta(pdf["submitted_at"].dt.weekday, unit="D")).dt.normalize().dt.date
    return df, pdf


def test_dedupe_keeps_first_per_person_week(hot):
    df, pdf = hot
    expected = pdf.sort_values(["submitted_at", "id"]).groupby(["anon_token", "week_start"]).head(1)["id"]
    assert sorted(r[0] for r in checkins.dedupe_weekly(df).select("id").collect()) == sorted(expected)


def test_weekly_metrics_under_skew(hot):
    df, pdf = hot
    scores = {"zu_wenig": -1, "passt": 0, "zu_viel": 1}
    pdf = pdf.assign(score=pdf["workload"].map(scores))
    exp = pdf.groupby(["team", "week_start"]).agg(mood_avg=("mood", "mean"), workload_avg=("score", "mean"), responses=("mood", "count"))
    got = {(r["team"], r["week_start"]): r for r in metrics.weekly_team_metrics(df).collect()}
    assert len(got) == len(exp)
    for (team, week), row in exp.iterrows():
        g = got[(team, week)]
        assert g["mood_avg"] == pytest.approx(row["mood_avg"], abs=1e-12)
        assert g["responses"] == row["responses"]


def test_top_k_per_team_under_skew(hot):
    df, pdf = hot
    got = directory.latest_responses(df, k=7).collect()
    exp = pdf.sort_values(["submitted_at", "id"], ascending=False).groupby("team").head(7)
    assert sorted(r["id"] for r in got) == sorted(exp["id"])


def test_quarantine_marks_every_repeat(hot):
    df, pdf = hot
    flagged = {r["id"]: r["reason"] for r in checkins.quarantine_responses(df).collect()}
    firsts = set(pdf.sort_values(["submitted_at", "id"]).groupby(["anon_token", "week_start"]).head(1)["id"])
    bad_workload = set(pdf[~pdf["workload"].isin(["passt", "zu_viel", "zu_wenig"])]["id"])
    expected = {i: "unknown_workload" for i in bad_workload}
    expected.update({i: "repeat_in_week" for i in set(pdf["id"]) - firsts - bad_workload})
    assert flagged == expected
