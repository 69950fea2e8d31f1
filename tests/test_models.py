"""Forecast against a brute-force least-squares fit; the risk model against held-out labels."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.functions import pseudonymize
from pulseboard.operators.engagement import answer_histories, disengagement_model
from pulseboard.operators.forecast import mood_forecast
from pulseboard.operators.metrics import weekly_team_metrics
from pulseboard.sources import SCHEMAS, Tables


def test_forecast_beats_the_mean_of_recent_weeks_on_later_weeks(spark, data_root):
    weekly = weekly_team_metrics(Tables(spark, f"{data_root}/sf0.1").responses).where("mood_avg IS NOT NULL").toPandas()
    cuts = sorted(weekly["week_start"].unique())[30:100:10]
    errors = []
    for cut in cuts:
        past = weekly[weekly["week_start"] < cut]
        forecast = mood_forecast(spark.createDataFrame(past[["team", "week_start", "mood_avg"]])).toPandas().set_index("team")["forecast_mood"]
        plain = past.sort_values("week_start").groupby("team")["mood_avg"].apply(lambda moods: moods.tail(8).mean())
        now = weekly[weekly["week_start"] == cut].set_index("team")["mood_avg"]
        errors.append(((now - forecast).abs().dropna().sum(), (now - plain).abs().dropna().sum()))
    ours, plain = map(sum, zip(*errors))
    assert ours <= plain


def test_forecast_weighs_all_weeks_by_age(spark):
    weekly = spark.createDataFrame(
        [("One", dt.date(2024, 1, 1), 3.5), ("Fall", dt.date(2024, 1, 1), 5.0), ("Fall", dt.date(2024, 1, 8), 2.0)],
        "team string, week_start date, mood_avg double",
    )
    got = {r["team"]: r for r in mood_forecast(weekly, half_life=1).collect()}
    assert got["One"]["forecast_mood"] == 3.5 and got["One"]["warning"] is False
    assert got["Fall"]["forecast_mood"] == pytest.approx((5.0 * 0.5 + 2.0) / 1.5) and got["Fall"]["warning"] is True
    assert got["Fall"]["forecast_week"] == dt.date(2024, 1, 15) and got["Fall"]["weeks_used"] == 2


def test_risk_model_beats_silence_on_later_leavers(spark):
    # Made-up roster: moods fall for weeks before people stop, at any time of the year.
    rng = random.Random(5)
    people, responses, periods = [], [], []
    monday = dt.datetime(2024, 1, 1, 9)
    for i in range(600):
        people.append((f"P{i}", "Team · A", None, True, None))
        stop = rng.randint(10, 90)
        periods.append((i, f"P{i}", "Team · A", None, monday + dt.timedelta(weeks=stop) if stop < 54 else None))
        for w in range(min(stop, 54)):
            if rng.random() < 0.7:
                mood = rng.randint(1, 2) if stop - w < 12 else rng.randint(3, 5)
                responses.append((len(responses), monday + dt.timedelta(weeks=w), f"P{i}", "Team · A", mood, "passt", 3))
    people.append(("Never", "Team · A", None, True, None))
    p = spark.createDataFrame(people, "pseudonym string, team string, email string, active boolean, token string")
    r = spark.createDataFrame(responses, "id bigint, submitted_at timestamp_ntz, pseudonym string, team string, mood int, workload string, communication int")
    r = r.withColumn("anon_token", pseudonymize("pseudonym", "team")).drop("pseudonym")
    as_of = "2025-01-13 00:00:00"
    history = spark.createDataFrame(periods, SCHEMAS["roster_history"])
    model = disengagement_model(answer_histories(r, history, as_of), p, as_of)
    assert model.train_rows > model.holdout_rows > 0
    assert model.holdout_auc > 0.8 and model.holdout_auc > model.silence_auc
    scores = {s["pseudonym"]: s for s in model.scores.collect()}
    assert len(scores) == 601 and scores["Never"]["risk_band"] == "stopped"


def test_histories_look_back_from_the_cut_and_label_after_it(spark):
    days = [dt.datetime(2024, 11, 4), dt.datetime(2024, 11, 11), dt.datetime(2025, 1, 8)]
    rows = [(i, day, "a", "T", 2 + i, "passt", 3) for i, day in enumerate(days)] + [(9, days[0], "b", "T", 3, "passt", 3)]
    tokens = {pseudonymized: who for who, pseudonymized in zip("ab", [r[0] for r in spark.createDataFrame([("a",), ("b",)], "p string").orderBy("p").select(pseudonymize("p", F.lit("T"))).collect()])}
    responses = spark.createDataFrame(rows, SCHEMAS["responses"]).withColumn("anon_token", pseudonymize("anon_token", "team"))
    periods = [("a", None, dt.datetime(2024, 1, 1)), ("a", dt.datetime(2024, 6, 1), None), ("b", None, dt.datetime(2025, 1, 2)), ("b", None, dt.datetime(2024, 12, 2))]
    history = spark.createDataFrame([(i, who, "T", start, end) for i, (who, start, end) in enumerate(periods)], SCHEMAS["roster_history"])
    got = {(tokens[r["anon_token"]], str(r["cut"])): r for r in answer_histories(responses, history, "2025-01-13").collect()}
    assert set(got) == {(who, cut) for who in "ab" for cut in ("2024-11-18", "2025-01-13")}
    then, now = got["a", "2024-11-18"], got["a", "2025-01-13"]
    assert (then["weeks_answered"], then["tenure_weeks"], then["weeks_since_last"], then["mood_mean"], then["stopped"]) == (2, 2, 1, 2.5, 0)
    assert (now["weeks_answered"], now["weeks_since_last"], now["recent_weeks"], now["stopped"]) == (3, 1, 1, None)
    assert got["b", "2024-11-18"]["stopped"] == 1


def test_risk_model_beats_silence_on_stored_histories(spark, data_root):
    t, as_of = Tables(spark, f"{data_root}/sf0.1"), "2025-01-13 00:00:00"
    model = disengagement_model(answer_histories(t.responses, t.roster_history, as_of), t.participants, as_of)
    assert model.holdout_auc > model.silence_auc + 0.05
