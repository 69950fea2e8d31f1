"""Predictive jobs: next-week mood forecast and disengagement risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import engagement, forecast, metrics
from pulseboard.sources.storage import new_run_dir, write_snapshot
from pulseboard.sources import Folders, Tables

# Moment the models look back from.
MODEL_AS_OF = "2025-01-13 00:00:00"


def mood_forecast(spark: SparkSession, base_dir: Folders, half_life: float = forecast.HALF_LIFE_WEEKS) -> DataFrame:
    """Each team's next-week mean mood from all its observed weeks, recent ones counting most."""
    weekly = metrics.weekly_team_metrics(Tables(spark, base_dir).responses)
    return forecast.mood_forecast(weekly, half_life)


def disengagement_model(
    spark: SparkSession, base_dir: Folders, out_dir: str | None = None, as_of: str = MODEL_AS_OF
) -> DataFrame:
    """Train the disengagement model, write scores and held-out quality, and return the scores."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "disengagement_model", out_dir)
    histories = write_snapshot(engagement.answer_histories(t.responses, t.roster_history, as_of), f"{run}/histories")
    model = engagement.disengagement_model(histories, t.participants, as_of)
    spark.createDataFrame(
        [(model.holdout_auc, model.silence_auc, model.train_rows, model.holdout_rows)],
        "holdout_auc double, silence_auc double, train_rows bigint, holdout_rows bigint",
    ).write.parquet(f"{run}/quality")
    return write_snapshot(model.scores, f"{run}/scores")
