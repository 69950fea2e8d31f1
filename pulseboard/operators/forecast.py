"""Next-week mood forecast per team, to warn before a drop shows in the data.

Weekly means are noisy, so a team's forecast is the mean of all its observed weeks
with weights that halve every few weeks. It follows a lasting change and evens out
single weeks. One aggregation over the weekly table (teams x weeks) gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weeks after which a week counts half, and the fall below the usual mood that raises a warning.
HALF_LIFE_WEEKS = 12.0
DEFAULT_DROP_WARNING = 0.3


def mood_forecast(weekly: DataFrame, half_life: float = HALF_LIFE_WEEKS, drop_warning: float = DEFAULT_DROP_WARNING) -> DataFrame:
    """Per team: latest week, its mean mood, the team's usual mood and next week's forecast.

    ``weekly`` has team, week_start and mood_avg (weeks with no mood are ignored).
    ``usual_mood`` is the plain mean over all weeks. ``warning`` is true when the
    forecast lies more than ``drop_warning`` below it.
    """
    rows = weekly.where(F.col("mood_avg").isNotNull()).select("team", "week_start", "mood_avg")
    age = F.datediff(F.max("week_start").over(Window.partitionBy("team")), "week_start") / 7
    rows = rows.withColumn("weight", F.pow(F.lit(0.5), age / half_life))
    out = rows.groupBy("team").agg(
        F.max("week_start").alias("last_week"),
        F.count("*").alias("weeks_used"),
        F.max_by("mood_avg", "week_start").alias("last_mood"),
        F.avg("mood_avg").alias("usual_mood"),
        (F.sum(F.col("weight") * F.col("mood_avg")) / F.sum("weight")).alias("forecast_mood"),
    )
    return out.select(
        "team",
        "last_week",
        F.date_add("last_week", 7).alias("forecast_week"),
        "weeks_used",
        "last_mood",
        "usual_mood",
        "forecast_mood",
        (F.col("forecast_mood") < F.col("usual_mood") - F.lit(drop_warning)).alias("warning"),
    )
