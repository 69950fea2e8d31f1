"""Who belonged to a team when: headcounts of past weeks, and keeping the roster history current."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions import week_start
from pulseboard.functions.calendar import ntz_literal
from pulseboard.operators.ranking import global_rank


def active_weeks(roster_history: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """``team, week_start, active``: people with a period in the week, for weeks from ``first`` to ``last`` with anyone.

    Each period becomes the range of weeks it touches, less the weeks that the
    person's earlier ones already cover, so everybody counts once. Only the first and last week
    of a range are kept as +1 and -1, and a running sum over a team's changes
    gives the headcount: a period of ten years takes as many rows as one of a week.
    """
    lowest, highest = F.lit(first), F.lit(last)
    periods = roster_history.where("activated_at is null or deactivated_at is null or deactivated_at > activated_at").select(
        "pseudonym",
        "team",
        F.greatest(F.coalesce(week_start("activated_at"), lowest), lowest).alias("start"),
        F.least(F.coalesce(week_start(F.col("deactivated_at") - F.expr("interval 1 microsecond")), highest), highest).alias("end"),
    )
    person = Window.partitionBy("pseudonym", "team").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = periods.where("start <= end").withColumn("covered", F.max("end").over(person)).select(
        "team", F.greatest("start", F.date_add("covered", 7)).alias("start"), "end"
    )
    changes = new.where("start <= end").select(
        "team", F.explode(F.array(F.struct(F.col("start").alias("week"), F.lit(1).alias("n")), F.struct(F.date_add("end", 7).alias("week"), F.lit(-1).alias("n")))).alias("change")
    )
    by_week = changes.groupBy("team", F.col("change.week").alias("week")).agg(F.sum("change.n").alias("n"))
    team = Window.partitionBy("team").orderBy("week")
    levels = by_week.select("team", "week", F.sum("n").over(team).alias("active"), F.date_sub(F.lead("week").over(team), 7).alias("until"))
    return levels.where("active > 0").select("team", F.explode(F.sequence("week", "until", F.expr("interval 7 days"))).alias("week_start"), "active")


def response_rate_weekly(responses: DataFrame, roster_history: DataFrame) -> DataFrame:
    """Answers per active person, by team and week, against the headcount of that very week.

    Weeks run without gaps from the earliest to the latest response of any team.
    ``answers`` counts moods, whoever gave them; ``rate`` is at most 1. A team has a
    row for every week in which it had members, also if nobody answered.
    """
    span = responses.agg(F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last")).first()
    if span.first is None:
        roster_history, span = roster_history.limit(0), (_dt.datetime(1970, 1, 5),) * 2
    headcount = active_weeks(roster_history, *(at.date() - _dt.timedelta(days=at.weekday()) for at in span))
    answers = responses.where("team is not null and submitted_at is not null").groupBy("team", week_start("submitted_at").alias("week_start")).agg(
        F.count("mood").alias("answers")
    )
    return headcount.join(answers, ["team", "week_start"], "left").select(
        "team", "week_start", "active", F.coalesce("answers", F.lit(0)).alias("answers"),
        F.least(F.coalesce("answers", F.lit(0)) / F.col("active"), F.lit(1.0)).alias("rate"),
    )


def track_roster(participants: DataFrame, roster_history: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """``roster_history`` brought in line with the roster at ``as_of``.

    Open periods of people who are no longer active end, and active people
    without an open period get a new one. Ended periods stay as they are, so
    running again with the same roster changes nothing.
    """
    person = ["pseudonym", "team"]
    active = participants.where("active").select(*person).distinct()
    is_open = F.col("deactivated_at").isNull()
    marked = roster_history.join(active.withColumn("_active", F.lit(True)), person, "left")
    kept = marked.withColumn("deactivated_at", F.when(is_open & F.col("_active").isNull(), ntz_literal(as_of)).otherwise(F.col("deactivated_at")))
    joined = active.join(roster_history.where(is_open).select(*person), person, "left_anti")
    last_id = roster_history.agg(F.max("id")).first()[0] or 0
    new = global_rank(joined, person, name="_place").select(
        (F.lit(last_id) + F.col("_place")).alias("id"), *person, ntz_literal(as_of).alias("activated_at"), F.lit(None).cast("timestamp_ntz").alias("deactivated_at")
    )
    return kept.select(*roster_history.columns).unionByName(new)
