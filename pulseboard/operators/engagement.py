"""Disengagement risk: how likely a participant is to leave.

The history of answers is cut at past moments, eight weeks apart. Features of a
person describe the weeks before a cut; the label says whether someone who was a
member then and still answered was deactivated in the eight weeks after it. A logistic
regression learns from the earlier cuts, is checked on the latest one whose
outcome is known, and scores the roster at the current moment. People are found
through the pseudonymous token that check-in stores, so no identity leaves the
roster side.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions import pseudonymize, week_start, workload_score
from pulseboard.functions.calendar import ntz_literal, prune_weeks


FEATURES = [
    "weeks_answered",
    "tenure_weeks",
    "answer_ratio",
    "weeks_since_last",
    "recent_weeks",
    "mood_mean",
    "mood_trend",
    "workload_mean",
]
#: Weeks between cuts, in which leaving counts for a cut, and in which an answer counts as recent.
PERIOD_WEEKS = 8
#: Cuts that the model learns from.
TRAINING_CUTS = 6


@dataclass
class RiskModel:
    """Scores for every participant, and how well the model and silence alone rank those who stopped."""

    scores: DataFrame
    holdout_auc: float | None
    silence_auc: float | None
    train_rows: int
    holdout_rows: int


def _monday(moment: _dt.datetime | str) -> _dt.date:
    day = (_dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment).date()
    return day - _dt.timedelta(days=day.weekday())


def leavers(roster_history: DataFrame, cuts: list[_dt.date]) -> DataFrame:
    """``member, at, stopped`` for every token with a period that covers a cut: deactivated in the weeks after it?"""
    began, ended = F.to_date("activated_at"), F.to_date("deactivated_at")
    periods = roster_history.where("activated_at is null or deactivated_at is null or deactivated_at > activated_at").select(
        pseudonymize("pseudonym", "team").alias("member"), began.alias("began"), ended.alias("ended"), F.explode(F.array(*map(F.lit, cuts))).alias("at")
    )
    covering = periods.where((F.col("began").isNull() | (F.col("began") < F.col("at"))) & (F.col("ended").isNull() | (F.col("ended") >= F.col("at"))))
    # Someone with overlapping periods leaves when the last of them ends.
    last = F.max(F.coalesce("ended", F.lit(_dt.date.max)))
    return covering.groupBy("member", "at").agg((last < F.date_add("at", 7 * PERIOD_WEEKS)).cast("double").alias("stopped"))


def answer_histories(responses: DataFrame, roster_history: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """``anon_token, cut``, :data:`FEATURES` and ``stopped`` per person and cut, for people who answered before it.

    The last cut is the Monday of ``as_of``'s week. ``stopped`` is not known there, and
    for people who were no members at a cut, so it is NULL. Responses are
    shuffled once, by person, and then aggregated to weeks and cuts where they are.
    """
    now = _monday(as_of)
    cuts = [now - _dt.timedelta(weeks=PERIOD_WEEKS * i) for i in range(TRAINING_CUTS + 2)]
    end = _dt.datetime.combine(now, _dt.time())
    past = prune_weeks(responses, end=end).where(F.col("anon_token").isNotNull() & (F.col("submitted_at") < ntz_literal(end)))
    answers = past.select(
        "anon_token", week_start("submitted_at").alias("week"), "mood", workload_score("workload").alias("workload")
    ).repartition("anon_token")
    weeks = answers.groupBy("anon_token", "week").agg(F.avg("mood").alias("mood"), F.avg("workload").alias("workload"))
    ago = (F.datediff("cut", "week") / 7).cast("double")  # 1 is the last week before the cut

    def before(value, within: int | None = None):
        return F.when((ago > 0) & (ago <= within) if within else ago > 0, value)

    at_cuts = weeks.withColumn("cut", F.explode(F.array(*map(F.lit, cuts)))).where(ago > 0)
    people = at_cuts.groupBy("anon_token", "cut").agg(
        F.count(before(F.lit(1))).cast("double").alias("weeks_answered"),
        F.max(before(ago)).alias("tenure_weeks"),
        F.min(before(ago)).alias("weeks_since_last"),
        F.count(before(F.lit(1), PERIOD_WEEKS)).cast("double").alias("recent_weeks"),
        F.coalesce(F.avg(before(F.col("mood"))), F.lit(0.0)).alias("mood_mean"),
        F.avg(before(F.col("mood"), PERIOD_WEEKS // 2)).alias("_recent_mood"),
        F.coalesce(F.avg(before(F.col("workload"))), F.lit(0.0)).alias("workload_mean"),
    ).where("weeks_answered > 0")
    people = people.join(leavers(roster_history, cuts[1:]), (F.col("anon_token") == F.col("member")) & (F.col("cut") == F.col("at")), "left")
    return people.withColumns({
        "answer_ratio": F.col("weeks_answered") / F.col("tenure_weeks"),
        "mood_trend": F.coalesce(F.col("_recent_mood") - F.col("mood_mean"), F.lit(0.0)),
    }).select("anon_token", "cut", *FEATURES, "stopped")


def _auc(scored: DataFrame, column: str) -> float:
    return BinaryClassificationEvaluator(labelCol="stopped", rawPredictionCol=column).evaluate(scored)


def disengagement_model(histories: DataFrame, participants: DataFrame, as_of: _dt.datetime | str) -> RiskModel:
    """Fit the risk model on :func:`answer_histories` and score the roster at ``as_of``.

    Someone without an answer in the last :data:`PERIOD_WEEKS` weeks has already
    stopped: their risk is 1 and their band ``stopped``. For the others ``risk`` is the
    chance of leaving within that time; it is ``high`` from twice the usual rate on, and ``medium`` above that rate.
    """
    now = _monday(as_of)
    latest = now - _dt.timedelta(weeks=PERIOD_WEEKS)
    answering = histories.where("recent_weeks > 0")
    known = answering.where("stopped is not null")
    train, holdout = known.where(F.col("cut") < F.lit(latest)), known.where(F.col("cut") == F.lit(latest))
    usual = F.lit(train.agg(F.avg("stopped")).first()[0] or 0.0)
    # Logistic regression standardizes features internally, so no scaler stage is needed.
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="stopped", regParam=0.01, maxIter=50),
    ]).fit(train)
    held = holdout.agg(F.count("*").alias("n"), F.countDistinct("stopped").alias("classes")).first()
    checked = model.transform(holdout) if held.classes == 2 else None
    scored = model.transform(answering.where(F.col("cut") == F.lit(now))).select(
        F.col("anon_token").alias("_token"), *FEATURES, vector_to_array("probability")[1].alias("_risk")
    )
    roster = participants.select("pseudonym", "team", "active", pseudonymize("pseudonym", "team").alias("_own"))
    risk = F.col("risk")
    scores = roster.join(scored, F.col("_own") == F.col("_token"), "left").select(
        "pseudonym", "team", "active", *FEATURES, F.coalesce("_risk", F.lit(1.0)).alias("risk"), F.col("_risk").isNull().alias("_gone")
    ).withColumn(
        "risk_band",
        F.when(F.col("_gone"), "stopped").when(risk >= 2 * usual, "high").when(risk > usual, "medium").otherwise("low"),
    ).drop("_gone")
    return RiskModel(
        scores, _auc(checked, "rawPrediction") if checked else None, _auc(checked, "weeks_since_last") if checked else None,
        train.count(), held.n,
    )


def participation_streaks(responses: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Per person and team: weeks answered, longest and current run of consecutive answered weeks.

    Runs are found with gaps-and-islands: within one person's distinct answered
    weeks, week number minus rank is constant along a run. The window covers
    one person's weeks (bounded by the calendar, not by the data volume). The
    current run is the one that ends in the week before ``as_of``'s week or in
    that week itself; otherwise it is 0.
    """
    t = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    monday = _dt.date.fromordinal(t.date().toordinal() - t.weekday())
    weeks = (
        prune_weeks(responses, end=t)
        .where(F.col("anon_token").isNotNull() & F.col("team").isNotNull() & F.col("submitted_at").isNotNull())
        .where(F.col("submitted_at") < ntz_literal(t))
        .select("anon_token", "team", week_start("submitted_at").alias("week_start"))
        .distinct()
    )
    from pyspark.sql import Window

    person = Window.partitionBy("anon_token", "team").orderBy("week_start")
    islands = weeks.withColumn(
        "_island", (F.datediff("week_start", F.lit(monday)) / 7).cast("bigint") - F.row_number().over(person)
    )
    runs = islands.groupBy("anon_token", "team", "_island").agg(
        F.count("*").alias("_len"), F.min("week_start").alias("_from"), F.max("week_start").alias("_to")
    )
    recent = F.col("_to") >= F.lit(monday - _dt.timedelta(days=7))
    return runs.groupBy("anon_token", "team").agg(
        F.sum("_len").alias("weeks_answered"),
        F.min("_from").alias("first_week"),
        F.max("_to").alias("last_week"),
        F.max("_len").alias("longest_streak"),
        F.coalesce(F.max(F.when(recent, F.col("_len"))), F.lit(0)).cast("bigint").alias("current_streak"),
    )
