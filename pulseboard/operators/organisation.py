"""Organisation dashboard: scope, small-team folding, comparison, heatmap, trends, warning, rates.

The scope is the lookback window of one company or of all; small teams are
folded only after filtering. :func:`org_stats` aggregates it once into sums and
counts per (team, Monday week, week label) and looks companies up afterwards;
every figure is re-aggregated from that small table with windows, so raw rows
are read once, never joined, and a dominant team never becomes a hot partition.
:func:`org_scope` and :func:`collapse_small_teams` label raw rows for callers
that need them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.constants import (
    DEFAULT_LOOKBACK_WEEKS,
    MIN_TEAM_ANSWERS,
    SMALL_TEAM_BUCKET,
    WARNING_MIN_ANSWERS,
    WARNING_SEVERE_BELOW,
)
from pulseboard.functions import company_of, week_label, week_start, workload_score
from pulseboard.functions.calendar import ntz_literal, prune_weeks
from pulseboard.operators.checkins import answer_reason, earliest_per_key
from pulseboard.operators.ranking import global_rank
from pulseboard.operators.directory import active_headcount, dashboard_company


def _ts(value: _dt.datetime | str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def enrich_responses(responses: DataFrame, teams: DataFrame) -> DataFrame:
    """Attach each response's company; responses of untracked teams drop out.

    The company is the team's stored company, else the stripped prefix of the
    team name, else the fallback company. ``teams`` is a dimension keyed by team;
    Spark broadcasts it when its measured size is below the broadcast threshold
    and otherwise shuffles both sides.
    """
    dim = teams.select(F.col("team"), F.col("company").alias("_stored"))
    joined = responses.join(dim, "team", "inner")
    carried = ["week_start"] if "week_start" in responses.columns else []
    return joined.select(
        "id",
        "submitted_at",
        "team",
        F.coalesce(F.col("_stored"), company_of("team")).alias("company"),
        "mood",
        "workload",
        "communication",
        *carried,
    )


def lookback_cutoff(as_of: _dt.datetime | str, weeks: int | None) -> _dt.datetime | None:
    """``as_of`` minus ``weeks`` x 7 days, or None for all history."""
    return None if weeks is None else _ts(as_of) - _dt.timedelta(days=7 * weeks)


def filter_lookback(df: DataFrame, as_of: _dt.datetime | str, weeks: int | None = DEFAULT_LOOKBACK_WEEKS) -> DataFrame:
    """Keep rows with ``submitted_at >= as_of - weeks x 7 days``; no upper bound, not week-aligned.

    The cutoff is a literal, so the comparison reaches the Parquet scan as a
    pushed filter. With ``weeks=None`` every row is kept, NULL times included.
    """
    cutoff = lookback_cutoff(as_of, weeks)
    if cutoff is None:
        return df
    return prune_weeks(df, start=cutoff).where(F.col("submitted_at") >= ntz_literal(cutoff))


def filter_company(enriched: DataFrame, company: str | None = None) -> DataFrame:
    """Keep one resolved company, or everything when ``company`` is None."""
    return enriched if company is None else enriched.where(F.col("company") == F.lit(company))


def org_scope(
    responses: DataFrame,
    teams: DataFrame,
    as_of: _dt.datetime | str,
    weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """Responses of the organisation view: enriched, then lookback, then company filter."""
    return filter_company(filter_lookback(enrich_responses(responses, teams), as_of, weeks), company)


def scope_stats(scope: DataFrame) -> DataFrame:
    """Sums and counts of mood per (team, Monday week, heatmap week label) in scope.

    This is the only pass over raw rows the organisation figures need: the
    week label refines the Monday week only where a week spans New Year, so
    both bucketings re-aggregate from it. It is a partial-then-final
    aggregation, so a dominant team costs one row per task and label before
    the shuffle; everything downstream works on this small table.
    """
    has_time = F.col("submitted_at").isNotNull()
    return scope.groupBy(
        "team",
        F.when(has_time, week_start("submitted_at")).alias("week_start"),
        F.when(has_time, week_label("submitted_at")).alias("week_label"),
    ).agg(F.sum("mood").cast("bigint").alias("mood_sum"), F.count("mood").alias("mood_n"))


def in_company(per_team: DataFrame, teams: DataFrame, company: str | None = None) -> DataFrame:
    """Add the company to figures keyed by team; untracked teams and other companies drop out."""
    return filter_company(per_team.join(dashboard_company(teams), "team"), company)


def org_stats(
    responses: DataFrame,
    teams: DataFrame,
    as_of: _dt.datetime | str,
    weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """:func:`scope_stats` of :func:`org_scope`, without joining raw rows.

    A team has one company, so rows are aggregated per team first and only the
    small result meets ``teams``.
    """
    return in_company(scope_stats(filter_lookback(responses, as_of, weeks)), teams, company)


def _mean(sum_col: str = "mood_sum", n_col: str = "mood_n"):
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col)).cast("double")


def answer_counts(stats: DataFrame, min_answers: int = MIN_TEAM_ANSWERS, bucket: str = SMALL_TEAM_BUCKET) -> DataFrame:
    """Per team in :func:`scope_stats`: answers (non-NULL moods) and its display name.

    Counts are of answers, not people; the bucket itself is not re-checked.
    """
    counts = stats.groupBy("team").agg(F.sum("mood_n").alias("answers"))
    return counts.withColumn(
        "team_display", F.when(F.col("answers") < min_answers, F.lit(bucket)).otherwise(F.col("team"))
    )


def team_answer_counts(scope: DataFrame, min_answers: int = MIN_TEAM_ANSWERS, bucket: str = SMALL_TEAM_BUCKET) -> DataFrame:
    """:func:`answer_counts` of the rows in scope."""
    return answer_counts(scope_stats(scope), min_answers, bucket)


def collapsed_stats(scope: DataFrame, min_answers: int = MIN_TEAM_ANSWERS, bucket: str = SMALL_TEAM_BUCKET) -> DataFrame:
    """:func:`fold_small_teams` of the rows in scope."""
    return fold_small_teams(scope_stats(scope), min_answers, bucket)


def fold_small_teams(stats: DataFrame, min_answers: int = MIN_TEAM_ANSWERS, bucket: str = SMALL_TEAM_BUCKET) -> DataFrame:
    """:func:`scope_stats` with each team's display name; the input of every organisation figure.

    The team's answer count is a window sum over its few stats rows (one per
    week and label), so the stats are computed once and never joined back.
    """
    answers = F.sum("mood_n").over(Window.partitionBy("team"))
    return stats.withColumn(
        "team_display", F.when(answers < min_answers, F.lit(bucket)).otherwise(F.col("team"))
    )


def collapse_small_teams(scope: DataFrame, min_answers: int = MIN_TEAM_ANSWERS, bucket: str = SMALL_TEAM_BUCKET) -> DataFrame:
    """Add ``team_display`` to every row in scope: the bucket for small teams, else the team.

    The per-team count is a pre-aggregated table of one row per team joined back
    to the rows, not a window over raw rows.
    """
    names = team_answer_counts(scope, min_answers, bucket).select("team", "team_display")
    return scope.join(names, "team", "inner")


def team_comparison(stats: DataFrame) -> DataFrame:
    """Mean mood per display team over all its answers, ranked lowest first (NULL last, ties by name).

    ``stats`` is :func:`collapsed_stats`; the mean is over answers, not of weekly means.
    """
    sums = stats.groupBy("team_display").agg(F.sum("mood_sum").alias("mood_sum"), F.sum("mood_n").alias("mood_n"))
    means = sums.select("team_display", _mean().alias("mood_avg"))
    return global_rank(means, [F.col("mood_avg").asc_nulls_last(), F.col("team_display")])


def mood_heatmap_cells(stats: DataFrame) -> DataFrame:
    """Long form of the heatmap: mean mood per (display team, week label); empty cells are absent."""
    cells = stats.where(F.col("week_label").isNotNull()).groupBy("team_display", "week_label").agg(
        F.sum("mood_sum").alias("mood_sum"), F.sum("mood_n").alias("mood_n")
    )
    return cells.select("team_display", "week_label", _mean().alias("mood_avg"))


def pivot_heatmap(cells: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Pivot heatmap cells to one row per display team and one column per week label.

    Passing ``labels`` avoids a job to discover them; the week labels in a
    lookback window are a handful, so collecting them is bounded.
    """
    if labels is None:
        labels = [r[0] for r in cells.select("week_label").distinct().orderBy("week_label").collect()]
    return cells.groupBy("team_display").pivot("week_label", sorted(labels)).agg(F.first("mood_avg"))


def display_weekly_stats(stats: DataFrame) -> DataFrame:
    """Mean and count of non-NULL moods per display team and Monday week."""
    weekly = stats.where(F.col("week_start").isNotNull()).groupBy("team_display", "week_start").agg(
        F.sum("mood_sum").alias("mood_sum"), F.sum("mood_n").alias("mood_count")
    )
    return weekly.select("team_display", "week_start", _mean("mood_sum", "mood_count").alias("mood_mean"), "mood_count")


def team_trends(stats: DataFrame, min_answers: int = WARNING_MIN_ANSWERS) -> DataFrame:
    """Mood change between each display team's last two observed weeks, both with enough answers.

    The last two weeks are picked first and only then gated; there is no fallback
    to earlier weeks. The delta is unrounded.
    """
    weekly = display_weekly_stats(stats)
    w = Window.partitionBy("team_display").orderBy(F.col("week_start").desc())
    ranked = weekly.select(
        "team_display",
        F.row_number().over(w).alias("_rn"),
        F.col("week_start").alias("last_week"),
        F.col("mood_count").alias("last_count"),
        F.col("mood_mean").alias("_last_mean"),
        F.lead("week_start", 1).over(w).alias("previous_week"),
        F.lead("mood_count", 1).over(w).alias("previous_count"),
        F.lead("mood_mean", 1).over(w).alias("_prev_mean"),
    )
    both = ranked.where(
        (F.col("_rn") == 1) & F.col("previous_week").isNotNull()
        & (F.col("last_count") >= min_answers) & (F.col("previous_count") >= min_answers)
    )
    return both.select(
        "team_display", "previous_week", "last_week", "previous_count", "last_count",
        (F.col("_last_mean") - F.col("_prev_mean")).alias("delta"),
    )


def warning_level(delta, severe_below: float = WARNING_SEVERE_BELOW):
    """severe below the threshold, mild below zero, stable otherwise; NULL without a delta."""
    d = F.col(delta) if isinstance(delta, str) else delta
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d < severe_below, F.lit("severe"))
        .when(d < 0, F.lit("mild"))
        .otherwise(F.lit("stable"))
    )


def early_warning(trends: DataFrame, severe_below: float = WARNING_SEVERE_BELOW) -> DataFrame:
    """The display team with the lowest trend and its level; one row even when no team qualifies.

    A global ``min`` over (delta, team_display) breaks ties by name and yields a
    row of NULLs on empty input, which becomes ``insufficient_data``.
    """
    worst = trends.agg(F.min(F.struct("delta", "team_display")).alias("w"))
    return worst.select(
        F.col("w.team_display").alias("team_display"),
        F.col("w.delta").alias("delta"),
        F.when(F.col("w").isNull(), F.lit("insufficient_data"))
        .otherwise(warning_level(F.col("w.delta"), severe_below))
        .alias("level"),
    )


def response_rate(scope: DataFrame, participants: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Per team with active participants: answers in the last 7 days / active headcount, capped at 1.

    The numerator comes from the filtered scope, per original team; the
    denominator is every team's active headcount, unfiltered, so teams outside a
    chosen company show 0. Teams without an active participant are absent.
    """
    return answer_rate(recent_answers(scope, as_of), participants)


def recent_answers(responses: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Answers per team in the 7 days before ``as_of`` and after it."""
    since = _ts(as_of) - _dt.timedelta(days=7)
    recent = prune_weeks(responses, start=since).where(F.col("submitted_at") >= ntz_literal(since))
    return recent.groupBy("team").agg(F.count("mood").alias("answers"))


def org_response_rate(
    responses: DataFrame,
    teams: DataFrame,
    participants: DataFrame,
    as_of: _dt.datetime | str,
    weeks: int | None = DEFAULT_LOOKBACK_WEEKS,
    company: str | None = None,
) -> DataFrame:
    """:func:`response_rate` of :func:`org_scope`, with answers counted per team before companies are looked up."""
    answers = recent_answers(filter_lookback(responses, as_of, weeks), as_of)
    return answer_rate(in_company(answers, teams, company), participants)


def answer_rate(answers: DataFrame, participants: DataFrame) -> DataFrame:
    """``answers`` per team over its active headcount, capped at 1."""
    rates = active_headcount(participants).join(answers.select("team", "answers"), "team", "left")
    rates = rates.withColumn("answers", F.coalesce("answers", F.lit(0)).cast("bigint"))
    return rates.select(
        "team", "active", "answers", F.least(F.col("answers") / F.col("active"), F.lit(1.0)).alias("rate")
    )


def org_dashboard(stats: DataFrame, min_answers: int = WARNING_MIN_ANSWERS) -> DataFrame:
    """Per display team: mean mood, answer count, last-two-weeks trend and warning level.

    ``stats`` is :func:`collapsed_stats`. Totals and the last two weeks come
    from one window over the display-team weeks, so there is no join.
    """
    weekly = stats.groupBy("team_display", "week_start").agg(
        F.sum("mood_sum").alias("mood_sum"), F.sum("mood_n").alias("mood_n")
    )
    team = Window.partitionBy("team_display")
    recent = team.orderBy(F.col("week_start").desc_nulls_last())
    ranked = weekly.select(
        "team_display",
        F.row_number().over(recent).alias("_rn"),
        F.sum("mood_sum").over(team).alias("_total_sum"),
        F.sum("mood_n").over(team).alias("responses"),
        F.col("week_start").alias("_last_week"),
        F.col("mood_n").alias("_last_n"),
        _mean().alias("_last_mean"),
        F.lead("week_start", 1).over(recent).alias("_prev_week"),
        F.lead("mood_n", 1).over(recent).alias("_prev_n"),
        F.lead(_mean(), 1).over(recent).alias("_prev_mean"),
    ).where(F.col("_rn") == 1)
    qualifies = (
        F.col("_last_week").isNotNull() & F.col("_prev_week").isNotNull()
        & (F.col("_last_n") >= min_answers) & (F.col("_prev_n") >= min_answers)
    )
    out = ranked.select(
        "team_display",
        _mean("_total_sum", "responses").alias("mood_avg"),
        "responses",
        F.when(qualifies, F.col("_last_mean") - F.col("_prev_mean")).alias("trend"),
    )
    return out.select("team_display", "mood_avg", "responses", "trend", warning_level("trend").alias("level"))


def anonymous_report(
    responses: DataFrame, teams: DataFrame, min_people: int = MIN_TEAM_ANSWERS, bucket: str = SMALL_TEAM_BUCKET
) -> DataFrame:
    """Weekly results per team in which no figure rests on fewer than ``min_people`` people.

    Only complete, valid answers of tracked teams count, and of each person only the
    first in a week, so rows are people. Within a company and week, small teams are
    merged into ``bucket``. If that is still too small, the company's smallest other
    team joins it, so that nobody can subtract the others from a total; if
    there is none, these people are left out.
    """
    dim = teams.select("team", F.coalesce("company", company_of("team")).alias("company"))
    valid = responses.where(F.col("submitted_at").isNotNull() & F.col("anon_token").isNotNull() & answer_reason().isNull())
    people = earliest_per_key(
        valid.join(dim, "team").select("anon_token", week_start("submitted_at").alias("week_start"), "submitted_at", "id", "company", "team", "mood", "communication", workload_score("workload").alias("workload")),
        ["anon_token", "week_start"], ["submitted_at", "id"],
    )
    figures = ["people", "mood", "communication", "workload"]
    sums = people.groupBy("company", "week_start", "team").agg(F.count("*").alias("people"), *[F.sum(c).alias(c) for c in figures[1:]])
    in_week = Window.partitionBy("company", "week_start")
    small = (F.col("people") < min_people) | (F.col("team") == bucket)
    sized = sums.withColumns({
        "_small": small,
        "_merged": F.sum(F.when(small, F.col("people"))).over(in_week),
        "_rank": F.row_number().over(in_week.orderBy(small, "people", "team")),
    })
    joins = F.col("_small") | ((F.col("_merged") < min_people) & (F.col("_rank") == 1))
    shown = sized.withColumn("team_display", F.when(joins, F.lit(bucket)).otherwise(F.col("team")))
    merged = shown.groupBy("company", "week_start", "team_display").agg(*[F.sum(c).alias(c) for c in figures])
    return merged.where(F.col("people") >= min_people).select(
        "company", "week_start", "team_display", "people", *[(F.col(c) / F.col("people")).alias(f"{c}_avg") for c in figures[1:]]
    )
