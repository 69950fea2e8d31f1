"""Weekly team metrics and the team dashboard's KPIs.

All weekly figures are one aggregation keyed by (team, week_start). Spark runs it
as a partial aggregation in every scan task and a final one after the shuffle,
so a team holding a large share of the rows costs one pre-aggregated row per
task, not a hot partition. Windows run only over the small weekly table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.constants import RATING_MAX, RATING_MIN, STATUS_PENDING
from pulseboard.functions import (
    format_mean,
    round_half_even,
    format_signed,
    trend_direction,
    week_start,
    workload_label,
    workload_score,
    workload_severity,
)
from pulseboard.functions.calendar import distinct_weeks, in_weeks
from pulseboard.operators.directory import active_headcount, dashboard_company


WEEKLY_COLUMNS = ["team", "week_start", "mood_avg", "communication_avg", "workload_avg", "responses"]


def with_week(responses: DataFrame, ts: str = "submitted_at") -> DataFrame:
    """Add ``week_start``, the Monday on or before the date of ``ts``."""
    return responses.withColumn("week_start", week_start(ts))


def weekly_sums(responses: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Additive weekly statistics per key and week: sums and counts of each answer.

    Sums and counts merge across batches and partitions; the means are derived
    from them by :func:`weekly_means`.
    """
    keys = keys or ["team"]
    scored = with_week(responses).where(F.col("submitted_at").isNotNull())
    for k in keys:
        scored = scored.where(F.col(k).isNotNull())
    score = workload_score("workload")
    return scored.groupBy(*keys, "week_start").agg(
        F.sum("mood").cast("bigint").alias("mood_sum"),
        F.count("mood").alias("mood_n"),
        F.sum("communication").cast("bigint").alias("communication_sum"),
        F.count("communication").alias("communication_n"),
        F.sum(score).cast("bigint").alias("workload_sum"),
        F.count(score).alias("workload_n"),
    )


def weekly_means(sums: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Means from :func:`weekly_sums`; a mean over no values is NULL."""
    keys = keys or ["team"]

    def mean(s: str, n: str):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n)).cast("double")

    return sums.select(
        *keys,
        "week_start",
        mean("mood_sum", "mood_n").alias("mood_avg"),
        mean("communication_sum", "communication_n").alias("communication_avg"),
        mean("workload_sum", "workload_n").alias("workload_avg"),
        F.col("mood_n").alias("responses"),
    )


def weekly_team_metrics(responses: DataFrame) -> DataFrame:
    """Per team and Monday week over all history: mean mood, communication, workload score, answers.

    Means skip NULLs and keep out-of-range ratings; workload scores count only exact
    codes; ``responses`` is the number of non-NULL moods and may be 0. Repeated
    person-weeks are not removed, matching what the dashboards show.
    """
    scored = with_week(responses).where(F.col("team").isNotNull() & F.col("submitted_at").isNotNull())
    return scored.groupBy("team", "week_start").agg(
        F.avg("mood").alias("mood_avg"),
        F.avg("communication").alias("communication_avg"),
        F.avg(workload_score("workload")).alias("workload_avg"),
        F.count("mood").alias("responses"),
    )


def latest_two_weeks(weekly: DataFrame, key: str = "team") -> DataFrame:
    """For each key, its latest observed week with the previous observed week's values beside it.

    Gaps are not filled: "previous" is the latest earlier week that has rows.
    One window over the weekly table (keys x weeks, never raw rows) supplies
    both the rank and the previous values, so the input is computed once.
    """
    w = Window.partitionBy(key).orderBy(F.col("week_start").desc())
    value_cols = [c for c in weekly.columns if c not in (key, "week_start")]
    ranked = weekly.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lead("week_start", 1).over(w).alias("previous_week"),
        *[F.lead(c, 1).over(w).alias(f"prev_{c}") for c in value_cols],
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def team_kpis(responses: DataFrame) -> DataFrame:
    """Each team's latest observed week: means, answers, deltas from the previous observed week, label."""
    both = latest_two_weeks(weekly_team_metrics(responses))
    return both.select(
        "team",
        "week_start",
        "previous_week",
        "mood_avg",
        "communication_avg",
        "workload_avg",
        "responses",
        (F.col("mood_avg") - F.col("prev_mood_avg")).alias("mood_delta"),
        (F.col("communication_avg") - F.col("prev_communication_avg")).alias("communication_delta"),
        (F.col("workload_avg") - F.col("prev_workload_avg")).alias("workload_delta"),
        workload_label("workload_avg").alias("workload_label"),
    )


def team_dashboard(responses: DataFrame) -> DataFrame:
    """Team KPIs plus severity, trend arrow and the display texts of the KPI cards."""
    kpis = team_kpis(responses)
    return kpis.select(
        "team",
        "week_start",
        "mood_avg",
        "communication_avg",
        "workload_avg",
        "responses",
        "mood_delta",
        "communication_delta",
        "workload_delta",
        "workload_label",
        workload_severity("workload_avg").alias("workload_severity"),
        trend_direction("mood_delta").alias("mood_trend"),
        format_mean("mood_avg", 1).alias("mood_text"),
        format_mean("communication_avg", 1).alias("communication_text"),
        format_signed("workload_avg", 2).alias("workload_text"),
    )


def workload_band(responses: DataFrame) -> DataFrame:
    """Label and severity of each team-week's workload mean, raw and as the gauge shows it.

    The gauge rounds to two decimals (half to even on the exact double) before
    labelling, so a mean just below 0.295 is balanced raw and on the gauge, while
    0.2966 is balanced raw but overloaded on the gauge.
    """
    weekly = weekly_team_metrics(responses)
    gauge = round_half_even("workload_avg", 2)
    return weekly.select(
        "team",
        "week_start",
        "workload_avg",
        workload_label("workload_avg").alias("label"),
        workload_severity("workload_avg").alias("severity"),
        workload_label(gauge).alias("gauge_label"),
        workload_severity(gauge).alias("gauge_severity"),
    )


def company_weekly_metrics(responses: DataFrame, teams: DataFrame) -> DataFrame:
    """Weekly means per company, plus one row per week for the whole organisation (company NULL).

    The raw rows are aggregated once to (team, week) sums and counts, which then
    get their team's company; a ``rollup`` over that small table yields the company
    rows and the organisation row of each week in one pass (each team has one
    company, so counting team rows counts distinct teams at both levels).
    """
    base = weekly_sums(responses).join(dashboard_company(teams), "team")
    stat_cols = ["mood_sum", "mood_n", "communication_sum", "communication_n", "workload_sum", "workload_n"]
    rolled = base.rollup("week_start", "company").agg(
        *[F.sum(c).alias(c) for c in stat_cols], F.count("team").alias("_teams"), F.grouping_id().alias("_level")
    ).where(F.col("_level") < 3)
    means = weekly_means(rolled, ["company", "_teams"])
    return means.select(
        "company", "week_start", "mood_avg", "communication_avg", "workload_avg", "responses", F.col("_teams").alias("teams")
    )


def weekly_participation(responses: DataFrame, participants: DataFrame) -> DataFrame:
    """Distinct respondents per team and week against the team's current active headcount."""
    scoped = with_week(responses).where(
        F.col("team").isNotNull() & F.col("submitted_at").isNotNull() & F.col("anon_token").isNotNull()
    )
    # Distinct (team, week, token) first: the shuffle carries one row per person-week.
    people = scoped.select("team", "week_start", "anon_token").distinct()
    counts = people.groupBy("team", "week_start").agg(F.count("*").alias("respondents"))
    head = active_headcount(participants)
    joined = counts.join(head, "team", "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("bigint"))
    return joined.select(
        "team",
        "week_start",
        "respondents",
        "active",
        F.when(F.col("active") > 0, F.col("respondents") / F.col("active")).cast("double").alias("rate"),
    )


def approx_weekly_respondents(responses: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct respondents per team and week with mergeable HLL sketches.

    Each task builds one DataSketches HLL sketch per group and only sketches
    are shuffled, so a team-week with millions of people costs a fixed-size
    sketch (at most 2^lg_k / 2 bytes) instead of a hot partition. Small groups
    stay in the sketch's list mode, which counts them exactly; at lg_k = 16 the
    relative standard error of large groups is about 0.4%. Spark's older
    ``approx_count_distinct`` is not used: it gives every group a dense buffer
    and loses a whole person when two tokens of a small group share a register.
    """
    scoped = with_week(responses).where(
        F.col("team").isNotNull() & F.col("submitted_at").isNotNull() & F.col("anon_token").isNotNull()
    )
    return scoped.groupBy("team", "week_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("anon_token", lg_k)).cast("double").alias("respondents_est")
    )


def mood_quartiles(responses: DataFrame, teams: DataFrame) -> DataFrame:
    """Quartiles of the valid moods per company: the lowest mood that a quarter, half or three quarters do not exceed.

    Moods are counted per team before companies are looked up. Five counts per
    company then give the quartiles exactly, with no sketch.
    """
    valid = responses.where(F.col("mood").between(RATING_MIN, RATING_MAX))
    counts = valid.groupBy("team", "mood").agg(F.count("*").alias("n")).join(dashboard_company(teams), "team")
    company = Window.partitionBy("company")
    moods = counts.groupBy("company", "mood").agg(F.sum("n").alias("n")).select(
        "company", "mood", F.sum("n").over(company).alias("n"), F.sum("n").over(company.orderBy("mood")).alias("_upto")
    )

    def quantile(share: float):
        return F.min(F.when(F.col("_upto") >= share * F.col("n"), F.col("mood"))).cast("int")

    return moods.groupBy("company", "n").agg(quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))


def refresh_weekly_metrics(stored: DataFrame, history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert the team-weeks touched by ``new_rows`` into ``stored`` weekly metrics.

    ``history`` holds the rows ``stored`` was computed from. Affected team-weeks
    are recomputed from their history rows plus the new rows, with repeated ids
    counted once; the history scan is bounded to the weeks of the new rows, which
    prunes the Parquet scan, and then semi-joined to the affected keys.
    """
    keyed_new = with_week(new_rows).where(F.col("team").isNotNull() & F.col("submitted_at").isNotNull())
    affected = keyed_new.select("team", "week_start").distinct()
    weeks = distinct_weeks(keyed_new)
    if not weeks:
        return stored.select(*WEEKLY_COLUMNS)
    old = with_week(in_weeks(history, weeks)).join(affected, ["team", "week_start"], "left_semi")
    rows = old.drop("week_start").unionByName(new_rows.select(*old.drop("week_start").columns)).dropDuplicates(["id"])
    recomputed = weekly_team_metrics(rows)
    kept = stored.join(affected, ["team", "week_start"], "left_anti")
    return kept.select(*WEEKLY_COLUMNS).unionByName(recomputed.select(*WEEKLY_COLUMNS))


def workload_mood_link(weekly: DataFrame) -> DataFrame:
    """Per team: Pearson correlation of weekly workload score and weekly mood across its weeks.

    ``weekly`` is the weekly metrics table; weeks missing either mean are left
    out. A negative value means heavier weeks go with lower mood. NULL when a
    team has fewer than two such weeks or either series is constant: ``corr``
    itself would divide by zero there, which is an error in ANSI mode.
    """
    both = weekly.where(F.col("mood_avg").isNotNull() & F.col("workload_avg").isNotNull())
    agg = both.groupBy("team").agg(
        F.count("*").alias("weeks"),
        F.covar_pop("workload_avg", "mood_avg").alias("_together"),
        (F.stddev_pop("workload_avg") * F.stddev_pop("mood_avg")).alias("_apart"),
        F.avg("workload_avg").alias("mean_workload"),
        F.avg("mood_avg").alias("mean_mood"),
    )
    return agg.select(
        "team", "weeks", F.try_divide("_together", "_apart").alias("workload_mood_corr"), "mean_workload", "mean_mood"
    )


def mood_distribution(responses: DataFrame) -> DataFrame:
    """Per team and Monday week: how many answers gave each mood value 1 to 5, and all answers.

    A mean hides polarisation (half 1s and half 5s read as a calm 3). One
    aggregation with a conditional count per value; out-of-range moods count
    only in ``answers``.
    """
    scored = with_week(responses).where(F.col("team").isNotNull() & F.col("submitted_at").isNotNull())
    return scored.groupBy("team", "week_start").agg(
        *[F.count(F.when(F.col("mood") == v, 1)).alias(f"mood_{v}") for v in range(RATING_MIN, RATING_MAX + 1)],
        F.count("mood").alias("answers"),
    )


def week_report(responses: DataFrame, participants: DataFrame, registrations: DataFrame, accepted: DataFrame) -> DataFrame:
    """Where every team stands: latest figures, newly ``accepted`` responses, ``active`` people and ``pending`` sign-ups.

    A team appears if it has a response, an active participant or a pending
    registration. Each table is counted per team before the joins.
    """
    def per_team(rows: DataFrame, name: str, team: str = "team") -> DataFrame:
        return rows.where(F.col(team) != "").groupBy(F.col(team).alias("team")).agg(F.count("*").alias(name))

    counts = per_team(responses, "_stored").join(per_team(participants.where("active"), "active"), "team", "full")
    pending = registrations.where(F.col("status") == STATUS_PENDING)
    counts = counts.join(per_team(pending, "pending", "requested_team"), "team", "full").join(per_team(accepted, "accepted"), "team", "left")
    kpis = team_kpis(responses).select("team", "week_start", "mood_avg", "communication_avg", "workload_avg", "responses", "mood_delta")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("accepted", "active", "pending")]
    return counts.join(kpis, "team", "left").select(
        "team", "week_start", "mood_avg", "communication_avg", "workload_avg", F.coalesce("responses", F.lit(0)).alias("responses"), "mood_delta", *zero
    )


def mood_change_sources(responses: DataFrame) -> DataFrame:
    """Per team and week: how far the mood moved since the team's previous week, and why.

    ``same_people_delta`` is the mean change among people who answered in both weeks, NULL if
    nobody did; ``mix_delta`` is the rest of ``mood_delta``, due to other people answering.
    A person's first valid answer of a week counts. Each answer carries the person's
    previous one along, so that weeks are compared without joining people to themselves.
    Answers are shuffled once, by person, with 128 bits of hash in place of the token.
    """
    valid = with_week(responses).where(
        F.col("team").isNotNull() & F.col("submitted_at").isNotNull() & F.col("anon_token").isNotNull() & F.col("mood").between(RATING_MIN, RATING_MAX)
    )
    who = ["_person", "_person2"]
    keyed = valid.select("team", "week_start", F.xxhash64("team", "anon_token").alias("_person"), F.xxhash64("anon_token", "team").alias("_person2"), "submitted_at", "id", "mood")
    first = keyed.repartition(*who).groupBy(*who, "team", "week_start").agg(F.min(F.struct("submitted_at", "id", "mood")).alias("first"))
    person = Window.partitionBy(*who, "team").orderBy("week_start")
    answers = first.select(*who, "team", "week_start", F.col("first.mood").alias("mood")).withColumns(
        {"before": F.lag("week_start").over(person), "change": F.col("mood") - F.lag("mood").over(person)}
    )
    gaps = answers.groupBy("team", "week_start", "before").agg(F.count("*").alias("n"), F.sum("mood").alias("mood"), F.sum("change").alias("change"))
    earlier = Window.partitionBy("team").orderBy(F.unix_date("week_start")).rangeBetween(Window.unboundedPreceding, -1)
    stayed = F.col("before") == F.col("previous_week")
    weeks = gaps.withColumn("previous_week", F.max("week_start").over(earlier)).groupBy("team", "week_start", "previous_week").agg(
        F.sum("n").alias("people"),
        (F.sum("mood") / F.sum("n")).alias("mood"),
        F.coalesce(F.sum(F.when(stayed, F.col("n"))), F.lit(0)).cast("long").alias("people_stayed"),
        F.sum(F.when(stayed, F.col("change"))).alias("change"),
    )
    in_order = Window.partitionBy("team").orderBy("week_start")
    return (
        weeks.withColumns({
            "people_joined": F.col("people") - F.col("people_stayed"),
            "people_left": F.lag("people").over(in_order) - F.col("people_stayed"),
            "mood_delta": F.col("mood") - F.lag("mood").over(in_order),
            "same_people_delta": F.when(F.col("people_stayed") > 0, F.col("change") / F.col("people_stayed")),
        })
        .where("previous_week is not null")
        .withColumn("mix_delta", F.col("mood_delta") - F.col("same_people_delta"))
        .select("team", "week_start", "previous_week", "people_stayed", "people_joined", "people_left", "mood_delta", "same_people_delta", "mix_delta")
    )
