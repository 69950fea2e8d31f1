"""Company -> team -> participant directory: headcounts, overviews, choice lists, access scope.

Names compare exactly (binary UTF-8 order equals code-point order), so names
that differ only in case or spaces are different teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.constants import DEMO_TEAM, STATUS_PENDING
from pulseboard.functions import company_of, company_prefix, is_demo_team, is_reserved_team
from pulseboard.operators.ranking import global_rank, rank_within
from pulseboard.functions import pseudonymize


def _not_blank(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def exclude_demo(df: DataFrame, column: str = "team", demo_team: str = DEMO_TEAM) -> DataFrame:
    """Drop rows whose ``column`` is exactly the demo team (a name like ``demo-team`` stays)."""
    return df.where(~is_demo_team(column, demo_team))


def active_headcount(participants: DataFrame) -> DataFrame:
    """Number of participants with ``active = true`` per team; teams with none are absent."""
    return (
        participants.where(F.col("active") == F.lit(True))
        .groupBy("team")
        .agg(F.count("*").alias("active"))
        .where(F.col("team").isNotNull())
    )


def known_teams(teams: DataFrame, participants: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """Distinct union of tracked and roster team names without NULL, empty or the demo team."""
    names = teams.select("team").unionByName(participants.select("team")).distinct()
    return names.where(_not_blank("team") & ~is_demo_team("team", demo_team))


def all_teams(teams: DataFrame, participants: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """Every known team with its 1-based position in code-point order."""
    return global_rank(known_teams(teams, participants, demo_team), ["team"])


def untracked_teams(participants: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct non-empty roster teams that are missing from ``teams``."""
    roster = participants.select("team").where(_not_blank("team")).distinct()
    return roster.join(teams.select("team"), "team", "left_anti")


def company_overview(companies: DataFrame, teams: DataFrame) -> DataFrame:
    """Every company with its number of teams (by stored company) and whether it may be deleted."""
    counts = teams.where(F.col("company").isNotNull()).groupBy(F.col("company")).agg(F.count("*").alias("teams"))
    out = companies.select("company").join(counts, "company", "left")
    out = out.withColumn("teams", F.coalesce("teams", F.lit(0)).cast("bigint"))
    return out.withColumn("deletable", F.col("teams") == 0)


def team_overview(teams: DataFrame, participants: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """Every non-demo team with its stored company, participant count (any state), and deletability."""
    names = known_teams(teams, participants, demo_team)
    stored = teams.select("team", "company")
    counts = participants.groupBy("team").agg(F.count("*").alias("participants"))
    out = names.join(stored, "team", "left").join(counts, "team", "left")
    out = out.withColumn("participants", F.coalesce("participants", F.lit(0)).cast("bigint"))
    return out.select("team", "company", "participants", (F.col("participants") == 0).alias("deletable"))


def picker_teams(teams: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """``company, team`` for the sign-up picker.

    The key is the stored company when non-empty, else the name prefix; teams
    with neither are skipped, as is the demo team.
    """
    rows = teams.where(_not_blank("team") & ~is_demo_team("team", demo_team))
    key = F.when(_not_blank("company"), F.col("company")).otherwise(company_prefix("team"))
    return rows.select(key.alias("company"), "team").where(F.col("company").isNotNull())


def teams_by_company(teams: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """Company -> sorted team list for the sign-up picker, as one array per company."""
    return picker_teams(teams, demo_team).groupBy("company").agg(F.array_sort(F.collect_list("team")).alias("teams"))


def company_team_choices(teams: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """The sign-up picker in rows ``company, team, position``, for companies with any number of teams."""
    return rank_within(picker_teams(teams, demo_team), ["company"], ["team"]).select("company", "team", "position")


def distinct_values(responses: DataFrame, participants: DataFrame, teams: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """The admin pages' sorted choice lists as rows (list, value, position).

    Responses are read once, down to their distinct team names; the companies
    in the data are resolved from that short list against the teams dimension.
    """
    answered = responses.select("team").where(F.col("team").isNotNull()).distinct()
    resolved = answered.join(dashboard_company(teams), "team", "left")
    # Each answered team yields its own list entry and, when tracked, its company's.
    entries = F.array(
        F.when(~is_demo_team("team", demo_team), F.struct(F.lit("teams_with_responses").alias("list"), F.col("team").alias("value"))),
        F.when(F.col("company").isNotNull(), F.struct(F.lit("companies_in_data").alias("list"), F.col("company").alias("value"))),
    )
    from_responses = resolved.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull()).select("e.list", "e.value")
    with_active = participants.where(F.col("active") == F.lit(True)).select(F.col("team").alias("value")).where(
        F.col("value").isNotNull() & ~is_demo_team("value", demo_team)
    ).withColumn("list", F.lit("teams_with_active"))
    lists = from_responses.unionByName(with_active).distinct()
    return rank_within(lists, ["list"], ["value"]).select("list", "value", "position")


def order_demo_last(teams: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """Team names in code-point order with exactly the demo team last."""
    return global_rank(teams.select("team"), [is_demo_team("team", demo_team), F.col("team")])


def roster(participants: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """Non-demo participants with status, ranked by team then pseudonym; tokens are not output."""
    rows = participants.where(~is_demo_team("team", demo_team))
    rows = rows.select(
        "pseudonym", "team", "email", "active", F.col("token").isNotNull().alias("has_token"),
    )
    return global_rank(rows, ["team", "pseudonym"])


def pending_registrations(registrations: DataFrame, pending_status: str = STATUS_PENDING) -> DataFrame:
    """Pending sign-ups oldest first (NULL times last, then id), with the total count on every row."""
    rows = registrations.where(F.col("status") == F.lit(pending_status))
    rows = rows.select("id", "first_name", "email", "requested_team", "pseudonym", "created_at")
    return global_rank(rows, [F.col("created_at").asc_nulls_last(), F.col("id")], total="pending")


def flag_reserved_teams(names: DataFrame, demo_team: str = DEMO_TEAM) -> DataFrame:
    """Flag names equal to the demo team after Unicode stripping and lower-casing."""
    return names.select("name").distinct().withColumn("reserved", is_reserved_team("name", demo_team))


def visible_teams(
    viewers: DataFrame, participants: DataFrame, teams: DataFrame, responses: DataFrame, demo_team: str = DEMO_TEAM
) -> DataFrame:
    """Row-level scope of the team dashboard: which teams each viewer may see.

    Admins see every tracked team; a viewer whose token belongs to an active
    participant sees that team and the demo team; anyone else sees the demo team.
    The result keeps only teams that have responses.
    """
    admin = F.coalesce(F.col("is_admin"), F.lit(False))
    active = participants.where(F.col("active") & F.col("token").isNotNull()).select("token", "team")
    tracked = teams.select("team", F.lit(True).alias("tracked")).distinct()
    with_data = responses.select("team").where(F.col("team").isNotNull()).distinct().join(tracked, "team", "left")
    admins = viewers.where(admin).select(F.col("viewer_id").alias("admin_id")).distinct()
    others = viewers.where(~admin)
    own = others.join(active, "token").select("viewer_id", "team")
    single = own.unionByName(others.select("viewer_id", F.lit(demo_team).alias("team"))).distinct().join(with_data, "team")
    # Someone listed as an admin too has their tracked teams already.
    single = single.join(admins, F.col("viewer_id").eqNullSafe(F.col("admin_id")) & F.col("tracked"), "left_anti")
    # An admin's scope is, by definition, every tracked team: the output itself is
    # admins x teams; viewer_scopes says the same in one row per admin. Both sides are
    # distinct and limited before they meet, so the product is neither shuffled nor
    # compared, and both are spread, as few rows in one task would make all of it.
    tasks = int(viewers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    everything = with_data.where("tracked").select("team").repartition(tasks).crossJoin(admins.repartition(tasks))
    return everything.select(F.col("admin_id").alias("viewer_id"), "team").unionByName(single.select("viewer_id", "team"))


def viewer_scopes(
    viewers: DataFrame, participants: DataFrame, responses: DataFrame, demo_team: str = DEMO_TEAM
) -> DataFrame:
    """What each viewer may see, as ``viewer_id, scope, team``, in rows that grow with the viewers only.

    An admin has one row of scope ``all`` with a NULL team. Anyone else has a row
    of scope ``team`` for each of their visible teams that has responses: the team
    their token is active in, and the demo team.
    """
    admin = F.coalesce(F.col("is_admin"), F.lit(False))
    active = participants.where(F.col("active") & F.col("token").isNotNull()).select("token", "team")
    own = viewers.where(~admin).join(active, "token").select("viewer_id", "team")
    demo = viewers.where(~admin).select("viewer_id", F.lit(demo_team).alias("team"))
    with_data = responses.select("team").where(F.col("team").isNotNull()).distinct()
    teams = own.unionByName(demo).distinct().join(with_data, "team").select("viewer_id", F.lit("team").alias("scope"), "team")
    return viewers.where(admin).select("viewer_id", F.lit("all").alias("scope"), F.lit(None).cast("string").alias("team")).unionByName(teams)


def latest_responses(responses: DataFrame, k: int = 100, demo_team: str = DEMO_TEAM) -> DataFrame:
    """The newest ``k`` responses of each non-demo team, ranked by time (NULL last) then id, descending.

    ``row_number() <= k`` over a per-team window is planned with a group limit
    before the shuffle, so each task forwards at most ``k`` rows per team.
    """
    rows = responses.where(F.col("team").isNotNull() & ~is_demo_team("team", demo_team))
    w = Window.partitionBy("team").orderBy(F.col("submitted_at").desc_nulls_last(), F.col("id").desc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("team", "rank", "id", "submitted_at", "anon_token", "mood", "workload", "communication")


def audit_checkins(responses: DataFrame, participants: DataFrame, k: int = 100, demo_team: str = DEMO_TEAM) -> DataFrame:
    """Admin audit: each team's newest ``k`` responses with the pseudonym recovered from the roster.

    The roster is re-hashed with the same rule as check-in; a response whose
    token matches no participant of its team is flagged unknown. Among several
    matches the smallest pseudonym wins.
    """
    newest = latest_responses(responses, k, demo_team)
    hashed = participants.select(
        F.col("team"), pseudonymize("pseudonym", "team").alias("anon_token"), F.col("pseudonym")
    ).where(F.col("anon_token").isNotNull())
    matches = hashed.groupBy("team", "anon_token").agg(F.min("pseudonym").alias("pseudonym"))
    out = newest.join(matches, ["team", "anon_token"], "left")
    return out.select(
        "team", "rank", "id", "submitted_at", "pseudonym", F.col("pseudonym").isNotNull().alias("known"),
        "mood", "workload", "communication",
    )


def dashboard_company(teams: DataFrame) -> DataFrame:
    """Each tracked team's company as the organisation view resolves it."""
    return teams.select("team", F.coalesce(F.col("company"), company_of("team")).alias("company"))
