"""Maintenance of the company -> team -> participant tables, as pure snapshot transforms.

Each operator takes the current tables and a DataFrame of requested changes and
returns new DataFrames (the caller writes them to new locations), plus the
decided requests with ``accepted`` and the first failing ``reason``. Requests in
a batch are decided in a stated order as if applied one by one; where an earlier
accepted request can block a later one, :func:`first_wins` resolves it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.constants import COMPANY_SEPARATOR, DEMO_TEAM
from pulseboard.functions import company_prefix, is_demo_team, is_reserved_team, is_valid_email, is_valid_name, random_token, strip_ws
from pulseboard.operators.directory import known_teams, untracked_teams
from pulseboard.operators.sequential import first_wins
from pulseboard.operators.sifting import key_hash, sift
from pulseboard.sources.storage import materialize, new_run_dir, write_snapshot


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _now() -> Column:
    return F.localtimestamp()


@dataclass
class Hierarchy:
    """The teams and companies snapshots after a change."""

    teams: DataFrame
    companies: DataFrame


def add_missing_companies(companies: DataFrame, names: DataFrame) -> DataFrame:
    """``companies`` plus every distinct non-empty name in ``names.company`` it lacks."""
    wanted = names.select("company").where(~_blank(F.col("company"))).distinct()
    new = wanted.join(companies.select("company"), "company", "left_anti").withColumn("created_at", _now())
    return companies.unionByName(new)


def upsert_teams(teams: DataFrame, companies: DataFrame, names: DataFrame) -> Hierarchy:
    """Track every name in ``names.team``: insert missing teams with the parsed company.

    A stored company is kept; a NULL one is filled from the name prefix. Every
    non-empty prefix of a batch name is added to ``companies`` if missing.
    Stored creation times stay as they are, NULL ones included. Applying the same
    batch twice changes nothing.
    """
    batch = names.select("team").where(~_blank(F.col("team"))).distinct().select(
        "team", company_prefix("team").alias("_prefix"), F.lit(True).alias("_in_batch")
    )
    merged = teams.withColumn("_stored", F.lit(True)).join(batch, "team", "full_outer")
    out = merged.select(
        "team",
        F.coalesce(F.col("company"), F.col("_prefix")).alias("company"),
        F.when(F.col("_stored"), F.col("created_at")).otherwise(_now()).alias("created_at"),
    )
    new_companies = add_missing_companies(companies, batch.select(F.col("_prefix").alias("company")))
    return Hierarchy(out, new_companies)


def bootstrap_hierarchy(teams: DataFrame, participants: DataFrame, companies: DataFrame, demo_team: str = DEMO_TEAM) -> Hierarchy:
    """Start-up migration: track roster teams, fill NULL companies from prefixes, add missing companies.

    Running it on its own output changes nothing.
    """
    added = untracked_teams(participants, teams).select(
        "team", company_prefix("team").alias("company"), _now().alias("created_at")
    )
    all_rows = teams.unionByName(added)
    fill = F.col("company").isNull() & ~is_demo_team("team", demo_team)
    filled = all_rows.withColumn("company", F.when(fill, company_prefix("team")).otherwise(F.col("company")))
    return Hierarchy(filled, add_missing_companies(companies, filled))


@dataclass
class Decisions:
    """Decisions requests and the resulting snapshots of the tables they change."""

    decided: DataFrame
    tables: dict[str, DataFrame]


def add_companies(companies: DataFrame, requests: DataFrame) -> Decisions:
    """Insert requested names that are non-empty, valid and new.

    ``requests`` has ``company`` and an ``order`` column; names are stripped. Reasons:
    empty, bad_name, exists (already stored or accepted earlier in the batch).
    """
    # Request rows get an id that is only stable once written, so they are checkpointed.
    r = materialize(requests.select(strip_ws("company").alias("company"), "order").withColumn("_rid", F.monotonically_increasing_id()))
    stored = companies.select("company").withColumn("_stored", F.lit(True))
    r = r.join(stored, "company", "left")
    static = (
        F.when(_blank(F.col("company")), F.lit("empty"))
        .when(~is_valid_name("company"), F.lit("bad_name"))
        .when(F.col("_stored").isNotNull(), F.lit("exists"))
    )
    r = r.withColumn("_static", static)
    holdings = r.where(F.col("_static").isNull()).select("_rid", F.col("company").alias("_key"), F.struct("order", "_rid").alias("_o"))
    won = first_wins(holdings, "_rid", "_key", "_o").withColumn("_won", F.lit(True))
    j = r.join(won, "_rid", "left")
    reason = F.coalesce(F.col("_static"), F.when(F.col("_won").isNull(), F.lit("exists")))
    decided = j.select("company", reason.isNull().alias("accepted"), reason.alias("reason"))
    new = decided.where("accepted").select("company", _now().alias("created_at"))
    return Decisions(decided, {"companies": companies.unionByName(new)})


def add_teams(teams: DataFrame, companies: DataFrame, participants: DataFrame, requests: DataFrame,
              separator: str = COMPANY_SEPARATOR) -> Decisions:
    """Create teams named ``company + ' · ' + project`` under existing companies.

    ``requests`` has ``id``, ``company``, ``project`` and ``requested_at``. Reasons:
    unknown_company, no_project, bad_name, reserved, taken (an existing team or one
    accepted earlier in (requested_at, id) order).
    """
    r = requests.select(
        "id", "requested_at", strip_ws("company").alias("company"), strip_ws("project").alias("project")
    ).withColumn("team", F.concat(F.col("company"), F.lit(separator), F.col("project")))
    known = companies.select("company").distinct().withColumn("_known", F.lit(True))
    taken = known_teams(teams, participants).withColumn("_taken", F.lit(True))
    r = r.join(known, "company", "left").join(taken, "team", "left")
    static = (
        F.when(F.col("_known").isNull(), F.lit("unknown_company"))
        .when(_blank(F.col("project")), F.lit("no_project"))
        .when(~is_valid_name("team"), F.lit("bad_name"))
        .when(is_reserved_team("team"), F.lit("reserved"))
        .when(F.col("_taken").isNotNull(), F.lit("taken"))
    )
    r = r.withColumn("_static", static)
    holdings = r.where(F.col("_static").isNull()).select("id", F.col("team").alias("_key"), F.struct("requested_at", "id").alias("_o"))
    won = first_wins(holdings, "id", "_key", "_o").withColumn("_won", F.lit(True))
    j = r.join(won, "id", "left")
    reason = F.coalesce(F.col("_static"), F.when(F.col("_won").isNull(), F.lit("taken")))
    decided = j.select("id", "team", "company", reason.isNull().alias("accepted"), reason.alias("reason"))
    new = decided.where("accepted").select("team", "company", _now().alias("created_at"))
    return Decisions(decided.drop("company"), {"teams": teams.unionByName(new)})


def add_participants(participants: DataFrame, teams: DataFrame, companies: DataFrame, batch: DataFrame,
                     new_token: Column | None = None) -> Decisions:
    """Bulk-add roster entries decided in (created_at, id) order after stripping.

    ``batch`` has ``id``, ``pseudonym``, ``team``, ``email`` and ``created_at``.
    Reasons: missing_field, bad_team, reserved_team, bad_pseudonym, bad_email,
    exists (already on the roster or accepted earlier). Accepted entries become
    active participants with a new random token; their teams are upserted.
    """
    token_expr = new_token if new_token is not None else random_token()
    b = batch.select(
        "id", "created_at",
        strip_ws("pseudonym").alias("pseudonym"), strip_ws("team").alias("team"), strip_ws("email").alias("email"),
    )
    roster = participants.select("pseudonym", "team").distinct().withColumn("_on_roster", F.lit(True))
    b = b.join(roster, ["pseudonym", "team"], "left")
    static = (
        F.when(_blank(F.col("pseudonym")) | _blank(F.col("team")) | _blank(F.col("email")), F.lit("missing_field"))
        .when(~is_valid_name("team"), F.lit("bad_team"))
        .when(is_reserved_team("team"), F.lit("reserved_team"))
        .when(~is_valid_name("pseudonym"), F.lit("bad_pseudonym"))
        .when(~is_valid_email("email"), F.lit("bad_email"))
        .when(F.col("_on_roster").isNotNull(), F.lit("exists"))
    )
    b = b.withColumn("_static", static)
    holdings = b.where(F.col("_static").isNull()).select(
        "id", F.struct("pseudonym", "team").alias("_key"), F.struct("created_at", "id").alias("_o")
    )
    won = first_wins(holdings, "id", "_key", "_o").withColumn("_won", F.lit(True))
    j = b.join(won, "id", "left")
    reason = F.coalesce(F.col("_static"), F.when(F.col("_won").isNull(), F.lit("exists")))
    decided = j.select("id", "pseudonym", "team", "email", reason.isNull().alias("accepted"), reason.alias("reason"))
    new = decided.where("accepted").select(
        "pseudonym", "team", "email", F.lit(True).alias("active"), token_expr.alias("token")
    )
    hierarchy = upsert_teams(teams, companies, new.select("team"))
    return Decisions(
        decided.drop("email"),
        {"new_participants": new, "participants": participants.unionByName(new),
         "teams": hierarchy.teams, "companies": hierarchy.companies},
    )


def _rename_mapping(decided: DataFrame, kind: str) -> DataFrame:
    return decided.where(F.col("accepted") & (F.col("kind") == kind)).select(
        F.col("old_name").alias("_old"), F.col("_new").alias("_to")
    )


def rename_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` found in ``mapping`` (_old -> _to); row count is unchanged.

    The mapping has at most one row per old name, so the left join never adds rows.
    """
    joined = df.join(mapping, df[column] == mapping["_old"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_to"), F.col(column))).select(*df.columns)


def apply_renames(renames: DataFrame, tables: dict[str, DataFrame], demo_team: str = DEMO_TEAM) -> Decisions:
    """Apply a batch of team and company renames in (requested_at, id) order.

    Each row is decided against the tables before the batch. Reasons: unknown,
    empty, unchanged, bad_name, reserved (teams only), taken, conflict (an earlier
    accepted rename shares its source or target name in either role). Team
    renames cascade to teams, participants, responses, reminder_log and
    registrations.requested_team; anon_token and teams.company stay. Company
    renames change companies and teams.company; team names keep their prefix.
    """
    teams, companies = tables["teams"], tables["companies"]
    team_names = known_teams(teams, tables["participants"], demo_team).select(F.col("team").alias("_name"))
    company_names = companies.select(F.col("company").alias("_name")).distinct()
    known = team_names.withColumn("kind", F.lit("team")).unionByName(company_names.withColumn("kind", F.lit("company")))
    r = renames.withColumn("_new", strip_ws("new_name"))
    r = r.join(known.select("kind", F.col("_name").alias("old_name"), F.lit(True).alias("_exists")), ["kind", "old_name"], "left")
    r = r.join(known.select("kind", F.col("_name").alias("_new"), F.lit(True).alias("_taken")), ["kind", "_new"], "left")
    static = (
        F.when(F.col("_exists").isNull(), F.lit("unknown"))
        .when(_blank(F.col("_new")), F.lit("empty"))
        .when(F.col("_new") == F.col("old_name"), F.lit("unchanged"))
        .when(~is_valid_name("_new"), F.lit("bad_name"))
        .when((F.col("kind") == "team") & is_reserved_team("_new", demo_team), F.lit("reserved"))
        .when(F.col("_taken").isNotNull(), F.lit("taken"))
    )
    r = r.withColumn("_static", static)
    cand = r.where(F.col("_static").isNull())
    order = F.struct("requested_at", "id").alias("_o")
    holdings = cand.select("id", F.struct("kind", F.col("old_name").alias("name")).alias("_key"), order).unionByName(
        cand.select("id", F.struct("kind", F.col("_new").alias("name")).alias("_key"), order)
    )
    won = first_wins(holdings, "id", "_key", "_o").withColumn("_won", F.lit(True))
    j = r.join(won, "id", "left")
    reason = F.coalesce(F.col("_static"), F.when(F.col("_won").isNull(), F.lit("conflict")))
    decided = j.select("id", "kind", "old_name", "new_name", "_new", reason.isNull().alias("accepted"), reason.alias("reason"))

    # Read back from a file, the mappings have a known size, and Spark broadcasts them only if they are small.
    decided = write_snapshot(decided, new_run_dir(decided.sparkSession, "rename_decisions"))
    team_map = _rename_mapping(decided, "team")
    company_map = _rename_mapping(decided, "company")
    out = {
        "teams": rename_column(rename_column(teams, "team", team_map), "company", company_map),
        "companies": rename_column(companies, "company", company_map),
        "participants": rename_column(tables["participants"], "team", team_map),
        "responses": rename_column(tables["responses"], "team", team_map),
        "reminder_log": rename_column(tables["reminder_log"], "team", team_map),
        "registrations": rename_column(tables["registrations"], "requested_team", team_map),
    }
    return Decisions(decided.drop("_new"), out)


def resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Follow team rename links old -> new to each old name's final name, detecting cycles.

    Links are team renames with a changed name, the latest per old name by
    (requested_at, id). Walks are resolved by pointer doubling: each round
    composes every walk with itself, so after k rounds walks of 2^k links are
    resolved, and ceil(log2(links + 1)) rounds settle everything. A walk still
    moving after more steps than there are links must revisit a name: a cycle.
    """
    links = renames.where((F.col("kind") == "team") & (F.col("new_name") != F.col("old_name")))
    latest = links.groupBy("old_name").agg(F.max(F.struct("requested_at", "id", "new_name")).alias("_l"))
    step = materialize(latest.select(F.col("old_name").alias("src"), F.col("_l.new_name").alias("pos"), F.lit(1).alias("hops")))
    n_links = step.count()
    sources = step.select(F.col("src").alias("pos"), F.lit(True).alias("_moving"))
    walk = step
    reach = 1
    while reach <= n_links:
        nxt = walk.select(F.col("src").alias("pos"), F.col("pos").alias("_pos2"), F.col("hops").alias("_hops2"))
        joined = walk.join(nxt, "pos", "left")
        walk = materialize(
            joined.select(
                "src",
                F.coalesce(F.col("_pos2"), F.col("pos")).alias("pos"),
                (F.col("hops") + F.coalesce(F.col("_hops2"), F.lit(0))).alias("hops"),
            )
        )
        reach *= 2
    ended = walk.join(sources, "pos", "left")
    in_cycle = F.col("_moving").isNotNull()
    return ended.select(
        F.col("src").alias("old_name"),
        F.when(~in_cycle, F.col("pos")).alias("final_name"),
        F.when(~in_cycle, F.col("hops")).cast("int").alias("hops"),
        in_cycle.alias("in_cycle"),
    )


def delete_empty_companies(companies: DataFrame, teams: DataFrame, requested: DataFrame) -> Decisions:
    """Delete requested companies that no team has as stored company; refuse the others."""
    used = teams.select("company").where(F.col("company").isNotNull()).distinct().withColumn("_used", F.lit(True))
    decided = requested.select("company").distinct().join(used, "company", "left").select(
        "company", F.col("_used").isNull().alias("deleted")
    )
    gone = decided.where("deleted").select("company")
    return Decisions(decided, {"companies": companies.join(gone, "company", "left_anti")})


def delete_empty_teams(teams: DataFrame, participants: DataFrame, requested: DataFrame) -> Decisions:
    """Delete requested teams that have no participants, active or not; their responses stay."""
    used = participants.select("team").where(F.col("team").isNotNull()).distinct().withColumn("_used", F.lit(True))
    decided = requested.select("team").distinct().join(used, "team", "left").select(
        "team", F.col("_used").isNull().alias("deleted")
    )
    gone = decided.where("deleted").select("team")
    return Decisions(decided, {"teams": teams.join(gone, "team", "left_anti")})


def deactivate_participants(participants: DataFrame, requested: DataFrame) -> DataFrame:
    """Set ``active = false`` for the requested (pseudonym, team) keys; everything else is unchanged."""
    keys = requested.select("pseudonym", "team").distinct().withColumn("_off", F.lit(True))
    j = participants.join(keys, ["pseudonym", "team"], "left")
    return j.withColumn("active", F.when(F.col("_off"), F.lit(False)).otherwise(F.col("active"))).select(*participants.columns)


def delete_participants(participants: DataFrame, requested: DataFrame) -> DataFrame:
    """Remove roster rows by (pseudonym, team); responses are untouched."""
    return participants.join(requested.select("pseudonym", "team").distinct(), ["pseudonym", "team"], "left_anti")


def delete_responses(responses: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Remove responses by id, which frees that person's week for a new answer.

    Only responses that the requests may name are shuffled.
    """
    asked = requested_ids.select("id").distinct()
    named, others = sift(responses, key_hash("id"), asked, key_hash("id"))
    return others.unionByName(named.join(asked, "id", "left_anti"))


def backfill_tokens(participants: DataFrame, new_token: Column | None = None) -> DataFrame:
    """Give every participant without a token a new random one; existing tokens are kept.

    The new tokens are random, not derived from the person, so the result must be
    written once and reused: recomputing it would draw different tokens.
    """
    token_expr = new_token if new_token is not None else random_token()
    return participants.withColumn("token", F.coalesce(F.col("token"), token_expr))
