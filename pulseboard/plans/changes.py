"""Jobs that change tables: ingest, sign-ups, approvals, maintenance, reminders and export.

Every job reads the current tables under ``base_dir``, applies one operator and
writes its results as new snapshots in a fresh run folder under ``out_dir``
(default: the session's ``spark.checkpoint.dir``), never touching the inputs.
It returns its main result read back from what it wrote, so a caller sees
exactly the stored rows, fresh tokens included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.constants import DEFAULT_APP_URL
from pulseboard.functions import strip_ws
from pulseboard.operators import checkins, identity, maintenance, membership, merging, metrics, registrations, reminders
from pulseboard.sources.storage import STEPS, TABLE_CODEC, new_run, runs_of, write_responses, write_snapshot
from pulseboard.sources import Folders, Tables
from pulseboard.sources.backup import BACKUP_FILES, read_backup
from pulseboard.sources.conform import conform_schema
from pulseboard.sources.export import EXPORT_ORDER, file_name, fingerprint, read_csv, write_csv
from pulseboard.sources.schemas import SCHEMAS
from pulseboard.sources.tables import table_path
from pulseboard.operators import organisation
from pulseboard.operators.metrics import refresh_weekly_metrics as merge

# Moment the weekly jobs run at.
RUN_AS_OF = "2025-01-13 00:00:00"


def ensure_unique_tokens(participants: DataFrame) -> None:
    """Fail if two roster rows share a non-NULL token (tokens are access keys)."""
    dup = participants.where(F.col("token").isNotNull()).groupBy("token").count().where(F.col("count") > 1)
    if not dup.isEmpty():
        raise ValueError("duplicate participant tokens were generated; rerun the job")


def ingest_checkins(spark: SparkSession, base_dir: Folders, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw check-in batch: quarantine rejects, append accepted responses, return them.

    The batch is read with an explicit schema. Accepted rows hold no token,
    pseudonym or e-mail. Re-running the batch against the responses it produced
    accepts nothing, because every accepted person-week is then stored.
    """
    t = Tables(spark, base_dir)
    with new_run(spark, "ingest_checkins", out_dir) as run:
        result = checkins.ingest_checkins(t.submissions, t.participants, t.responses)
        write_snapshot(result.rejected, f"{run}/quarantine")
        return write_responses(result.accepted, f"{run}/responses_appended", like=t.responses)


def quarantine_responses(spark: SparkSession, base_dir: Folders, out_dir: str | None = None) -> DataFrame:
    """Write every stored response that cannot count cleanly, with its reason, to a quarantine table."""
    t = Tables(spark, base_dir)
    with new_run(spark, "quarantine_responses", out_dir) as run:
        return write_snapshot(checkins.quarantine_responses(t.responses), f"{run}/quarantine")


def register_signups(
    spark: SparkSession, base_dir: Folders, out_dir: str | None = None, id_offset: int | None = None
) -> DataFrame:
    """Decide the sign-up batch, append pending registrations, queue confirmations, return new rows.

    New ids follow ``id_offset``, by default the largest stored id.
    """
    t = Tables(spark, base_dir)
    with new_run(spark, "register_signups", out_dir) as run:
        result = registrations.register_signups(t.signups, t.registrations, id_offset)
        decided = write_snapshot(result.decided.drop("teams"), f"{run}/signups_decided")
        write_snapshot(decided.where(~F.col("accepted")), f"{run}/signups_rejected")
        new_rows = write_snapshot(result.registrations, f"{run}/registrations_appended")
        accepted = decided.where("accepted").select("first_name", "email")
        write_snapshot(reminders.confirmation_messages(accepted), f"{run}/outbox")
        return new_rows


def approve_registrations(
    spark: SparkSession, base_dir: Folders, out_dir: str | None = None, app_url: str = DEFAULT_APP_URL,
    new_token: Column | None = None,
) -> DataFrame:
    """Apply the approval batch: new participants with tokens, approved status, tracked teams, welcomes."""
    t = Tables(spark, base_dir)
    with new_run(spark, "approve_registrations", out_dir) as run:
        result = registrations.approve_registrations(t.approvals, t.registrations, t.participants, new_token)
        new_people = write_snapshot(result.new_participants, f"{run}/new_participants")
        participants = write_snapshot(t.participants.unionByName(new_people), f"{run}/participants")
        ensure_unique_tokens(participants)
        write_snapshot(result.registrations, f"{run}/registrations")
        hierarchy = maintenance.upsert_teams(t.teams, t.companies, new_people.select("team"))
        write_snapshot(hierarchy.teams, f"{run}/teams")
        write_snapshot(hierarchy.companies, f"{run}/companies")
        write_snapshot(reminders.welcome_messages(new_people, app_url), f"{run}/outbox")
        return write_snapshot(result.decided, f"{run}/approvals_decided")


def apply_renames(spark: SparkSession, base_dir: Folders, out_dir: str | None = None) -> DataFrame:
    """Apply the rename batch and write every cascaded table to a new location; return the decided batch."""
    t = Tables(spark, base_dir)
    with new_run(spark, "apply_renames", out_dir) as run:
        tables = {n: getattr(t, n) for n in ("teams", "companies", "participants", "responses", "reminder_log", "registrations")}
        result = maintenance.apply_renames(t.renames, tables)
        for name, df in result.tables.items():
            if name == "responses":
                write_responses(df, f"{run}/{name}", like=t.responses)
            else:
                write_snapshot(df, f"{run}/{name}")
        return write_snapshot(result.decided, f"{run}/renames_decided")


def backfill_tokens(spark: SparkSession, base_dir: Folders, out_dir: str | None = None, new_token: Column | None = None) -> DataFrame:
    """Give participants without a token a new random one; write the roster once and return it read back."""
    t = Tables(spark, base_dir)
    with new_run(spark, "backfill_tokens", out_dir) as run:
        out = write_snapshot(maintenance.backfill_tokens(t.participants, new_token), f"{run}/participants")
        ensure_unique_tokens(out)
        return out


def bootstrap_hierarchy(spark: SparkSession, base_dir: Folders, out_dir: str | None = None) -> DataFrame:
    """Start-up migration: conform old table shapes, backfill tokens, then complete the hierarchy.

    Tokens are written before anything reads them; teams and companies are
    written as new snapshots and the resulting teams are returned.
    """
    t = Tables(spark, base_dir)
    with new_run(spark, "bootstrap_hierarchy", out_dir) as run:
        write_snapshot(conform_schema(t.registrations, SCHEMAS["registrations"]), f"{run}/registrations")
        participants = write_snapshot(maintenance.backfill_tokens(t.participants), f"{run}/participants")
        ensure_unique_tokens(participants)
        h = maintenance.bootstrap_hierarchy(t.teams, participants, t.companies)
        teams = write_snapshot(h.teams, f"{run}/teams")
        write_snapshot(maintenance.add_missing_companies(t.companies, teams), f"{run}/companies")
        return teams


def send_reminders(
    spark: SparkSession, base_dir: Folders, out_dir: str | None = None, as_of: str = RUN_AS_OF,
    app_url: str = DEFAULT_APP_URL, teams: DataFrame | None = None,
) -> DataFrame:
    """Weekly reminder run: queue one message per recipient, log deliveries per team, return the log rows.

    Nothing is sent from the cluster: messages go to an outbox table, and the
    delivery outcomes of the round are read from ``deliveries``.
    """
    t = Tables(spark, base_dir)
    with new_run(spark, "send_reminders", out_dir) as run:
        recipients = reminders.reminder_recipients(t.participants, teams)
        write_snapshot(reminders.reminder_messages(recipients, app_url), f"{run}/outbox")
        log_rows = write_snapshot(reminders.log_reminders(t.deliveries, as_of), f"{run}/reminder_log_appended")
        return log_rows


def export_tables(spark: SparkSession, base_dir: Folders, out_dir: str | None = None, as_of: str = RUN_AS_OF) -> DataFrame:
    """Export five tables as CSV folders with header, verify each round trip, and return the manifest."""
    t = Tables(spark, base_dir)
    with new_run(spark, "export_tables", out_dir) as run:
        rows = []
        for name, order in EXPORT_ORDER.items():
            df = getattr(t, name).select(*SCHEMAS[name].fieldNames())
            fname = file_name(name, as_of)
            path = f"{run}/{fname}"
            write_csv(df, path, order)
            before, after = fingerprint(df), fingerprint(read_csv(spark, path, name))
            if before != after:
                raise ValueError(f"CSV round trip of {name} changed values")
            rows.append((name, fname, before[0]))
        return spark.createDataFrame(rows, "table_name string, file_name string, rows bigint")


def apply_additions(spark: SparkSession, base_dir: Folders, batch: DataFrame, out_dir: str | None = None,
                    new_token: Column | None = None) -> DataFrame:
    """Bulk-add roster entries from ``batch`` (id, pseudonym, team, email, created_at).

    Writes the new participants, teams and companies snapshots and queues a
    welcome message with the token link for every accepted entry.
    """
    t = Tables(spark, base_dir)
    with new_run(spark, "add_participants", out_dir) as run:
        result = maintenance.add_participants(t.participants, t.teams, t.companies, batch, new_token)
        new_people = write_snapshot(result.tables["new_participants"], f"{run}/new_participants")
        participants = write_snapshot(t.participants.unionByName(new_people), f"{run}/participants")
        ensure_unique_tokens(participants)
        h = maintenance.upsert_teams(t.teams, t.companies, new_people.select("team"))
        write_snapshot(h.teams, f"{run}/teams")
        write_snapshot(h.companies, f"{run}/companies")
        write_snapshot(reminders.welcome_messages(new_people), f"{run}/outbox")
        return write_snapshot(result.decided, f"{run}/decided")


def apply_company_additions(spark: SparkSession, base_dir: Folders, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Insert requested companies (company, order); write the companies snapshot; return the decided requests."""
    t = Tables(spark, base_dir)
    with new_run(spark, "add_companies", out_dir) as run:
        result = maintenance.add_companies(t.companies, requests)
        write_snapshot(result.tables["companies"], f"{run}/companies")
        return write_snapshot(result.decided, f"{run}/decided")


def apply_team_additions(spark: SparkSession, base_dir: Folders, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Create requested teams (id, company, project, requested_at); write teams; return the decided requests."""
    t = Tables(spark, base_dir)
    with new_run(spark, "add_teams", out_dir) as run:
        result = maintenance.add_teams(t.teams, t.companies, t.participants, requests)
        write_snapshot(result.tables["teams"], f"{run}/teams")
        return write_snapshot(result.decided, f"{run}/decided")


def apply_team_upserts(spark: SparkSession, base_dir: Folders, names: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Track the team names in ``names.team``; write teams and companies; return the teams snapshot."""
    t = Tables(spark, base_dir)
    with new_run(spark, "upsert_teams", out_dir) as run:
        h = maintenance.upsert_teams(t.teams, t.companies, names)
        teams = write_snapshot(h.teams, f"{run}/teams")
        write_snapshot(h.companies, f"{run}/companies")
        return teams


def apply_company_deletions(spark: SparkSession, base_dir: Folders, requested: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Delete requested companies without teams; write companies; return which were deleted."""
    t = Tables(spark, base_dir)
    with new_run(spark, "delete_empty_companies", out_dir) as run:
        result = maintenance.delete_empty_companies(t.companies, t.teams, requested)
        write_snapshot(result.tables["companies"], f"{run}/companies")
        return write_snapshot(result.decided, f"{run}/decided")


def apply_team_deletions(spark: SparkSession, base_dir: Folders, requested: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Delete requested teams without participants; write teams; return which were deleted."""
    t = Tables(spark, base_dir)
    with new_run(spark, "delete_empty_teams", out_dir) as run:
        result = maintenance.delete_empty_teams(t.teams, t.participants, requested)
        write_snapshot(result.tables["teams"], f"{run}/teams")
        return write_snapshot(result.decided, f"{run}/decided")


def apply_deactivations(spark: SparkSession, base_dir: Folders, requested: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Deactivate the requested (pseudonym, team) keys; write and return the participants snapshot."""
    t = Tables(spark, base_dir)
    with new_run(spark, "deactivate_participants", out_dir) as run:
        return write_snapshot(maintenance.deactivate_participants(t.participants, requested), f"{run}/participants")


def apply_participant_deletions(spark: SparkSession, base_dir: Folders, requested: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Remove the requested (pseudonym, team) keys; write and return the participants snapshot."""
    t = Tables(spark, base_dir)
    with new_run(spark, "delete_participants", out_dir) as run:
        return write_snapshot(maintenance.delete_participants(t.participants, requested), f"{run}/participants")


def apply_response_deletions(spark: SparkSession, base_dir: Folders, requested_ids: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Remove responses by id; write and return the responses snapshot."""
    t = Tables(spark, base_dir)
    with new_run(spark, "delete_responses", out_dir) as run:
        return write_responses(maintenance.delete_responses(t.responses, requested_ids), f"{run}/responses", like=t.responses)


def org_dashboard(
    spark: SparkSession, base_dir: Folders, out_dir: str | None = None, as_of: str = RUN_AS_OF,
    weeks: int | None = 8, company: str | None = None, rate_as_of: str | None = None,
) -> DataFrame:
    """Organisation dashboard: write heatmap, early warning and response rates; return the team summary.

    One aggregation of the filtered scope (sums and counts per team, week and
    week label) feeds every figure; it is small, so it is persisted for the
    writes and released after them. The heatmap is written both long and pivoted.
    """
    t = Tables(spark, base_dir)
    with new_run(spark, "org_dashboard", out_dir) as run:
        collapsed = organisation.fold_small_teams(organisation.org_stats(t.responses, t.teams, as_of, weeks, company)).persist()
        try:
            cells = write_snapshot(organisation.mood_heatmap_cells(collapsed), f"{run}/mood_heatmap_cells")
            write_snapshot(organisation.pivot_heatmap(cells), f"{run}/mood_heatmap")
            trends = organisation.team_trends(collapsed)
            write_snapshot(organisation.early_warning(trends), f"{run}/early_warning")
            rates = organisation.org_response_rate(t.responses, t.teams, t.participants, rate_as_of or as_of, weeks, company)
            write_snapshot(rates, f"{run}/response_rate")
            summary = write_snapshot(organisation.org_dashboard(collapsed), f"{run}/summary")
        finally:
            collapsed.unpersist()
        return summary


def refresh_weekly_metrics(
    spark: SparkSession, stored: DataFrame, history: DataFrame, new_rows: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Merge newly inserted responses into a stored weekly metrics table and write it to a new location.

    Only team-weeks touched by ``new_rows`` are recomputed, from the stored rows
    of those team-weeks plus the new ones (deduplicated by id, so applying the
    same rows twice changes nothing); all other stored rows are kept as they are.
    """
    with new_run(spark, "refresh_weekly_metrics", out_dir) as run:
        return write_snapshot(merge(stored, history, new_rows), f"{run}/weekly_metrics")


def relink_renamed(spark: SparkSession, base_dir: Folders, out_dir: str | None = None) -> DataFrame:
    """Apply the rename batch with people's answers: like :func:`apply_renames`, but histories stay linked.

    Answers of the renamed teams' members move to their tokens under the new name,
    so that the audit still knows them and nobody can answer twice in a week.
    Returns the responses of renamed teams with ``relinked``.
    """
    t = Tables(spark, base_dir)
    with new_run(spark, "relink_renamed", out_dir) as run:
        tables = {n: getattr(t, n) for n in ("teams", "companies", "participants", "responses", "reminder_log", "registrations")}
        result = maintenance.apply_renames(t.renames, tables)
        decided = write_snapshot(result.decided, f"{run}/renames_decided")
        renames = decided.where("accepted and kind = 'team'").select("old_name", strip_ws("new_name").alias("new_name"))
        moved = identity.relink_responses(t.responses, t.participants, renames)
        for name, df in result.tables.items():
            if name == "responses":
                write_responses(moved.drop("relinked"), f"{run}/{name}", like=t.responses)
            else:
                write_snapshot(df, f"{run}/{name}")
        report = moved.where("relinked is not null").select("id", "team", "anon_token", "relinked")
        return write_snapshot(report, f"{run}/relinked")


def erase_people(spark: SparkSession, base_dir: Folders, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Delete everything that belongs to the addresses in ``requests.email``; write all six tables; return the account."""
    t = Tables(spark, base_dir)
    with new_run(spark, "erase_people", out_dir) as run:
        account, tables = identity.erase_people(requests, {name: getattr(t, name) for name in identity.PERSONAL_TABLES})
        for name, df in tables.items():
            if name == "responses":
                write_responses(df, f"{run}/{name}", like=t.responses)
            else:
                write_snapshot(df, f"{run}/{name}")
        return write_snapshot(account, f"{run}/account")


def merge_teams(spark: SparkSession, base_dir: Folders, merges: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Merge each team ``old_name`` into ``new_name``; write all six tables; return where the merged teams' people are.

    Who moves is written first, so that every table follows the same decisions.
    """
    t = Tables(spark, base_dir)
    with new_run(spark, "merge_teams", out_dir) as run:
        tables = {name: getattr(t, name) for name in merging.MERGED_TABLES}
        accepted = write_snapshot(merging.valid_merges(merges, t.teams), f"{run}/merges")
        placed = write_snapshot(merging.place_people(t.participants, accepted), f"{run}/placed")
        merged = merging.merge_teams(accepted, placed, tables)
        for name, df in merged.tables.items():
            if name == "responses":
                write_responses(df, f"{run}/{name}", like=t.responses)
            else:
                write_snapshot(df, f"{run}/{name}")
        return write_snapshot(merged.people, f"{run}/people")


def import_backup(spark: SparkSession, backup_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the app's CSV backup as this library's tables; rebuild companies from the teams; return the responses.

    The run folder then serves as a folder of tables of its own:
    :func:`pulseboard.sources.tables.table_path` finds ``{table}.parquet`` in it.
    """
    with new_run(spark, "import_backup", out_dir) as run:
        tables = {name: write_snapshot(read_backup(spark, backup_dir, name), table_path(run, name), codec=TABLE_CODEC) for name in BACKUP_FILES}
        none = spark.createDataFrame([], SCHEMAS["companies"])
        hierarchy = maintenance.bootstrap_hierarchy(tables["teams"], tables["participants"], none)
        write_snapshot(hierarchy.companies, table_path(run, "companies"))
        return tables["responses"]


def track_roster(spark: SparkSession, base_dir: Folders, out_dir: str | None = None, as_of: str = RUN_AS_OF) -> DataFrame:
    """Bring the roster history in line with the current roster; write and return the new snapshot."""
    t = Tables(spark, base_dir)
    with new_run(spark, "track_roster", out_dir) as run:
        return write_snapshot(membership.track_roster(t.participants, t.roster_history, as_of), f"{run}/roster_history")


def survey_week(spark: SparkSession, base_dir: Folders, out_dir: str | None = None) -> DataFrame:
    """Take in a week's sign-ups, approvals and check-ins, one after the other, and report on every team.

    Each job reads the tables as the one before it left them. Together they are
    one run: until all are through, :func:`pulseboard.sources.storage.runs_of` ignores them,
    so after a failure the week can simply be run again. Returns, for each team that
    has a response, an active participant or a pending registration, its latest
    figures and the ``accepted`` check-ins of this run, ``active`` people and ``pending`` sign-ups.
    """
    before = [base_dir] if isinstance(base_dir, str) else list(base_dir)
    t = Tables(spark, before)
    with new_run(spark, "survey_week", out_dir) as run:
        steps = f"{run}/{STEPS}"
        # Approvals name registrations by id, so new ones must not take an id that the batch names.
        ids = t.registrations.select("id").unionByName(t.approvals.select(F.col("registration_id").alias("id")))
        register_signups(spark, before, steps, id_offset=ids.agg(F.max("id")).first()[0] or 0)
        approve_registrations(spark, [*before, *runs_of(spark, steps)], steps)
        accepted = ingest_checkins(spark, [*before, *runs_of(spark, steps)], steps)
        now = Tables(spark, [*before, *runs_of(spark, steps)])
        report = metrics.week_report(now.responses, now.participants, now.registrations, accepted)
        return write_snapshot(report, f"{run}/report")
