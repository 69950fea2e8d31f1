"""Check-ins: token resolution, answer validation, weekly uniqueness and ingest.

A raw check-in carries a participant's access token. Ingest resolves it to the
participant, validates the answers, stores only the pseudonymous ``anon_token``
(never the token, pseudonym or e-mail) and keeps one response per person and
Monday week, with stored responses always beating new ones.

Deduplication picks the earliest row per key with ``min(struct(...))``, an
aggregation with a map-side partial step, so a key holding a large share of the
rows (a burst of client retries) costs one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.constants import RATING_MAX, RATING_MIN
from pulseboard.functions import is_valid_workload, pseudonymize, week_start
from pulseboard.functions.calendar import distinct_weeks, in_weeks, ntz_literal, prune_weeks
from pulseboard.operators.sifting import key_hash, sift


RESPONSE_COLUMNS = ["id", "submitted_at", "anon_token", "team", "mood", "workload", "communication"]


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission id: rows with the same id are client retries of one submission."""
    return submissions.dropDuplicates(["id"])


def answer_reason(mood="mood", workload="workload", communication="communication"):
    """NULL for three valid answers, else ``incomplete`` (any NULL) or ``invalid_answer``."""
    m, w, c = F.col(mood), F.col(workload), F.col(communication)
    in_range = m.between(RATING_MIN, RATING_MAX) & c.between(RATING_MIN, RATING_MAX) & is_valid_workload(w)
    return (
        F.when(m.isNull() | w.isNull() | c.isNull(), F.lit("incomplete"))
        .when(~in_range, F.lit("invalid_answer"))
    )


def validate_answers(submissions: DataFrame) -> DataFrame:
    """Per distinct submission: whether all three answers are present and within their domains."""
    reason = answer_reason()
    return distinct_submissions(submissions).select("id", reason.isNull().alias("valid"), reason.alias("reason"))


def attach_owners(submissions: DataFrame, participants: DataFrame) -> DataFrame:
    """Every submission with the participant owning its token, and ``status``.

    Tokens compare exactly (case and spaces count; NULL never matches). Tokens
    are unique in the roster, so this is a key lookup; Spark broadcasts the roster
    when it is small and shuffles both sides on the token otherwise.
    """
    roster = participants.where(F.col("token").isNotNull()).select(
        "token", F.col("pseudonym"), F.col("team"), F.col("active"), F.lit(True).alias("_known")
    )
    joined = submissions.join(roster, "token", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_token"))
        .when(~F.coalesce(F.col("active"), F.lit(False)), F.lit("inactive"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("status", status).drop("_known")


def resolve_tokens(submissions: DataFrame, participants: DataFrame) -> DataFrame:
    """Attach the participant owning each distinct submission's token, with ``status``."""
    return attach_owners(distinct_submissions(submissions), participants)


def already_submitted(responses: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Distinct anon_tokens with a response in the ISO week (Monday to Sunday) of ``as_of``.

    ISO year and week both match exactly when the time lies in that Monday-start
    week, so the test is a literal time range that prunes the Parquet scan.
    """
    t = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    monday = _dt.datetime.combine(t.date() - _dt.timedelta(days=t.weekday()), _dt.time())
    rows = prune_weeks(responses, start=monday, end=monday).where(
        (F.col("submitted_at") >= ntz_literal(monday))
        & (F.col("submitted_at") < ntz_literal(monday + _dt.timedelta(days=7)))
        & F.col("anon_token").isNotNull()
    )
    return rows.select("anon_token").distinct()


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row per key by ``order`` (unique per row), as whole rows."""
    others = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *others)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + others]).select(*df.columns)


def dedupe_weekly(responses: DataFrame) -> DataFrame:
    """One response per (anon_token, Monday week), the first by (submitted_at, id).

    Rows with a NULL token or time never conflict and are all kept, as a unique
    index ignores NULLs: they are grouped by their own id instead, so one
    aggregation handles both kinds and NULL rows never pile up in one group.
    Only person-weeks that may have several responses are grouped as whole rows;
    to find them, a hash of each is counted.
    """
    keyed = F.col("anon_token").isNotNull() & F.col("submitted_at").isNotNull()
    with_key = responses.select(
        "*",
        F.when(keyed, F.col("anon_token")).alias("_token"),
        F.when(keyed, week_start("submitted_at")).alias("_week"),
        F.when(~keyed, F.col("id")).alias("_own"),
    )
    person_week = key_hash("_token", "_week")
    repeated = with_key.where("_own is null").groupBy(person_week.alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    several, single = sift(with_key, person_week, repeated, F.col("_key"))
    kept = earliest_per_key(several, ["_token", "_week", "_own"], ["submitted_at", "id"])
    return single.unionByName(kept).select(*responses.columns)


def weekly_winner_ids(responses: DataFrame) -> DataFrame:
    """Ids of the first response per (anon_token, week) among rows with token and time."""
    keyed = responses.where(F.col("anon_token").isNotNull() & F.col("submitted_at").isNotNull())
    firsts = keyed.groupBy("anon_token", week_start("submitted_at").alias("_week")).agg(
        F.min(F.struct("submitted_at", "id")).alias("_f")
    )
    return firsts.select(F.col("_f.id").alias("id"))


def quarantine_responses(responses: DataFrame) -> DataFrame:
    """Stored responses that cannot count cleanly, each with its first failing reason.

    The weekly repeat check compares ids with the per-week winners, a join on the
    unique id rather than on the (possibly hot) person-week key.
    """
    winners = weekly_winner_ids(responses).withColumn("_first", F.lit(True))
    flagged = responses.join(winners, "id", "left")
    m, c, w = F.col("mood"), F.col("communication"), F.col("workload")
    reason = (
        F.when(F.col("anon_token").isNull(), F.lit("missing_token"))
        .when(F.col("submitted_at").isNull(), F.lit("missing_time"))
        .when(F.col("team").isNull() | (F.col("team") == ""), F.lit("missing_team"))
        .when(m.isNull() | w.isNull() | c.isNull(), F.lit("missing_answer"))
        .when(~m.between(RATING_MIN, RATING_MAX), F.lit("mood_out_of_range"))
        .when(~c.between(RATING_MIN, RATING_MAX), F.lit("communication_out_of_range"))
        .when(~is_valid_workload(w), F.lit("unknown_workload"))
        .when(F.col("_first").isNull(), F.lit("repeat_in_week"))
    )
    return flagged.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


@dataclass
class IngestResult:
    """Accepted rows in the stored response shape, and every rejected submission with its reason."""

    accepted: DataFrame
    rejected: DataFrame


def judge_checkins(submissions: DataFrame, participants: DataFrame) -> DataFrame:
    """Every submission with ``reason`` (NULL when valid), team, ``anon_token`` and week."""
    resolved = attach_owners(submissions, participants)
    reason = (
        F.when(F.col("status") == "unknown_token", F.lit("unknown_token"))
        .when(F.col("status") == "inactive", F.lit("inactive"))
        .otherwise(answer_reason())
    )
    out = resolved.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return out.withColumn("anon_token", F.when(ok, pseudonymize("pseudonym", "team"))).withColumn(
        "week_start", F.when(ok, week_start("submitted_at"))
    )


def history_weeks(history: DataFrame, checked: DataFrame) -> DataFrame:
    """(anon_token, week_start) keys already stored, restricted to the weeks the batch touches.

    The batch's weeks become literal filters on the history scan, so one late
    check-in costs one more week and not all the history since.
    """
    rows = in_weeks(history, distinct_weeks(checked.where(F.col("reason").isNull()))).where(F.col("anon_token").isNotNull())
    return rows.select("anon_token", week_start("submitted_at").alias("week_start")).distinct()


def ingest_checkins(
    submissions: DataFrame, participants: DataFrame, history: DataFrame, arrival_order: list[str] | None = None
) -> IngestResult:
    """Turn raw check-ins into new responses; reject the rest with the first failing reason.

    Per (anon_token, week) only the earliest valid submission by ``arrival_order``
    (default submitted_at, id) is accepted, and none if ``history`` already holds
    that person-week. Re-running a batch against the history it produced accepts
    nothing.
    """
    order = arrival_order or ["submitted_at", "id"]
    checked = judge_checkins(distinct_submissions(submissions), participants)
    valid = checked.where(F.col("reason").isNull())
    stored = history_weeks(history, checked)
    fresh = valid.join(stored, ["anon_token", "week_start"], "left_anti")
    winners = earliest_per_key(fresh.select(*RESPONSE_COLUMNS, "week_start", *[c for c in order if c not in RESPONSE_COLUMNS]),
                               ["anon_token", "week_start"], order)
    accepted = winners.select(*RESPONSE_COLUMNS)
    winner_ids = accepted.select("id", F.lit(True).alias("_won"))
    decided = checked.join(winner_ids, "id", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("_won").isNull(), F.lit("already_submitted")))
    rejected = decided.where(reason.isNotNull()).select(
        "id", "submitted_at", "received_at", "mood", "workload", "communication", "team", reason.alias("reason")
    )
    return IngestResult(accepted, rejected)
