"""Continuous check-in ingest with Structured Streaming.

The raw feed is read as a stream and judged like the batch ingest; the first valid
submission to arrive, by (received_at, id), wins its person's week. What has been decided is
kept in Spark's state store, one entry per week and group of people, and is dropped when the
week can no longer get late rows. So a batch costs what it brings and what its weeks hold,
however long the stream has run. Each batch writes its own folders and overwrites them when it is replayed
after a stop, so no row is lost or repeated:

* ``responses_appended/batch_id=N``: accepted responses, where other jobs look for them;
* ``quarantine/batch_id=N``: rejected submissions with their reason.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulseboard.functions import week_start
from pulseboard.operators import checkins
from pulseboard.sources import Folders, Tables
from pulseboard.sources.storage import mark_complete, new_run_dir
from pulseboard.streaming.metrics import read_if_present, stream_source, table_glob

#: How much later than the newest submission one may be and still count.
LATENESS_DAYS = 21
#: Groups that a week's people are dealt to. Each is decided in one go, as a call for every person would take most of the time.
GROUPS = 512
STATE = "ids array<bigint>, people array<string>"
DECIDED = (
    "id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, anon_token string, team string, "
    "mood int, workload string, communication int, reason string"
)
_COLUMNS = [field.split()[0] for field in DECIDED.split(", ")]


def decide_group(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Give every new submission of one week and group of people its reason; each person's first valid one keeps none.

    Repeated ids are dropped. Only the best candidate of each person is held, so
    a burst of submissions passes through in parts.
    """
    if state.hasTimedOut:
        state.remove()
        return
    ids, people = state.get if state.exists else ([], [])
    seen, taken, best, last = set(ids), set(people), [], 0
    for part in parts:
        last = max(last, int(part["event_time"].max().timestamp() * 1000))
        new = part[~part["id"].isin(seen)].drop_duplicates("id")
        seen.update(new["id"].tolist())
        rows = pd.concat([*best, new[_COLUMNS]], ignore_index=True)
        valid = rows[rows["reason"].isna() & ~rows["anon_token"].isin(taken)]
        first = valid.sort_values(["received_at", "id"]).drop_duplicates("anon_token")
        best = [first]
        yield rows.drop(index=first.index).fillna({"reason": "already_submitted"})
    yield from best
    for rows in best:
        taken.update(rows["anon_token"].tolist())
    state.update((sorted(seen), sorted(taken)))
    week = 7 * 24 * 3600 * 1000
    state.setTimeoutTimestamp(max(last + week, state.getCurrentWatermarkMs() + 1))


def decided_checkins(submissions: DataFrame, participants: DataFrame) -> DataFrame:
    """Each distinct submission of a stream once, with ``reason`` NULL for the first valid one per person and week."""
    checked = checkins.judge_checkins(submissions, participants)
    person = F.coalesce("anon_token", F.col("id").cast("string"))
    keyed = checked.select(
        *_COLUMNS,
        week_start("submitted_at").alias("week"),
        F.pmod(F.xxhash64(person), F.lit(GROUPS)).alias("people"),
        F.col("submitted_at").cast("timestamp").alias("event_time"),
    )
    return keyed.withWatermark("event_time", f"{LATENESS_DAYS} days").groupBy("week", "people").applyInPandasWithState(
        decide_group, DECIDED, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def store_batch(decided: DataFrame, batch_id: int, history: DataFrame, state_dir: str) -> None:
    """Write one decided batch; people who already have an answer stored in the week are rejected too."""
    decided = decided.persist()
    first = decided.where("reason is null").withColumn("week_start", F.trunc(F.to_date("submitted_at"), "week"))
    stored = checkins.history_weeks(history, first)
    accepted = first.join(stored, ["anon_token", "week_start"], "left_anti")
    accepted.select(*checkins.RESPONSE_COLUMNS).write.mode("overwrite").parquet(f"{state_dir}/responses_appended/batch_id={batch_id}")
    again = first.join(stored, ["anon_token", "week_start"], "left_semi").withColumn("reason", F.lit("already_submitted"))
    rejected = decided.where("reason is not null").unionByName(again.select(*_COLUMNS)).drop("anon_token")
    rejected.write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch_id={batch_id}")
    decided.unpersist()


def stream_ingest_checkins(
    spark: SparkSession, base_dir: Folders, out_dir: str | None = None, source_path: str | None = None,
    state_dir: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the check-in feed as a stream until it is drained; return all accepted responses.

    ``state_dir`` holds the checkpoint and the results; reusing it resumes the
    stream after a stop. Behind the tables' own folder it makes other jobs read the
    accepted responses too (see ``sources.storage.runs_of``). Submissions more
    than :data:`LATENESS_DAYS` days older than the newest one seen by an earlier batch are dropped.
    """
    folders = [base_dir] if isinstance(base_dir, str) else list(base_dir)
    state = (state_dir or new_run_dir(spark, "stream_ingest_checkins", out_dir)).rstrip("/")
    # What this stream has accepted is in its state; a batch that is replayed must not meet its own rows as history.
    others = [folder for folder in folders if folder.rstrip("/").split("/")[-1] != state.split("/")[-1]]
    t = Tables(spark, others)
    source = stream_source(spark, source_path or table_glob(folders[0], "submissions"), "submissions", max_files_per_trigger)
    mark_complete(spark, state)
    history = t.responses
    writer = decided_checkins(source, t.participants).writeStream.foreachBatch(
        lambda decided, batch_id: store_batch(decided, batch_id, history, state)
    ).option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True)
    writer.start().awaitTermination()
    accepted = read_if_present(spark, f"{state}/responses_appended")
    if accepted is None:
        return spark.createDataFrame([], t.responses.schema)
    return accepted.select(*checkins.RESPONSE_COLUMNS)
