"""Only the rows that a few keys may concern are grouped or joined; all others pass as they are."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseboard.operators import checkins, maintenance
from pulseboard.operators.sifting import key_hash, sift
from pulseboard.sources.schemas import SCHEMAS
from pulseboard.sources.storage import write_responses


@pytest.fixture(scope="module")
def responses(spark):
    # Made-up answers: 4,000 people once each, person 7 twice more in the same week, and rows without token or time.
    rows = spark.range(4004).select(
        "id",
        F.when(F.col("id") != 4003, F.expr("timestamp_ntz '2024-03-04 08:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 1000)")).alias("submitted_at"),
        F.when(F.col("id").isin(4000, 4001), F.sha2(F.lit("7"), 256)).when(F.col("id") != 4002, F.sha2(F.col("id").cast("string"), 256)).alias("anon_token"),
        F.lit("Nord · Eins").alias("team"), F.lit(3).alias("mood"), F.lit("passt").alias("workload"), F.lit(3).alias("communication"),
    )
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["responses"]])


def test_sift_parts_all_rows_and_misses_no_key(spark, responses):
    keys = spark.createDataFrame([(5,), (3999,), (10**12,)], "id bigint")
    named, others = sift(responses, key_hash("id"), keys, key_hash("id"))
    found = {r.id for r in named.collect()}
    assert {5, 3999} <= found and len(found) < 10
    assert sorted(found | {r.id for r in others.collect()}) == list(range(4004))
    assert named.count() + others.count() == 4004


def test_dedupe_groups_only_repeated_person_weeks(responses, monkeypatch):
    grouped = []
    whole = checkins.earliest_per_key
    monkeypatch.setattr(checkins, "earliest_per_key", lambda rows, *how: grouped.append(rows) or whole(rows, *how))
    kept = {r.id for r in checkins.dedupe_weekly(responses).collect()}
    assert kept == set(range(4004)) - {7, 4001}  # 4000 came first
    assert grouped[0].count() < 20


def test_deletion_leaves_all_other_rows(spark, responses):
    asked = spark.createDataFrame([(5,), (5,), (4002,)], "id bigint")
    left = maintenance.delete_responses(responses, asked)
    assert left.columns == responses.columns
    assert sorted(r.id for r in left.collect()) == [i for i in range(4004) if i not in (5, 4002)]


def test_written_responses_are_packed(responses, out_dir):
    write_responses(responses, f"{out_dir}/responses", like=responses)
    column = pq.ParquetFile(glob.glob(f"{out_dir}/responses/*.parquet")[0]).metadata.row_group(0).column(2)
    assert column.total_compressed_size < 0.7 * column.total_uncompressed_size
