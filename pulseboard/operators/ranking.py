"""Distributed global ranking: a 1-based position over a whole table without a single-task window.

A window without ``partitionBy`` moves every row into one task. Instead the rows
are range-partitioned on the sort keys and sorted within each partition; each
row's index inside its partition comes from ``monotonically_increasing_id``,
and each partition's offset from a table with one count per partition, which is
bounded by the number of partitions and so safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.sources.storage import materialize


def global_rank(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``; optionally ``total`` = row count.

    Rows that tie on every sort key get distinct, arbitrary positions, as with
    ``row_number``; give a unique tiebreak for a stable order.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Range bounds are sampled from the sort keys; monotonically_increasing_id
    # encodes (partition id << 33) + index within the partition. Without a fixed
    # count, adaptive execution may merge neighbouring ranges of a small input,
    # which keeps them in order.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ordered = ranged.sortWithinPartitions(*cols)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # The partition tags are used twice (counts and rows) and are not
    # deterministic across recomputation, so they are checkpointed once.
    tagged = materialize(tagged)
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    joined = tagged.join(F.broadcast(offsets), "_pid", "inner")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = joined.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("int"))
    if total:
        out = out.withColumn(total, F.col("_total").cast("bigint"))
    return out.drop("_pid", "_mid", "_offset", "_total")


def rank_within(df: DataFrame, groups: list[str], order: list[str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in its group (no NULL keys), also where one group holds most rows.

    Rows are ranked over the whole table with the group first; each group's first
    position is then subtracted, so that no task holds a whole group.
    """
    ranked = global_rank(df, [*groups, *order], name)
    firsts = ranked.groupBy(*groups).agg(F.min(name).alias("_first"))
    return ranked.join(firsts, groups).withColumn(name, F.col(name) - F.col("_first") + 1).drop("_first")
