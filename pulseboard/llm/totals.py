"""Running totals that no single task has to compute for a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def running_total(rows: DataFrame, group: str, key: Column, weight: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the same ``group`` that come before a row.

    Rows are in the order of a hash of ``key``, which spreads every group, however
    large, over ``BUCKETS`` separately summed buckets. Rows with equal keys come
    in any order. ``rows`` is read twice, so pass a written table.
    """
    order = F.xxhash64(key)
    rows = rows.select("*", order.alias("_order"), F.pmod(order, F.lit(BUCKETS)).alias("_bucket"), weight.alias("_weight"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(group, "_bucket")
        .agg(F.sum("_weight").alias("_sum"))
        .select(F.col(group).alias("_group"), F.col("_bucket").alias("_of"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_weight").over(within), F.lit(0)))
        .drop("_order", "_bucket", "_weight", "_group", "_of", "_offset")
    )
