"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.sources.storage import new_run_dir, write_snapshot


def _point_to_least(links: DataFrame) -> DataFrame:
    """Every node's neighbours after it, linked to the least node that it touches."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _point_down(links: DataFrame) -> DataFrame:
    """Every node and its neighbours before it, linked to the least of them."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = links.join(least, F.col("a") == F.col("node"))
    return joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node that is not the least of its component.

    ``links`` has two comparable columns. The component is named by its least
    node. Each pass links nodes closer to that node and is written out, so a
    lost executor costs one pass; the number of passes grows with the logarithm
    of the longest chain.
    """
    spark = links.sparkSession
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_snapshot(links, new_run_dir(spark, "components"))
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state:
            return links.toDF("node", "component")
        state = found
        links = write_snapshot(_point_down(_point_to_least(links).distinct()).distinct(), new_run_dir(spark, "components"))
