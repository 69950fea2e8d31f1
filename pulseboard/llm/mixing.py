"""Mix document sources to target weights that change over the course of training.

Every source has a weight at the start and at the end of training, with a
straight line between. The integral of that line is the source's share of all
training words; its inverse says at which moment of training a given word of the
source is due. Documents are then sorted by that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.text import count_words
from pulseboard.llm.totals import running_total
from pulseboard.operators.ranking import global_rank
from pulseboard.sources.storage import new_run_dir, write_snapshot

#: (weight at the start, weight at the end) of the sources in order of name, repeating; on average 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
SHARE = 1.5
MAX_REPEATS = 2


def _by_turn(turn: Column, values: list[float]) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.pmod(turn, F.lit(len(values))))


def source_targets(
    sized: DataFrame, schedules: tuple = SCHEDULES, share: float = SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Words to take from each source: ``of_source, source_size, target, first_weight, last_weight``.

    All targets together are ``share`` times all words, dealt by weight. No
    target exceeds ``max_repeats`` times its source; what a source cannot give is
    dealt to the others by weight. Sources run in code-point order, NULL last.
    """
    if not 0 < share <= max_repeats:
        raise ValueError("share must be positive and at most max_repeats")
    turn = F.row_number().over(Window.orderBy(F.col("of_source").asc_nulls_last())) - 1
    sources = (
        sized.groupBy(F.col("source").alias("of_source"))
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", turn)
        .withColumn("first_weight", _by_turn(F.col("turn"), [a for a, _ in schedules]))
        .withColumn("last_weight", _by_turn(F.col("turn"), [b for _, b in schedules]))
        .withColumn("weight", (F.col("first_weight") + F.col("last_weight")) / 2)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    )
    # The sources that reach their limit are those with the least room per weight.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    everything = Window.partitionBy(F.lit(0))
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (
        sources.withColumn("per_weight", left / F.sum("weight").over(rest))
        .withColumn("limited", F.col("per_weight") * F.col("weight") >= F.col("most"))
        .withColumn("level", F.max(F.when(~F.col("limited"), F.col("per_weight"))).over(everything))
        .withColumn("target", F.when(F.col("limited"), F.col("most")).otherwise(F.col("level") * F.col("weight")))
        .select("of_source", "source_size", "target", "first_weight", "last_weight")
    )


def _moment(part: Column) -> Column:
    """When, between 0 and 1, a source with a linear weight has given this part of its words."""
    first, last = F.col("first_weight"), F.col("last_weight")
    return part * (first + last) / (first + F.sqrt(first * first + (last * last - first * first) * part))


def _plan(documents: DataFrame, schedules: tuple, share: float, max_repeats: int) -> DataFrame:
    """The training plan, with ``source`` and the ``bytes`` of the text to tell rows of one id apart."""
    sized = write_snapshot(
        documents.select("doc_id", "source", F.octet_length("text").alias("bytes"), count_words(F.col("text")).alias("size")),
        new_run_dir(documents.sparkSession, "document_sizes"),
    )
    placed = running_total(sized, "source", F.col("doc_id"), F.col("size"), "start").join(
        source_targets(sized, schedules, share, max_repeats), F.col("source").eqNullSafe(F.col("of_source"))
    )
    middles = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)),
        lambda again: again * F.col("source_size") + F.col("start") + F.col("size") / 2,
    )
    uses = F.filter(middles, lambda middle: middle < F.col("target"))
    return placed.withColumn("uses", uses).select(
        "doc_id",
        "source",
        "bytes",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("uses")).alias("taken"),
        F.transform("uses", lambda middle: _moment(middle / F.col("target"))).alias("positions"),
    )


def training_plan(
    documents: DataFrame, schedules: tuple = SCHEDULES, share: float = SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """How often and when each document is used: ``doc_id, size, source_size, target, taken, positions``.

    ``size`` counts words between white space and ``taken`` the words used,
    repeats included. ``positions`` holds one moment between 0 and 1 for each
    use. A source is read in the order of a hash of ``doc_id``, again from the
    start once it is through, until its target is reached; a document is used if
    its middle lies before that point, so documents stay whole and a source
    misses its target by half a document at most. Rows with equal ids are
    documents of their own. A NULL text has no words, a NULL source is a source.
    """
    return _plan(documents, schedules, share, max_repeats).drop("source", "bytes")


def mix(documents: DataFrame, schedules: tuple = SCHEDULES, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``documents`` in training order, each as often as it is used, with the same columns.

    Rows that repeat an id each get the uses that the plan gives one of them.
    :func:`training_positions` finds the order again once the result is written.
    """
    plan = _plan(documents, schedules, share, max_repeats)
    copies = plan.groupBy("doc_id", "source", "bytes").agg(F.collect_list("positions").alias("of_copies"))
    copies = copies.select(F.struct("doc_id", "source", "bytes").alias("planned"), "of_copies")
    own = F.struct(F.col("doc_id"), F.col("source"), F.octet_length("text").alias("bytes"))
    rows = documents.select(own.alias("key"), F.struct("*").alias("document"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        rows.join(copies, F.col("key") == F.col("planned"))
        .withColumn("copy", F.when(F.size("of_copies") > 1, copy).otherwise(1))
        .select("document", F.explode(F.get("of_copies", F.col("copy") - 1)).alias("position"))
        .repartitionByRange("position")
        .sortWithinPartitions("position")
        .select("document.*")
    )


def training_positions(mixed: DataFrame) -> DataFrame:
    """A written and reread :func:`mix` with ``position``, counted from 0 in training order.

    Files are written in that order and keep it, so a row's place in its file and
    the rows of the files before it say where it belongs, without sorting again.
    """
    whole = mixed.select(F.struct("*").alias("document"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    sizes = mixed.groupBy(F.col("_metadata.file_name").alias("of_file")).agg(F.count("*").alias("n"))
    in_order = Window.orderBy(F.length("of_file"), "of_file").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("of_file", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    kept = [F.col("document").getField(c).alias(c) for c in mixed.columns if c != "position"]
    # One row for each file, so its size is bounded by the tasks that wrote them.
    return whole.join(F.broadcast(before), F.col("file") == F.col("of_file")).select(*kept, (F.col("before") + F.col("row")).alias("position"))


def training_order(plan: DataFrame) -> DataFrame:
    """:func:`training_plan` with ``places``: where each use of a document comes in training, counted from 1.

    All uses are sorted by their moment, over all sources, and by ``doc_id`` where
    moments are equal. Only ids and moments are sorted, not texts.
    """
    rows = write_snapshot(plan.withColumn("_row", F.monotonically_increasing_id()), new_run_dir(plan.sparkSession, "training_plan"))
    uses = rows.select("_row", "doc_id", F.explode("positions").alias("position"))
    placed = global_rank(uses, ["position", "doc_id"], "place").groupBy("_row").agg(F.array_sort(F.collect_list("place")).alias("places"))
    return rows.join(placed, "_row", "left").withColumn("places", F.coalesce("places", F.array().cast("array<int>"))).drop("_row")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training plan of all documents, with their places in training order."""
    return training_order(training_plan(spark.read.parquet(f"{sf_dir}/documents.parquet")))
