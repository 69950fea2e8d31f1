"""Cut a corpus into shards of equal bytes with a k-d tree over document metadata.

Each node of the tree is cut at the weighted median of the dimension in which
its documents differ most. The median is found by counting bytes per range of
values and looking closer into the range that holds it, so no node is ever sorted
or gathered in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.totals import running_total
from pulseboard.sources.storage import new_run_dir, write_snapshot

SHARDS = 8
#: A cut may miss its byte count by this part of the node, which saves a closer look.
TOLERANCE = 0.001
#: A dimension is ordered by 15 bits of its value, then by 48 bits of the text's hash.
VALUE_BITS, HASH_BITS = 15, 48
DIGIT_BITS = 16


@dataclass
class Node:
    """A leaf has ``leaves`` = 1; any other node sends rows at or after ``cut`` in ``dimension`` to ``right``."""

    leaves: int
    dimension: str = ""
    cut: int = 0
    left: Node | None = None
    right: Node | None = None


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8, and one for the document itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_dimensions() -> dict[str, Column]:
    """Length on a log scale, and bytes per character, which tells scripts and languages apart."""
    text = F.coalesce("text", F.lit(""))
    return {
        "length": F.log2(F.octet_length(text) + F.lit(1.0)),
        "script": F.octet_length(text) / F.greatest(F.char_length(text), F.lit(1)),
    }


def _shard(node: Node, first: int = 0) -> Column:
    """Number of the leaf a row falls into; needs the columns that ``_order_keys`` makes."""
    if node.left is None:
        return F.lit(first)
    return F.when(F.col(node.dimension) >= node.cut, _shard(node.right, first + node.left.leaves)).otherwise(_shard(node.left, first))


def _order_keys(dimensions: dict[str, Column], ranges: dict[str, tuple[float, float]]) -> list[Column]:
    top = (1 << VALUE_BITS) - 1
    text_hash = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - HASH_BITS)
    keys = []
    for name, value in dimensions.items():
        low, high = ranges[name]
        step = F.floor((F.coalesce(value, F.lit(low)) - low) / ((high - low) or 1.0) * top)
        keys.append((F.shiftleft(F.greatest(F.least(step, F.lit(top)), F.lit(0)).cast("long"), HASH_BITS) + text_hash).alias(f"_{name}"))
    return keys


def _cut(rows: DataFrame, key: str, total: int, below: float) -> int:
    """The point in the order of ``key`` that has about ``below`` bytes before it; never within equal texts."""
    found = 0
    for shift in range(63 - 63 % DIGIT_BITS, -1, -DIGIT_BITS):
        digits = rows.groupBy(F.shiftright(key, shift).alias("digit")).agg(F.sum("size").alias("bytes"))
        running = F.sum("bytes").over(Window.partitionBy(F.lit(0)).orderBy("digit"))
        at = digits.withColumn("running", running).where(F.col("running") >= below).orderBy("digit").first()
        short, over = below - (at.running - at.bytes), at.running - below
        found = (at.digit if short <= over else at.digit + 1) << shift
        if min(short, over) <= TOLERANCE * total:
            break
        rows, below = rows.where(F.shiftright(key, shift) == at.digit), short
    return found


def _grow(rows: DataFrame, dimensions: list[str], leaves: int) -> Node:
    if leaves == 1:
        return Node(1)
    widths = [(F.shiftright(F.max(d), HASH_BITS) - F.shiftright(F.min(d), HASH_BITS)).alias(d) for d in dimensions]
    extent = rows.agg(F.sum("size").alias("total"), *widths).first()
    node = Node(leaves, max(dimensions, key=lambda d: extent[d] or 0), left=Node(leaves // 2), right=Node(leaves - leaves // 2))
    if extent.total:
        node.cut = _cut(rows, node.dimension, extent.total, extent.total * (leaves // 2) / leaves)
    side = _shard(Node(2, node.dimension, node.cut, Node(1), Node(1)))
    node.left = _grow(rows.where(side == 0), dimensions, leaves // 2)
    node.right = _grow(rows.where(side == 1), dimensions, leaves - leaves // 2)
    return node


def shard_documents(documents: DataFrame, dimensions: dict[str, Column] | None = None, target_bytes: int | None = None) -> DataFrame:
    """``documents`` with an added column ``shard``, counted from 0; shards have nearly equal bytes.

    The tree is cut until leaves reach ``target_bytes``; without it there are
    ``SHARDS`` shards. Copies of a text stay in one shard as long as all
    ``dimensions`` derive from the text, so a text with very many copies makes its
    shard larger than the others. NULL texts are empty, NULL values of a dimension count as
    its smallest one, and a column named ``shard`` is replaced.
    """
    dimensions = dimensions or text_dimensions()
    sized = documents.select(text_size(F.col("text")).alias("size"), *[v.alias(n) for n, v in dimensions.items()])
    bounds = [f(n).cast("double").alias(f"{kind}_{n}") for n in dimensions for kind, f in (("low", F.min), ("high", F.max))]
    seen = sized.agg(F.sum("size").alias("total"), *bounds).first()
    leaves = max(1, round((seen.total or 0) / target_bytes)) if target_bytes else SHARDS
    ranges = {n: (seen[f"low_{n}"] or 0.0, seen[f"high_{n}"] or 0.0) for n in dimensions}
    keys = _order_keys(dimensions, ranges)
    rows = write_snapshot(
        documents.select(text_size(F.col("text")).alias("size"), *keys), new_run_dir(documents.sparkSession, "shard_keys")
    )
    tree = _grow(rows, [f"_{n}" for n in dimensions], leaves)
    whole = documents.select(F.struct("*").alias("document"), *keys)  # keys cannot clash with the table's own names
    kept = [F.col("document").getField(c).alias(c) for c in documents.columns if c != "shard"]
    return whole.select(*kept, _shard(tree).cast("int").alias("shard"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place in it of every document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``."""
    text = F.col("text")
    sharded = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id",
        text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    placed = write_snapshot(sharded, new_run_dir(spark, "document_shards"))
    return running_total(placed, "shard", F.col("doc_id"), F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )
