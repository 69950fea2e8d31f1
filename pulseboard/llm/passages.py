"""Remove passages that already occur earlier in the corpus, byte by byte.

A passage is a string of ``WINDOW`` bytes. Sorting the suffix at every byte of a
corpus would move a hundred times its size, so suffixes are taken at anchors only:
every passage has one inside, the place whose next ``LEAD`` bytes hash lowest, and
equal passages have it at the same place. Suffixes are range-partitioned by a hash
of their leading bytes with sampled splitters and sorted within partitions.

Passages that share an anchor are neighbours and form a block. A block that equals
an earlier one is repeated as a whole. Only where blocks with the same leading
bytes differ, at the edges of repeated text, are their passages sorted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.sources.storage import new_run_dir, write_snapshot

WINDOW = 100
LEAD = 48
_PIECE = 1 << 18  # passages looked at together
_PLACE = np.uint64((1 << 20) - 1)  # low bits of a key that hold a place within the piece
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_NO_ID = -(1 << 63)
FOUND = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]


def _powers(base: np.uint64) -> np.ndarray:
    values = np.full(_PIECE + WINDOW, base, dtype=np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)))


class _Hashes:
    """Hashes of any strings of at least 8 bytes in one piece of a text."""

    def __init__(self, content: bytes):
        words = np.ndarray(len(content) - 7, "<u8", content, strides=(1,)) * _MIX
        words ^= words >> np.uint64(32)
        words *= _UP[: len(words)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        values = (self.sums[ends - 7] - self.sums[starts]) * _DOWN[starts]
        values ^= values >> np.uint64(31)
        values *= _MIX
        return values ^ (values >> np.uint64(32))


def _pieces(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Parts of a text that together hold each of its passages once."""
    for at in range(0, len(content) - WINDOW + 1, _PIECE):
        yield at, content[at : at + _PIECE + WINDOW - 1]


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring keys."""
    reach = 1
    while reach * 2 <= width:
        keys, reach = np.minimum(keys[:-reach], keys[reach:]), reach * 2
    rest = width - reach
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def _blocks(content: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """``lead, block, start, size`` of each run of passages with one anchor."""
    for at, piece in _pieces(content):
        hashes = _Hashes(piece)
        places = np.arange(len(piece) - LEAD + 1)
        leads = hashes.of(places, places + LEAD)
        anchors = (_lowest(leads & ~_PLACE | places.astype(np.uint64), WINDOW - LEAD + 1) & _PLACE).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
        ends = np.append(starts[1:], len(anchors))
        anchors = anchors[starts]
        block = hashes.of(starts, ends + WINDOW - 1) ^ (anchors - starts).astype(np.uint64)
        yield leads[anchors].view(np.int64), block.view(np.int64), starts + at, ends - starts


def _batches_of(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], names)


def _anchored(texts: DataFrame) -> DataFrame:
    names = ["lead", "block", "start", "size", "doc"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(*found, np.full(len(found[0]), doc)) for doc, text in zip(batch["doc"].to_pylist(), batch["text"]) for found in _blocks((text.as_py() or "").encode())]
            if parts:
                yield _batches_of(parts, names)

    return texts.mapInArrow(cut, "lead long, block long, start long, size long, doc long").select("lead", "block", F.col("start").cast("int"), F.col("size").cast("int"), "doc")


def _passages(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """``passage, doc, start`` for every passage of the blocks in ``edges``."""

    def hash_them(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text, blocks in zip(batch["doc"].to_pylist(), batch["text"], batch["blocks"]):
                starts, sizes = (blocks.values.field(i).to_numpy() for i in range(2))
                starts = np.unique(np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()))
                for at, piece in _pieces((text.as_py() or "").encode()):
                    here = starts[(starts >= at) & (starts < at + len(piece) - WINDOW + 1)] - at
                    if len(here):
                        parts.append((_Hashes(piece).of(here, here + WINDOW).view(np.int64), np.full(len(here), doc), here + at))
            if parts:
                yield _batches_of(parts, ["passage", "doc", "start"])

    listed = edges.groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("start", "size")).alias("blocks"))
    rows = texts.join(listed, F.col("doc") == F.col("of")).select("doc", "text", "blocks")
    return rows.mapInArrow(hash_them, "passage long, doc long, start long").select("passage", "doc", F.col("start").cast("int"))


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """``doc, start, size``: from each ``start``, ``size`` passages in a row that also start earlier in the corpus."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc"), F.col("text").cast("string"))
    # Copies of one row rank alike, so that both stay.
    by_place = Window.partitionBy("lead", "block").orderBy("doc", "start")
    by_lead = Window.partitionBy("lead")
    blocks = _anchored(texts).repartitionByRange("lead").withColumn("place", F.rank().over(by_place))
    blocks = blocks.withColumn("differ", F.min("block").over(by_lead) != F.max("block").over(by_lead))
    blocks = write_snapshot(blocks.where("place > 1 or differ").select("doc", "start", "size", "place"), new_run_dir(spark, "repeated_blocks"))
    passages = _passages(texts, blocks.where("place = 1"))
    repeated = passages.withColumn("place", F.rank().over(Window.partitionBy("passage").orderBy("doc", "start"))).where("place > 1")
    return blocks.where("place > 1").select("doc", "start", "size").union(repeated.select("doc", "start", F.lit(1)))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each document without its repeated passages.

    A byte goes if it lies in a passage that also starts earlier: in a document of
    smaller ``doc_id``, or further ahead in the same one. Returns ``doc_id, kept``
    (the remaining bytes) and ``n_bytes, n_removed, n_spans, kept_sha256``, where
    spans are unbroken runs of removed bytes. A NULL text is empty, a NULL
    ``doc_id`` comes before all others, and rows that repeat an id count as copies
    of one document, which do not remove each other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                content = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                steps = np.zeros(len(content) + WINDOW + 1, np.int32)
                if ranges.is_valid:
                    starts, sizes = (ranges.values.field(i).to_numpy() for i in range(2))
                    fits = starts + sizes + WINDOW - 1 <= len(content)  # else the range is of a longer row with this id
                    np.add.at(steps, starts[fits], 1)
                    np.add.at(steps, (starts + sizes + WINDOW - 1)[fits], -1)
                removed = np.cumsum(steps)[: len(content)] > 0
                kept = content[~removed].tobytes()
                spans = np.count_nonzero(np.diff(np.concatenate(([False], removed)).astype(np.int8)) == 1)
                rows.append((kept, len(content), len(content) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "kept", *FOUND])

    ranges = repeated_ranges(documents).groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    joined = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(ranges, F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("of"), "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", *FOUND)
