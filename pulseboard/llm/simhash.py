"""Group documents whose SimHash fingerprints differ in a few bits.

Fingerprints that differ in at most ``d`` of 64 bits agree in full on at least
two of ``d + 2`` bit blocks, so only fingerprints that share two blocks are
compared. Among them, a table of distances to fixed reference fingerprints rules
most pairs out: distances to one reference cannot differ by more than the two
fingerprints do. What is left is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.components import connected_components
from pulseboard.sources.storage import new_run_dir, write_snapshot

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles; 0 without words.

    A-Z count as lower case, words are separated by ASCII white space, and a
    text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], HASH_SEED) for a, b in zip(starts[: len(starts) - last].tolist(), ends[last:].tolist())], dtype=">u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(of_batches, "doc_id long, fingerprint long")


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every two of ``max_bits + 2`` blocks of neighbouring bits, as signed longs."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - 2**64 if m >= 2**63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links between positions of ``values`` that connect what pairs within ``max_bits`` connect.

    Each value is compared with those not reached yet, so a dense group takes few comparisons.
    """
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    left = np.arange(len(values))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.abs(table[left] - table[at]).max(axis=1) <= max_bits
            near[near] = np.bitwise_count(values[left[near]] ^ values[at]) <= max_bits
            for other in left[near].tolist():
                yield at, other
                reached.append(other)
            left = left[~near]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between ids of ``distinct`` (``id, fingerprint``) that connect all fingerprints within ``max_bits``."""
    masks = F.array(*map(F.lit, _block_masks(max_bits)))
    keyed = distinct.select("id", "fingerprint", F.posexplode(masks).alias("blocks", "mask")).select(
        "blocks", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint", "id"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def links_of(rows: list[np.ndarray], last: bool) -> tuple[list[np.ndarray], pa.RecordBatch]:
            blocks, shared, values, ids = rows
            starts = np.flatnonzero(np.concatenate(([True], (blocks[1:] != blocks[:-1]) | (shared[1:] != shared[:-1]))))
            ends = np.append(starts[1:], len(ids))
            if not last:  # the last group may go on in the next batch
                rows, starts, ends = [x[starts[-1] :] for x in rows], starts[:-1], ends[:-1]
            found = [
                (ids[a + i], ids[a + j])
                for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist())
                for i, j in _spanning_links(values[a:b].view(np.uint64), max_bits)
            ]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            return rows, pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                kept, links = links_of([np.concatenate(x) for x in zip(kept, new)] if kept else new, False)
                yield links
        if kept:
            yield links_of(kept, True)[1]

    return keyed.repartition("blocks", "shared").sortWithinPartitions("blocks", "shared").mapInArrow(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row; the component is named by its smallest ``doc_id``.

    Two documents are in one component if a chain of documents leads from one to
    the other in which neighbours' fingerprints differ in at most ``max_bits``
    bits. Documents without words, NULL texts included, have fingerprint 0. Rows
    without an id join the component of their fingerprint but do not link others;
    a component of such rows only is NULL. ``fingerprint`` is in hexadecimal.
    """
    spark = documents.sparkSession
    rows = write_snapshot(fingerprints(documents, shingle_words), new_run_dir(spark, "fingerprints"))
    distinct = rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    distinct = write_snapshot(distinct, new_run_dir(spark, "distinct_fingerprints"))
    components = connected_components(near_links(distinct, max_bits))
    named = distinct.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("value"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(named, F.col("fingerprint") == F.col("value"), "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` without those that have a near duplicate of smaller ``doc_id``; rows without an id stay."""
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("extra_id")).distinct()
    extra = write_snapshot(extra, new_run_dir(documents.sparkSession, "near_duplicates"))
    return documents.join(extra, documents["doc_id"] == extra["extra_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
