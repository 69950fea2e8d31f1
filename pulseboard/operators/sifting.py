"""Tell rows that a set of keys may concern from those it cannot, without moving either.

Removing a few rows from a large table, or deciding between a few repeated ones,
needs an exact join or grouping of those rows only. A filter of bits finds
them: each key sets the bit that its hash names. A row whose bit is not set has none of the
keys. A set bit may be another key's, so the exact step has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of 64 bits that a filter has at most, so that it can be broadcast whatever the number of keys.
WORDS = 1 << 20


def key_hash(*columns: Column | str) -> Column:
    """The number by which :func:`sift` knows a key; different keys may share it."""
    return F.xxhash64(*columns)


def sift(rows: DataFrame, row_hash: Column, keys: DataFrame, of_key: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have one of ``keys``, and all other rows. Both hashes come from :func:`key_hash`."""

    def bit(number: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(number, 32), F.lit(64)).cast("int"))

    def word(number: Column) -> Column:
        return F.pmod(number, F.lit(WORDS))

    bits = keys.groupBy(word(of_key).alias("_word")).agg(F.bit_or(bit(of_key)).alias("_bits"))
    tested = rows.join(F.broadcast(bits), word(row_hash) == F.col("_word"), "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(bit(row_hash)) != 0, F.lit(False))
    return tested.where(found).select(*rows.columns), tested.where(~found).select(*rows.columns)
