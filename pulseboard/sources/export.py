"""CSV export of the stored tables, with a manifest and a round-trip check.

Each table is written as one folder of UTF-8 CSV part files with a header row,
in the table's stated row order. The options make every value survive a round
trip: NULL is written as an empty field, an empty string as a quoted empty
field, quotes are doubled, and timestamps keep their microseconds.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from pulseboard.sources.schemas import SCHEMAS

# Row order of each export.
EXPORT_ORDER = {
    "responses": ["submitted_at"],
    "participants": ["team", "pseudonym"],
    "registrations": ["created_at"],
    "reminder_log": ["sent_at"],
    "teams": ["team"],
}

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# An empty string is written as a quoted empty field; the reader reports such
# fields as this marker (never a stored value), which is mapped back to ''.
EMPTY_MARKER = "\u0000empty\u0000"

#: About how many rows a part file in order of time gets.
ROWS_PER_PART = 1_000_000
#: Size of the rows that a task packs at a time. More rows pack tighter.
PACKED_AT_ONCE = 128 * 2**20
#: Days since 1970 that stand for no time: before every time there is, as NULL sorts first.
NO_TIME = -106_751_990


def file_name(table: str, as_of: _dt.datetime | str) -> str:
    """``{table}_{yyyyMMdd_HHmm}.csv``."""
    t = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return f"{table}_{t.strftime('%Y%m%d_%H%M')}.csv"


def in_time_order(df: DataFrame, time: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """The rows of ``df`` sorted by the TIMESTAMP_NTZ column ``time`` across partitions, NULL first.

    The order is that of ``df.orderBy(time)``. Each partition gets a span of time,
    and rows go there in compressed columns instead of one by one: tokens and names
    make up most of a row and take less than half the space that way. Rows of one
    time may be spread over several partitions, so a bulk import does not land in one.
    What runs in tasks is defined inside, so that executors need not have this library.
    """
    parts = df.count() // rows_per_part + 1
    since_1970 = F.coalesce(F.col(time) - F.lit("1970-01-01").cast("timestamp_ntz"), F.lit(_dt.timedelta(days=NO_TIME)))
    shares = [i / parts for i in range(1, parts)]
    found = df.agg(F.percentile_approx(since_1970, shares, max(10_000, 20 * parts))).first()[0] if shares else None
    cuts = pa.array(found or [], pa.duration("us")).cast("int64").to_numpy()
    # Of several equal cuts, each takes its share of the rows of that time.
    first, last = np.searchsorted(cuts, cuts, "left"), np.searchsorted(cuts, cuts, "right")
    taken = (np.arange(len(cuts)) + 1 - first) / (last - first)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """The rows of ``batches`` in tables of about ``PACKED_AT_ONCE`` bytes."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= PACKED_AT_ONCE:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def packed(rows: pa.Table) -> bytes:
        """``rows`` as Parquet, with encodings that suit rows sorted by time: numbers as steps, repeated names once."""
        texts = [f.name for f in rows.schema if pa.types.is_string(f.type)]
        repeated = [c for c in texts if 2 * pc.count_distinct(rows[c]).as_py() < len(rows)]
        encodings = {c: "DELTA_BYTE_ARRAY" for c in texts if c not in repeated} | {
            f.name: "DELTA_BINARY_PACKED" for f in rows.schema if pa.types.is_integer(f.type) or pa.types.is_timestamp(f.type)
        }
        sink = pa.BufferOutputStream()
        pq.write_table(rows, sink, compression="zstd", use_dictionary=repeated, column_encoding=encodings,
                       write_statistics=False, store_schema=False)
        return sink.getvalue().to_pybytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches):
            times = rows[time].cast("int64").fill_null(NO_TIME * 86_400_000_000).to_numpy()
            order = np.argsort(times, kind="stable")
            rows, times = rows.take(order), times[order]
            before, after = np.searchsorted(times, cuts, "left"), np.searchsorted(times, cuts, "right")
            ends = [*(before + ((after - before) * taken).astype("int64")), len(times)]
            spans = {i: packed(rows.slice(a, b - a)) for i, (a, b) in enumerate(zip([0, *ends], ends)) if a < b}
            yield pa.record_batch({"part": pa.array(spans.keys(), "int32"), "rows": pa.array(spans.values(), "binary")})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch["rows"]:
                yield from pq.read_table(pa.BufferReader(span.as_buffer())).to_batches()

    spread = df.mapInArrow(pack, "part int, rows binary").repartitionById(parts, "part")
    return spread.mapInArrow(unpack, df.schema).sortWithinPartitions(time)


def write_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Write ``df`` sorted by ``order`` as CSV with header; the order holds across part files."""
    by_time = len(order) == 1 and isinstance(df.schema[order[0]].dataType, TimestampNTZType)
    rows = in_time_order(df, *order) if by_time else df.orderBy(*order)
    writer = rows.write.mode("errorifexists").option("emptyValue", '""')
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an export back with the table's schema."""
    schema = SCHEMAS[table]
    reader = spark.read.schema(schema).option("multiLine", "true").option("emptyValue", EMPTY_MARKER)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    cols = [
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def fingerprint(df: DataFrame) -> tuple:
    """Order-independent fingerprint of a table as a multiset of rows: count and two hash sums.

    Each row is hashed over its values and a NULL flag per column (so NULL and
    an empty string differ, and so do NULLs in different columns); the sums are
    exact decimals. One pass, no shuffle beyond a single-row aggregate.
    """
    flags = [F.col(c).isNull() for c in df.columns]
    values = [F.col(c) for c in df.columns]
    h1 = F.xxhash64(*values, *flags).cast("decimal(38,0)")
    h2 = F.hash(*flags, *values).cast("decimal(38,0)")
    row = df.agg(F.count("*"), F.sum(h1), F.sum(h2)).first()
    return tuple(row)


def same_rows(original: DataFrame, restored: DataFrame) -> bool:
    """True when both tables hold the same rows, repeats included, ignoring order."""
    return fingerprint(original) == fingerprint(restored.select(*original.columns))
