"""CSV export keeps every value through a round trip, and the manifest counts rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re

import pyarrow.parquet as pq

from pulseboard.plans import changes
from pulseboard.sources import export
from pulseboard.sources.export import file_name, fingerprint, in_time_order, read_csv, same_rows, write_csv
from pulseboard.sources.schemas import SCHEMAS
from pulseboard.sources.storage import write_snapshot


def test_round_trip_keeps_nulls_empties_quotes_and_text(spark, out_dir):
    # Made-up roster rows with the awkward values an export must survive.
    rows = [
        ("Anna", "Nord · Eins", None, True, "t1"),
        ("", "Nord · Eins", "", False, None),
        ('Say "hi"', "A, B", "x@y.z", None, "t3"),
        ("line\nbreak", " lead and trail ", "ä@ö.ü", True, "t4"),
        ("Bär", "Süd · Zwei", "\u0000@x.y", True, "t5"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["participants"])
    path = os.path.join(out_dir, "participants_x.csv")
    write_csv(df, path, ["team", "pseudonym"])
    back = read_csv(spark, path, "participants")
    assert same_rows(df, back)
    assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, back.collect()), key=str)


def test_timestamps_keep_microseconds(spark, out_dir):
    rows = [(1, dt.datetime(2024, 12, 30, 23, 59, 59, 123456), "a", "T", 3, "passt", 3), (2, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["responses"])
    path = os.path.join(out_dir, "responses_x.csv")
    write_csv(df, path, ["submitted_at"])
    assert same_rows(df, read_csv(spark, path, "responses"))


def test_manifest(spark, sf0001, out_dir):
    manifest = {r["table_name"]: (r["file_name"], r["rows"]) for r in changes.export_tables(spark, sf0001, out_dir).collect()}
    assert set(manifest) == {"responses", "participants", "registrations", "reminder_log", "teams"}
    for name, (fname, rows) in manifest.items():
        assert fname == f"{name}_20250113_0000.csv" == file_name(name, "2025-01-13 00:00:00")
        assert rows == spark.read.parquet(f"{sf0001}/{name}.parquet").count()


def test_export_keeps_row_order(spark, sf0001, out_dir):
    changes.export_tables(spark, sf0001, out_dir)
    run = os.path.join(out_dir, "export_tables", os.listdir(os.path.join(out_dir, "export_tables"))[0])
    folder = os.path.join(run, "responses_20250113_0000.csv")
    parts = sorted(p for p in os.listdir(folder) if p.endswith(".csv"))
    times = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as fh:
            next(fh)
            times += [line.split(",")[1] for line in fh if line.strip()]
    present = [t for t in times if t]
    assert present == sorted(present)


def test_time_order_moves_packed_rows_and_spreads_equal_times(spark, out_dir):
    # Made-up answers: some without a time, many of one bulk import, and some before 1970 or with odd text.
    start, bulk = dt.datetime(1969, 12, 31, 23), dt.datetime(2024, 5, 6, 7, 8, 9, 10)
    times = [None] * 5 + [start + dt.timedelta(hours=i, microseconds=i) for i in range(40)] + [bulk] * 60
    texts = [None, "", "a,\"b\"\n", "ä · ö", "\u0000"]
    rows = [(i * 7919 % 105, t, texts[i % 5], f"T{i % 3}", i % 6 or None, "passt", 3) for i, t in enumerate(times)]
    df = spark.createDataFrame(sorted(rows), SCHEMAS["responses"]).repartition(3)
    ordered = in_time_order(df, "submitted_at", rows_per_part=10)
    parts = ordered.rdd.glom().collect()
    got = [tuple(r) for part in parts for r in part]
    assert [r[1] for r in got] == times
    assert sorted(got) == sorted(rows)
    assert len(parts) == 11 and max(map(len, parts)) <= 30
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    sent = plan[plan.index("Exchange"):].splitlines()[1]
    assert "MapInArrow pack" in sent and re.search(r"\[part#\d+, rows#\d+\]", sent)


def test_tables_in_time_order_are_exported_packed(spark, out_dir, monkeypatch):
    sorted_by = []
    monkeypatch.setattr(export, "in_time_order", lambda df, time: sorted_by.append(time) or in_time_order(df, time, 2))
    for n in (0, 9):
        df = spark.createDataFrame([(dt.datetime(2025, 1, 9 - i), "T", i) for i in range(n)], SCHEMAS["reminder_log"])
        write_csv(df, f"{out_dir}/{n}", ["sent_at"])
        assert same_rows(df, read_csv(spark, f"{out_dir}/{n}", "reminder_log"))
    assert sorted_by == ["sent_at", "sent_at"]
    assert len(glob.glob(f"{out_dir}/9/part-*.csv")) > 1


def test_fingerprint_tells_null_from_empty_and_repeats(spark):
    a = spark.createDataFrame([("x", None), ("", "y")], "a string, b string")
    b = spark.createDataFrame([("x", ""), (None, "y")], "a string, b string")
    c = spark.createDataFrame([(None, "x"), ("", "y")], "a string, b string")
    twice = a.unionByName(a)
    assert fingerprint(a) != fingerprint(b)
    assert fingerprint(a) != fingerprint(c)
    assert fingerprint(twice) != fingerprint(a)
    assert fingerprint(a) == fingerprint(a.orderBy("b"))


def test_snapshot_of_large_rows_holds_few_at_a_time(spark, out_dir):
    rows = write_snapshot(spark.range(50, numPartitions=1), f"{out_dir}/rows", rows_in_memory=4)
    groups = [pq.ParquetFile(f).metadata for f in glob.glob(f"{out_dir}/rows/*.parquet")]
    assert rows.count() == 50
    assert max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) <= 4
