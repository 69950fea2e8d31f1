"""Column functions on small hand-made rows, including the boundary cases of each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.functions import (
    company_of,
    company_prefix,
    is_reserved_team,
    is_valid_email,
    is_valid_name,
    iso_week_label,
    pseudonymize,
    strip_ws,
    week_label,
    week_start,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_removes_every_unicode_whitespace(spark):
    ws = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
    assert one(spark, strip_ws, ws + "a b" + ws) == "a b"
    assert one(spark, strip_ws, "\u200b x") == "\u200b x"  # zero-width space is not whitespace


@pytest.mark.parametrize(
    "name,ok",
    [
        ("Bär-1", True), ("a" * 60, True), ("  Nord · Eins  ", True), ("a\xa0b", True),
        ("José", False), ("a_b", False), ("a" * 61, False), ("   ", False), ("", False), (None, False),
        ("Neu&Co", False), ("x.y", False), ("Wolf 😀", False), ("Å", False),
    ],
)
def test_name_rule(spark, name, ok):
    assert one(spark, is_valid_name, name) is ok


@pytest.mark.parametrize(
    "email,ok",
    [
        ("a@b.c", True), ("<x>@b.c", True), (" A.B@Example.ORG ", True), ("a@b.c.d", True),
        ("a@b", False), ("a b@c.d", False), ("a@@b.c", False), ("@b.c", False), ("a@.c", False),
        ("a@b.", False), (None, False), ("", False),
    ],
)
def test_email_rule(spark, email, ok):
    assert one(spark, is_valid_email, email) is ok


def test_pseudonym_hash_matches_known_value(spark):
    df = spark.createDataFrame([("Tapferer Bär", "Nord · Eins"), (" Tapferer Bär\u3000", "Nord · Eins\xa0")], "p string, t string")
    got = [r[0] for r in df.select(pseudonymize("p", "t")).collect()]
    assert got == ["759bc21b852e085056369264b384e0c96bcc1d3f0024aa50097828942a5de3ce"] * 2


def test_company_prefix_and_fallback(spark):
    df = spark.createDataFrame([("A · B · C",), ("A·B",), (" X  ·  Y",), ("Solo",)], "t string")
    rows = df.select(company_prefix("t"), company_of("t")).collect()
    assert [tuple(r) for r in rows] == [("A", "A"), (None, "Andere"), ("X", "X"), (None, "Andere")]


def test_reserved_team(spark):
    assert one(spark, is_reserved_team, " demo-team ") is True
    assert one(spark, is_reserved_team, "DEMO-TEAM") is True
    assert one(spark, is_reserved_team, "Demo-Team 2") is False
    assert one(spark, is_reserved_team, None) is False


@pytest.mark.parametrize(
    "ts,monday,label,iso",
    [
        (dt.datetime(2024, 12, 30, 8), dt.date(2024, 12, 30), "2024-KW01", "2025-KW01"),
        (dt.datetime(2021, 1, 1, 8), dt.date(2020, 12, 28), "2021-KW53", "2020-KW53"),
        (dt.datetime(2023, 1, 1, 8), dt.date(2022, 12, 26), "2023-KW52", "2022-KW52"),
        (dt.datetime(2024, 1, 7, 23, 59, 59), dt.date(2024, 1, 1), "2024-KW01", "2024-KW01"),
        (dt.datetime(2024, 1, 8, 0, 0, 0), dt.date(2024, 1, 8), "2024-KW02", "2024-KW02"),
    ],
)
def test_weeks_and_labels(spark, ts, monday, label, iso):
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    r = df.select(week_start("t"), week_label("t"), iso_week_label("t")).first()
    assert tuple(r) == (monday, label, iso)
