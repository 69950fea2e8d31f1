"""Calendar weeks: Monday-start buckets and the heatmap's week labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts: Column | str) -> Column:
    """Monday on or before the date of ``ts``, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "week")


def iso_year(ts: Column | str) -> Column:
    """ISO week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_start(ts), 3))


def _week_number(ts: Column) -> Column:
    return F.lpad(F.weekofyear(ts).cast("string"), 2, "0")


def week_label(ts: Column | str) -> Column:
    """Heatmap label: calendar year + '-KW' + two-digit ISO week.

    This pairs the calendar year with the ISO week, so late-December days of ISO
    week 1 carry the old year (2024-12-30 gives 2024-KW01); ``iso_week_label``
    is the corrected form.
    """
    t = _col(ts)
    return F.concat(F.year(t).cast("string"), F.lit("-KW"), _week_number(t))


def iso_week_label(ts: Column | str) -> Column:
    """ISO year + '-KW' + two-digit ISO week (2024-12-30 gives 2025-KW01)."""
    t = _col(ts)
    return F.concat(iso_year(t).cast("string"), F.lit("-KW"), _week_number(t))


def ntz_literal(moment) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime`` (or ISO text), independent of any time zone.

    ``F.lit(datetime)`` goes through the Python process's local zone and the
    session zone, which shifts wall-clock times when they differ; casting the
    ISO text does not.
    """
    text = moment if isinstance(moment, str) else moment.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def distinct_weeks(df) -> list:
    """The distinct ``week_start`` dates in ``df``, in order; the calendar bounds their number."""
    return sorted(r[0] for r in df.where(F.col("week_start").isNotNull()).select("week_start").distinct().collect())


def in_weeks(responses, mondays: list):
    """Keep rows submitted in the weeks that start on ``mondays`` (sorted dates).

    Weeks in a row become one literal time range, which reaches the Parquet scan;
    a ``week_start`` partition column is filtered as well.
    """
    import datetime as _dt

    ranges: list[list] = []
    for monday in mondays:
        start = _dt.datetime.combine(monday, _dt.time())
        if not ranges or ranges[-1][1] != start:
            ranges.append([start, start])
        ranges[-1][1] = start + _dt.timedelta(days=7)
    at, wanted = F.col("submitted_at"), F.lit(False)
    for start, end in ranges:
        wanted = wanted | ((at >= ntz_literal(start)) & (at < ntz_literal(end)))
    if "week_start" in responses.columns:
        responses = responses.where(F.col("week_start").isin(mondays))
    return responses.where(wanted)


def prune_weeks(df, start=None, end=None, column: str = "week_start"):
    """Add partition filters for a time range when ``df`` carries a Monday ``week_start`` partition column.

    History stored partitioned by week (see ``sources.storage.write_by_week``)
    is pruned only by filters on the partition column itself, so time-range
    filters on ``submitted_at`` also filter the weeks that can hold the range:
    from the Monday of ``start`` up to and including the week of ``end``
    (an exclusive bound). Without such a column ``df`` is returned unchanged.
    """
    import datetime as _dt

    if column not in df.columns:
        return df

    def monday(moment):
        t = _dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment
        d = t.date() if isinstance(t, _dt.datetime) else t
        return d - _dt.timedelta(days=d.weekday())

    if start is not None:
        df = df.where(F.col(column) >= F.lit(monday(start)))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(monday(end)))
    return df
