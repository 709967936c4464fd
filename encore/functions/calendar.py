"""Calendar arithmetic on zone-less timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _time_of_day(ts: Column) -> Column:
    """Interval from midnight to `ts` (zone-less)."""
    return ts - ts.cast("date").cast("timestamp_ntz")


def complete_months(start: str | Column, end: str | Column) -> Column:
    """Whole months from `start` to `end`.

    The calendar month difference, less one when the (day of month, time of
    day) of `end` is before that of `start`; 31 January to 29 February is 0.
    Works on timestamp_ntz or date columns without any time-zone round trip.
    """
    a, b = _c(start), _c(end)
    if_ts_a = a.cast("timestamp_ntz")
    if_ts_b = b.cast("timestamp_ntz")
    raw = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
    earlier = F.struct(F.dayofmonth(b).alias("d"), _time_of_day(if_ts_b).alias("t")) < F.struct(
        F.dayofmonth(a).alias("d"), _time_of_day(if_ts_a).alias("t")
    )
    return (raw - F.when(earlier, 1).otherwise(0)).cast("bigint")


def add_months_ts(ts: str | Column, months: int) -> Column:
    """Timestamp plus whole months, keeping the time of day and clamping the
    day to the end of a shorter month."""
    return _c(ts) + F.make_ym_interval(F.lit(0), F.lit(months))


def plus_one_year(day: str | Column) -> Column:
    """Date plus one year; 29 February goes to 28 February."""
    return F.add_months(_c(day), 12)
