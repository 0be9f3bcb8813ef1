"""Time predicates and month arithmetic for run windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ts(value: str | dt.date | dt.datetime) -> dt.datetime:
    """A run bound as a naive datetime; accepts 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS', date or datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal, so comparisons with timestamp_ntz columns need no cast and push down."""
    return F.lit(parse_ts(value)).cast("timestamp_ntz")


def in_window(c: str | Column, start, end) -> Column:
    """Half-open window ``start <= c < end``. NULL is outside every window."""
    col = F.col(c) if isinstance(c, str) else c
    return (col >= ts_lit(start)) & (col < ts_lit(end))


def month_start(c: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col.cast("date"), "month")


def month_starts(start, end) -> list[dt.date]:
    """Months of a run: start's month, then one month later, and so on while before ``end``.

    A run parameter, not data: a six-month run has six entries.
    """
    lo, hi = parse_ts(start), parse_ts(end)
    months = []
    year, month = lo.year, lo.month
    current = dt.datetime(year, month, 1)
    while current < hi:
        months.append(current.date())
        month += 1
        if month == 13:
            year, month = year + 1, 1
        current = dt.datetime(year, month, 1)
    return months


def whole_days(start, end) -> tuple[dt.datetime, dt.datetime]:
    """The window widened to whole days."""
    lo, hi = parse_ts(start), parse_ts(end)
    first, last = (dt.datetime(t.year, t.month, t.day) for t in (lo, hi))
    return first, last if last == hi else last + dt.timedelta(days=1)


def run_months(start, end) -> list[dt.date]:
    """Months that a run from ``start`` to ``end`` loads: that of ``start``, of one month later, and so on while that
    time is before ``end``. A run from 15 January to 10 February loads January alone."""
    lo, hi = parse_ts(start), parse_ts(end)
    months = month_starts(start, end)
    return months if len(months) < 2 or (hi.day, hi.time()) > (lo.day, lo.time()) or hi == parse_ts(hi.date().replace(day=1)) else months[:-1]


def second_text(c: str | Column) -> Column:
    """A zone-less timestamp as 'YYYY-MM-DD HH:MM:SS' (fractions dropped), independent of the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col.cast("timestamp_ntz").cast("string"), 1, 19)
