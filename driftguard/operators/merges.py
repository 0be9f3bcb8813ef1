"""Incremental writes expressed as DataFrame algebra: upsert, delete-insert and interval replace.

Each returns the new content of the affected part of a table; the caller writes it (see
:meth:`~driftguard.sources.warehouse.Warehouse.overwrite_partitions`), so only touched partitions are
rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftguard.functions.timefns import in_window, month_starts, parse_ts


class DuplicateKeys(ValueError):
    """An update batch carries the same merge key more than once."""


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = term if cond is None else cond & term
    return cond


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeys` when a key (NULLs equal) occurs twice. Counts combine map-side; only
    the first offending key reaches the driver."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).collect()
    if dup:
        raise DuplicateKeys(f"update keys repeat, e.g. {dict(dup[0].asDict())}")


def merge_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key (NULLs equal) is not updated, plus every update. Fails on repeated update keys."""
    assert_unique_keys(updates, keys)
    update_keys = updates.select(*[F.col(k).alias(f"__u_{k}") for k in keys])
    kept = target.join(update_keys, _null_safe_on(target, update_keys, keys, "__u_"), "left_anti")
    return kept.unionByName(updates)


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key does not occur in the batch, plus the whole batch (keys may repeat)."""
    batch_keys = batch.select(*[F.col(k).alias(f"__b_{k}") for k in keys]).distinct()
    kept = target.join(batch_keys, _null_safe_on(target, batch_keys, keys, "__b_"), "left_anti")
    return kept.unionByName(batch)


def interval_months(start, end) -> tuple[list[dt.date], list[dt.date]]:
    """First days of the months ``[start, end)`` touches, and those of them only partly covered."""
    lo, hi = parse_ts(start), parse_ts(end)
    months, partial = [], []
    for month in month_starts(start, end):
        first = dt.datetime(month.year, month.month, 1)
        nxt = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
        months.append(month)
        if first < lo or nxt > hi:
            partial.append(month)
    return months, partial


def interval_replacement(
    target: DataFrame, fresh: DataFrame, ts_column: str, month_column: str, start, end
) -> tuple[DataFrame, list[str]]:
    """New content for the month partitions ``[start, end)`` touches: fresh rows inside the interval plus,
    for partly covered months, the target's rows outside it. Returns the rows and the months in scope (as
    text, so months that get no rows are emptied)."""
    months, partial = interval_months(start, end)
    inside = fresh.where(in_window(ts_column, start, end))
    if partial:
        outside = ~F.coalesce(in_window(ts_column, start, end), F.lit(False))
        keep = target.where(F.col(month_column).isin(partial) & outside)
        inside = inside.unionByName(keep.select(*inside.columns))
    return inside, [m.isoformat() for m in months]
