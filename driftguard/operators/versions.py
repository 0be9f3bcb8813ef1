"""Keeping the newest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordering(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order_by]


def latest_versions(df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per ``key`` (NULLs compare equal): the greatest by ``order_by`` (descending, NULL lowest).

    Written as ``row_number() = 1`` over the key, which Spark plans as a WindowGroupLimit: every map task
    first keeps only its own best row per key, so a key with millions of copies ships one row per task
    into the shuffle instead of all of them.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*_ordering(order_by)))
    return df.withColumn("__version_rank", rank).where(F.col("__version_rank") == 1).drop("__version_rank")


def latest_versions_with_count(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], count_name: str = "versions"
) -> DataFrame:
    """Like :func:`latest_versions`, plus ``count_name``: how many rows carried the key.

    Uses one aggregation: the row is the maximum of a struct led by the ordering columns, so both the
    winner and the count are combined map-side before the shuffle and a hot key never lands whole in one
    task. NULL is lowest in struct comparison, matching "NULL lowest".
    """
    others = [c for c in df.columns if c not in key]
    ordering = [f"__o{i}" for i in range(len(order_by))]
    packed = F.struct(
        *[F.col(c).alias(alias) for c, alias in zip(order_by, ordering)],
        *[F.col(c) for c in others],
    )
    agg = df.groupBy(*key).agg(F.max(packed).alias("__best"), F.count(F.lit(1)).alias(count_name))
    return agg.select(*key, *[F.col(f"__best.{c}").alias(c) for c in others], count_name)
