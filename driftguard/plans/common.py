"""Helpers shared by the jobs: reading the input tables and opening a table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftguard.sources.tables import InputTables
from driftguard.sources.warehouse import Warehouse


def inputs(spark: SparkSession, tables_dir: str) -> InputTables:
    return InputTables(spark, tables_dir)


def store(spark: SparkSession, warehouse: Warehouse | None, label: str) -> Warehouse:
    """The given table store, or a fresh one in the session's shared folder."""
    return warehouse if warehouse is not None else Warehouse.fresh(spark, label)


def one_row(df: DataFrame) -> DataFrame:
    """Exactly one row: ``df``'s row (it must have at most one), or all NULLs when it is empty. A global
    aggregate always yields one row, and the maximum of a single value is that value."""
    from pyspark.sql import functions as F

    return df.agg(*[F.max(c).alias(c) for c in df.columns])
