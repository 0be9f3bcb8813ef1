"""Value counts of a stored table's columns, kept beside the table.

Finding out which new column replaced a lost one takes the shares of values in the landed trips, not the trips. The
counts add up over loads, so each load is read for them once, and every later question reads the counts alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftguard.operators.drift import SavedValues, TableValues, canonical_type, columns_by_lower
from driftguard.schema import STAGING_READS
from driftguard.sources.warehouse import Warehouse


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name``, ``value`` as text and ``n`` for the non-null values of those ``columns`` that ``df`` has, in one pass."""
    stored = columns_by_lower(df)
    found = [stored[name.lower()] for name in columns if name.lower() in stored]
    if not found:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    cells = [F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").cast(canonical_type(kind)).cast("string").alias("value")) for name, kind in found]
    values = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where(F.col("value").isNotNull())
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def column_values(warehouse: Warehouse, table: str, columns: Sequence[str] = STAGING_READS) -> SavedValues | TableValues:
    """The values of a stored table's ``columns``, from counts saved beside it.

    Loads appended since the last call are counted first, together and by one job. A table that was replaced, or whose
    columns were renamed, or asked for other columns is counted anew. One caller at a time may add counts. A table
    stored by partitions can lose rows again, so its values are counted from its rows.
    """
    if warehouse.is_partitioned(table):
        return TableValues(warehouse.read(table))
    stored = warehouse.read(table)
    names = columns_by_lower(stored)
    layout = [warehouse.current_version(table), *stored.columns, *sorted(name.lower() for name in columns)]
    form = hashlib.sha256("\n".join(layout).encode()).hexdigest()[:16]
    counts = f"column_counts.{table}"
    counted = warehouse.manifest_entries(counts, prefix=f"{form}-")
    new = [name for name in warehouse.segment_names(table) if name not in counted]
    if new:
        rows = count_values(warehouse.read_segments(table, new), columns).select(F.lit(form).alias("form"), "*")
        warehouse.append(rows, counts, segment=f"{form}-{hashlib.sha256(' '.join(new).encode()).hexdigest()[:16]}", manifest=new)
    kinds = dict(names[name.lower()] for name in columns if name.lower() in names)
    return SavedValues(kinds, warehouse.read(counts).where(F.col("form") == form).drop("form"))
