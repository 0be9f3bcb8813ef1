"""Staging: the clean, deduplicated trips of a pickup window.

Order matters and is kept: the window and vendor filters run first (a newer version with no vendor does
not hide an older one), then only the newest version of each trip is kept, and only then are negative or
missing amounts dropped (an invalid newest version removes the trip; the older version never returns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftguard.functions.timefns import in_window
from driftguard.functions.trip_hash import trip_hash
from driftguard.operators.lookup import lookup_left_join
from driftguard.operators.versions import latest_versions
from driftguard.schema import (
    LANDED_COLUMNS,
    NON_NEGATIVE_AMOUNTS,
    STAGING_NAMES,
    STAGING_READS,
    TRIP_KEY,
    UNKNOWN_PAYMENT,
    VERSION_ORDER,
    type_name,
)

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-07-01"


class BatchBlocked(RuntimeError):
    """A batch lacks or retypes a column that staging reads."""


def require_staging_columns(landed: DataFrame) -> DataFrame:
    """``landed`` itself, if every column that staging reads is there in its declared type; otherwise raises
    :class:`BatchBlocked`. Only the schema is looked at, so the gate costs no job and closes before anything is
    written. Names compare without regard to case."""
    stored = {field.name.lower(): type_name(field.dataType) for field in landed.schema}
    changed = [f"{name} is {stored.get(name, 'missing')}" for name, kind in LANDED_COLUMNS if name in STAGING_READS and stored.get(name) != kind]
    if changed:
        raise BatchBlocked(f"batch cannot be staged: {', '.join(changed)}")
    return landed


def window_rows(landed: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Landed rows picked up in ``[start, end)``; both bounds reach the Parquet scan as pushed filters."""
    return landed.where(in_window("pickup_datetime", start, end))


def valid_amounts() -> F.Column:
    cond = None
    for c in NON_NEGATIVE_AMOUNTS:
        term = F.coalesce(F.col(c) >= 0, F.lit(False))
        cond = term if cond is None else cond & term
    return cond


def staged_trips(landed: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The staged trips of a window, with every landed column: window and vendor filters, the newest
    version per trip, then the amount filter. A batch whose schema drifted is refused."""
    candidates = window_rows(require_staging_columns(landed), start, end).where(F.col("vendor_id").isNotNull())
    newest = latest_versions(candidates, TRIP_KEY, VERSION_ORDER)
    return newest.where(valid_amounts())


def name_payments(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds payment_type_name from the lookup; unmatched and NULL codes become 'unknown'."""
    return lookup_left_join(
        trips,
        lookup,
        key="payment_type",
        dim_key="payment_type_id",
        label="payment_type_name",
        dim_label="payment_type_name",
        default=UNKNOWN_PAYMENT,
    )


def staging_rows(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged trips in the staging table's layout: trip hash, payment name, and the staging columns."""
    named = name_payments(trips, lookup).withColumn("trip_id", trip_hash())
    return named.select(*STAGING_NAMES)


def staging_sql(source: str, lo: str = "2024-01-01 00:00:00", hi: str = "2024-07-01 00:00:00") -> str:
    """SQL (DuckDB dialect) of the staging rows built from ``source``; used to cross-check the jobs."""
    return f"""
SELECT upper(to_hex(md5(coalesce(taxi_type, '') || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
         || coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '') || coalesce(CAST(pu_location_id AS VARCHAR), '')
         || coalesce(CAST(do_location_id AS VARCHAR), '')))) AS trip_id,
       taxi_type, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, payment_type,
       coalesce(l.payment_type_name, 'unknown') AS payment_type_name, fare_amount, total_amount
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, passenger_count
      ORDER BY extracted_at DESC, total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST,
               trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST) AS version_rank
    FROM {source}
    WHERE pickup_datetime >= TIMESTAMP '{lo}' AND pickup_datetime < TIMESTAMP '{hi}' AND vendor_id IS NOT NULL
  ) WHERE version_rank = 1 AND fare_amount >= 0 AND total_amount >= 0 AND trip_distance >= 0
) s LEFT JOIN payment_lookup l ON s.payment_type = l.payment_type_id"""


def counts_report_sql(source: str, lo: str = "2024-01-01 00:00:00", hi: str = "2024-07-01 00:00:00") -> str:
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_name, count(*) AS trip_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM ({staging_sql(source, lo, hi)}) GROUP BY 1, 2, 3"""
