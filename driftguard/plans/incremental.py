"""Incremental maintenance of the stored staging and report tables.

Both tables are stored partitioned by pickup month. An upsert or delete-insert only rewrites the months
its batch touches (a trip id embeds the pickup second, so every row it can match lies in the same month),
and an interval refresh only rewrites the interval's months, keeping the rows of a partly covered month
that fall outside the interval; all other partitions stay as stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftguard.functions.timefns import month_start, month_starts, parse_ts, whole_days
from driftguard.operators.merges import delete_insert, interval_replacement, merge_upsert
from driftguard.operators.reports import daily_counts_and_revenue
from driftguard.plans.common import inputs, store
from driftguard.plans.staging import (
    DEFAULT_END,
    DEFAULT_START,
    counts_report_sql,
    name_payments,
    staged_trips,
    staging_rows,
    staging_sql,
)
from driftguard.schema import REPORT_ASSET, REPORT_KEY, STAGING_ASSET, STAGING_NAMES
from driftguard.sources.warehouse import Warehouse

STAGING_PARTITION = "__pickup_month"
REPORT_PARTITION = "__pickup_month"
MERGE_KEY = ["trip_id", "passenger_count"]


def _ts(value):
    return F.lit(parse_ts(value)).cast("timestamp_ntz")


def partitioned_staging(rows: DataFrame) -> DataFrame:
    return rows.withColumn(STAGING_PARTITION, month_start("pickup_datetime"))


def partitioned_report(rows: DataFrame) -> DataFrame:
    return rows.withColumn(REPORT_PARTITION, month_start("pickup_date"))


def stage(landed: DataFrame, lookup: DataFrame, start, end) -> DataFrame:
    return partitioned_staging(staging_rows(staged_trips(landed, start, end), lookup))


def counts_report(landed: DataFrame, lookup: DataFrame, start, end) -> DataFrame:
    named = name_payments(staged_trips(landed, start, end), lookup)
    return partitioned_report(
        daily_counts_and_revenue(named, ["taxi_type", "payment_type_name"]).select(*REPORT_KEY, "trip_count", "total_amount")
    )


_BEFORE_APRIL = "(SELECT * FROM trips_landed WHERE extracted_at < TIMESTAMP '2024-04-01 00:00:00')"
_FROM_APRIL = "(SELECT * FROM trips_landed WHERE extracted_at >= TIMESTAMP '2024-04-01 00:00:00')"
_BEFORE_APRIL_10 = "(SELECT * FROM trips_landed WHERE extracted_at < TIMESTAMP '2024-04-10 00:00:00')"

MERGE_UPSERT_STAGING_SQL = f"""
WITH target AS ({staging_sql(_BEFORE_APRIL)}), updates AS ({staging_sql(_FROM_APRIL)})
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM updates u WHERE u.trip_id = t.trip_id AND u.passenger_count IS NOT DISTINCT FROM t.passenger_count)
UNION ALL SELECT * FROM updates
"""

DELETE_INSERT_STAGING_SQL = f"""
WITH target AS ({staging_sql(_BEFORE_APRIL)}), batch AS ({staging_sql(_FROM_APRIL)})
SELECT * FROM target WHERE trip_id NOT IN (SELECT trip_id FROM batch)
UNION ALL SELECT * FROM batch
"""

TIME_INTERVAL_REPLACE_STAGING_SQL = f"""
WITH target AS ({staging_sql(_BEFORE_APRIL_10)}), fresh AS ({staging_sql("trips_landed")})
SELECT * FROM target WHERE NOT (pickup_datetime >= TIMESTAMP '2024-02-01' AND pickup_datetime < TIMESTAMP '2024-04-01')
UNION ALL
SELECT * FROM fresh WHERE pickup_datetime >= TIMESTAMP '2024-02-01' AND pickup_datetime < TIMESTAMP '2024-04-01'
"""

TIME_INTERVAL_REPLACE_REPORT_SQL = f"""
WITH target AS ({counts_report_sql(_BEFORE_APRIL_10)}), fresh AS ({counts_report_sql("trips_landed")})
SELECT * FROM target WHERE NOT (pickup_date >= DATE '2024-02-01' AND pickup_date < DATE '2024-04-01')
UNION ALL
SELECT * FROM fresh WHERE pickup_date >= DATE '2024-02-01' AND pickup_date < DATE '2024-04-01'
"""

BACKFILL_MONTHS_ITERATIVELY_SQL = counts_report_sql("trips_landed")


def _affected(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Stored trips of the months the batch touches; the files of other months are not opened. Months are few: the
    list is bounded by the calendar."""
    months = [str(row[0]) for row in batch.select(STAGING_PARTITION).distinct().collect()]
    return warehouse.read_partitions(STAGING_ASSET, months)


def upsert_staging(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert staged trips by (trip_id, passenger_count); fails without writing on repeated update keys.

    The updates are read more than once (their months, the key check, the merge), so they are persisted meanwhile; a lost
    executor's cached blocks are recomputed from their lineage."""
    updates = updates.persist()
    try:
        merged = merge_upsert(_affected(warehouse, updates), updates, MERGE_KEY)
        return warehouse.overwrite_partitions(merged, STAGING_ASSET, STAGING_PARTITION)
    finally:
        updates.unpersist()


def delete_insert_staged(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Delete every stored trip whose id is in the batch, then insert the whole batch."""
    batch = batch.persist()
    try:
        result = delete_insert(_affected(warehouse, batch), batch, ["trip_id"])
        return warehouse.overwrite_partitions(result, STAGING_ASSET, STAGING_PARTITION)
    finally:
        batch.unpersist()


def merge_upsert_staging(
    spark: SparkSession,
    tables_dir: str,
    cutoff="2024-04-01 00:00:00",
    start=DEFAULT_START,
    end=DEFAULT_END,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stage the loads before ``cutoff`` as the existing table, then upsert the trips staged from the later
    loads: matching (trip_id, passenger_count) rows are replaced, new ones inserted, the rest kept."""
    t = inputs(spark, tables_dir)
    wh = store(spark, warehouse, "merge")
    landed, lookup = t.trips_landed, t.payment_lookup
    wh.replace(stage(landed.where(F.col("extracted_at") < _ts(cutoff)), lookup, start, end), STAGING_ASSET, STAGING_PARTITION)
    updates = stage(landed.where(F.col("extracted_at") >= _ts(cutoff)), lookup, start, end)
    return upsert_staging(wh, updates).select(*STAGING_NAMES)


def delete_insert_staging(
    spark: SparkSession,
    tables_dir: str,
    cutoff="2024-04-01 00:00:00",
    start=DEFAULT_START,
    end=DEFAULT_END,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stage the loads before ``cutoff``, then apply the batch staged from later loads: delete every stored
    trip whose id is in the batch and insert the whole batch."""
    t = inputs(spark, tables_dir)
    wh = store(spark, warehouse, "delete-insert")
    landed, lookup = t.trips_landed, t.payment_lookup
    wh.replace(stage(landed.where(F.col("extracted_at") < _ts(cutoff)), lookup, start, end), STAGING_ASSET, STAGING_PARTITION)
    batch = stage(landed.where(F.col("extracted_at") >= _ts(cutoff)), lookup, start, end)
    return delete_insert_staged(wh, batch).select(*STAGING_NAMES)


def replace_staging_interval(warehouse: Warehouse, fresh: DataFrame, start, end) -> DataFrame:
    target = warehouse.read(STAGING_ASSET, keep_hidden=True)
    rows, scope = interval_replacement(target, fresh, "pickup_datetime", STAGING_PARTITION, start, end)
    return warehouse.overwrite_partitions(rows, STAGING_ASSET, STAGING_PARTITION, scope)


def replace_report_interval(warehouse: Warehouse, fresh: DataFrame, start, end) -> DataFrame:
    target = warehouse.read(REPORT_ASSET, keep_hidden=True)
    rows, scope = interval_replacement(target, fresh, "pickup_date", REPORT_PARTITION, start, end)
    return warehouse.overwrite_partitions(rows, REPORT_ASSET, REPORT_PARTITION, scope)


def time_interval_replace_staging(
    spark: SparkSession,
    tables_dir: str,
    cutoff="2024-04-10 00:00:00",
    interval=("2024-02-01", "2024-04-01"),
    start=DEFAULT_START,
    end=DEFAULT_END,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stage the loads before ``cutoff``, then refresh one pickup-time interval from all loads: its staged
    trips are deleted and freshly staged ones inserted; other times are untouched. Repeating it changes
    nothing."""
    t = inputs(spark, tables_dir)
    wh = store(spark, warehouse, "interval-staging")
    landed, lookup = t.trips_landed, t.payment_lookup
    wh.replace(stage(landed.where(F.col("extracted_at") < _ts(cutoff)), lookup, start, end), STAGING_ASSET, STAGING_PARTITION)
    # Pickup time is part of the trip key, so staging the interval alone equals staging everything and
    # keeping the interval.
    fresh = stage(landed, lookup, *interval)
    return replace_staging_interval(wh, fresh, *interval).select(*STAGING_NAMES)


def time_interval_replace_report(
    spark: SparkSession,
    tables_dir: str,
    cutoff="2024-04-10 00:00:00",
    interval=("2024-02-01", "2024-04-01"),
    start=DEFAULT_START,
    end=DEFAULT_END,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the report from the loads before ``cutoff``, then refresh one date interval from all loads:
    its rows are deleted (days left without trips are cleared) and rebuilt ones inserted. The report has whole days, so
    an interval that begins or ends within a day refreshes all of that day."""
    interval = whole_days(*interval)
    t = inputs(spark, tables_dir)
    wh = store(spark, warehouse, "interval-report")
    landed, lookup = t.trips_landed, t.payment_lookup
    wh.replace(counts_report(landed.where(F.col("extracted_at") < _ts(cutoff)), lookup, start, end), REPORT_ASSET, REPORT_PARTITION)
    fresh = counts_report(landed, lookup, *interval)
    return replace_report_interval(wh, fresh, *interval).select(*REPORT_KEY, "trip_count", "total_amount")


def backfill_months(
    spark: SparkSession, landed: DataFrame, lookup: DataFrame, start, end, warehouse: Warehouse, run: str | None = None
) -> DataFrame:
    """Replace the report's dates from ``start`` to ``end`` month by month, in order.

    Finished months are recorded under the name of the ``run``, so that a restart under the same name goes on after
    the last of them. Another run, or one without a name, does all its months."""
    run = run or uuid.uuid4().hex
    if not warehouse.exists(REPORT_ASSET):
        empty = spark.createDataFrame(
            [], "pickup_date date, taxi_type string, payment_type_name string, trip_count bigint, total_amount double"
        )
        empty = partitioned_report(empty)
        warehouse.replace(empty, REPORT_ASSET, REPORT_PARTITION)
    done = warehouse.done_steps(REPORT_ASSET)
    months = month_starts(start, end)
    for i, month in enumerate(months):
        if f"backfill-{run}-{month.isoformat()}" in done:
            continue
        first = max(parse_ts(month), parse_ts(start))
        last = parse_ts(months[i + 1]) if i + 1 < len(months) else parse_ts(end)
        replace_report_interval(warehouse, counts_report(landed, lookup, first, last), *whole_days(first, last))
        warehouse.mark_done(REPORT_ASSET, f"backfill-{run}-{month.isoformat()}")
    return warehouse.read(REPORT_ASSET)


def backfill_months_iteratively(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the report one month at a time."""
    t = inputs(spark, tables_dir)
    wh = store(spark, warehouse, "backfill")
    return backfill_months(spark, t.trips_landed, t.payment_lookup, start, end, wh).select(
        *REPORT_KEY, "trip_count", "total_amount"
    )
