"""Ingestion jobs: land monthly source files in the append-only landed table, load the payment seed,
and run the whole monthly flow from files.

Each source file lands as one named segment of the landed table (``{run time}-{file name}``). A segment
that is already committed is skipped, so a run restarted after a failure appends only the files it had not
landed yet, and a finished run started again appends nothing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftguard.functions.timefns import parse_ts
from driftguard.operators.checks import (
    CheckSpec,
    declared_checks,
    require,
    run_table_checks,
)
from driftguard.operators.reports import daily_gross_revenue, top_revenue_day
from driftguard.plans.common import inputs, store
from driftguard.plans.reporting import DAILY_REPORT_SELECT, replace_staging_and_report
from driftguard.plans.staging import DEFAULT_END, DEFAULT_START, staged_trips, staging_rows
from driftguard.schema import LANDED_ASSET, LOOKUP_ASSET, REPORT_ASSET, STAGING_ASSET
from driftguard.sources import fs
from driftguard.sources.monthly_files import SourceFile, TableFiles, manifest, schema_inventory
from driftguard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_KINDS = ("yellow", "green")
# Run time stamped on records landed by a run unless the caller passes its own.
DEFAULT_RUN_TIME = "2024-08-02 00:00:00"
LANDED_TABLE = LANDED_ASSET
LOOKUP_TABLE = LOOKUP_ASSET
LOAD_LOG_TABLE = "ingestion.load_log"


class NoSourceFiles(RuntimeError):
    """None of the requested source files exists."""


def table_source(spark: SparkSession, tables_dir: str) -> TableFiles:
    """The monthly files held in the yellow_tripdata and green_tripdata tables (by ``source_file``)."""
    t = inputs(spark, tables_dir)
    return TableFiles({"yellow": t.yellow_tripdata, "green": t.green_tripdata})


def load_report_rows(files: Sequence[SourceFile], counts: dict[str, int]) -> list[tuple]:
    return [(f.kind, f.month, f.name, f.name in counts, int(counts.get(f.name, 0))) for f in files]


LOAD_REPORT_DDL = "taxi_type string, year_month string, file_name string, loaded boolean, records bigint"


def check_files(source, files: Sequence[SourceFile]) -> dict[str, int]:
    """Records per existing file; missing files are logged and skipped; fails when none exists."""
    counts = source.record_counts(files)
    missing = [f.name for f in files if f.name not in counts]
    for name in missing:
        log.warning("source file %s is missing; skipped", name)
    if not counts:
        raise NoSourceFiles(f"none of the {len(files)} requested source files exists")
    return counts


def file_load_report(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, kinds: Sequence[str] = DEFAULT_KINDS
) -> DataFrame:
    """For each requested kind and month: the file name, whether it exists and its record count."""
    files = manifest(kinds, start, end)
    counts = check_files(table_source(spark, tables_dir), files)
    return spark.createDataFrame(load_report_rows(files, counts), LOAD_REPORT_DDL)


FILE_LOAD_REPORT_SQL = """
WITH months AS (SELECT strftime(m, '%Y-%m') AS year_month FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m)),
kinds AS (SELECT * FROM (VALUES ('yellow'), ('green')) k(taxi_type)),
files AS (SELECT source_file, count(*) AS n FROM yellow_tripdata GROUP BY 1 UNION ALL SELECT source_file, count(*) FROM green_tripdata GROUP BY 1)
SELECT k.taxi_type, m.year_month, k.taxi_type || '_tripdata_' || m.year_month || '.parquet' AS file_name,
       f.n IS NOT NULL AS loaded, coalesce(f.n, 0) AS records
FROM kinds k CROSS JOIN months m LEFT JOIN files f ON f.source_file = k.taxi_type || '_tripdata_' || m.year_month || '.parquet'
"""


def source_schema_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of each raw source schema with its landed name and type."""
    source = table_source(spark, tables_dir)
    rows = []
    for kind in ("yellow", "green"):
        rows.extend(schema_inventory(kind, source.schema(kind)))
    return spark.createDataFrame(
        rows,
        "source string, ordinal int, source_column string, source_type string, target_column string, target_type string",
    )


def landed_batch(source, files: Sequence[SourceFile], run_time) -> DataFrame:
    """All records of ``files`` in the landed layout, tagged with the run time; each kind is read with its
    own schema and harmonized before the union."""
    batch = None
    for kind in sorted({f.kind for f in files}):
        part = source.landed_batch(kind, [f for f in files if f.kind == kind], parse_ts(run_time))
        batch = part if batch is None else batch.unionByName(part)
    return batch


SOURCE_SCHEMA_INVENTORY_SQL = """
WITH cols AS (
  SELECT CASE table_name WHEN 'yellow_tripdata' THEN 'yellow' ELSE 'green' END AS source, ordinal_position AS ordinal,
         column_name AS source_column,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS source_type,
         CASE WHEN regexp_matches(column_name, '^[a-z]pep_(pickup|dropoff)_datetime$') THEN substr(column_name, 6)
              ELSE lower(regexp_replace(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\\1_\\2', 'g'), '([A-Z])([A-Z][a-z])', '\\1_\\2', 'g'))
         END AS candidate
  FROM information_schema.columns WHERE table_name IN ('yellow_tripdata', 'green_tripdata')
), landed AS (
  SELECT DISTINCT column_name, data_type FROM expected_columns
  WHERE asset = 'ingestion.trips' AND column_name NOT IN ('taxi_type', 'extracted_at')
)
SELECT c.source, CAST(c.ordinal AS INTEGER) AS ordinal, c.source_column, c.source_type,
       l.column_name AS target_column, l.data_type AS target_type
FROM cols c LEFT JOIN landed l ON l.column_name = c.candidate
"""


def record_load_report(warehouse: Warehouse, files, counts: dict[str, int], run_time, landing_now: set[str]) -> None:
    """Append one row per requested file to the load log: whether it exists, its records, and whether
    this attempt lands it (a restarted run lands only what is still missing)."""
    rows = [
        (parse_ts(run_time), kind, month, name, loaded, records, name in landing_now)
        for kind, month, name, loaded, records in load_report_rows(files, counts)
    ]
    report = warehouse.spark.createDataFrame(
        rows,
        "run_time timestamp_ntz, taxi_type string, year_month string, file_name string, loaded boolean, "
        "records bigint, landed_now boolean",
    )
    warehouse.append(report, LOAD_LOG_TABLE)


def ingest_files(
    source,
    warehouse: Warehouse,
    files: Sequence[SourceFile],
    run_time,
    table: str = LANDED_TABLE,
) -> list[str]:
    """Append the existing files of ``files`` not yet landed under ``run_time``; returns those appended.

    All remaining files go out in ONE Spark job (full cluster parallelism across files) as one segment
    whose manifest names them. Files named by committed segments of the same run are skipped, so a
    restarted run resumes and a finished run is a no-op.
    """
    counts = check_files(source, files)
    stamp = parse_ts(run_time).strftime("%Y%m%dT%H%M%S")
    done = warehouse.manifest_entries(table, prefix=f"{stamp}-")
    todo = [f for f in files if f.name in counts and f.name not in done]
    record_load_report(warehouse, files, counts, run_time, {f.name for f in todo})
    if not todo:
        log.info("run %s: every requested file is already landed", stamp)
        return []
    warehouse.append(
        landed_batch(source, todo, run_time),
        table,
        segment=f"{stamp}-{uuid.uuid4().hex[:8]}",
        manifest=[f.name for f in todo],
    )
    log.info("run %s: landed %d files", stamp, len(todo))
    return [f.name for f in todo]


def ingest_monthly_trips(
    spark: SparkSession,
    tables_dir: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    kinds: Sequence[str] = DEFAULT_KINDS,
    run_time=DEFAULT_RUN_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land the monthly files of a date range in the landed table; returns the records this run landed."""
    wh = store(spark, warehouse, "ingest")
    ingest_files(table_source(spark, tables_dir), wh, manifest(kinds, start, end), run_time)
    return wh.read(LANDED_TABLE).where(F.col("extracted_at") == F.lit(parse_ts(run_time)).cast("timestamp_ntz"))


# The landed records of the default run: every record of the yellow and green files of 2024-01 to 2024-06.
LANDED_BATCH_SQL = """
WITH batch AS (
  SELECT VendorID AS vendor_id, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime, passenger_count, trip_distance,
         RatecodeID AS ratecode_id, store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
         CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee, 'yellow' AS taxi_type,
         TIMESTAMP '2024-08-02 00:00:00' AS extracted_at
  FROM yellow_tripdata WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) BETWEEN '2024-01' AND '2024-06'
  UNION ALL
  SELECT VendorID, CAST(lpep_pickup_datetime AS TIMESTAMP), CAST(lpep_dropoff_datetime AS TIMESTAMP), passenger_count,
         trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, CAST(payment_type AS INTEGER),
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, NULL, 'green', TIMESTAMP '2024-08-02 00:00:00'
  FROM green_tripdata WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) BETWEEN '2024-01' AND '2024-06'
)
"""
INGEST_MONTHLY_TRIPS_SQL = LANDED_BATCH_SQL + "SELECT * FROM batch"


def run_time_counts(landed: DataFrame, run_time) -> DataFrame:
    """Per taxi type: landed rows stamped with ``run_time`` and all other rows."""
    is_run = F.coalesce(F.col("extracted_at") == F.lit(parse_ts(run_time)).cast("timestamp_ntz"), F.lit(False))
    return landed.groupBy("taxi_type").agg(
        F.count_if(is_run).alias("rows_with_run_time"), F.count_if(~is_run).alias("rows_other")
    )


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table's path is a file, or a folder with data files or partitions in it."""
    files = [f.rsplit("/", 1)[1] for f in fs.list_files(spark, path)]
    return any(not name.startswith(("_", ".")) for name in [*files, *fs.list_dirs(spark, path)])


def seed_if_empty(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    start=DEFAULT_START,
    end=DEFAULT_END,
    kinds: Sequence[str] = DEFAULT_KINDS,
    run_time=DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the monthly files into ``target`` (a Parquet path; default the landed trips of ``tables_dir``)
    only when it is missing or empty. Returns one row: loaded, rows_before, rows_after."""
    path = target or inputs(spark, tables_dir).path("trips_landed")
    present = fs.exists(spark, path)
    rows_before = spark.read.parquet(path).count() if present and _has_data(spark, path) else 0
    loaded = False
    if rows_before == 0:
        source = table_source(spark, tables_dir)
        files = manifest(kinds, start, end)
        counts = check_files(source, files)
        landed_batch(source, [f for f in files if f.name in counts], run_time).write.mode("append").parquet(path)
        loaded = True
    rows_after = spark.read.parquet(path).count() if fs.exists(spark, path) else 0
    return spark.createDataFrame([(loaded, rows_before, rows_after)], "loaded boolean, rows_before bigint, rows_after bigint")


SEED_IF_EMPTY_SQL = """
SELECT false AS loaded, count(*) AS rows_before, count(*) AS rows_after FROM trips_landed
"""


LOOKUP_SPECS = [
    CheckSpec(1, LOOKUP_ASSET, "payment_type_id", "not_null"),
    CheckSpec(2, LOOKUP_ASSET, "payment_type_name", "not_null"),
    CheckSpec(3, LOOKUP_ASSET, "payment_type_id", "unique"),
]


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The payment seed from a headed CSV, typed, failing on a malformed line."""
    return spark.read.schema("payment_type_id int, payment_type_name string").option("header", True).option(
        "mode", "FAILFAST"
    ).csv(path)


def load_lookup(seed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Check the seed (keys and names not null, keys unique) and only then replace the lookup table."""
    typed = seed.select(F.col("payment_type_id").cast("int"), F.col("payment_type_name").cast("string"))
    require(run_table_checks(typed, LOOKUP_SPECS), "payment seed")
    return warehouse.replace(typed, LOOKUP_TABLE)


def load_payment_lookup(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the payment code seed as the typed lookup table, refusing a null or repeated key."""
    return load_lookup(inputs(spark, tables_dir).payment_lookup, store(spark, warehouse, "lookup"))


LOAD_PAYMENT_LOOKUP_SQL = "SELECT payment_type_id, payment_type_name FROM payment_lookup"


MONTHLY_RUN_FROM_FILES_SQL = LANDED_BATCH_SQL + """
, in_window AS (
  SELECT * FROM batch
  WHERE pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-07-01 00:00:00'
    AND vendor_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, passenger_count
    ORDER BY total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, trip_distance DESC NULLS LAST,
             payment_type DESC NULLS LAST) AS version_rank
  FROM in_window
), staged AS (
  SELECT * FROM ranked WHERE version_rank = 1 AND fare_amount >= 0 AND total_amount >= 0 AND trip_distance >= 0
), named AS (
  SELECT s.*, coalesce(l.payment_type_name, 'unknown') AS payment_type_name
  FROM staged s LEFT JOIN payment_lookup l ON s.payment_type = l.payment_type_id
)
""" + DAILY_REPORT_SELECT


def monthly_run_from_files(
    spark: SparkSession,
    tables_dir: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    kinds: Sequence[str] = DEFAULT_KINDS,
    run_time=DEFAULT_RUN_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The monthly flow from files: land one batch, load the lookup, stage the batch, build the report,
    run every declared check, and answer the highest-grossing day (stored beside the report)."""
    wh = store(spark, warehouse, "monthly")
    t = inputs(spark, tables_dir)
    ingest_files(table_source(spark, tables_dir), wh, manifest(kinds, start, end), run_time)
    lookup = load_lookup(t.payment_lookup, wh)
    batch = wh.read(LANDED_TABLE).where(F.col("extracted_at") == F.lit(parse_ts(run_time)).cast("timestamp_ntz"))
    staging = staging_rows(staged_trips(batch, start, end), lookup)
    replace_staging_and_report(staging, declared_checks(t.column_checks), wh, "monthly", {LANDED_ASSET: batch, LOOKUP_ASSET: lookup})
    wh.replace(top_revenue_day(daily_gross_revenue(wh.read(STAGING_ASSET))), "reports.top_revenue_day")
    return wh.read(REPORT_ASSET)
