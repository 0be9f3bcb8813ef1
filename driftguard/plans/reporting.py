"""Reporting jobs: staging and the daily report, the business question, and analyses over staged trips.

Every job takes the Spark session and the folder of input tables, plus the run window. Jobs that store
results write them to a :class:`Warehouse` (a fresh one in the session's shared folder by default) and
return the stored table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftguard.functions.money import cents_sum
from driftguard.functions.timefns import month_start, parse_ts, whole_days
from driftguard.operators.checks import (
    CheckSpec,
    declared_checks,
    not_null_specs,
    observed_checks,
    require,
    require_rows,
    run_checks,
)
from driftguard.operators.lookup import lookup_match_flag
from driftguard.operators.reports import daily_gross_revenue as daily_gross_revenue_of
from driftguard.operators.reports import daily_report, monthly_report, top_revenue_day, top_revenue_day_per
from driftguard.plans.common import inputs, one_row, store
from driftguard.plans.staging import DEFAULT_END, DEFAULT_START, name_payments, staged_trips, staging_rows
from driftguard.schema import REPORT_ASSET, STAGING_ASSET
from driftguard.sources.warehouse import Warehouse

STAGING_REQUIRED = ["trip_id", "taxi_type", "pickup_datetime", "dropoff_datetime", "payment_type_name"]
REPORT_REQUIRED = ["pickup_date", "taxi_type", "payment_type_name", "trip_count"]

# The staged trips of the default window, as SQL (used to cross-check the jobs on another engine).
STAGED_TRIPS_CTE = """
WITH in_window AS (
  SELECT * FROM trips_landed
  WHERE pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-07-01 00:00:00'
    AND vendor_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, passenger_count
    ORDER BY extracted_at DESC, total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST,
             trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST) AS version_rank
  FROM in_window
), staged AS (
  SELECT * FROM ranked
  WHERE version_rank = 1 AND fare_amount >= 0 AND total_amount >= 0 AND trip_distance >= 0
), named AS (
  SELECT s.*, coalesce(l.payment_type_name, 'unknown') AS payment_type_name
  FROM staged s LEFT JOIN payment_lookup l ON s.payment_type = l.payment_type_id
)
"""


def build_staging(
    spark: SparkSession, landed: DataFrame, lookup: DataFrame, start, end, warehouse: Warehouse
) -> DataFrame:
    """Replace the staging table with the window's staged trips; its required columns are checked while
    the rows are written (an observation of the write, no second pass), and only rows that pass are published."""
    rows, results = observed_checks(staging_rows(staged_trips(landed, start, end), lookup), not_null_specs(STAGING_ASSET, STAGING_REQUIRED))
    candidate = warehouse.write_candidate(rows, STAGING_ASSET, "build")
    require_rows(results(), STAGING_ASSET)
    warehouse.publish(candidate, STAGING_ASSET)
    return warehouse.read(STAGING_ASSET)


def build_report(report: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the report table, checking its required columns during the write."""
    rows, results = observed_checks(report, not_null_specs(REPORT_ASSET, REPORT_REQUIRED))
    candidate = warehouse.write_candidate(rows, REPORT_ASSET, "build")
    require_rows(results(), REPORT_ASSET)
    warehouse.publish(candidate, REPORT_ASSET)
    return warehouse.read(REPORT_ASSET)


def replace_staging_and_report(
    staging: DataFrame, specs: Sequence[CheckSpec], warehouse: Warehouse, job: str, others: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Replace the staging table and, from it, the daily report, if both pass their checks; returns the report.

    Both are written as candidates, and row checks are evaluated during these writes. Uniqueness checks, and the
    checks of ``others`` (tables by asset name), run afterwards. A failed blocking check leaves both tables as they
    were.
    """

    def candidate(df: DataFrame, asset: str):
        rows, results = observed_checks(df, [s for s in specs if s.asset == asset and s.check_name != "unique"])
        written = warehouse.write_candidate(rows, asset, job)
        require_rows(results(), f"{job}: {asset}")
        return written, warehouse.read_candidate(written)

    staging_candidate, staged = candidate(staging, STAGING_ASSET)
    report_candidate, report = candidate(daily_report(staged), REPORT_ASSET)
    others = others or {}
    rest = [s for s in specs if s.asset in others or s.check_name == "unique" and s.asset in (STAGING_ASSET, REPORT_ASSET)]
    if rest:
        require(run_checks({**others, STAGING_ASSET: staged, REPORT_ASSET: report}, rest), job)
    warehouse.publish(staging_candidate, STAGING_ASSET)
    warehouse.publish(report_candidate, REPORT_ASSET)
    return warehouse.read(REPORT_ASSET)


def build_staging_trips(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the staging table for a pickup window: newest valid version of each trip, payment name, hash."""
    t = inputs(spark, tables_dir)
    return build_staging(spark, t.trips_landed, t.payment_lookup, start, end, store(spark, warehouse, "staging"))


BUILD_STAGING_TRIPS_SQL = STAGED_TRIPS_CTE + """
SELECT upper(to_hex(md5(coalesce(taxi_type, '') || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
         || coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '') || coalesce(CAST(pu_location_id AS VARCHAR), '')
         || coalesce(CAST(do_location_id AS VARCHAR), '')))) AS trip_id,
       taxi_type, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, payment_type, payment_type_name,
       fare_amount, total_amount
FROM named
"""


def build_trips_report(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the daily report over the staged trips of a window and check it."""
    t = inputs(spark, tables_dir)
    named = name_payments(staged_trips(t.trips_landed, start, end), t.payment_lookup)
    return build_report(daily_report(named), store(spark, warehouse, "report"))


DAILY_REPORT_SELECT = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_name,
       count(*) AS trip_count,
       CAST(sum(CAST(passenger_count AS BIGINT)) AS BIGINT) AS total_passengers,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS total_distance,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_fare_amount,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) / count(trip_distance) AS avg_trip_distance,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / count(fare_amount) AS avg_fare_amount
FROM named GROUP BY 1, 2, 3
"""
BUILD_TRIPS_REPORT_SQL = STAGED_TRIPS_CTE + DAILY_REPORT_SELECT


def revenue_by_day(spark: SparkSession, tables_dir: str, start, end, warehouse: Warehouse | None = None, reported=(DEFAULT_START, DEFAULT_END)) -> DataFrame:
    """Trip count and gross revenue of every pickup date of a window.

    If ``warehouse`` holds the daily report, which was built for the window ``reported``, the whole days that it covers
    come from there, and only other times are computed from landed trips. Otherwise all of them are.
    """
    lo, hi = parse_ts(start), parse_ts(end)
    if warehouse is None or not warehouse.exists(REPORT_ASSET):
        return daily_gross_revenue_of(staged_trips(inputs(spark, tables_dir).trips_landed, lo, hi))
    first, last = max(lo, parse_ts(reported[0])), min(hi, parse_ts(reported[1]))
    first, last = whole_days(first, first)[1], whole_days(last, last)[0]  # days that are reported in full
    if first >= last:
        return revenue_by_day(spark, tables_dir, lo, hi)
    stored = warehouse.read(REPORT_ASSET).where((F.col("pickup_date") >= F.lit(first.date())) & (F.col("pickup_date") < F.lit(last.date())))
    days = stored.groupBy("pickup_date").agg(F.sum("trip_count").alias("trip_count"), cents_sum("total_amount").alias("gross_revenue"))
    for begin, until in ((lo, first), (last, hi)):
        if begin < until:
            days = days.unionByName(revenue_by_day(spark, tables_dir, begin, until))
    return days


def highest_grossing_day(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None, reported=(DEFAULT_START, DEFAULT_END)
) -> DataFrame:
    """The pickup date with the highest gross revenue in the window (earliest on ties); no row if none.
    With a ``warehouse`` that holds the daily report of the window ``reported``, this and the other revenue questions
    are answered from it; see :func:`revenue_by_day`."""
    return top_revenue_day(revenue_by_day(spark, tables_dir, start, end, warehouse, reported))


HIGHEST_GROSSING_DAY_SQL = STAGED_TRIPS_CTE + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gross_revenue
FROM staged GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def acceptance_result(top: DataFrame, start, end) -> DataFrame:
    """One row: the top day (or NULLs) and ``passed``: it exists, earned > 0 and lies in the window."""
    lo, hi = parse_ts(start), parse_ts(end)
    row = one_row(top)
    inside = (F.col("pickup_date") >= F.lit(lo.date())) & (
        F.col("pickup_date").cast("timestamp_ntz") < F.lit(hi).cast("timestamp_ntz")
    )
    passed = F.coalesce(F.col("pickup_date").isNotNull() & (F.col("gross_revenue") > 0) & inside, F.lit(False))
    return row.select("pickup_date", "gross_revenue", passed.alias("passed"))


def acceptance_check(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None, reported=(DEFAULT_START, DEFAULT_END)
) -> DataFrame:
    """Accept the built tables only if the top revenue day exists, earned > 0 and lies inside the window."""
    return acceptance_result(top_revenue_day(revenue_by_day(spark, tables_dir, start, end, warehouse, reported)), start, end)


ACCEPTANCE_CHECK_SQL = STAGED_TRIPS_CTE + """
, top AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gross_revenue
  FROM staged GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
)
SELECT t.pickup_date, t.gross_revenue,
       coalesce(t.pickup_date IS NOT NULL AND t.gross_revenue > 0 AND t.pickup_date >= DATE '2024-01-01'
                AND t.pickup_date < DATE '2024-07-01', false) AS passed
FROM (SELECT 1 AS one) o LEFT JOIN top t ON true
"""


def daily_gross_revenue(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None, reported=(DEFAULT_START, DEFAULT_END)
) -> DataFrame:
    """Trip count and gross revenue of every pickup date with staged trips."""
    return revenue_by_day(spark, tables_dir, start, end, warehouse, reported)


DAILY_GROSS_REVENUE_SQL = STAGED_TRIPS_CTE + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gross_revenue
FROM staged GROUP BY 1
"""


def monthly_top_revenue_days(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None, reported=(DEFAULT_START, DEFAULT_END)
) -> DataFrame:
    """For each month of the run, its highest-grossing pickup date.

    Each month is its own window; because pickup time is part of the trip key, every version of a trip
    falls in one month, so staging the whole run at once equals staging month by month.
    """
    daily = revenue_by_day(spark, tables_dir, start, end, warehouse, reported).withColumn("pickup_month", month_start("pickup_date"))
    return top_revenue_day_per(daily, "pickup_month").select("pickup_month", "pickup_date", "gross_revenue")


MONTHLY_TOP_REVENUE_DAYS_SQL = STAGED_TRIPS_CTE + """
, daily AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gross_revenue
  FROM staged GROUP BY 1
)
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month, pickup_date, gross_revenue
FROM daily
QUALIFY row_number() OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY gross_revenue DESC, pickup_date) = 1
"""


def ranked_top(df: DataFrame, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with a 1-based rank. A top-k: each task keeps its own k
    best rows, so only a handful of rows are ranked at the end."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_payment_types(
    spark: SparkSession, tables_dir: str, k: int = 3, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """The k payment names with most staged trips (ties: alphabetical)."""
    t = inputs(spark, tables_dir)
    named = name_payments(staged_trips(t.trips_landed, start, end), t.payment_lookup)
    counts = named.groupBy("payment_type_name").agg(F.count(F.lit(1)).alias("trip_count"))
    top = ranked_top(counts, [F.col("trip_count").desc(), F.col("payment_type_name").asc()], k)
    return top.select("rank", "payment_type_name", "trip_count")


TOP_PAYMENT_TYPES_SQL = STAGED_TRIPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, payment_type_name) AS INTEGER) AS rank,
       payment_type_name, count(*) AS trip_count
FROM named GROUP BY payment_type_name ORDER BY trip_count DESC, payment_type_name LIMIT 3
"""


def monthly_report_rollup(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The report at month grain, from sums and counts (never by averaging daily averages)."""
    t = inputs(spark, tables_dir)
    return monthly_report(name_payments(staged_trips(t.trips_landed, start, end), t.payment_lookup))


MONTHLY_REPORT_ROLLUP_SQL = STAGED_TRIPS_CTE + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, taxi_type, payment_type_name,
       count(*) AS trip_count,
       CAST(sum(CAST(passenger_count AS BIGINT)) AS BIGINT) AS total_passengers,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_fare_amount,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / count(fare_amount) AS avg_fare_amount
FROM named GROUP BY 1, 2, 3
"""


def hourly_pickup_profile(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Share of staged trips per clock hour of pickup, for each taxi type."""
    staged = staged_trips(inputs(spark, tables_dir).trips_landed, start, end)
    hourly = staged.groupBy("taxi_type", F.hour("pickup_datetime").cast("int").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    # At most 24 rows per taxi type reach this window.
    total = F.sum("trips").over(Window.partitionBy("taxi_type"))
    return hourly.withColumn("share", F.col("trips") / total)


HOURLY_PICKUP_PROFILE_SQL = STAGED_TRIPS_CTE + """
SELECT taxi_type, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS share
FROM staged GROUP BY 1, 2
"""


def top_pickup_locations(
    spark: SparkSession, tables_dir: str, k: int = 10, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """The k pickup zones with most staged trips, with their revenue (ties: smaller zone id first).

    Zone counts combine map-side before the shuffle, so the hot zone adds one row per task, not its trips.
    """
    staged = staged_trips(inputs(spark, tables_dir).trips_landed, start, end)
    zones = staged.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), cents_sum("total_amount").alias("gross_revenue")
    )
    top = ranked_top(zones, [F.col("trips").desc(), F.col("pu_location_id").asc_nulls_last()], k)
    return top.select("rank", "pu_location_id", "trips", "gross_revenue")


TOP_PICKUP_LOCATIONS_SQL = STAGED_TRIPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pu_location_id NULLS LAST) AS INTEGER) AS rank,
       pu_location_id, count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gross_revenue
FROM staged GROUP BY pu_location_id ORDER BY trips DESC, pu_location_id NULLS LAST LIMIT 10
"""


def payment_lookup_match_rate(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Per taxi type, the share of staged trips whose payment code is in the lookup."""
    t = inputs(spark, tables_dir)
    flagged = lookup_match_flag(
        staged_trips(t.trips_landed, start, end), t.payment_lookup, "payment_type", "payment_type_id", "matched"
    )
    agg = flagged.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("staged_trips"), F.count_if("matched").alias("matched_trips")
    )
    return agg.withColumn("match_rate", F.col("matched_trips") / F.col("staged_trips"))


PAYMENT_LOOKUP_MATCH_RATE_SQL = STAGED_TRIPS_CTE + """
SELECT taxi_type, count(*) AS staged_trips,
       count(*) FILTER (WHERE payment_type IN (SELECT payment_type_id FROM payment_lookup)) AS matched_trips,
       (count(*) FILTER (WHERE payment_type IN (SELECT payment_type_id FROM payment_lookup))) / count(*) AS match_rate
FROM staged GROUP BY taxi_type
"""


def zone_hour_revenue(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Staged trips and gross revenue per pickup zone, taxi type and clock hour of pickup over the window:
    the drill-down behind the hot-zone ranking and the hourly profile. Counts combine map-side, so the
    hot zone adds one row per task to the shuffle."""
    staged = staged_trips(inputs(spark, tables_dir).trips_landed, start, end)
    return staged.groupBy(
        "pu_location_id", "taxi_type", F.hour("pickup_datetime").cast("int").alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trips"), cents_sum("total_amount").alias("gross_revenue"))


ZONE_HOUR_REVENUE_SQL = STAGED_TRIPS_CTE + """
SELECT pu_location_id, taxi_type, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gross_revenue
FROM staged GROUP BY 1, 2, 3
"""


def rebuild_window(
    spark: SparkSession,
    tables_dir: str,
    start="2024-03-01",
    end="2024-04-01",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Recompute staging and the daily report for one window from the landed trips (no re-ingest). Both are
    published only if their required columns and all their declared checks pass. The landed table is only read."""
    t = inputs(spark, tables_dir)
    wh = store(spark, warehouse, "rebuild")
    required = not_null_specs(STAGING_ASSET, STAGING_REQUIRED) + not_null_specs(REPORT_ASSET, REPORT_REQUIRED)
    staging = staging_rows(staged_trips(t.trips_landed, start, end), t.payment_lookup)
    return replace_staging_and_report(staging, required + declared_checks(t.column_checks), wh, "rebuild")


REBUILD_WINDOW_SQL = STAGED_TRIPS_CTE.replace("2024-01-01 00:00:00", "2024-03-01 00:00:00").replace(
    "2024-07-01 00:00:00", "2024-04-01 00:00:00"
) + DAILY_REPORT_SELECT
