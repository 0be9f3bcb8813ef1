"""Publishing: a live SQL view of daily trip counts, a sorted CSV snapshot of the report, and read-only
ad-hoc SQL over the stage tables."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftguard.functions.timefns import parse_ts
from driftguard.operators.reports import daily_report
from driftguard.plans.common import inputs, store
from driftguard.plans.staging import DEFAULT_END, DEFAULT_START, name_payments, staged_trips, staging_rows
from driftguard.schema import REPORT_COLUMNS, REPORT_KEY, TRIP_KEY, VERSION_ORDER, ddl
from driftguard.sources.warehouse import Warehouse

VIEW_NAME = "daily_trip_counts"


def daily_counts_view_sql(landed_path: str, lookup_path: str, start=DEFAULT_START, end=DEFAULT_END) -> str:
    """Spark SQL of the live daily counts: stores nothing; every read re-lists and re-reads the landed files."""
    key = ", ".join(TRIP_KEY)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER)
    return f"""
WITH candidates AS (
  SELECT * FROM parquet.`{landed_path}`
  WHERE pickup_datetime >= TIMESTAMP_NTZ '{parse_ts(start)}' AND pickup_datetime < TIMESTAMP_NTZ '{parse_ts(end)}'
    AND vendor_id IS NOT NULL
), newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS version_rank FROM candidates)
  WHERE version_rank = 1
), staged AS (
  SELECT * FROM newest
  WHERE coalesce(fare_amount >= 0, false) AND coalesce(total_amount >= 0, false) AND coalesce(trip_distance >= 0, false)
), lookup AS (
  SELECT payment_type_id, min(payment_type_name) AS payment_type_name FROM parquet.`{lookup_path}`
  WHERE payment_type_id IS NOT NULL GROUP BY payment_type_id
)
SELECT CAST(s.pickup_datetime AS DATE) AS pickup_date, s.taxi_type,
       coalesce(l.payment_type_name, 'unknown') AS payment_type_name,
       count(*) AS trip_count, sum(CAST(round(s.total_amount * 100) AS BIGINT)) / 100.0D AS total_amount
FROM staged s LEFT JOIN lookup l ON s.payment_type = l.payment_type_id
GROUP BY 1, 2, 3
"""


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Define (or redefine) a named SQL view; reading it re-evaluates ``sql`` against the data as it is then."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql}")
    return spark.table(name)


def publish_report_view(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, view_name: str = VIEW_NAME
) -> DataFrame:
    """Publish daily trip counts and revenue as a view over the landed trips (no rows are stored)."""
    t = inputs(spark, tables_dir)
    return publish_view(spark, view_name, daily_counts_view_sql(t.path("trips_landed"), t.path("payment_lookup"), start, end))


PUBLISH_REPORT_VIEW_SQL = """
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, passenger_count
      ORDER BY extracted_at DESC, total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST,
               trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST) AS version_rank
    FROM trips_landed
    WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-07-01' AND vendor_id IS NOT NULL
  ) WHERE version_rank = 1 AND fare_amount >= 0 AND total_amount >= 0 AND trip_distance >= 0
)
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, coalesce(l.payment_type_name, 'unknown') AS payment_type_name,
       count(*) AS trip_count, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM staged s LEFT JOIN payment_lookup l ON s.payment_type = l.payment_type_id
GROUP BY 1, 2, 3
"""


def export_csv_snapshot(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Write ``df`` sorted by ``order_by`` as ONE headed CSV file (NULL as an empty field). Meant for
    report-sized outputs: one task sorts and writes the finished rows, and what computes them stays parallel."""
    sorted_df = df.repartition(1).sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order_by])
    sorted_df.write.mode("errorifexists").option("header", True).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a snapshot back with ``line_number`` (1 for the first data row) in file order."""
    df = spark.read.schema(schema_ddl).option("header", True).csv(path)
    # One file: row ids increase in file order, so their order numbers the lines.
    ordered = df.withColumn("__pos", F.monotonically_increasing_id())
    numbered = ordered.withColumn("line_number", F.row_number().over(Window.orderBy("__pos")).cast("int"))
    return numbered.drop("__pos")


def export_report_csv(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the daily report as one sorted, headed CSV snapshot and return the file read back."""
    t = inputs(spark, tables_dir)
    wh = store(spark, warehouse, "export")
    report = daily_report(name_payments(staged_trips(t.trips_landed, start, end), t.payment_lookup))
    path = f"{wh.root}/exports/trips_report_csv"
    export_csv_snapshot(report, path, REPORT_KEY)
    back = read_csv_snapshot(spark, path, ddl(REPORT_COLUMNS))
    return back.select("line_number", *[c for c, _ in REPORT_COLUMNS])


EXPORT_REPORT_CSV_SQL = """
WITH in_window AS (
  SELECT * FROM trips_landed
  WHERE pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-07-01 00:00:00'
    AND vendor_id IS NOT NULL
), staged AS (
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, passenger_count
    ORDER BY extracted_at DESC, total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST,
             trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST) AS version_rank FROM in_window)
  WHERE version_rank = 1 AND fare_amount >= 0 AND total_amount >= 0 AND trip_distance >= 0
), named AS (
  SELECT s.*, coalesce(l.payment_type_name, 'unknown') AS payment_type_name
  FROM staged s LEFT JOIN payment_lookup l ON s.payment_type = l.payment_type_id
), report AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_name,
         count(*) AS trip_count,
         CAST(sum(CAST(passenger_count AS BIGINT)) AS BIGINT) AS total_passengers,
         CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS total_distance,
         CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_fare_amount,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
         CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) / count(trip_distance) AS avg_trip_distance,
         CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / count(fare_amount) AS avg_fare_amount
  FROM named GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY pickup_date, taxi_type, payment_type_name) AS INTEGER) AS line_number, *
FROM report
"""

class NotReadOnly(ValueError):
    """Ad-hoc SQL that is not a single read-only query."""


def check_read_only(spark: SparkSession, sql: str) -> None:
    """Refuse SQL that Spark's own parser doesn't read as one query without commands, inserts or folder writes."""
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except PySparkException as error:
        raise NotReadOnly("ad-hoc SQL must be one valid query") from error
    logical = "org.apache.spark.sql.catalyst.plans.logical."
    jvm = spark.sparkContext._jvm
    writes = [jvm.java.lang.Class.forName(logical + name) for name in ("Command", "ParsedStatement")]
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        if any(kind.isInstance(node) for kind in writes) or "Insert" in node.nodeName():
            raise NotReadOnly("ad-hoc SQL must be a read-only query")
        children = node.children()
        nodes.extend(children.apply(k) for k in range(children.size()))


# An analyst's question over the stage tables: trips and revenue by kind and payment name.
DEFAULT_ADHOC_SQL = """
SELECT taxi_type, payment_type_name, count(*) AS trips, round(sum(total_amount), 2) AS revenue
FROM staging_trips
GROUP BY taxi_type, payment_type_name
ORDER BY trips DESC, taxi_type, payment_type_name
"""


def adhoc_readonly_query(
    spark: SparkSession,
    tables_dir: str,
    sql: str = DEFAULT_ADHOC_SQL,
    params: dict | None = None,
    start=DEFAULT_START,
    end=DEFAULT_END,
) -> DataFrame:
    """Run read-only SQL over the stage tables: trips_landed, payment_lookup, staging_trips and
    trips_report (the last two built lazily for the window) in an isolated session."""
    check_read_only(spark, sql)
    t = inputs(spark, tables_dir)
    session = spark.newSession()
    landed = session.read.parquet(t.path("trips_landed"))
    lookup = session.read.parquet(t.path("payment_lookup"))
    staging = staging_rows(staged_trips(landed, start, end), lookup)
    views = {"trips_landed": landed, "payment_lookup": lookup, "staging_trips": staging, "trips_report": daily_report(staging)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return session.sql(sql, args=params or None)
