"""Loads that arrive late, and loads that should never have run.

Landed trips, staged trips and the daily report are stored by pickup month. A load touches few months, so adding or
withdrawing one reads and rebuilds those alone. Rebuilt months are checked before they take the place of stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftguard.functions.money import cents
from driftguard.functions.timefns import in_window, month_starts, parse_ts, ts_lit
from driftguard.operators.checks import not_null_specs, require, run_checks
from driftguard.operators.reports import daily_report, pickup_date
from driftguard.operators.versions import latest_versions
from driftguard.plans.common import inputs, store
from driftguard.plans.incremental import REPORT_PARTITION, STAGING_PARTITION, partitioned_report, partitioned_staging, stage
from driftguard.plans.reporting import BUILD_TRIPS_REPORT_SQL, STAGED_TRIPS_CTE
from driftguard.plans.staging import DEFAULT_END, DEFAULT_START, valid_amounts
from driftguard.schema import LANDED_ASSET, REPORT_ASSET, REPORT_NAMES, STAGING_ASSET, TRIP_KEY, VERSION_ORDER
from driftguard.sources.warehouse import Warehouse

QUARANTINE = "ingestion.retracted_trips"
REQUIRED = [
    *not_null_specs(STAGING_ASSET, ["trip_id", "taxi_type", "pickup_datetime", "dropoff_datetime", "payment_type_name"]),
    *not_null_specs(REPORT_ASSET, ["pickup_date", "taxi_type", "payment_type_name", "trip_count"], 6),
]


def store_by_month(warehouse: Warehouse, landed: DataFrame, lookup: DataFrame, start, end) -> None:
    """Store the landed trips by pickup month, and staging and the report built from them."""
    stored = warehouse.replace(partitioned_staging(landed), LANDED_ASSET, STAGING_PARTITION)
    staging = warehouse.replace(stage(stored, lookup, start, end), STAGING_ASSET, STAGING_PARTITION)
    warehouse.replace(partitioned_report(daily_report(staging)), REPORT_ASSET, REPORT_PARTITION)


def rebuild_months(warehouse: Warehouse, landed: DataFrame, lookup: DataFrame, months: list[str], start, end) -> None:
    """Replace staging and the report of some months by what ``landed``, the landed trips of these months, gives. If a
    check of the rebuilt months fails, nothing is replaced."""
    rows = stage(landed, lookup, start, end)
    staging = warehouse.write_partitions(rows, STAGING_ASSET, STAGING_PARTITION)
    staged = warehouse.read_partitions(STAGING_ASSET, months, staging)
    report = warehouse.write_partitions(partitioned_report(daily_report(staged)), REPORT_ASSET, REPORT_PARTITION)
    require(run_checks({STAGING_ASSET: staged, REPORT_ASSET: warehouse.read_partitions(REPORT_ASSET, months, report)}, REQUIRED), "rebuilt months")
    warehouse.publish_partitions(STAGING_ASSET, STAGING_PARTITION, staging, months)
    warehouse.publish_partitions(REPORT_ASSET, REPORT_PARTITION, report, months)


def add_loads(warehouse: Warehouse, arriving: DataFrame, lookup: DataFrame, start, end) -> list[str]:
    """Append loads to the stored landed trips, refresh the months they touch, and return these months."""
    written = warehouse.write_partitions(partitioned_staging(arriving), LANDED_ASSET, STAGING_PARTITION)
    months = [part["value"] for part in written]
    schema = warehouse.read(LANDED_ASSET, keep_hidden=True).schema
    landed = warehouse.read_partitions(LANDED_ASSET, months).unionByName(warehouse.read_partitions(LANDED_ASSET, months, written, schema))
    rebuild_months(warehouse, landed, lookup, months, start, end)
    warehouse.publish_partitions(LANDED_ASSET, STAGING_PARTITION, written, [])
    return months


def _monthly_revenue(report: DataFrame) -> DataFrame:
    """Each month's revenue and top day (the earliest of equal ones), from the daily report."""
    daily = report.groupBy("pickup_date").agg(F.sum(cents("total_amount")).alias("cents"))
    best = F.max(F.struct(F.col("cents"), -F.unix_date("pickup_date"), F.col("pickup_date")))
    months = daily.groupBy(F.trunc("pickup_date", "month").alias("month")).agg(F.sum("cents").alias("cents"), best.alias("best"))
    return months.select("month", (F.col("cents") / 100).alias("revenue"), F.col("best.pickup_date").alias("top_date"), (F.col("best.cents") / 100).alias("top_revenue"))


def refresh_after_load(
    spark: SparkSession, tables_dir: str, cutoff="2024-06-10 00:00:00", start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None
) -> DataFrame:
    """Let the loads from ``cutoff`` on arrive after the others were staged and reported, refresh the months they touch,
    and answer each month's revenue question from the stored report, as it was before and as it is now."""
    t, wh = inputs(spark, tables_dir), store(spark, warehouse, "refresh")
    landed, lookup, late = t.trips_landed, t.payment_lookup, F.col("extracted_at") >= ts_lit(cutoff)
    store_by_month(wh, landed.where(~late), lookup, start, end)
    before = _monthly_revenue(wh.read(REPORT_ASSET)).select("month", F.col("revenue").alias("previous_revenue"))
    touched = add_loads(wh, landed.where(late), lookup, start, end)
    months = [(month, month.isoformat() in touched) for month in month_starts(start, end)]
    asked = spark.createDataFrame(months, "month date, refreshed boolean")
    found = asked.join(before, "month", "left").join(_monthly_revenue(wh.read(REPORT_ASSET)), "month", "left")
    none = F.lit(0.0)
    return found.select(
        F.col("month").alias("pickup_month"), "refreshed", F.coalesce("previous_revenue", none).alias("previous_revenue"),
        F.coalesce("revenue", none).alias("gross_revenue"), "top_date", "top_revenue",
    )


def _daily_sql(name: str, condition: str) -> str:
    staged = STAGED_TRIPS_CTE.replace("WITH ", "", 1).replace("AND vendor_id IS NOT NULL", f"AND vendor_id IS NOT NULL {condition}")
    for step in ("in_window", "ranked", "staged", "named"):
        staged = staged.replace(f"{step} AS (", f"{name}_{step} AS (").replace(f"FROM {step}", f"FROM {name}_{step}")
    return f"""{staged}, {name} AS (
  SELECT date_trunc('month', pickup_datetime) AS month, CAST(pickup_datetime AS DATE) AS day, sum(CAST(total_amount AS DECIMAL(18,2))) AS revenue
  FROM {name}_staged GROUP BY 1, 2)"""


REFRESH_AFTER_LOAD_SQL = f"""
WITH {_daily_sql("earlier", "AND extracted_at < TIMESTAMP '2024-06-10 00:00:00'")}, {_daily_sql("later", "")}
SELECT CAST(m AS DATE) AS pickup_month,
       EXISTS (SELECT 1 FROM trips_landed WHERE extracted_at >= TIMESTAMP '2024-06-10 00:00:00' AND date_trunc('month', pickup_datetime) = m) AS refreshed,
       CAST(coalesce((SELECT sum(revenue) FROM earlier WHERE month = m), 0) AS DOUBLE) AS previous_revenue,
       CAST(coalesce((SELECT sum(revenue) FROM later WHERE month = m), 0) AS DOUBLE) AS gross_revenue,
       (SELECT arg_min(day, (-revenue, day)) FROM later WHERE month = m) AS top_date,
       CAST((SELECT max(revenue) FROM later WHERE month = m) AS DOUBLE) AS top_revenue
FROM (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m)
"""


def retract_load(warehouse: Warehouse, load, lookup: DataFrame, start, end) -> list[str]:
    """Move a load's rows from the stored landed trips to the quarantine table and rebuild the months it touched, which are
    returned. A load that isn't there, or not any more, changes nothing.

    The quarantine is written first and once for each load, and the landed trips change last, so a retraction that was
    interrupted can be repeated and loses no row."""
    is_load = F.col("extracted_at") == ts_lit(load)
    landed = warehouse.read(LANDED_ASSET, keep_hidden=True)
    found = landed.where(is_load).select(F.coalesce(F.col(STAGING_PARTITION).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))).distinct()
    months = sorted(row[0] for row in found.collect())  # bounded by the calendar
    if not months:
        return []
    touched = warehouse.read_partitions(LANDED_ASSET, months)
    warehouse.append(touched.where(is_load).drop(STAGING_PARTITION), QUARANTINE, f"load-{parse_ts(load):%Y%m%dT%H%M%S%f}")
    remaining = warehouse.write_partitions(touched.where(~is_load), LANDED_ASSET, STAGING_PARTITION)
    rebuild_months(warehouse, warehouse.read_partitions(LANDED_ASSET, months, remaining), lookup, months, start, end)
    warehouse.publish_partitions(LANDED_ASSET, STAGING_PARTITION, remaining, months)
    return months


def retract_bad_load(
    spark: SparkSession, tables_dir: str, load="2024-04-15 03:17:41", start=DEFAULT_START, end=DEFAULT_END, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store all landed trips with their staging and report, withdraw one load, and return the report as it would be had
    the load never run: trips that it corrected or removed are back in their newest other version."""
    t, wh = inputs(spark, tables_dir), store(spark, warehouse, "retract")
    if not wh.exists(LANDED_ASSET):
        store_by_month(wh, t.trips_landed, t.payment_lookup, start, end)
    retract_load(wh, load, t.payment_lookup, start, end)
    return wh.read(REPORT_ASSET).select(*REPORT_NAMES)


RETRACT_BAD_LOAD_SQL = BUILD_TRIPS_REPORT_SQL.replace("AND vendor_id IS NOT NULL", "AND vendor_id IS NOT NULL AND extracted_at <> TIMESTAMP '2024-04-15 03:17:41'")


def load_impact_history(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """What each load did to the staged trips: how many it added, removed and revised, and the revenue and top day after it.

    One pass serves all loads. Each trip's versions, one for each load that has it, are turned into changes against the
    version before; summed by load and date, these are few, and running sums over them give the state after every load.
    """
    landed = inputs(spark, tables_dir).trips_landed
    rows = landed.where(in_window("pickup_datetime", start, end) & F.col("vendor_id").isNotNull())
    versions = latest_versions(rows, [*TRIP_KEY, "extracted_at"], VERSION_ORDER[1:]).select(*TRIP_KEY, "extracted_at", F.when(valid_amounts(), cents("total_amount")).alias("now"))
    changes = versions.withColumn("before", F.lag("now").over(Window.partitionBy(*TRIP_KEY).orderBy("extracted_at")))
    now, before = F.col("now"), F.col("before")
    daily = changes.groupBy("extracted_at", pickup_date().alias("day")).agg(
        F.count_if(now.isNotNull() & before.isNull()).alias("added"), F.count_if(now.isNull() & before.isNotNull()).alias("removed"),
        F.count_if(now != before).alias("revised"), F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("cents"),
    )
    # From here on there is a row for each load, or for each load and date.
    loads = landed.select("extracted_at").distinct().withColumn("load", F.row_number().over(Window.orderBy("extracted_at")))
    numbered = daily.join(loads, "extracted_at")
    so_far = Window.partitionBy("day").orderBy("load")
    state = numbered.select(
        "load", "day", F.sum("cents").over(so_far).alias("cents"), F.sum(F.col("added") - F.col("removed")).over(so_far).alias("trips"),
        F.lead("load").over(so_far).alias("next"), F.lit(loads.count()).alias("last"),
    )
    # A date keeps its revenue until the next load that changes it.
    after = state.where("trips > 0").select(F.explode(F.sequence("load", F.coalesce(F.col("next") - 1, "last"))).alias("load"), "day", "cents")
    best = F.max(F.struct(F.col("cents"), -F.unix_date("day"), F.col("day")))
    tops = after.groupBy("load").agg(F.sum("cents").alias("revenue"), best.alias("best"))
    counts = numbered.groupBy("load").agg(*(F.sum(name).alias(name) for name in ("added", "removed", "revised")))
    zero = F.lit(0)
    return loads.join(counts, "load", "left").join(tops, "load", "left").select(
        "extracted_at", *(F.coalesce(name, zero).cast("bigint").alias(f"trips_{name}") for name in ("added", "removed", "revised")),
        (F.coalesce("revenue", zero) / 100).alias("gross_revenue"), F.col("best.day").alias("top_date"), (F.col("best.cents") / 100).alias("top_revenue"),
    )
