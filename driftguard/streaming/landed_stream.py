"""Keeping staging and the daily report current while landed loads arrive as a stream.

Loads land as Parquet files in a folder; a file stream picks them up in arrival order, any number per
micro-batch. Each micro-batch updates a state table holding the newest version of every trip seen so far
(valid or not, so a newer invalid version can remove a trip), stored partitioned by pickup month. Only the
months a micro-batch touches are re-derived: their staged trips and report rows are rewritten, all other
partitions stay as stored.

Replaying a micro-batch after a failure gives the same state (newest-version-wins is idempotent), and
stream progress lives in a checkpoint in the shared folder, so a restarted stream resumes without
counting any row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftguard.functions.timefns import in_window, month_start
from driftguard.operators.reports import daily_report
from driftguard.operators.versions import latest_versions
from driftguard.plans.staging import DEFAULT_END, DEFAULT_START, require_staging_columns, staging_rows, valid_amounts
from driftguard.schema import LANDED_COLUMNS, REPORT_ASSET, STAGING_ASSET, TRIP_KEY, VERSION_ORDER, struct
from driftguard.sources.warehouse import Warehouse

MONTH = "__pickup_month"
STATE_TABLE = "streaming.trip_versions"


def landed_load_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed loads arriving under ``landing_dir`` (one sub-folder of Parquet files per load)."""
    reader = spark.readStream.schema(struct(LANDED_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/*")


class TripVersionsState:
    """Newest version of each trip key, maintained micro-batch by micro-batch, plus the tables derived from it."""

    def __init__(
        self,
        warehouse: Warehouse,
        lookup: DataFrame,
        start=DEFAULT_START,
        end=DEFAULT_END,
        derive_staging: bool = True,
        derive_report: bool = True,
    ):
        self.wh = warehouse
        self.lookup = lookup
        self.start, self.end = start, end
        self.derive_staging, self.derive_report = derive_staging, derive_report

    def apply(self, batch: DataFrame, epoch_id: int | None = None) -> None:
        rows = require_staging_columns(batch).where(in_window("pickup_datetime", self.start, self.end) & F.col("vendor_id").isNotNull())
        rows = rows.withColumn(MONTH, month_start("pickup_datetime")).persist()
        try:
            months = sorted(r[0] for r in rows.select(MONTH).distinct().collect())
            if not months:
                return
            if self.wh.exists(STATE_TABLE):
                current = self.wh.read(STATE_TABLE, keep_hidden=True).where(F.col(MONTH).isin(months))
                candidates = current.unionByName(rows)
            else:
                candidates = rows
            newest = latest_versions(candidates, TRIP_KEY, VERSION_ORDER)
            scope = [m.isoformat() for m in months]
            self.wh.overwrite_partitions(newest, STATE_TABLE, MONTH, scope)
            state = self.wh.read(STATE_TABLE, keep_hidden=True).where(F.col(MONTH).isin(months))
            staged = state.where(valid_amounts())
            if self.derive_staging:
                staging = staging_rows(staged, self.lookup).withColumn(MONTH, month_start("pickup_datetime"))
                self.wh.overwrite_partitions(staging, STAGING_ASSET, MONTH, scope)
            if self.derive_report:
                named = staging_rows(staged, self.lookup)
                report = daily_report(named).withColumn(MONTH, month_start("pickup_date"))
                self.wh.overwrite_partitions(report, REPORT_ASSET, MONTH, scope)
        finally:
            rows.unpersist()


def run_until_caught_up(stream: DataFrame, on_batch, checkpoint: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def maintain_from_landing(
    spark: SparkSession,
    landing_dir: str,
    lookup: DataFrame,
    warehouse: Warehouse,
    derive_staging: bool,
    derive_report: bool,
    start=DEFAULT_START,
    end=DEFAULT_END,
    max_files_per_trigger: int | None = 16,
    name: str = "landed",
) -> None:
    """Run (or resume) the stream over ``landing_dir`` until it has caught up with the arrived loads."""
    state = TripVersionsState(warehouse, lookup, start, end, derive_staging, derive_report)
    stream = landed_load_stream(spark, landing_dir, max_files_per_trigger)
    run_until_caught_up(stream, state.apply, f"{warehouse.root}/_streams/{name}", f"driftguard_{name}")


def _derived_table(spark: SparkSession, lookup: DataFrame, warehouse: Warehouse, asset: str) -> DataFrame:
    """A table that the stream keeps; empty as long as no row in the window has arrived."""
    if warehouse.exists(asset):
        return warehouse.read(asset)
    staging = staging_rows(spark.createDataFrame([], struct(LANDED_COLUMNS)), lookup)
    return daily_report(staging) if asset == REPORT_ASSET else staging


def stream_landed_to_report(
    spark: SparkSession, landing_dir: str, lookup: DataFrame, warehouse: Warehouse, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Keep the daily report current from the landed-load stream; returns the report after catching up."""
    maintain_from_landing(spark, landing_dir, lookup, warehouse, False, True, start, end, name="report")
    return _derived_table(spark, lookup, warehouse, REPORT_ASSET).select(
        "pickup_date", "taxi_type", "payment_type_name", "trip_count", "total_passengers", "total_fare_amount", "total_amount"
    )


def stream_staging_upsert(
    spark: SparkSession, landing_dir: str, lookup: DataFrame, warehouse: Warehouse, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Keep the staging table current from the landed-load stream; returns staging after catching up."""
    maintain_from_landing(spark, landing_dir, lookup, warehouse, True, False, start, end, name="staging")
    return _derived_table(spark, lookup, warehouse, STAGING_ASSET)
