"""Landing a stream of loads with a schema check on arrival.

Arrivals are announced by small JSON notices (``{"load_id": ..., "path": ...}``) in a folder; a stream over
the notices drives the job, and each announced load is read with its OWN schema, so drift is seen before
any union or cast could hide it. A load missing a column staging reads is repaired when exactly one
unexpected column of the same type family matches the sink's value shares, which are saved beside the sink and
brought up to date when a load needs them; it is then appended to the
sink in the landed layout. A load that cannot be repaired is quarantined with the reason. Appends and
quarantine records are named by load id, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from driftguard.operators.drift import (
    ExpectedColumn,
    apply_mapping,
    conform,
    infer_renames,
    missing_reads,
    schema_changes,
)
from driftguard.plans.column_counts import column_values
from driftguard.schema import LANDED_ASSET, LANDED_COLUMNS
from driftguard.sources import fs
from driftguard.sources.warehouse import Warehouse
from driftguard.streaming.landed_stream import run_until_caught_up

NOTICE_DDL = "load_id string, path string"
QUARANTINE_LOG = "quarantine.load_log"


def announce_load(spark: SparkSession, arrivals_dir: str, load_id: str, path: str) -> None:
    """Write the arrival notice of a load (the load's files must be complete before this)."""
    fs.write_text(spark, f"{arrivals_dir.rstrip('/')}/{load_id}.json", json.dumps({"load_id": load_id, "path": path}))


class DriftGuard:
    def __init__(self, spark: SparkSession, warehouse: Warehouse, expected: list[ExpectedColumn], sink: str = LANDED_ASSET):
        self.spark, self.wh, self.expected, self.sink = spark, warehouse, expected, sink

    def land(self, load_id: str, path: str) -> str:
        """Check, repair or quarantine one load; returns 'landed', 'repaired' or 'quarantined'."""
        batch = self.spark.read.parquet(path)
        retyped = [c for c in schema_changes(batch, self.expected) if c[1] == "retyped" and c[4]]
        missing = missing_reads(batch, self.expected)
        outcome = "landed"
        if retyped:
            return self._quarantine(load_id, batch, f"retyped: {sorted(c[0] for c in retyped)}")
        if missing:
            if not self.wh.exists(self.sink):
                return self._quarantine(load_id, batch, "missing columns and no landed data to match them against")
            inferred = infer_renames(batch, column_values(self.wh, self.sink), self.expected)
            unresolved = [m for m, _, status, _ in inferred if status != "found"]
            if unresolved:
                return self._quarantine(load_id, batch, f"unresolved missing columns: {sorted(unresolved)}")
            batch = apply_mapping(batch, [(r, m) for m, r, _, _ in inferred], self.expected)
            outcome = "repaired"
        self.wh.append(conform(batch, LANDED_COLUMNS), self.sink, segment=load_id)
        return outcome

    def _quarantine(self, load_id: str, batch: DataFrame, reason: str) -> str:
        self.wh.append(batch, f"quarantine.load_{load_id}", segment=load_id)
        record = self.spark.createDataFrame([(load_id, reason)], "load_id string, reason string")
        self.wh.append(record, QUARANTINE_LOG, segment=load_id)
        return "quarantined"

    def on_batch(self, notices: DataFrame, epoch_id: int) -> None:
        # One small notice row per load; loads are landed in id order.
        for row in notices.orderBy("load_id").collect():
            self.land(row["load_id"], row["path"])


def stream_ingest_with_drift_guard(
    spark: SparkSession, arrivals_dir: str, expected: list[ExpectedColumn], warehouse: Warehouse, name: str = "drift_guard"
) -> DataFrame:
    """Run (or resume) the guarded ingest stream until caught up; returns the landed sink."""
    guard = DriftGuard(spark, warehouse, expected)
    notices = spark.readStream.schema(NOTICE_DDL).json(arrivals_dir)
    run_until_caught_up(notices, guard.on_batch, f"{warehouse.root}/_streams/{name}", f"driftguard_{name}")
    return warehouse.read(LANDED_ASSET)

