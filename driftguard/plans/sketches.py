"""Approximate aggregates for scale: every estimate comes from a mergeable sketch with bounded memory per
group, combined map-side before the shuffle (HyperLogLog sketches for distinct counts, a quantile summary
for percentiles, a frequent-items sketch for heavy hitters)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftguard.functions.trip_hash import trip_hash
from driftguard.operators.reports import pickup_date
from driftguard.plans.common import inputs
from driftguard.plans.staging import DEFAULT_END, DEFAULT_START, staged_trips
from driftguard.schema import type_name

# log2 of the HyperLogLog sketch size: 2^14 buckets give a relative standard error near 0.8%, keeping
# estimates within 5% with a wide margin, in 16 KiB per group.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Heavy hitters: items the frequent-items sketch tracks, how many it returns, and the reporting share.
HEAVY_ITEMS_TRACKED = 4096
HEAVY_CANDIDATES = 128
HEAVY_SHARE = 0.02


def approx_distinct_trips_per_day(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Estimated distinct trip ids staged per pickup date."""
    staged = staged_trips(inputs(spark, tables_dir).trips_landed, start, end)
    return staged.groupBy(pickup_date().alias("pickup_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(trip_hash(), HLL_LG_K)).cast("double").alias("approx_trips")
    )


def approx_fare_percentiles(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Approximate median and 95th percentile fare per pickup date and taxi type; each is a fare of its group."""
    staged = staged_trips(inputs(spark, tables_dir).trips_landed, start, end)
    q = F.percentile_approx("fare_amount", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        staged.groupBy(pickup_date().alias("pickup_date"), "taxi_type")
        .agg(q.alias("__q"))
        .select("pickup_date", "taxi_type", F.col("__q")[0].alias("fare_p50"), F.col("__q")[1].alias("fare_p95"))
    )


def approx_heavy_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones holding a large share of all landed rows, from one pass with a frequent-items sketch
    (memory bounded by the items tracked, whatever the number of zones or rows)."""
    landed = inputs(spark, tables_dir).trips_landed
    sketch = landed.agg(
        F.expr(f"approx_top_k(pu_location_id, {HEAVY_CANDIDATES}, {HEAVY_ITEMS_TRACKED})").alias("__top"),
        F.count(F.lit(1)).alias("__rows"),
    )
    items = sketch.select(F.explode("__top").alias("__t"), "__rows")
    shares = items.select(
        F.col("__t.item").cast("int").alias("pu_location_id"), (F.col("__t.count") / F.col("__rows")).alias("share")
    )
    return shares.where(F.col("share") >= HEAVY_SHARE)


def sketch_key(c: Column, dtype: str) -> Column:
    """A value the distinct-count sketch accepts (int, bigint or text) that is equal exactly when the values
    are: floating values by value (-0.0 is 0.0), everything else by its canonical text."""
    if dtype in ("int", "bigint", "string"):
        return c
    if dtype in ("tinyint", "smallint"):
        return c.cast("int")
    if dtype in ("float", "double"):
        return (c.cast("double") + F.lit(0.0)).cast("string")
    return c.cast("string")


def approx_column_profile(spark: SparkSession, tables_dir: str, table: str = "trips_landed") -> DataFrame:
    """Every column's exact null count and approximate distinct count, in one pass over the table."""
    df = inputs(spark, tables_dir).read(table)
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(c, type_name(f.dataType)), HLL_LG_K))
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), estimate.alias(f"d{i}")]
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"n{i}").cast("long").alias("null_count"),
            F.col(f"d{i}").cast("double").alias("approx_distinct"),
        )
        for i, f in enumerate(fields)
    ]
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
