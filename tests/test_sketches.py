"""Approximate answers against exact ones computed here."""

from pyspark.sql import functions as F

from driftguard.functions.trip_hash import trip_hash
from driftguard.plans.sketches import (
    approx_column_profile,
    approx_distinct_trips_per_day,
    approx_fare_percentiles,
    approx_heavy_pickup_locations,
)
from driftguard.plans.staging import staged_trips
from driftguard.sources.tables import InputTables


def test_distinct_trips_within_five_percent(spark, small):
    staged = staged_trips(InputTables(spark, small).trips_landed)
    exact = {
        r[0]: r[1]
        for r in staged.groupBy(F.to_date("pickup_datetime")).agg(F.countDistinct(trip_hash())).collect()
    }
    approx = {r["pickup_date"]: r["approx_trips"] for r in approx_distinct_trips_per_day(spark, small).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_percentiles_within_rank_error(spark, small):
    staged = staged_trips(InputTables(spark, small).trips_landed)
    groups = {}
    for r in staged.select(F.to_date("pickup_datetime").alias("d"), "taxi_type", "fare_amount").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])

    def exact(values, q):
        values = sorted(values)
        import math

        return values[max(0, math.ceil(q * len(values)) - 1)]

    for r in approx_fare_percentiles(spark, small).collect():
        values = groups[(r["pickup_date"], r["taxi_type"])]
        assert exact(values, 0.49) <= r["fare_p50"] <= exact(values, 0.51)
        assert exact(values, 0.94) <= r["fare_p95"] <= exact(values, 0.96)
        assert r["fare_p50"] in values and r["fare_p95"] in values


def test_heavy_zones(spark, small):
    landed = InputTables(spark, small).trips_landed
    total = landed.count()
    exact = {r[0]: r[1] / total for r in landed.groupBy("pu_location_id").count().collect()}
    got = {r["pu_location_id"]: r["share"] for r in approx_heavy_pickup_locations(spark, small).collect()}
    assert {z for z, s in exact.items() if s >= 0.025} <= set(got)
    assert all(exact[z] >= 0.015 and abs(got[z] - exact[z]) <= 0.005 for z in got)


def test_column_profile_within_five_percent(spark, small):
    landed = InputTables(spark, small).trips_landed
    exact = landed.agg(*[F.countDistinct(c).alias(c) for c in landed.columns]).first().asDict()
    nulls = landed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in landed.columns]).first().asDict()
    for r in approx_column_profile(spark, small).collect():
        e = exact[r["column_name"]]
        assert r["null_count"] == nulls[r["column_name"]]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e
