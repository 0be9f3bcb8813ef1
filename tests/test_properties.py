"""Properties of staging and repair, checked against brute-force Python versions on generated rows."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from driftguard.operators.reports import daily_report
from driftguard.plans.staging import staged_trips, staging_rows
from driftguard.sources.tables import InputTables
from helpers import LOAD_1, LOAD_2, landed, lookup, trip

BASE = dt.datetime(2024, 1, 10, 8, 0)

# Small domains so that keys, loads and amounts collide often.
row_strategy = st.fixed_dictionaries(
    {
        "minute": st.integers(0, 3),
        "pu": st.sampled_from([1, 12]),
        "do": st.sampled_from([3, 23]),
        "passengers": st.sampled_from([None, 1.0, 2.0]),
        "vendor": st.sampled_from([None, 1, 2]),
        "load": st.sampled_from([LOAD_1, LOAD_2]),
        "fare": st.sampled_from([None, -1.0, 0.0, 5.0, 7.5]),
        "total": st.sampled_from([-2.0, 0.0, 9.0, 11.0]),
        "payment": st.sampled_from([None, 1, 2, 5, 7]),
    }
)


def as_trip(r):
    pickup = BASE + dt.timedelta(minutes=r["minute"])
    return trip(
        pickup_datetime=pickup,
        dropoff_datetime=pickup + dt.timedelta(minutes=10),
        pu_location_id=r["pu"],
        do_location_id=r["do"],
        passenger_count=r["passengers"],
        vendor_id=r["vendor"],
        extracted_at=r["load"],
        fare_amount=r["fare"],
        total_amount=r["total"],
        payment_type=r["payment"],
    )


def brute_force_staging(rows):
    """Newest version per key among rows with a vendor, then the amount filter (NULL lowest in ties)."""
    groups = defaultdict(list)
    for r in rows:
        if r["vendor_id"] is None:
            continue
        key = (r["taxi_type"], r["pickup_datetime"], r["dropoff_datetime"], r["pu_location_id"], r["do_location_id"], r["passenger_count"])
        groups[key].append(r)

    def order(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r["extracted_at"], r["total_amount"], r["fare_amount"], r["trip_distance"], r["payment_type"]))

    out = []
    for versions in groups.values():
        best = max(versions, key=order)
        if all(best[c] is not None and best[c] >= 0 for c in ("fare_amount", "total_amount", "trip_distance")):
            out.append((best["pickup_datetime"], best["passenger_count"], best["payment_type"], best["fare_amount"], best["total_amount"]))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row_strategy, min_size=1, max_size=25))
def test_staging_matches_brute_force(spark, rows):
    trips = [as_trip(r) for r in rows]
    staged = staged_trips(landed(spark, trips), "2024-01-01", "2024-02-01")
    got = sorted(
        (tuple(r) for r in staged.select("pickup_datetime", "passenger_count", "payment_type", "fare_amount", "total_amount").collect()),
        key=str,
    )
    assert got == brute_force_staging(trips)


def test_landing_a_batch_twice_leaves_the_report_unchanged(spark, tiny):
    t = InputTables(spark, tiny)
    once = t.trips_landed
    # The whole landed table arrives again one second after each original load.
    rerun = once.unionByName(once.withColumn("extracted_at", F.col("extracted_at") + F.expr("INTERVAL 1 SECOND")))

    def report(df):
        return sorted(tuple(r) for r in daily_report(staging_rows(staged_trips(df), lookup(spark))).collect())

    assert report(once) == report(rerun)


key_strategy = st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from([None, 1.0, 2.0]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(key_strategy, st.integers(0, 9)), max_size=8),
    st.lists(st.tuples(key_strategy, st.integers(10, 19)), max_size=6, unique_by=lambda r: r[0]),
)
def test_upsert_and_delete_insert_match_brute_force(spark, target_rows, update_rows):
    from driftguard.operators.merges import delete_insert, merge_upsert

    schema = "k string, p double, v int"
    target = spark.createDataFrame([(k, p, v) for (k, p), v in target_rows], schema)
    updates = spark.createDataFrame([(k, p, v) for (k, p), v in update_rows], schema)
    update_keys = {key for key, _ in update_rows}
    expected_upsert = sorted(
        [(k, p, v) for (k, p), v in target_rows if (k, p) not in update_keys] + [(k, p, v) for (k, p), v in update_rows],
        key=str,
    )
    assert sorted((tuple(r) for r in merge_upsert(target, updates, ["k", "p"]).collect()), key=str) == expected_upsert
    batch_ids = {k for (k, _), _ in update_rows}
    expected_delete_insert = sorted(
        [(k, p, v) for (k, p), v in target_rows if k not in batch_ids] + [(k, p, v) for (k, p), v in update_rows],
        key=str,
    )
    assert sorted((tuple(r) for r in delete_insert(target, updates, ["k"]).collect()), key=str) == expected_delete_insert
