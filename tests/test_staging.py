"""Edge rows of staging and the daily report, on small tables built here."""

import datetime as dt

from driftguard.operators.reports import daily_report
from driftguard.plans.staging import staged_trips, staging_rows
from helpers import LOAD_1, LOAD_2, landed, lookup, trip

START, END = "2024-01-01", "2024-02-01"


def stage(spark, rows):
    return staging_rows(staged_trips(landed(spark, rows), START, END), lookup(spark))


def test_window_bounds(spark):
    rows = [
        trip(pickup_datetime=dt.datetime(2024, 1, 1), dropoff_datetime=dt.datetime(2024, 1, 1, 0, 10)),
        trip(pickup_datetime=dt.datetime(2024, 2, 1), dropoff_datetime=dt.datetime(2024, 2, 1, 0, 10)),
    ]
    assert [r["pickup_datetime"] for r in stage(spark, rows).collect()] == [dt.datetime(2024, 1, 1)]


def test_newer_load_wins(spark):
    rows = [trip(total_amount=16.0), trip(total_amount=19.0, extracted_at=LOAD_2)]
    assert [r["total_amount"] for r in stage(spark, rows).collect()] == [19.0]


def test_same_load_tie_is_deterministic(spark):
    rows = [trip(total_amount=16.0, payment_type=None), trip(total_amount=16.0, payment_type=2), trip(total_amount=15.0)]
    results = {tuple(r) for _ in range(3) for r in stage(spark, rows).select("total_amount", "payment_type").collect()}
    assert results == {(16.0, 2)}


def test_invalid_newest_version_removes_the_trip(spark):
    for bad in ({"fare_amount": -1.0}, {"fare_amount": None}, {"trip_distance": -0.5}):
        rows = [trip(), trip(extracted_at=LOAD_2, **bad)]
        assert stage(spark, rows).count() == 0


def test_null_vendor_newest_lets_older_survive(spark):
    rows = [trip(total_amount=16.0), trip(vendor_id=None, total_amount=99.0, extracted_at=LOAD_2)]
    assert [r["total_amount"] for r in stage(spark, rows).collect()] == [16.0]


def test_passenger_count_splits_trips_but_not_ids(spark):
    rows = [trip(passenger_count=1.0), trip(passenger_count=2.0)]
    ids = [r["trip_id"] for r in stage(spark, rows).collect()]
    assert len(ids) == 2 and ids[0] == ids[1]


def test_zone_concatenation_collides(spark):
    rows = [trip(pu_location_id=1, do_location_id=23), trip(pu_location_id=12, do_location_id=3)]
    ids = [r["trip_id"] for r in stage(spark, rows).collect()]
    assert len(ids) == 2 and ids[0] == ids[1]


def test_zero_amounts_are_kept(spark):
    assert stage(spark, [trip(fare_amount=0.0, total_amount=0.0, trip_distance=0.0)]).count() == 1


def test_unknown_payment_group_and_null_passengers(spark):
    base = dt.datetime(2024, 1, 5, 10)
    rows = [
        trip(payment_type=code, passenger_count=None, pickup_datetime=base + dt.timedelta(minutes=i))
        for i, code in enumerate([5, 7, None])
    ]
    report = daily_report(stage(spark, rows)).collect()
    assert len(report) == 1
    assert report[0]["payment_type_name"] == "unknown"
    assert report[0]["trip_count"] == 3
    assert report[0]["total_passengers"] is None


def test_passengers_round_half_to_even(spark):
    base = dt.datetime(2024, 1, 5, 10)
    rows = [trip(passenger_count=p, pickup_datetime=base + dt.timedelta(minutes=i)) for i, p in enumerate([1.5, 2.5, 2.7])]
    report = daily_report(stage(spark, rows)).first()
    assert report["total_passengers"] == 2 + 2 + 3


def test_averages_are_sums_over_counts(spark):
    base = dt.datetime(2024, 1, 5, 10)
    rows = [trip(fare_amount=f, pickup_datetime=base + dt.timedelta(minutes=i)) for i, f in enumerate([10.0, 11.0, 12.5])]
    report = daily_report(stage(spark, rows)).first()
    assert report["total_fare_amount"] == 33.5
    assert abs(report["avg_fare_amount"] - 33.5 / 3) < 1e-12


def test_result_does_not_depend_on_partitioning(spark):
    base = dt.datetime(2024, 1, 3)
    rows = [
        trip(pickup_datetime=base + dt.timedelta(hours=i), fare_amount=float(i % 7), total_amount=i * 1.25, extracted_at=LOAD_1 if i % 3 else LOAD_2)
        for i in range(200)
    ]
    one = sorted(tuple(r) for r in daily_report(stage(spark, rows)).collect())
    df = landed(spark, rows).repartition(7)
    many = sorted(tuple(r) for r in daily_report(staging_rows(staged_trips(df, START, END), lookup(spark))).collect())
    assert one == many
