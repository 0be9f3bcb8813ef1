"""Ingestion from monthly files kept in a folder, each read with its own schema."""

import datetime as dt

import pytest

RUN = "2024-08-02 00:00:00"


def write_month(spark, folder, month, payment_type_sql_type):
    # Two made-up yellow records per file; the payment code's stored type differs between months.
    code = float if payment_type_sql_type == "double" else int
    rows = [
        (1, dt.datetime(2024, month, 3, 8), dt.datetime(2024, month, 3, 8, 20), 1.0, 2.0, 1.0, "N", 10, 20, code(1), 9.0, 16.0),
        (2, dt.datetime(2024, month, 4, 9), dt.datetime(2024, month, 4, 9, 25), None, 3.0, None, None, 11, 21, code(2), 12.0, 20.0),
    ]
    df = spark.createDataFrame(
        rows,
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
        "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
        f"payment_type {payment_type_sql_type}, fare_amount double, total_amount double",
    )
    df.coalesce(1).write.parquet(f"{folder}/yellow_tripdata_2024-{month:02d}.parquet")


def test_seed_if_empty_loads_once(spark, tiny, tmp_path):
    from driftguard.plans.ingest import seed_if_empty

    target = str(tmp_path / "landed")
    first = seed_if_empty(spark, tiny, target=target).first()
    assert (first["loaded"], first["rows_before"]) == (True, 0) and first["rows_after"] > 0
    second = seed_if_empty(spark, tiny, target=target).first()
    assert (second["loaded"], second["rows_before"], second["rows_after"]) == (False, first["rows_after"], first["rows_after"])
