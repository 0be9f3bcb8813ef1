import datetime as dt
import hashlib

from pyspark.sql import functions as F

from driftguard.functions.money import cents_sum, half_even_long
from driftguard.functions.timefns import in_window, month_starts, second_text
from driftguard.functions.trip_hash import trip_hash
from driftguard.sources.monthly_files import landed_name, manifest, snake_case


def expected_hash(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest().encode().hex().upper()


def test_trip_hash_matches_double_hex_of_md5(spark):
    df = spark.createDataFrame(
        [("yellow", dt.datetime(2024, 1, 1, 0, 5, 7, 123456), dt.datetime(2024, 1, 1, 0, 9, 0), 1, 23)],
        "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id int, do_location_id int",
    )
    got = df.select(trip_hash().alias("h")).first()["h"]
    assert got == expected_hash("yellow2024-01-01 00:05:072024-01-01 00:09:00123")
    assert len(got) == 64


def test_trip_hash_nulls_are_empty_and_zones_collide(spark):
    df = spark.createDataFrame(
        [("green", None, None, 1, 23), ("green", None, None, 12, 3), (None, None, None, None, None)],
        "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id int, do_location_id int",
    )
    hashes = [r["h"] for r in df.select(trip_hash().alias("h")).collect()]
    assert hashes[0] == hashes[1] == expected_hash("green123")
    assert hashes[2] == expected_hash("")


def test_second_text_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(second_text("t")).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cents_sum_is_exact_and_null_when_all_null(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", 0.3), ("b", None)], "k string, v double")
    rows = {r["k"]: r["s"] for r in df.groupBy("k").agg(cents_sum("v").alias("s")).collect()}
    assert rows["a"] == 0.6
    assert rows["b"] is None


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (2.7,), (None,)], "v double")
    assert [r[0] for r in df.select(half_even_long("v")).collect()] == [2, 2, 3, None]


def test_window_is_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 2, 1),), (None,)], "t timestamp_ntz"
    )
    kept = [r[0] for r in df.where(in_window("t", "2024-01-01", "2024-02-01")).collect()]
    assert kept == [dt.datetime(2024, 1, 1)]


def test_months_of_a_run_cover_every_overlapping_month():
    assert month_starts("2024-01-15", "2024-03-01") == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    assert month_starts("2024-11-01", "2025-02-01")[-1] == dt.date(2025, 1, 1)
    assert [f.name for f in manifest(["green"], "2024-01-01", "2024-03-01")] == [
        "green_tripdata_2024-01.parquet",
        "green_tripdata_2024-02.parquet",
    ]


def test_source_names_map_to_landed_names():
    assert snake_case("PULocationID") == "pu_location_id"
    assert snake_case("VendorID") == "vendor_id"
    assert landed_name("tpep_pickup_datetime") == "pickup_datetime"
    assert landed_name("lpep_dropoff_datetime") == "dropoff_datetime"
    assert landed_name("RatecodeID") == "ratecode_id"
    assert landed_name("ehail_fee") is None
    assert landed_name("source_file") is None


def test_partition_sizing_scales_with_input():
    from driftguard.session import TARGET_PARTITION_BYTES, scaled_conf

    small = scaled_conf(10 * 2**20)
    large = scaled_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    middle = scaled_conf(10 * 2**40)
    assert int(middle["spark.sql.shuffle.partitions"]) == 10 * 2**40 // TARGET_PARTITION_BYTES
    assert large["spark.sql.shuffle.partitions"] == "409600"
    assert large["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)
