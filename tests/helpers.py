"""Helpers for building small trip tables and comparing results with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from driftguard.schema import LANDED_COLUMNS, ddl

LANDED_DDL = ddl(LANDED_COLUMNS)
LOAD_1 = dt.datetime(2024, 2, 1, 2, 0, 0)
LOAD_2 = dt.datetime(2024, 2, 15, 3, 0, 0)


def trip(**overrides) -> dict:
    """One landed row with plausible defaults (made up for the tests)."""
    row = {
        "vendor_id": 1,
        "pickup_datetime": dt.datetime(2024, 1, 10, 8, 30, 0),
        "dropoff_datetime": dt.datetime(2024, 1, 10, 8, 50, 0),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "ratecode_id": 1.0,
        "store_and_fwd_flag": "N",
        "pu_location_id": 100,
        "do_location_id": 200,
        "payment_type": 1,
        "fare_amount": 12.5,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 16.0,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "taxi_type": "yellow",
        "extracted_at": LOAD_1,
    }
    row.update(overrides)
    return row


def landed(spark, rows: list[dict]):
    names = [n for n, _ in LANDED_COLUMNS]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], LANDED_DDL)


def lookup(spark):
    # The seven payment codes and their names.
    names = ["flex_fare", "credit_card", "cash", "no_charge", "dispute", "unknown", "voided_trip"]
    return spark.createDataFrame(list(enumerate(names)), "payment_type_id int, payment_type_name string")


def duck(folder: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(actual, expected) -> bool:
    key = lambda r: tuple((x is None, str(x)) for x in r)
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 1e-6 * max(1.0, abs(x), abs(y)):
                    return False
            elif x != y:
                return False
    return True
