"""Declared layouts of the pipeline's tables and the column groups the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# The landed (ingestion) trips table: name and Spark type, in table order.
LANDED_COLUMNS: list[tuple[str, str]] = [
    ("vendor_id", "int"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("ratecode_id", "double"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("taxi_type", "string"),
    ("extracted_at", "timestamp_ntz"),
]
LANDED_NAMES = [name for name, _ in LANDED_COLUMNS]

# The staging trips table.
STAGING_COLUMNS: list[tuple[str, str]] = [
    ("trip_id", "string"),
    ("taxi_type", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("payment_type", "int"),
    ("payment_type_name", "string"),
    ("fare_amount", "double"),
    ("total_amount", "double"),
]
STAGING_NAMES = [name for name, _ in STAGING_COLUMNS]

# The daily trips report.
REPORT_COLUMNS: list[tuple[str, str]] = [
    ("pickup_date", "date"),
    ("taxi_type", "string"),
    ("payment_type_name", "string"),
    ("trip_count", "bigint"),
    ("total_passengers", "bigint"),
    ("total_distance", "double"),
    ("total_fare_amount", "double"),
    ("total_amount", "double"),
    ("avg_trip_distance", "double"),
    ("avg_fare_amount", "double"),
]
REPORT_NAMES = [name for name, _ in REPORT_COLUMNS]
REPORT_KEY = ["pickup_date", "taxi_type", "payment_type_name"]

# A trip is identified by these columns; several loads may carry versions of it.
TRIP_KEY = [
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "passenger_count",
]

# Among versions of one trip the newest load wins; exact ties go to the greater amounts, then payment code.
VERSION_ORDER = ["extracted_at", "total_amount", "fare_amount", "trip_distance", "payment_type"]

# Amounts that must be non-negative for a trip to be staged.
NON_NEGATIVE_AMOUNTS = ["fare_amount", "total_amount", "trip_distance"]

# Landed columns the staging job reads; losing one of them breaks staging.
STAGING_READS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "total_amount",
    "taxi_type",
    "extracted_at",
]

# Names of the stage tables as the declared schema and checks refer to them.
LANDED_ASSET = "ingestion.trips"
LOOKUP_ASSET = "ingestion.payment_lookup"
STAGING_ASSET = "staging.trips"
REPORT_ASSET = "reports.trips_report"

UNKNOWN_PAYMENT = "unknown"


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string for ``columns``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A ``StructType`` for ``columns``."""
    return T.StructType.fromDDL(ddl(columns))


def type_name(data_type: T.DataType) -> str:
    """Spark's short type name: int, bigint, double, string, date, timestamp_ntz, boolean, ..."""
    return data_type.simpleString()


# Type families used when matching a renamed column to the one it replaced.
_FAMILIES = {
    "tinyint": "integer",
    "smallint": "integer",
    "int": "integer",
    "bigint": "integer",
    "float": "floating",
    "double": "floating",
    "string": "text",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
    "date": "date",
    "boolean": "boolean",
}


def type_family(name: str | None) -> str | None:
    """The family of a Spark type name: integer, floating, text, timestamp, date, boolean or the name itself."""
    if name is None:
        return None
    if name.startswith("decimal"):
        return "decimal"
    return _FAMILIES.get(name, name)
