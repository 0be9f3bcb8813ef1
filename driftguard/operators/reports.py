"""Report aggregations over staged trips. All measures combine map-side (partial aggregation) before the
shuffle, so a hot group never gathers raw rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftguard.functions.money import cents_sum, half_even_long
from driftguard.functions.timefns import month_start


def pickup_date() -> Column:
    return F.col("pickup_datetime").cast("date")


def daily_report(staged: DataFrame) -> DataFrame:
    """One row per pickup date, taxi type and payment name with counts, passengers, sums and averages.

    Sums are exact to the cent; averages are those sums over the non-null counts, so monthly roll-ups can
    be rebuilt from sums and counts rather than by averaging averages.
    """
    grouped = staged.groupBy(pickup_date().alias("pickup_date"), "taxi_type", "payment_type_name").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(half_even_long("passenger_count")).alias("total_passengers"),
        cents_sum("trip_distance").alias("total_distance"),
        cents_sum("fare_amount").alias("total_fare_amount"),
        cents_sum("total_amount").alias("total_amount"),
        F.count("trip_distance").alias("__n_distance"),
        F.count("fare_amount").alias("__n_fare"),
    )
    return grouped.select(
        "pickup_date",
        "taxi_type",
        "payment_type_name",
        "trip_count",
        "total_passengers",
        "total_distance",
        "total_fare_amount",
        "total_amount",
        (F.col("total_distance") / F.col("__n_distance")).alias("avg_trip_distance"),
        (F.col("total_fare_amount") / F.col("__n_fare")).alias("avg_fare_amount"),
    )


def daily_counts_and_revenue(staged: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Trip count and total_amount (exact to the cent) per pickup date and the optional ``by`` columns."""
    by = by or []
    return staged.groupBy(pickup_date().alias("pickup_date"), *by).agg(
        F.count(F.lit(1)).alias("trip_count"), cents_sum("total_amount").alias("total_amount")
    )


def daily_gross_revenue(staged: DataFrame) -> DataFrame:
    """Per pickup date: trip_count and gross_revenue, the exact cent sum of total_amount."""
    return staged.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"), cents_sum("total_amount").alias("gross_revenue")
    )


def top_revenue_day(daily: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` dates with the highest gross_revenue (earliest first on ties). A top-k, planned as
    TakeOrderedAndProject: each task keeps its own k best, so only k rows per task reach the driver."""
    return daily.orderBy(F.col("gross_revenue").desc(), F.col("pickup_date").asc()).limit(k).select(
        "pickup_date", "gross_revenue"
    )


def top_revenue_day_per(daily: DataFrame, group: str) -> DataFrame:
    """The highest-grossing date within each ``group`` (earliest on ties). Daily rows are few per group."""
    rank = F.row_number().over(
        Window.partitionBy(group).orderBy(F.col("gross_revenue").desc(), F.col("pickup_date").asc())
    )
    return daily.withColumn("__r", rank).where("__r = 1").drop("__r")


def monthly_report(staged: DataFrame) -> DataFrame:
    """Per calendar month of pickup, taxi type and payment name: counts, passengers and exact cent sums;
    the average fare is the month's fare sum over its non-null fare count, never an average of daily
    averages."""
    grouped = staged.groupBy(
        month_start("pickup_datetime").alias("pickup_month"), "taxi_type", "payment_type_name"
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(half_even_long("passenger_count")).alias("total_passengers"),
        cents_sum("fare_amount").alias("total_fare_amount"),
        cents_sum("total_amount").alias("total_amount"),
        F.count("fare_amount").alias("__n_fare"),
    )
    return grouped.select(
        "pickup_month",
        "taxi_type",
        "payment_type_name",
        "trip_count",
        "total_passengers",
        "total_fare_amount",
        "total_amount",
        (F.col("total_fare_amount") / F.col("__n_fare")).alias("avg_fare_amount"),
    )
