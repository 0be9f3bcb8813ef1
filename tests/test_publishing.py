"""Live view, CSV snapshot and the read-only guard."""

import pytest

from driftguard.plans.publishing import NotReadOnly, check_read_only, daily_counts_view_sql, publish_view
from driftguard.sources.tables import InputTables


def test_view_reflects_later_appends(spark, tiny, tmp_path):
    t = InputTables(spark, tiny)
    landed_dir = str(tmp_path / "landed")
    t.trips_landed.where("extracted_at < TIMESTAMP_NTZ'2024-04-01 00:00:00'").write.parquet(landed_dir)
    view = publish_view(spark, "live_counts", daily_counts_view_sql(landed_dir, t.path("payment_lookup")))
    before = view.agg({"trip_count": "sum"}).first()[0]
    t.trips_landed.where("extracted_at >= TIMESTAMP_NTZ'2024-04-01 00:00:00'").write.mode("append").parquet(landed_dir)
    after = spark.table("live_counts").agg({"trip_count": "sum"}).first()[0]
    assert after > before


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE trips_landed",
        "SELECT 1; DROP TABLE x",
        "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a",
        "CREATE TABLE t AS SELECT 1",
        "SET spark.sql.shuffle.partitions=1",
    ],
)
def test_writes_are_refused(spark, sql):
    with pytest.raises(NotReadOnly):
        check_read_only(spark, sql)


def test_reads_are_allowed(spark):
    check_read_only(spark, "-- comment\nSELECT 'drop table' AS s FROM trips_report WHERE taxi_type = :kind")
    check_read_only(spark, "WITH x AS (SELECT 1 AS a) SELECT a FROM x")
