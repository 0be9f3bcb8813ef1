"""Jobs that run again after new data, a stop, or a failed check."""

from __future__ import annotations

import shutil

import pytest
from driftguard.plans import publishing, reporting
from driftguard.plans.ingest import seed_if_empty


@pytest.fixture()
def own_tables(tiny, tmp_path):
    """A writable copy of the small tables."""
    shutil.copytree(tiny, tmp_path / "tables", copy_function=shutil.copyfile)
    (tmp_path / "tables").chmod(0o755)
    return str(tmp_path / "tables")


def test_a_load_that_arrives_later_is_counted(spark, own_tables, tmp_path):
    landed = f"{own_tables}/trips_landed.parquet"
    rows = spark.read.parquet(landed)
    folder = tmp_path / "more"
    rows.where("false").write.parquet(str(folder / "trips_landed.parquet"))
    before = reporting.inputs(spark, str(folder)).trips_landed.count()
    rows.limit(7).write.mode("append").parquet(str(folder / "trips_landed.parquet"))
    assert (before, reporting.inputs(spark, str(folder)).trips_landed.count()) == (0, 7)


@pytest.mark.parametrize("sql", ["FROM t INSERT INTO u SELECT '--', a", "SELECT '--'; DROP TABLE t", "INSERT OVERWRITE DIRECTORY '/tmp/x' USING csv SELECT 1", "SET a=b", "nonsense"])
def test_hidden_writes_are_refused(spark, sql):
    with pytest.raises(publishing.NotReadOnly):
        publishing.check_read_only(spark, sql)
