"""Drift jobs on the given tables, checked against brute-force pandas versions or fixed expectations."""

import pandas as pd
import pytest

from driftguard.plans.publishing import adhoc_readonly_query


def frame(tiny, name):
    return pd.read_parquet(f"{tiny}/{name}.parquet")


def test_adhoc_sql_over_stage_tables(spark, tiny):
    rows = adhoc_readonly_query(
        spark, tiny, "SELECT count(*) AS n FROM staging_trips WHERE taxi_type = :kind", params={"kind": "green"}
    ).collect()
    from driftguard.plans.staging import staged_trips
    from driftguard.sources.tables import InputTables

    expected = staged_trips(InputTables(spark, tiny).trips_landed).where("taxi_type = 'green'").count()
    assert rows[0]["n"] == expected
