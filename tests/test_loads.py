"""Loads that arrive late or are withdrawn, and the history of what each load changed."""

from __future__ import annotations

import datetime as dt

import pytest
from driftguard.plans import loads
from driftguard.plans.reporting import STAGED_TRIPS_CTE
from helpers import  duck, lookup, same_rows

WINDOW = ("2024-01-01", "2024-07-01")
JANUARY, MARCH = dt.datetime(2024, 1, 10, 8), dt.datetime(2024, 3, 5, 9)


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_impact_of_each_load_equals_a_replay(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con, expected, before = duck(folder), [], {}
    for (load,) in con.execute("SELECT DISTINCT extracted_at FROM trips_landed ORDER BY 1").fetchall():
        so_far = STAGED_TRIPS_CTE.replace("AND vendor_id IS NOT NULL", f"AND vendor_id IS NOT NULL AND extracted_at <= TIMESTAMP '{load}'")
        rows = con.execute(f"{so_far} SELECT taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, passenger_count, round(total_amount * 100)::BIGINT FROM staged").fetchall()
        now, days = {row[:-1]: row[-1] for row in rows}, {}
        for key, cents in now.items():
            days[key[1].date()] = days.get(key[1].date(), 0) + cents
        top = min(days, key=lambda day: (-days[day], day), default=None)
        revised = sum(now[key] != before[key] for key in now.keys() & before.keys())
        expected.append((load, len(now.keys() - before.keys()), len(before.keys() - now.keys()), revised, sum(days.values()) / 100, top, days[top] / 100 if days else None))
        before = now
    assert same_rows([tuple(row) for row in loads.load_impact_history(spark, folder).collect()], expected)
