"""Physical plan shapes the jobs rely on at scale."""

import contextlib
import io

import pytest
from driftguard.operators.reports import daily_gross_revenue, daily_report, top_revenue_day
from driftguard.plans.staging import name_payments, staged_trips
from driftguard.sources.tables import InputTables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, tiny):
    return InputTables(spark, tiny)


def test_window_and_vendor_filters_reach_the_scan_and_columns_are_pruned(tables):
    plan = plan_of(daily_gross_revenue(staged_trips(tables.trips_landed)))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan
    assert "IsNotNull(vendor_id)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "tip_amount" not in read_schema and "store_and_fwd_flag" not in read_schema


def test_dedup_keeps_one_row_per_key_before_the_shuffle(tables):
    plan = plan_of(staged_trips(tables.trips_landed))
    assert "WindowGroupLimit" in plan
    # In the plan tree the final limit is printed above the exchange and the partial one below it.
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert len(limits) == 2 and limits[0] < exchange < limits[1]
    assert "row_number(), 1, Partial" in plan


def test_lookup_is_broadcast(tables):
    named = name_payments(staged_trips(tables.trips_landed), tables.payment_lookup)
    plan = plan_of(daily_report(named))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_day_is_a_per_task_top_k(tables):
    plan = plan_of(top_revenue_day(daily_gross_revenue(staged_trips(tables.trips_landed))))
    assert "TakeOrderedAndProject" in plan


def test_report_aggregates_partially_before_the_shuffle(tables):
    plan = plan_of(daily_report(name_payments(staged_trips(tables.trips_landed), tables.payment_lookup)))
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan
