"""Plan checks: reports stay in the JVM, never form a Cartesian product, and push filters into the scans."""

from __future__ import annotations

import pytest

from skyledger import jobs
from skyledger.operators import facts, settlement
from skyledger.plans import demand, quality, warehouse
from skyledger.sources import tables

REPORTS = ["revenue_by_route", "revenue_by_class", "monthly_revenue", "customer_segments", "top_customers",
           "top_routes", "cancellation_rate", "cohort_retention", "rasm_by_route", "peak_travel_days"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_facts_meet_their_seats_without_the_booking_references(spark, data_dir):
    plan = _plan(warehouse.stored_facts(facts.booking_facts(tables.read_sources(spark, str(data_dir / "sf0.001"))), "2025-12-01"))
    # The plan lists the last join first.
    assert plan.index("[seat_id#") > plan.index("[booking_id#")


def test_inventory_filter_reaches_the_flight_scan(spark, data_dir):
    plan = _plan(jobs.seat_utilization(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(departure_time), GreaterThan(departure_time" in plan


def test_reports_read_only_the_columns_they_use(spark, data_dir):
    plan = _plan(jobs.revenue_by_class(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<booking_id:bigint,seat_id:bigint,price:decimal(10,2)>" in plan


@pytest.mark.parametrize("name", ["dashboard_summary", "rasm_by_route", "cohort_retention", "load_factor_fixed_capacity"])
def test_report_joins_the_facts_once(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [booking_item_id") == 1


def test_unmet_demand_reads_the_requests_once(spark, data_dir):
    src, requests = (read(spark, str(data_dir / "sf0.001")) for read in (tables.read_sources, tables.read_requests))
    report = demand.unmet_demand(src, requests, settlement.settle(src, requests))
    assert "seat_numbers" not in _plan(report)


def test_source_rules_do_not_shuffle_whole_rows(spark, data_dir):
    for flagged in quality.rule_flags(tables.read_sources(spark, str(data_dir / "sf0.001"))).values():
        assert "hashpartitioning" not in _plan(flagged)
