"""Results that must last: wide sums, reruns in one folder, failed loads and items that arrive early."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger import loads, streams
from skyledger.operators import customers as CU
from skyledger.plans import warehouse as WH
from skyledger.sources.store import TableStore

AS_OF = "2025-12-01 12:00:00"


def test_spend_beyond_ten_billion(spark):
    people = spark.createDataFrame([(1, "Travel Desk", None, None)], "customer_id long, full_name string, email string, phone string")
    fact = (1, Decimal("99999999.99"), True, date(2025, 5, 1))
    facts = spark.createDataFrame([(k, *fact) for k in range(200)],
                                  "booking_id long, customer_id long, price decimal(10,2), is_active boolean, booking_date date")
    for metrics in (CU.customer_metrics, CU.customer_metrics_initial):
        row = metrics(people, facts).filter("customer_id = 1").first()
        assert row.total_spent == Decimal("19999999998.00") and row.customer_segment == "VIP"


def test_reruns_replace_what_a_folder_holds(spark, data_dir, tmp_path):
    location, folder = str(data_dir / "sf0.001"), str(tmp_path)
    first = sorted(loads.export_report_json(spark, location, f"{folder}/json").collect())
    assert sorted(loads.export_report_json(spark, location, f"{folder}/json").collect()) == first
    assert len(TableStore(spark, f"{folder}/json").current()) == 1
    months = loads.monthly_revenue_summary(spark, location, f"{folder}/months").count()
    assert loads.monthly_revenue_summary(spark, location, f"{folder}/months").count() == months
    days = [loads.seat_inventory_snapshot(spark, location, day, f"{folder}/days").count()
            for day in (AS_OF, "2025-12-02 12:00:00", AS_OF)]
    assert TableStore(spark, f"{folder}/days").read("fact_seat_inventory").count() == days[0] + days[1]


def test_failed_refresh_is_recorded_and_can_be_repeated(spark, data_dir, tmp_path, monkeypatch):
    location, folder, later = str(data_dir / "sf0.001"), str(tmp_path), "2025-12-02 12:00:00"
    loads.build_warehouse(spark, location, AS_OF, folder)
    store = TableStore(spark, folder)
    before = WH.fact_ids(store).count()

    def fail(*_):
        raise ValueError("no inventory today")

    with monkeypatch.context() as broken:
        broken.setattr(WH.INV, "inventory_snapshot", fail)
        with pytest.raises(ValueError, match="no inventory"):
            loads.refresh_warehouse(spark, location, folder, later)
    record = store.read("etl_metadata").filter("status = 'FAILED'").first()
    assert record.table_name == "fact_bookings" and "no inventory" in record.error_message
    assert WH.fact_ids(store).count() == before and str(record.last_etl_timestamp) == AS_OF
    loads.refresh_warehouse(spark, location, folder, later)
    assert store.read("etl_metadata").filter("status = 'FAILED'").count() == 0
    assert WH.fact_ids(store).count() == before


def test_items_that_arrive_before_their_bookings(spark, data_dir, tmp_path):
    source, location = data_dir / "sf0.001", tmp_path / "in"
    location.mkdir()
    for name in ("flights", "seats", "customers", "bookings", "booking_items", "customer_changes"):
        os.symlink(source / f"{name}.parquet", location / f"{name}.parquet")
    items, bookings = (spark.read.parquet(str(source / f"{name}.parquet")) for name in ("item_changes", "booking_changes"))
    folder = str(tmp_path / "facts")
    early = F.pmod(F.xxhash64("seq"), F.lit(2)) == 0
    items.filter(early).write.parquet(str(location / "item_changes.parquet"))
    bookings.limit(0).write.parquet(str(location / "booking_changes.parquet"))
    assert streams.stream_new_facts(spark, str(location), 30, folder).count() == 0
    items.filter(~early).write.mode("append").parquet(str(location / "item_changes.parquet"))
    bookings.write.mode("append").parquet(str(location / "booking_changes.parquet"))
    got = streams.stream_new_facts(spark, str(location), 30, folder).collect()
    want = streams.stream_new_facts(spark, str(source), 30).collect()
    assert sorted(got) == sorted(want) and len({r.booking_item_id for r in got}) == len(got) > 0
