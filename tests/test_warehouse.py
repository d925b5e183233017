"""Warehouse loads: a refresh converges to a first build, reruns change nothing, snapshots replace a day."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyledger import session
from skyledger.operators import facts as FX
from skyledger.plans import warehouse as WH
from skyledger.sources import tables as TB
from skyledger.sources.store import TableStore

FIRST = "2025-11-01 00:00:00"
NOW = "2025-12-01 12:00:00"


def _earlier(src: TB.Sources, cutoff: str) -> TB.Sources:
    t = F.lit(cutoff).cast("timestamp")
    bookings = src.bookings.filter(F.col("booked_at") <= t).withColumn("status", F.lit("CONFIRMED"))
    items = src.booking_items.join(bookings.select("booking_id"), "booking_id", "left_semi")
    return src.with_tables(bookings=bookings, booking_items=items)


def _facts(store):
    return {(r.booking_item_id, r.is_cancelled) for r in
            store.read("fact_bookings").select("booking_item_id", "is_cancelled").collect()}


def test_refresh_converges_and_is_idempotent(spark, data_dir):
    src = TB.read_sources(spark, str(data_dir / "sf0.001"))
    store = TableStore(spark, session.run_folder(spark, "test_refresh"))
    WH.build_warehouse(_earlier(src, FIRST), store, FIRST)
    WH.refresh_warehouse(src, store, NOW, lookback_days=1)
    after_first = _facts(store)
    expected = {(r.booking_item_id, r.is_cancelled) for r in
                FX.booking_facts(src).select("booking_item_id", "is_cancelled").collect()}
    assert after_first == expected
    assert store.read("fact_bookings").groupBy("booking_item_id").count().filter("count > 1").count() == 0
    WH.refresh_warehouse(src, store, NOW, lookback_days=1)
    assert _facts(store) == after_first
    days = {r[0] for r in store.read("fact_seat_inventory").select(F.col("snapshot_date").cast("string")).distinct()
            .collect()}
    assert days == {FIRST[:10], NOW[:10]}


def test_empty_snapshot_replaces_the_day(spark, data_dir):
    src = TB.read_sources(spark, str(data_dir / "sf0.001"))
    store = TableStore(spark, session.run_folder(spark, "test_empty_snapshot"))
    WH.build_warehouse(src, store, NOW)
    assert store.read("fact_seat_inventory").count() > 0
    # Same day again after every flight has left: the day's snapshot must become empty.
    no_future = src.with_tables(flights=src.flights.filter(F.col("departure_time") <= F.lit(NOW).cast("timestamp")))
    WH.refresh_warehouse(no_future, store, NOW, lookback_days=1)
    assert store.read("fact_seat_inventory").count() == 0


def test_create_warehouse_is_empty_with_epoch_watermarks(spark):
    store = TableStore(spark, session.run_folder(spark, "test_create"))
    WH.create_warehouse(store, spark)
    counts = {r.table_name: r.row_count for r in WH.table_counts(store).collect()}
    assert counts == {t: (6 if t == "etl_metadata" else 0) for t in WH.WAREHOUSE_TABLES}
    marks = {str(r.last_etl_timestamp) for r in store.read("etl_metadata").collect()}
    assert marks == {"1970-01-01 00:00:00"}


def test_capacity_of_all_seats(spark, data_dir):
    from skyledger.plans import analyses as AN

    src = TB.read_sources(spark, str(data_dir / "sf0.001"))
    facts = FX.booking_facts(src)
    rows = AN.load_factor_from_bookings(src.flights, src.seats, facts, NOW[:10], capacity_of="all_seats").collect()
    assert {r.total_seats for r in rows} == {src.seats.count()}
