"""Runnable warehouse, quality and maintenance jobs.

Like ``skyledger.jobs``, every job takes ``(spark, location)``. Jobs that
write tables do so through ``sources.store.TableStore`` and return what they
wrote, read back from storage. Jobs whose result lasts take the ``folder`` to
keep it in: a rerun there replaces the earlier result. Without one they write
to a new folder below the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import session
from skyledger.functions import columns as C
from skyledger.jobs import SNAPSHOT_AS_OF, open_facts, open_sources
from skyledger.operators import changes as CH
from skyledger.operators import customers as CU
from skyledger.operators import deletes as DL
from skyledger.operators import dimensions as DM
from skyledger.operators import facts as FX
from skyledger.operators import history as HI
from skyledger.operators import inventory as INV
from skyledger.operators import settlement as ST
from skyledger.plans import analyses as AN
from skyledger.plans import demand as DE
from skyledger.plans import quality as QA
from skyledger.plans import reports as RP
from skyledger.plans import warehouse as WH
from skyledger.sources import schemas
from skyledger.sources import tables as TB
from skyledger.sources.store import Segment, TableStore, replace_partitions, replace_table


def _store(spark: SparkSession, job: str, folder: str | None = None) -> TableStore:
    return TableStore(spark, folder or session.run_folder(spark, job))


# ---- dimensions and facts -------------------------------------------------------------------

def dim_route(spark: SparkSession, location: str) -> DataFrame:
    """Route dimension with the placeholder route."""
    return DM.dim_route(open_sources(spark, location).flights)


def dim_flight(spark: SparkSession, location: str) -> DataFrame:
    """Flight dimension with the placeholder flight."""
    return DM.dim_flight(open_sources(spark, location).flights).select(
        "flight_id", "flight_number", "origin", "destination", "departure_time", "arrival_time",
        "flight_duration_minutes", "departure_hour", "departure_day_of_week", "is_weekend_flight",
    )


def dim_seat(spark: SparkSession, location: str) -> DataFrame:
    """Seat dimension with the placeholder seat."""
    return DM.dim_seat(open_sources(spark, location).seats).select(
        "seat_id", "seat_number", "seat_class", "is_window_seat", "is_aisle_seat", "seat_row"
    )


def dim_customer_upsert(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Customer dimension after upserting the customers with their change feed applied."""
    src = open_sources(spark, location)
    existing = DM.dim_customer(src.customers, as_of).filter(F.col("customer_id") != -1)
    changed = DM.customers_after_changes(src.customers, TB.read_feed(spark, location, "customer_changes"))
    upserted = DM.upsert_customers(existing, changed, as_of)
    store = _store(spark, "dim_customer_upsert")
    store.commit(store.write("dim_customer", upserted))
    return store.read("dim_customer").select("customer_key", "customer_id", "full_name", "email", "phone")


def fact_bookings(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Booking facts written partitioned by booking month and read back."""
    src, facts = open_facts(spark, location)
    store = _store(spark, "fact_bookings")
    store.commit(store.write("fact_bookings", WH.stored_facts(facts, as_of), "booking_month"))
    return store.read("fact_bookings").select(*FX.FACT_COLUMNS)


def customer_segmentation(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Customer metrics and segments, set on the customer dimension and read back."""
    src, facts = open_facts(spark, location)
    dim = DM.set_customer_metrics(DM.dim_customer(src.customers, as_of), CU.customer_metrics(src.customers, facts))
    store = _store(spark, "customer_segmentation")
    store.commit(store.write("dim_customer", dim))
    return _declared_spend(store.read("dim_customer").select(
        "customer_id", "first_booking_date", "total_bookings", "total_spent", "customer_segment"
    ))


def _declared_spend(metrics: DataFrame) -> DataFrame:
    """Customer metrics with the spend in the narrower type that the segment tables declare."""
    return metrics.withColumn("total_spent", F.col("total_spent").cast("decimal(12,2)"))


def customer_segmentation_initial(spark: SparkSession, location: str) -> DataFrame:
    """First-load variant of customer metrics and segments."""
    src, facts = open_facts(spark, location)
    return _declared_spend(CU.customer_metrics_initial(src.customers, facts))


def seat_inventory_snapshot(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF,
                            folder: str | None = None) -> DataFrame:
    """Today's inventory written as the snapshot-date partition (replacing that day), read back."""
    src = open_sources(spark, location)
    store = _store(spark, "seat_inventory_snapshot", folder)
    day = as_of[:10]
    segs = store.current()
    new = store.write("fact_seat_inventory", WH.stored_inventory(INV.inventory_snapshot(src, as_of), as_of),
                      "snapshot_date")
    store.commit(replace_partitions(segs, "fact_seat_inventory", new, [day]))
    stored = store.read("fact_seat_inventory").filter(F.col("snapshot_date") == F.lit(day).cast("date"))
    return stored.select(
        F.col("seat_key").alias("seat_id"), F.col("flight_key").alias("flight_id"),
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        "is_available", "is_booked", "days_until_departure",
    )


def availability_trend(spark: SparkSession, location: str, today: str = SNAPSHOT_AS_OF[:10],
                       days: int = 30) -> DataFrame:
    """Inventory totals per day over the last ``days`` days, from reconstructed daily snapshots.

    Each day's snapshot is written as its own partition, then the totals are
    read from the stored partitions.
    """
    src = open_sources(spark, location)
    first = str(spark.sql(f"SELECT date_sub(DATE'{today}', {int(days)})").first()[0])
    snaps = INV.historical_snapshots(src, first, today)
    store = _store(spark, "availability_trend")
    store.commit(store.write("fact_seat_inventory", WH.stored_inventory(snaps, SNAPSHOT_AS_OF), "snapshot_date"))
    stored = store.read("fact_seat_inventory").withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    return AN.availability_trend(stored, today, days)


def build_warehouse(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF,
                    folder: str | None = None) -> DataFrame:
    """First load of the warehouse, kept in ``folder``; returns rows per table."""
    src = open_sources(spark, location)
    store = _store(spark, "warehouse", folder)
    WH.build_warehouse(src, store, as_of)
    return WH.table_counts(store)


def refresh_warehouse(spark: SparkSession, location: str, folder: str, as_of: str) -> DataFrame:
    """Brings the warehouse in ``folder`` up to date with the sources; returns rows per table."""
    return _refreshed(spark, location, folder, as_of)


def refresh_bookings(spark: SparkSession, location: str, folder: str, as_of: str) -> DataFrame:
    """Only upserts the dimensions of the warehouse in ``folder`` and appends new booking facts."""
    return _refreshed(spark, location, folder, as_of, light=True)


def reload_since(spark: SparkSession, location: str, folder: str, as_of: str, since: str) -> DataFrame:
    """Refreshes the warehouse in ``folder`` and loads the facts since ``since`` that it misses."""
    return _refreshed(spark, location, folder, as_of, since=since)


def _refreshed(spark: SparkSession, location: str, folder: str, as_of: str, **how) -> DataFrame:
    store = TableStore(spark, folder)
    WH.refresh_warehouse(open_sources(spark, location), store, as_of, **how)
    return WH.table_counts(store)


def monthly_revenue_summary(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Active revenue per route code, year and month, stored as a table and read back; a rerun replaces it."""
    facts = open_facts(spark, location)[1]
    summary = FX.active(facts).groupBy(
        C.route_code("origin", "destination").alias("route_code"),
        F.year("booked_at").cast("int").alias("year"),
        F.month("booked_at").cast("int").alias("month"),
    ).agg(C.money_sum("price").alias("revenue"))
    store = _store(spark, "monthly_revenue_summary", folder)
    store.commit(replace_table(store.current(), "monthly_revenue_summary",
                               store.write("monthly_revenue_summary", summary)))
    return store.read("monthly_revenue_summary")


def backfill_booking_total(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Adds the booking's total price to every fact (0.00 when none) and rewrites the fact table."""
    src, facts = open_facts(spark, location)
    store = _store(spark, "backfill_booking_total")
    store.commit(store.write("fact_bookings", WH.stored_facts(facts, as_of), "booking_month"))
    stored = store.read("fact_bookings")
    totals = src.bookings.select("booking_id", F.col("total_price").alias("_total"))
    filled = stored.join(totals, "booking_id", "left").withColumn(
        "booking_total", F.coalesce("_total", F.lit("0.00").cast("decimal(10,2)"))
    ).drop("_total")
    store.commit(replace_table(store.current(), "fact_bookings", store.write("fact_bookings", filled, "booking_month")))
    return store.read("fact_bookings").select("booking_item_id", "booking_id", "price", "booking_total")


REPORT_JSON_SCHEMA = (
    "route_code string, origin string, destination string, total_bookings bigint, total_revenue decimal(20,2), "
    "avg_price_per_seat decimal(20,2), revenue_after_cancellations decimal(20,2)"
)


def export_report_json(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Writes the revenue-by-route report as JSON lines and reads it back typed.

    Decimals are written as strings so that they round-trip exactly. A rerun in
    the same ``folder`` publishes new files in place of those before.
    """
    report = RP.revenue_by_route(open_facts(spark, location)[1])
    store = _store(spark, "export_report_json", folder)
    written = f"{store.root}/revenue_by_route/v-{time.time_ns()}"
    as_text = report.select(*[F.col(c).cast("string").alias(c) if "decimal" in t else F.col(c)
                              for c, t in report.dtypes])
    as_text.write.mode("errorifexists").json(written)
    store.commit(replace_table(store.current(), "revenue_by_route", [Segment("revenue_by_route", written)]))
    back = spark.read.schema(REPORT_JSON_SCHEMA.replace("decimal(20,2)", "string")).json(written)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], REPORT_JSON_SCHEMA).schema])


def dim_date(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The calendar of a warehouse built from the tables, read back from storage."""
    store = _store(spark, "dim_date")
    WH.build_warehouse(open_sources(spark, location), store, as_of)
    return store.read("dim_date")


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each customer's name, email and phone."""
    return HI.customer_history(open_sources(spark, location).customers, TB.read_feed(spark, location, "customer_changes"))


def segment_history(spark: SparkSession, location: str) -> DataFrame:
    """When each customer came into which segment, and with how many orders and how much spend."""
    return HI.segment_history(open_facts(spark, location)[1])


# ---- data quality ---------------------------------------------------------------------------

def orphan_facts(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Facts whose customer is missing from the upserted customer dimension."""
    src, facts = open_facts(spark, location)
    changed = DM.customers_after_changes(src.customers, TB.read_feed(spark, location, "customer_changes"))
    existing = DM.dim_customer(src.customers, as_of)
    dim = DM.upsert_customers(existing, changed, as_of)
    return QA.orphan_facts(facts, dim)


def missing_date_keys(spark: SparkSession, location: str) -> DataFrame:
    """Facts booked outside the calendar."""
    return QA.missing_date_keys(open_facts(spark, location)[1])


def negative_lead_times(spark: SparkSession, location: str) -> DataFrame:
    """Facts booked a whole day or more after departure."""
    return QA.negative_lead_times(open_facts(spark, location)[1])


def orphan_items(spark: SparkSession, location: str) -> DataFrame:
    """Source items that cannot become facts."""
    return QA.orphan_items(open_sources(spark, location))


def constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Violations per table and declared rule."""
    return QA.constraint_audit(open_sources(spark, location))


def seat_sale_audit(spark: SparkSession, location: str) -> DataFrame:
    """Seats sold twice, or with a flag that disagrees with the bookings."""
    src = open_sources(spark, location)
    return QA.seat_sale_audit(src.seats, src.bookings, src.booking_items)


def booking_total_audit(spark: SparkSession, location: str) -> DataFrame:
    """Bookings whose total isn't the sum of their items."""
    src = open_sources(spark, location)
    return QA.booking_total_audit(src.bookings, src.booking_items)


def load_sources(spark: SparkSession, location: str) -> DataFrame:
    """Validating load: valid rows written as tables, rejected rows quarantined with their rules."""
    src = open_sources(spark, location)
    store = _store(spark, "load_sources")
    segments = []
    rows = []
    for table, (valid, rejected) in QA.validate_sources(src).items():
        segments += store.write(table, valid)
        segments += store.write(f"{table}_rejected", rejected)
    store.commit(segments)
    for table in schemas.SOURCE_SCHEMAS:
        n_valid = store.read(table).count()
        n_rejected = store.read(f"{table}_rejected").count()
        rows.append((table, n_valid + n_rejected, n_valid, n_rejected))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_valid bigint, rows_rejected bigint")


def reconcile_bookings_copy(spark: SparkSession, location: str) -> DataFrame:
    """Bookings compared with their replicated copy (the snapshot with the change feed applied)."""
    src = open_sources(spark, location)
    copy = CH.apply_changes(src.bookings, TB.read_feed(spark, location, "booking_changes"), "booking_id")
    return QA.reconcile(src.bookings, copy, "booking_id", "bookings")


def insert_ignore_customers(spark: SparkSession, location: str) -> DataFrame:
    """Inserts the feed's new customers, skipping rows colliding on id or email; rewrites customers."""
    src = open_sources(spark, location)
    feed = TB.read_feed(spark, location, "customer_changes").filter(F.col("op") == "I")
    merged = CH.insert_ignore(src.customers, feed, "seq", "customer_id", ["email"])
    store = _store(spark, "insert_ignore_customers")
    store.commit(store.write("customers", merged))
    return store.read("customers")


DELETE_FLIGHTS_BEFORE = "2025-01-08 00:00:00"


def cascade_delete(spark: SparkSession, location: str, before: str = DELETE_FLIGHTS_BEFORE) -> DataFrame:
    """Deletes the bookings the feed deletes and the flights departing before ``before``."""
    src = open_sources(spark, location)
    feed = TB.read_feed(spark, location, "booking_changes").filter(F.col("op") == "D")
    flights = src.flights.filter(F.col("departure_time") < F.lit(before).cast("timestamp"))
    result = DL.cascade_delete(src, feed.select("booking_id"), flights.select("flight_id"))
    store = _store(spark, "cascade_delete")
    segments = []
    for name in schemas.SOURCE_SCHEMAS:
        if name != "customers":
            segments += store.write(name, getattr(result.sources, name))
    segments += store.write("delete_outcomes", result.outcomes)
    store.commit(segments)
    return store.read("delete_outcomes")


# ---- booking and cancel requests ------------------------------------------------------------

def _settled(spark: SparkSession, location: str, job: str, **mode) -> TableStore:
    """Settles the request log and writes what came of it."""
    src = open_sources(spark, location)
    result = ST.settle(src, TB.read_requests(spark, location), **mode)
    store = _store(spark, job)
    # Items are append-only: the existing items stay where they are and only the
    # new ones are written, so the table is never copied.
    segments = (
        store.write("bookings", result.bookings)
        + [Segment("booking_items", TB.table_path(location, "booking_items"))]
        + store.write("booking_items", result.new_items)
        + store.write("seats", result.seats)
        + store.write("request_outcomes", result.outcomes)
    )
    store.commit(segments)
    return store


def _settle_job(spark: SparkSession, location: str, job: str, **mode) -> DataFrame:
    return _settled(spark, location, job, **mode).read("request_outcomes")


def book_single_seats(spark: SparkSession, location: str) -> DataFrame:
    """Settles one-seat booking requests in order; writes bookings, items, seats and outcomes."""
    return _settle_job(spark, location, "book_single_seats", single_only=True, cancels=False).select(
        "request_id", "outcome")


def book_seat_groups(spark: SparkSession, location: str) -> DataFrame:
    """Settles all booking requests in order, all or nothing per request."""
    return _settle_job(spark, location, "book_seat_groups", cancels=False).select("request_id", "outcome")


def cancel_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Settles cancel requests: cancels confirmed bookings and frees their seats."""
    return _settle_job(spark, location, "cancel_bookings", books=False).select("request_id", "outcome")


def settle_requests(spark: SparkSession, location: str) -> DataFrame:
    """Settles the mixed request log in order, carrying seat ownership from request to request."""
    return _settle_job(spark, location, "settle_requests")


def book_to_report(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The whole flow from booking to report: settles the request log, loads a warehouse from the outcome and reports on it."""
    src = open_sources(spark, location)
    settled = _settled(spark, location, "book_to_report")
    bookings = settled.read("bookings")
    warehouse = _store(spark, "book_to_report")
    WH.build_warehouse(src.with_tables(bookings=bookings, booking_items=settled.read("booking_items"), seats=settled.read("seats")),
                       warehouse, as_of)
    new = bookings.select("booking_id").join(src.bookings.select("booking_id"), "booking_id", "left_anti")
    return RP.revenue_after_settlement(WH.warehouse_fact_view(warehouse), new)


def unmet_demand(spark: SparkSession, location: str) -> DataFrame:
    """Booking requests refused for their seats per route, and how many of them the same flight still had room for."""
    src, requests = open_sources(spark, location), TB.read_requests(spark, location)
    return DE.unmet_demand(src, requests, ST.settle(src, requests))


def daily_loads(spark: SparkSession, location: str, first: str = SNAPSHOT_AS_OF, days: int = 8,
                folder: str | None = None) -> DataFrame:
    """Scheduled loads on ``days`` successive days, each from the sources as they stood at that moment.

    The first run builds the warehouse in ``folder``, later ones refresh it. Returns per run what it loaded and how
    facts, revenue and seats then stood.
    """
    src = open_sources(spark, location)
    feeds = {name: TB.read_feed(spark, location, feed) for name, feed in (
        ("customers", "customer_changes"), ("bookings", "booking_changes"), ("booking_items", "item_changes"))}
    # Most rows are the same on every day, so they are stored once and only the others are brought up to date.
    steady, changing = INV.steady_and_changing(src, feeds)
    store = _store(spark, "daily_loads", folder)
    start = datetime.fromisoformat(first)
    reports = []
    for moment in (start + timedelta(days=n) for n in range(days)):
        as_of = str(moment)
        # A load reads its sources several times, so the feeds are applied once and the outcome is kept.
        news = TB.stored_sources(INV.with_more_sold(CH.sources_at(changing, feeds, as_of)), session.run_folder(spark, "daily_sources"))
        today = src.with_tables(**{name: getattr(steady, name).unionByName(getattr(news, name))
                                   for name in ("customers", "bookings", "booking_items", "seats")})
        if moment == start:
            run = WH.build_warehouse(today, store, as_of)
        else:
            # From the epoch on, since an item may arrive long after its booking was made.
            run = WH.refresh_warehouse(today, store, as_of, since=WH.EPOCH, news=news)
        reports.append(WH.load_report(store, as_of, run.records["fact_bookings"]))
    return reduce(DataFrame.unionAll, reports)


def load_status(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF,
                failed_only: bool = False) -> DataFrame:
    """Load records of a warehouse built and then refreshed from the tables, newest first.

    ``failed_only`` keeps only loads that recorded a failure.
    """
    src = open_sources(spark, location)
    store = _store(spark, "load_status")
    WH.build_warehouse(src, store, as_of)
    WH.refresh_warehouse(src, store, as_of)
    return QA.load_status(store.read("etl_metadata"), failed_only)
