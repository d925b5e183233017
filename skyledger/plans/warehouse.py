"""Building and refreshing the star warehouse.

``build_warehouse`` is the first load: calendar, dimensions with their
placeholder members, booking facts, today's seat inventory, customer
metrics and segments, and one load record per table. ``refresh_warehouse``
is the incremental load: it upserts dimensions, appends the facts booked
after the last watermark (re-reading a lookback window and skipping items
already loaded), flags facts whose booking has since been cancelled,
replaces today's inventory partition, recomputes customer metrics, runs the
data quality checks as warnings and records each load.

Every run writes new table versions and publishes them with a single
commit record written last (``sources.store``), so a failed run leaves the
previous warehouse readable and a rerun on the same input changes nothing.
Facts are stored partitioned by booking month; the cancellation sync
rewrites only the months that hold newly cancelled facts. Inventory is
partitioned by snapshot date, and a day's snapshot replaces that day only,
also when the new snapshot is empty.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import columns as C
from skyledger.operators import customers as CU
from skyledger.operators import dimensions as DM
from skyledger.operators import facts as FX
from skyledger.operators import inventory as INV
from skyledger.plans import quality as QA
from skyledger.sources.store import Segment, TableStore, replace_partitions, replace_table
from skyledger.sources.tables import Sources, stored_rows

log = logging.getLogger(__name__)

LOADED_TABLES = ["dim_customer", "dim_route", "dim_flight", "dim_seat", "fact_bookings", "fact_seat_inventory"]
WAREHOUSE_TABLES = ["dim_date", *LOADED_TABLES, "etl_metadata"]

METADATA_SCHEMA = T.StructType([
    T.StructField("etl_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("last_etl_timestamp", T.TimestampType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

EPOCH = "1970-01-01 00:00:00"


#: The partition of facts whose booking has no time; it sorts after all months, so every load looks into it.
NO_MONTH = "none"


def stored_facts(facts: DataFrame, as_of: str) -> DataFrame:
    """Fact rows as stored: the fact columns, the booking status as a degenerate dimension,
    load time and the booking-month partition column."""
    return facts.select(
        F.col("booking_item_id").alias("booking_fact_key"),
        *FX.FACT_COLUMNS,
        F.col("status").alias("booking_status"),
        F.lit(as_of).cast("timestamp").alias("etl_loaded_at"),
        F.coalesce(F.date_format("booked_at", "yyyy-MM"), F.lit(NO_MONTH)).alias("booking_month"),
    )


def customer_fact_view(stored: DataFrame) -> DataFrame:
    """The columns customer metrics read, derived from stored fact rows."""
    return stored.select(
        "booking_id", "customer_id", "price",
        (F.col("booking_status") == "CONFIRMED").alias("is_active"),
        F.to_date("booked_at").alias("booking_date"),
    )


def stored_inventory(inventory: DataFrame, as_of: str) -> DataFrame:
    """Inventory rows as stored, with a stable key per (seat, snapshot day)."""
    return inventory.select(
        F.xxhash64("seat_id", "snapshot_date").alias("inventory_fact_key"),
        F.col("flight_id").alias("flight_key"),
        F.col("seat_id").alias("seat_key"),
        C.date_key("snapshot_date").alias("snapshot_date_key"),
        "snapshot_date",
        "is_available",
        "is_booked",
        "days_until_departure",
        F.lit(as_of).cast("timestamp").alias("etl_loaded_at"),
    )


@dataclass
class LoadResult:
    """What a warehouse load did: the published segments, rows per loaded table and check warnings."""

    segments: list[Segment]
    records: dict[str, int] = field(default_factory=dict)
    warnings: dict[str, int] = field(default_factory=dict)


def _metadata(spark, previous: DataFrame | None, records: dict[str, int], as_of: str,
              status: str = "SUCCESS", error: str | None = None,
              watermark_overrides: dict[str, str] | None = None) -> DataFrame:
    """Load records: one row per loaded table, updated for the tables this run loaded."""
    overrides = watermark_overrides or {}
    rows = [
        (i + 1, t, overrides.get(t, as_of), int(records[t]), status, error, as_of)
        for i, t in enumerate(LOADED_TABLES) if t in records
    ]
    fresh = spark.createDataFrame(
        rows,
        "etl_id bigint, table_name string, ts string, records_processed bigint, status string, "
        "error_message string, created string",
    ).select(
        "etl_id", "table_name", F.col("ts").cast("timestamp").alias("last_etl_timestamp"),
        "records_processed", "status", "error_message", F.col("created").cast("timestamp").alias("created_at"),
    )
    if previous is None:
        return fresh
    kept = previous.join(fresh.select("table_name"), "table_name", "left_anti").select(*fresh.columns)
    return kept.unionByName(fresh)


def warehouse_fact_view(store: TableStore, segments: list[Segment] | None = None) -> DataFrame:
    """Wide fact rows read back from the warehouse, in the shape reports take."""
    segs = store.current() if segments is None else segments
    facts = store.read("fact_bookings", segs)
    flights = store.read("dim_flight", segs).select(
        "flight_id", "flight_number", "origin", "destination", "departure_time"
    )
    seats = store.read("dim_seat", segs).select("seat_id", "seat_number", "seat_class")
    bookings = facts.join(seats, "seat_id").join(flights, "flight_id")
    return bookings.select(
        *FX.FACT_COLUMNS,
        F.col("booking_status").alias("status"),
        (F.col("booking_status") == "CONFIRMED").alias("is_active"),
        F.to_date("booked_at").alias("booking_date"),
        "seat_number", "seat_class", "flight_number", "origin", "destination", "departure_time",
        F.to_date("departure_time").alias("departure_date"),
    )


def _count(store: TableStore, table: str, segs: list[Segment]) -> int:
    """Rows of ``table``: observed while writing when possible, else counted from the files."""
    if not any(s.table_name == table for s in segs):
        return 0
    observed = store.written_rows(segs, table)
    if observed is not None:
        return observed
    return store.read(table, segs).count()


def table_counts(store: TableStore, segments: list[Segment] | None = None) -> DataFrame:
    """Rows per warehouse table in the given (default: current) commit."""
    segs = store.current() if segments is None else segments
    rows = [(t, _count(store, t, segs)) for t in WAREHOUSE_TABLES]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


def loaded_counts(store: TableStore, day: str) -> DataFrame:
    """Rows per loaded table as a refresh reports them: of the seat inventory only the snapshot of ``day``."""
    counts = table_counts(store).filter(F.col("table_name").isin([t for t in LOADED_TABLES if t != "fact_seat_inventory"]))
    today = store.read("fact_seat_inventory").filter(F.col("snapshot_date") == F.lit(day).cast("date"))
    return counts.unionAll(today.agg(F.count("*")).select(F.lit("fact_seat_inventory"), "*"))


def fact_load(store: TableStore) -> DataFrame:
    """One row on the stored facts: how many, how many of them cancelled, and the record of their last load."""
    facts = store.read("fact_bookings").agg(
        F.count("*").alias("fact_rows"), F.count_if("is_cancelled").alias("cancelled_rows"))
    record = store.read("etl_metadata").filter(F.col("table_name") == "fact_bookings")
    return facts.crossJoin(record.select("status", F.col("last_etl_timestamp").alias("watermark"), "error_message"))


def unflagged() -> F.Column:
    """Whether a stored fact counts as active; the flag is null where the booking had no status when it was loaded."""
    return ~F.coalesce("is_cancelled", F.lit(False))


def load_report(store: TableStore, as_of: str, new_facts: int) -> DataFrame:
    """One row on the warehouse after the run at ``as_of``, which loaded ``new_facts`` facts."""
    active = F.when(unflagged(), F.col("price"))
    facts = store.read("fact_bookings").agg(
        F.count("*").alias("total_facts"), F.count_if("is_cancelled").alias("cancelled_facts"),
        F.coalesce(F.sum(active), F.lit(0)).cast("decimal(20,2)").alias("active_revenue"),
    )
    today = store.read("fact_seat_inventory").filter(F.col("snapshot_date") == F.lit(as_of[:10]).cast("date"))
    moment = F.lit(as_of).cast("timestamp").alias("as_of")
    return facts.crossJoin(today.agg(F.count_if("is_available").alias("open_seats"))).select(
        moment, F.lit(new_facts).cast("long").alias("new_facts"), "total_facts", "cancelled_facts", "active_revenue", "open_seats")


def build_warehouse(src: Sources, store: TableStore, as_of: str) -> LoadResult:
    """First load of the warehouse from the operational snapshot at ``as_of``."""
    spark = src.flights.sparkSession
    segments: list[Segment] = store.write("fact_bookings", stored_facts(FX.booking_facts(src), as_of),
                                          "booking_month", gather=False)
    # Metrics read the facts just written, so the star join runs once per load.
    metrics = CU.buyer_metrics(customer_fact_view(store.read("fact_bookings", segments)))
    tables = {
        "dim_date": DM.dim_date(spark),
        "dim_route": DM.dim_route(src.flights),
        "dim_customer": DM.set_customer_metrics(DM.dim_customer(src.customers, as_of), metrics),
        "dim_flight": DM.dim_flight(src.flights),
        "dim_seat": DM.dim_seat(src.seats),
    }
    for name, df in tables.items():
        segments += store.write(name, df)
    segments += store.write(
        "fact_seat_inventory", stored_inventory(INV.inventory_snapshot(src, as_of), as_of), "snapshot_date", gather=False
    )
    records = {t: _count(store, t, segments) for t in LOADED_TABLES}
    segments += store.write("etl_metadata", _metadata(spark, None, records, as_of))
    store.commit(segments, {"fact_seat_inventory": _inventory_schema(spark)})
    return LoadResult(segments, records)


def create_warehouse(store: TableStore, spark) -> LoadResult:
    """An empty warehouse: every table with its schema and no rows, and load records at the epoch."""
    empty = spark.createDataFrame([], "customer_id bigint, full_name string, email string, phone string")
    src_schema = {
        "flights": "flight_id bigint, flight_number string, origin string, destination string, "
                   "departure_time timestamp, arrival_time timestamp",
        "seats": "seat_id bigint, flight_id bigint, seat_number string, seat_class string, price decimal(10,2), "
                 "is_available boolean",
        "bookings": "booking_id bigint, booking_reference string, customer_id bigint, flight_id bigint, "
                    "total_price decimal(10,2), booked_at timestamp, status string",
        "booking_items": "booking_item_id bigint, booking_id bigint, seat_id bigint, price decimal(10,2)",
    }
    src = Sources(customers=empty, **{k: spark.createDataFrame([], v) for k, v in src_schema.items()})
    tables = {
        "dim_date": DM.dim_date(spark).limit(0),
        "dim_route": DM.dim_route(src.flights).limit(0),
        "dim_customer": DM.dim_customer(src.customers, EPOCH).limit(0),
        "dim_flight": DM.dim_flight(src.flights).limit(0),
        "dim_seat": DM.dim_seat(src.seats).limit(0),
        "fact_bookings": stored_facts(FX.booking_facts(src), EPOCH),
        "fact_seat_inventory": stored_inventory(INV.inventory_snapshot(src, EPOCH), EPOCH),
    }
    segments: list[Segment] = []
    for name, df in tables.items():
        segments += store.write(name, df)
    records = {t: 0 for t in LOADED_TABLES}
    segments += store.write("etl_metadata", _metadata(spark, None, records, EPOCH))
    store.commit(segments)
    return LoadResult(segments, records)


def _inventory_schema(spark) -> T.StructType:
    return stored_inventory(
        spark.createDataFrame([], "seat_id bigint, flight_id bigint, snapshot_date date, is_available boolean, "
                                  "is_booked boolean, days_until_departure int"), EPOCH
    ).schema


def preflight(src: Sources, store: TableStore) -> list[Segment]:
    """Guard step of a refresh: the sources resolve and the warehouse has been built."""
    for name in ("customers", "flights", "bookings"):
        getattr(src, name).schema  # resolving the scan fails fast when a source is missing
    segs = store.current()
    present = {s.table_name for s in segs}
    missing = {"dim_customer", "dim_route", "dim_flight", "dim_seat", "fact_bookings", "etl_metadata"} - present
    if missing:
        raise RuntimeError(f"warehouse is not built: missing {sorted(missing)}")
    return segs


def fact_watermark(store: TableStore, segs: list[Segment]) -> str:
    """The fact load's watermark from the load records (the epoch when never loaded)."""
    meta = store.read("etl_metadata", segs).filter(F.col("table_name") == "fact_bookings")
    row = meta.agg(F.max("last_etl_timestamp").alias("w")).first()
    return str(row.w) if row and row.w is not None else EPOCH


def new_facts(src: Sources, existing: DataFrame, since: str, lookback_days: int) -> DataFrame:
    """Facts booked after ``since - lookback`` whose item is not loaded yet.

    Both sides are restricted to the window: the bookings by a pushed-down
    filter on ``booked_at``, the loaded side by its booking-month partitions, so
    older months are never read. Facts without a booking time are always looked at.
    Items are compared by id alone first, and only those that wait are joined into facts.
    """
    low = F.lit(since).cast("timestamp") - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    recent = F.col("booked_at").isNull() | (F.col("booked_at") > low)
    bookings = src.bookings.filter(recent)
    loaded = existing.filter(
        (F.col("booking_month") >= F.date_format(low, "yyyy-MM")) & recent
    ).select("booking_item_id")
    items = src.booking_items.join(bookings.select("booking_id"), "booking_id", "left_semi").join(loaded, "booking_item_id", "left_anti")
    return FX.booking_facts(src.with_tables(bookings=bookings, booking_items=stored_rows(items, "waiting_items")))


def sync_cancellations(facts: DataFrame, bookings: DataFrame, as_of: str) -> DataFrame:
    """Flags active facts whose booking is now CANCELLED and stamps ``as_of``; never reverses a flag."""
    cancelled = bookings.filter(F.col("status") == "CANCELLED").select("booking_id").distinct()
    marked = facts.join(cancelled.withColumn("_now_cancelled", F.lit(True)), "booking_id", "left")
    flip = unflagged() & F.coalesce(F.col("_now_cancelled"), F.lit(False))
    flipped = {
        "is_cancelled": F.lit(True),
        "cancelled_at": F.lit(as_of).cast("timestamp"),
        "booking_status": F.lit("CANCELLED"),
    }
    return marked.select(
        *[F.when(flip, flipped[c]).otherwise(F.col(c)).alias(c) if c in flipped else F.col(c) for c in facts.columns]
    )


def refresh_warehouse(src: Sources, store: TableStore, as_of: str, lookback_days: int = 1,
                      sync: bool = True, light: bool = False, since: str | None = None,
                      news: Sources | None = None) -> LoadResult:
    """Incremental refresh at ``as_of``; ``light`` only upserts dimensions and appends facts.

    ``since`` rewinds the fact watermark (a reload of items an earlier load
    missed); facts are still never loaded twice. ``news`` is the part of the
    sources that may differ from those of the last load, with whole bookings;
    facts, seats and cancellations are then looked for only there. If the load fails, the tables
    and the watermark stay as they were, and the record of the fact load says
    FAILED with the message.
    """
    segs = preflight(src, store)
    try:
        return _refresh(src, store, segs, as_of, lookback_days, sync, light, since, news or src)
    except Exception as error:
        record_failure(store, segs, as_of, str(error))
        raise


def record_failure(store: TableStore, segs: list[Segment], as_of: str, message: str) -> None:
    """Marks the fact load as failed in the load records, next to the unchanged tables of ``segs``."""
    meta = store.read("etl_metadata", segs)
    failed = _metadata(store.spark, meta, {"fact_bookings": 0}, as_of, "FAILED", message[:1000],
                       {"fact_bookings": fact_watermark(store, segs)})
    store.commit(replace_table(segs, "etl_metadata", store.write("etl_metadata", failed)))


def _refresh(src: Sources, store: TableStore, segs: list[Segment], as_of: str, lookback_days: int, sync: bool,
             light: bool, since: str | None, news: Sources) -> LoadResult:
    spark = src.flights.sparkSession
    records: dict[str, int] = {}
    warnings: dict[str, int] = {}

    # Routes and seats are insert-only dimensions: only unseen rows are written,
    # as a new segment next to the existing ones.
    new_routes = DM.dim_route(src.flights).join(
        store.read("dim_route", segs).select("origin", "destination"), ["origin", "destination"], "left_anti"
    )
    # Few seats are new. They are found by id alone, so that whole seats needn't be shuffled.
    known_seats = store.read("dim_seat", segs).select("seat_id")
    unseen = stored_rows(news.seats.select("seat_id").join(known_seats, "seat_id", "left_anti"), "unseen_seats")
    new_seats = DM.dim_seat(news.seats.join(unseen, "seat_id", "left_semi")).join(
        known_seats.filter(F.col("seat_id") == -1), "seat_id", "left_anti")
    old_flights = store.read("dim_flight", segs)
    fresh_flights = DM.dim_flight(src.flights)
    dim_flight = fresh_flights.unionByName(old_flights.join(fresh_flights.select("flight_id"), "flight_id",
                                                            "left_anti"))
    dim_customer = DM.upsert_customers(store.read("dim_customer", segs).filter(F.col("customer_id") != -1),
                                       src.customers, as_of)
    dim_customer = dim_customer.unionByName(
        store.read("dim_customer", segs).filter(F.col("customer_id") == -1)
    )

    watermark = since or fact_watermark(store, segs)
    existing = store.read("fact_bookings", segs)
    appended = stored_facts(new_facts(news.with_tables(customers=src.customers), existing, watermark, lookback_days), as_of)

    kept = ("dim_date", "dim_route", "dim_seat", "fact_bookings", "fact_seat_inventory")
    out: list[Segment] = [s for s in segs if s.table_name in kept]
    out += store.write("dim_route", new_routes) + store.write("dim_seat", new_seats)
    new_segments = {"dim_flight": store.write("dim_flight", dim_flight)}
    fact_new = store.write("fact_bookings", appended, "booking_month")
    out += fact_new
    records["fact_bookings"] = _count(store, "fact_bookings", fact_new)

    if sync and not light:
        # Find the now-cancelled bookings that still have active facts (a scan of three
        # columns and a semi join), then rewrite only the months that hold these.
        current = store.read("fact_bookings", out)
        cancelled = news.bookings.filter(F.col("status") == "CANCELLED").select("booking_id")
        flips = stored_rows(current.filter(unflagged()).select("booking_id", "booking_month")
                            .join(cancelled, "booking_id", "left_semi").distinct(), "newly_cancelled")
        months = [r[0] for r in flips.select("booking_month").distinct().collect()]
        if months:
            touched = current.filter(F.col("booking_month").isin(months))
            flipped = flips.select("booking_id", F.lit("CANCELLED").alias("status"))
            rewritten = store.write("fact_bookings", sync_cancellations(touched, flipped, as_of), "booking_month", gather=False)
            out = replace_partitions(out, "fact_bookings", rewritten, months)

    if not light:
        snapshot = stored_inventory(INV.inventory_snapshot(src, as_of), as_of)
        day = as_of[:10]
        inv = store.write("fact_seat_inventory", snapshot, "snapshot_date", gather=False)
        out = replace_partitions(out, "fact_seat_inventory", inv, [day])
        records["fact_seat_inventory"] = _count(store, "fact_seat_inventory", inv)

    for name, s in new_segments.items():
        out = replace_table(out, name, s)
    if not light:
        view = customer_fact_view(store.read("fact_bookings", out))
        dim_customer = DM.set_customer_metrics(dim_customer, CU.buyer_metrics(view))
    out = replace_table(out, "dim_customer", store.write("dim_customer", dim_customer))

    if not light:
        warnings = QA.warehouse_warnings(store, out)
        for issue, n in warnings.items():
            if n:
                log.warning("data quality warning: %s = %d", issue, n)

    meta = _metadata(spark, store.read("etl_metadata", segs), records, as_of)
    out = replace_table(out, "etl_metadata", store.write("etl_metadata", meta))
    store.commit(out)
    return LoadResult(out, records, warnings)


def fact_ids(store: TableStore) -> DataFrame:
    """Booking item id, booking id and cancel flag of every stored fact."""
    return store.read("fact_bookings").select("booking_item_id", "booking_id", "is_cancelled")
