"""Runnable streaming jobs over the change feeds and the request log.

Each job reads its feed(s) with Structured Streaming from ``location``,
processes everything available (``availableNow``), and returns the
published result read back from storage. State, checkpoints and outputs
live in ``folder``; a job started again in the same folder goes on where it
stopped, without losing or repeating work. Without a folder a job starts anew
below the cluster's shared folder.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import session
from skyledger.jobs import open_sources
from skyledger.operators import dimensions as DM
from skyledger.operators import facts as FX
from skyledger.sources import schemas
from skyledger.sources import tables as TB
from skyledger.sources.store import TableStore, Upsert
from skyledger.streaming import changes as SC
from skyledger.streaming import customers as CD
from skyledger.streaming import facts as SF
from skyledger.streaming import settle as SS


def _run_folder(spark: SparkSession, job: str, folder: str | None = None) -> tuple[TableStore, str]:
    root = folder or session.run_folder(spark, job)
    return TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"


def _feed_paths(location: str, tables: list[str]) -> dict[str, str]:
    return {t: TB.table_path(location, SC.FEEDS[t][0]) for t in tables}


def apply_changes_stream(spark: SparkSession, snapshots: dict[str, DataFrame], feed_paths: dict[str, str],
                         store: TableStore, checkpoint: str, derive=None,
                         max_files_per_trigger: int | None = None) -> None:
    """Streams the feeds into the store until no more input is available."""
    stream = SC.feed_stream(spark, feed_paths, max_files_per_trigger)
    SC.run_to_end(stream, SC.ChangeApplier(store, snapshots, derive), checkpoint)


def _apply_one(spark: SparkSession, location: str, table: str, folder: str | None) -> DataFrame:
    src = open_sources(spark, location)
    store, ckpt = _run_folder(spark, f"apply_{table}_changes", folder)
    apply_changes_stream(spark, {table: getattr(src, table)}, _feed_paths(location, [table]), store, ckpt)
    return store.read(table)


def apply_booking_changes(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Bookings kept current from their change feed."""
    return _apply_one(spark, location, "bookings", folder)


def apply_customer_changes(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Customers kept current from their change feed."""
    return _apply_one(spark, location, "customers", folder)


def apply_item_changes(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Booking items kept current from their change feed."""
    return _apply_one(spark, location, "booking_items", folder)


def seat_availability(seats: DataFrame, bookings: DataFrame, items: DataFrame) -> DataFrame:
    """A seat is taken when a current item names it and the item's booking is CONFIRMED."""
    taken = (
        items.select("booking_id", "seat_id")
        .join(bookings.filter(F.col("status") == "CONFIRMED").select("booking_id"), "booking_id", "left_semi")
        .select("seat_id").distinct().withColumn("_taken", F.lit(True))
    )
    return seats.select("seat_id", "flight_id").join(taken, "seat_id", "left").select(
        "seat_id", "flight_id", F.col("_taken").isNull().alias("is_available")
    )


def live_seat_availability(spark: SparkSession, location: str) -> DataFrame:
    """Seat availability kept current as booking and item changes stream in."""
    src = open_sources(spark, location)
    store, ckpt = _run_folder(spark, "live_seat_availability")
    availability_stream(spark, src, _feed_paths(location, ["bookings", "booking_items"]), store, ckpt)
    return store.read("seat_availability")


def availability_stream(spark: SparkSession, src: TB.Sources, feed_paths: dict[str, str], store: TableStore,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Streams booking and item changes, publishing seat availability after every micro-batch.

    After the first micro-batch only the seats a batch can affect are
    recomputed: seats of changed items (before and after the change) and
    seats of items of changed bookings.
    """

    def derive(current, segs, batch, before_batch):
        bookings, items = current("bookings"), current("booking_items")
        if not any(s.table_name == "seat_availability" for s in segs):
            every = seat_availability(src.seats, bookings, items)
            return {"seat_availability": Upsert("seat_id", every.select("seat_id"), every)}
        changed_items = batch.filter(F.col("table_name") == "booking_items").select("booking_item_id", "seat_id")
        changed_bookings = batch.filter(F.col("table_name") == "bookings").select("booking_id").distinct()
        before = before_batch("booking_items").join(changed_items.select("booking_item_id"), "booking_item_id",
                                                    "left_semi")
        affected = (
            changed_items.select("seat_id")
            .unionByName(before.select("seat_id"))
            .unionByName(items.join(changed_bookings, "booking_id", "left_semi").select("seat_id"))
            .filter(F.col("seat_id").isNotNull())
            .distinct()
        )
        seats = src.seats.join(affected, "seat_id", "left_semi")
        holders = items.join(affected, "seat_id", "left_semi")
        fresh = seat_availability(seats, bookings, holders)
        return {"seat_availability": Upsert("seat_id", affected, fresh)}

    snapshots = {"bookings": src.bookings, "booking_items": src.booking_items}
    apply_changes_stream(spark, snapshots, feed_paths, store, checkpoint, derive, max_files_per_trigger)


def stream_refresh(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Warehouse facts and dimensions kept current as bookings, items, cancellations and customers stream in.

    An item that arrives before its booking or customer loads once both are
    there, and a cancellation flags facts of any month.
    """
    return _refreshed(spark, location, folder).read("fact_bookings").select(
        "booking_item_id", "booking_id", "customer_id", "seat_id", "price", "is_cancelled")


def stream_customer_dimension(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """The customer dimension kept current with the same streams: contact data, lifetime orders and spend, segment."""
    return _refreshed(spark, location, folder).read("dim_customer").filter("customer_id != -1").select(
        "customer_id", "full_name", "email", "phone", "first_booking_date", F.col("total_bookings").cast("long").alias("total_bookings"),
        "total_spent", "customer_segment")


def _refreshed(spark: SparkSession, location: str, folder: str | None) -> TableStore:
    src = open_sources(spark, location)
    store, ckpt = _run_folder(spark, "stream_refresh", folder)
    refresh_facts_stream(spark, src, _feed_paths(location, ["customers", "bookings", "booking_items"]), store, ckpt)
    return store


def refresh_facts_stream(spark: SparkSession, src: TB.Sources, feed_paths: dict[str, str], store: TableStore,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Streams the three feeds, publishing current facts, dimensions and a load record after every micro-batch."""

    def derive(current, segs, batch, _before):
        now = src.with_tables(customers=current("customers"), bookings=current("bookings"),
                              booking_items=current("booking_items"))
        first = not any(s.table_name == "fact_bookings" for s in segs)
        changed, before, after = refreshed_facts(now, store, segs, batch)
        meta = spark.createDataFrame([("fact_bookings",)], "table_name string").select(
            "table_name", F.current_timestamp().alias("last_etl_timestamp"), F.lit("SUCCESS").alias("status")
        )
        as_of = datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
        # Routes, flights and seats have no feed, so their dimensions are loaded once.
        fixed = {"dim_route": DM.dim_route(src.flights), "dim_flight": DM.dim_flight(src.flights),
                 "dim_seat": DM.dim_seat(src.seats)} if first else {}
        customers = CD.refreshed_customers(src.customers, store, segs, batch, before, after, as_of)
        return {"fact_bookings": Upsert("booking_id", changed, after), "etl_metadata": meta, **fixed, **customers}

    snapshots = {"customers": src.customers, "bookings": src.bookings, "booking_items": src.booking_items}
    apply_changes_stream(spark, snapshots, feed_paths, store, checkpoint, derive, max_files_per_trigger)


STREAM_FACT_COLUMNS = ["booking_item_id", "booking_id", "customer_id", "seat_id", "price", "is_cancelled", "is_active", "booked_at"]


def refreshed_facts(now: TB.Sources, store: TableStore, segs, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The bookings that a micro-batch can affect, with their facts before and after it.

    A booking is affected when it changed, when one of its items changed (on
    either side of an item moving between bookings), or when its customer
    changed. The first micro-batch computes every fact.
    """
    if not any(s.table_name == "fact_bookings" for s in segs):
        facts = FX.booking_facts(now).select(*STREAM_FACT_COLUMNS).checkpoint()
        return facts.select("booking_id").distinct(), facts.limit(0), facts
    previous = store.read("fact_bookings", segs)
    changed_items = batch.filter(F.col("table_name") == "booking_items").select("booking_item_id", "booking_id")
    changed_customers = batch.filter(F.col("table_name") == "customers").select("customer_id").distinct()
    affected = (
        batch.filter(F.col("table_name") == "bookings").select("booking_id")
        .unionByName(changed_items.select("booking_id"))
        .unionByName(previous.join(changed_items.select("booking_item_id"), "booking_item_id", "left_semi")
                     .select("booking_id"))
        .unionByName(now.bookings.join(changed_customers, "customer_id", "left_semi").select("booking_id"))
        .filter(F.col("booking_id").isNotNull())
        .distinct()
    ).checkpoint()
    scoped = now.with_tables(
        bookings=now.bookings.join(affected, "booking_id", "left_semi"),
        booking_items=now.booking_items.join(affected, "booking_id", "left_semi"),
    )
    after = FX.booking_facts(scoped).select(*STREAM_FACT_COLUMNS).checkpoint()
    return affected, previous.join(affected, "booking_id", "left_semi"), after


def stream_new_facts(spark: SparkSession, location: str, delay_days: int = 7, folder: str | None = None) -> DataFrame:
    """Each newly inserted booking item loaded once as a fact, despite replays and late rows."""
    src = open_sources(spark, location)
    store, ckpt = _run_folder(spark, "stream_new_facts", folder)

    def parents() -> tuple[DataFrame, DataFrame]:
        """Bookings and customers that have arrived by now."""
        inserted = TB.read_feed(spark, location, "customer_changes").filter(F.col("op") == "I")
        customers = src.customers.select("customer_id").unionByName(inserted.select("customer_id"))
        return SF.booking_inserts(TB.read_feed(spark, location, "booking_changes")), customers

    items = SC.read_stream(spark, schemas.ITEM_CHANGES, TB.table_path(location, "item_changes"))
    sink = SF.FactAppender(store, parents, SF.seats_with_flights(src.seats, src.flights), delay_days)
    SC.run_to_end(SF.new_items(items), sink, ckpt)
    return store.read("fact_bookings")


def stream_settle(spark: SparkSession, location: str, lateness_hours: int = 6, folder: str | None = None,
                  ended: bool = True) -> DataFrame:
    """Booking and cancel requests settled as a stream in event-time order with bounded lateness.

    With ``ended`` the log is complete and requests still pending are settled at the end; without, they wait
    for the next start in the same ``folder``.
    """
    src = open_sources(spark, location)
    store, ckpt = _run_folder(spark, "stream_settle", folder)
    settle_stream(spark, src, TB.table_path(location, "booking_requests"), store, ckpt, lateness_hours, ended=ended)
    return store.read("request_outcomes")


def settle_stream(spark: SparkSession, src: TB.Sources, requests_path: str, store: TableStore, checkpoint: str,
                  lateness_hours: int = 6, max_files_per_trigger: int | None = None, ended: bool = False) -> None:
    """Streams the request log and settles requests once the watermark passes them, and all if it has ``ended``."""
    requests = SC.read_stream(spark, schemas.BOOKING_REQUESTS, requests_path, max_files_per_trigger)
    settler = SS.StreamSettler(store, src, schemas.BOOKING_REQUESTS, lateness_hours)
    SC.run_to_end(SS.in_log_order(requests), settler, checkpoint)
    if ended:
        settler.finish()
