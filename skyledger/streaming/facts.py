"""Loading each newly inserted booking item exactly once as a fact, from the change feeds.

Items stream in, and their bookings and customers may arrive later. So every
micro-batch joins its items, and those still pending from earlier ones, to the
bookings and customers there are by then. Items that find theirs become facts,
unless they are loaded already; the others stay pending. An item that has waited
longer than the allowed delay goes to a table of late items, where it can be
looked into. All tables are published together once per micro-batch, so a restart
neither loses nor repeats an item.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import columns as C
from skyledger.operators import changes as CH
from skyledger.sources.store import Segment, TableStore, replace_table
from skyledger.streaming.changes import PROGRESS, last_batch

FACT_COLUMNS = ["booking_item_id", "booking_id", "customer_id", "flight_id", "seat_id", "price", "booked_at",
                "booking_to_departure_days"]


def booking_inserts(booking_changes: DataFrame) -> DataFrame:
    """The latest insert row of each booking in the feed."""
    inserts = booking_changes.filter(F.col("op") == "I")
    return CH.latest_changes(inserts, "booking_id", ["booking_id", "customer_id", "booked_at"]).select(
        "booking_id", "customer_id", "booked_at"
    )


def new_items(item_changes: DataFrame) -> DataFrame:
    """Inserted items with the time of their commit."""
    return item_changes.filter(F.col("op") == "I").select(
        "booking_item_id", "booking_id", "seat_id", "price", "committed_at"
    )


class FactAppender:
    """foreachBatch sink appending facts of new items once their booking, customer and seat are there.

    ``parents`` returns the bookings and the customers that have arrived so far.
    """

    def __init__(self, store: TableStore, parents: Callable[[], tuple[DataFrame, DataFrame]],
                 seats_flights: DataFrame, delay_days: int = 7):
        self.store = store
        self.parents = parents
        self.seats_flights = seats_flights
        self.delay_days = delay_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        segs = self.store.current()
        if batch_id <= last_batch(segs):
            return
        items = batch
        for earlier in ("pending_items", "item_clock"):
            if any(s.table_name == earlier for s in segs):
                items = items.unionByName(self.store.read(earlier, segs), allowMissingColumns=True)
        latest = items.agg(F.max("committed_at")).first()[0]
        items = items.filter(F.col("booking_item_id").isNotNull()).dropDuplicates(["booking_item_id"])
        if any(s.table_name == "fact_bookings" for s in segs):
            loaded = self.store.read("fact_bookings", segs).select("booking_item_id")
            items = items.join(loaded, "booking_item_id", "left_anti")
        bookings, customers = self.parents()
        facts = (
            items.join(bookings, "booking_id")
            .join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
            .join(self.seats_flights.select("seat_id", "flight_id", "departure_time"), "seat_id")
            .select(*FACT_COLUMNS[:-1], C.whole_days("booked_at", "departure_time").alias("booking_to_departure_days"))
        )
        out = [s for s in segs if s.table_name != PROGRESS]
        written = self.store.write("fact_bookings", facts)
        out += written
        waiting = items.join(self.store.read("fact_bookings", written).select("booking_item_id"), "booking_item_id", "left_anti")
        too_old = F.col("committed_at") < F.lit(latest) - F.expr(f"INTERVAL {int(self.delay_days)} DAYS")
        out += self.store.write("late_items", waiting.filter(too_old))
        out = replace_table(out, "pending_items", self.store.write("pending_items", waiting.filter(~too_old)))
        clock = self.store.spark.createDataFrame([(latest,)], "committed_at timestamp")
        out = replace_table(out, "item_clock", self.store.write("item_clock", clock))
        out.append(Segment(PROGRESS, "", "batch", str(batch_id)))
        self.store.commit(out)


def seats_with_flights(seats: DataFrame, flights: DataFrame) -> DataFrame:
    return seats.select("seat_id", "flight_id").join(flights.select("flight_id", "departure_time"), "flight_id")

