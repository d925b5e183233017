"""Cascading deletes with referential checks, as bulk set operations.

Deleting a booking removes it and its items. Deleting a flight removes it
and its seats, but is refused when a remaining booking names the flight or
a remaining booking item names one of its seats. Bookings are deleted
first, so references held only by deleted bookings do not block a flight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import Sources


@dataclass(frozen=True)
class DeleteResult:
    outcomes: DataFrame
    sources: Sources


def cascade_delete(src: Sources, booking_keys: DataFrame, flight_keys: DataFrame) -> DeleteResult:
    """Deletes the given bookings and flights; returns per-key outcomes and the new tables.

    ``booking_keys`` has a ``booking_id`` column, ``flight_keys`` a ``flight_id`` column.
    """
    bk = booking_keys.select("booking_id").filter(F.col("booking_id").isNotNull()).distinct()
    fk = flight_keys.select("flight_id").filter(F.col("flight_id").isNotNull()).distinct()

    gone_bookings = src.bookings.select("booking_id").join(bk, "booking_id", "left_semi")
    items_removed = src.booking_items.join(gone_bookings, "booking_id", "left_semi").groupBy("booking_id").agg(
        F.count(F.lit(1)).cast("long").alias("children")
    )
    booking_out = bk.join(gone_bookings.withColumn("_found", F.lit(True)), "booking_id", "left").join(
        items_removed, "booking_id", "left"
    ).select(
        F.lit("bookings").alias("table_name"),
        F.col("booking_id").alias("key_id"),
        F.coalesce("_found", F.lit(False)).alias("deleted"),
        F.coalesce("children", F.lit(0).cast("long")).alias("child_rows_removed"),
    )
    bookings = src.bookings.join(bk, "booking_id", "left_anti")
    items = src.booking_items.join(bk, "booking_id", "left_anti")

    seat_refs = items.select("seat_id").distinct().join(src.seats.select("seat_id", "flight_id"), "seat_id")
    blocked = (
        bookings.select("flight_id")
        .unionByName(seat_refs.select("flight_id"))
        .join(fk, "flight_id", "left_semi")
        .distinct()
    )
    existing = src.flights.select("flight_id").join(fk, "flight_id", "left_semi")
    deletable = existing.join(blocked, "flight_id", "left_anti")
    seats_removed = src.seats.join(deletable, "flight_id", "left_semi").groupBy("flight_id").agg(
        F.count(F.lit(1)).cast("long").alias("children")
    )
    flight_out = fk.join(deletable.withColumn("_ok", F.lit(True)), "flight_id", "left").join(
        seats_removed, "flight_id", "left"
    ).select(
        F.lit("flights").alias("table_name"),
        F.col("flight_id").alias("key_id"),
        F.coalesce("_ok", F.lit(False)).alias("deleted"),
        F.when(F.col("_ok"), F.coalesce("children", F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long")).alias(
            "child_rows_removed"
        ),
    )
    new_src = src.with_tables(
        flights=src.flights.join(deletable, "flight_id", "left_anti"),
        seats=src.seats.join(deletable, "flight_id", "left_anti"),
        bookings=bookings,
        booking_items=items,
    )
    return DeleteResult(booking_out.unionByName(flight_out), new_src)
