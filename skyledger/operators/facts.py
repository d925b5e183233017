"""The booking fact: one row per booked seat, star-joined to its dimensions.

A booking item becomes a fact when its booking exists with a non-NULL
customer that is present in ``customers``, and its seat and the seat's
flight exist. The flight is taken from the seat, not from
``bookings.flight_id`` (the two can disagree in dirty data).

The join order is fact-first: items meet seats on ``seat_id`` and then
bookings on ``booking_id`` (both shuffle joins at scale), so that the long
booking references are shuffled once per booking and not per item; flights is the small
side and is broadcast by the planner when its measured size is below the
broadcast threshold. The customer check is a semi join, so a hot
customer never multiplies rows, and adaptive skew-join splitting handles
the travel-desk customer that owns a large share of bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import columns as C
from skyledger.sources.tables import Sources


def valid_bookings(src: Sources) -> DataFrame:
    """Bookings whose customer is non-NULL and present in ``customers``."""
    return src.bookings.filter(F.col("customer_id").isNotNull()).join(
        src.customers.select("customer_id"), "customer_id", "left_semi"
    )


def seats_on_flights(src: Sources) -> DataFrame:
    """Seats whose flight exists, with the flight's columns."""
    flights = src.flights.select(
        "flight_id", "flight_number", "origin", "destination", "departure_time", "arrival_time"
    )
    return src.seats.select("seat_id", "flight_id", "seat_number", "seat_class", "is_available").join(
        flights, "flight_id"
    )


def booking_facts(src: Sources) -> DataFrame:
    """Wide booking facts: the fact columns plus the seat, flight and route attributes reports group by.

    Column pruning trims this to what each report reads, so reports can all
    start from this one definition.
    """
    items = src.booking_items.select("booking_item_id", "booking_id", "seat_id", "price")
    bookings = valid_bookings(src).select(
        "booking_id", "booking_reference", "customer_id", "booked_at", "status"
    )
    joined = items.join(seats_on_flights(src), "seat_id").join(bookings, "booking_id")
    return with_fact_columns(joined)


def with_fact_columns(df: DataFrame) -> DataFrame:
    """Adds the derived fact columns to joined item, booking, seat and flight columns."""
    booking_date = F.to_date("booked_at")
    return df.select(
        "booking_item_id",
        "booking_id",
        "booking_reference",
        "customer_id",
        "flight_id",
        "seat_id",
        "price",
        C.date_key("booked_at").alias("booking_date_key"),
        C.date_key("departure_time").alias("departure_date_key"),
        (F.col("status") == "CANCELLED").alias("is_cancelled"),
        F.lit(None).cast("timestamp").alias("cancelled_at"),
        C.whole_days("booked_at", "departure_time").alias("booking_to_departure_days"),
        F.hour("booked_at").cast("int").alias("booking_hour"),
        "booked_at",
        "status",
        (F.col("status") == "CONFIRMED").alias("is_active"),
        booking_date.alias("booking_date"),
        "seat_number",
        "seat_class",
        "flight_number",
        "origin",
        "destination",
        "departure_time",
        F.to_date("departure_time").alias("departure_date"),
    )


FACT_COLUMNS = [
    "booking_item_id", "booking_id", "booking_reference", "customer_id", "flight_id", "seat_id",
    "price", "booking_date_key", "departure_date_key", "is_cancelled", "cancelled_at",
    "booking_to_departure_days", "booking_hour", "booked_at",
]


def fact_table(facts: DataFrame) -> DataFrame:
    """The stored fact columns, as the warehouse keeps them."""
    return facts.select(*FACT_COLUMNS)


def active(facts: DataFrame) -> DataFrame:
    """Facts of CONFIRMED bookings."""
    return facts.filter(F.col("is_active"))


def in_calendar(facts: DataFrame) -> DataFrame:
    """Facts whose booking date lies in the calendar dimension's range."""
    return facts.filter(C.in_calendar("booking_date"))
