"""Operational lookups on the source tables: flights, seats, bookings and customers.

These are the bulk forms of the booking API's reads: instead of one flight
per request, each takes the whole set of flights (or ids) to look up and
returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import columns as C


def _only(df: DataFrame, flight_ids: list[int] | None) -> DataFrame:
    return df if flight_ids is None else df.filter(F.col("flight_id").isin(list(flight_ids)))


def list_flights(flights: DataFrame) -> DataFrame:
    """Every flight with number, cities and departure, by id."""
    return flights.select("flight_id", "flight_number", "origin", "destination", "departure_time").orderBy(
        "flight_id"
    )


def flight_details(flights: DataFrame, wanted: DataFrame) -> DataFrame:
    """Details, arrival included, of the flights whose ids appear in ``wanted.flight_id``.

    A semi join: an id asked many times gives one row, an unknown id none.
    """
    ids = wanted.select("flight_id").filter(F.col("flight_id").isNotNull())
    return flights.select(
        "flight_id", "flight_number", "origin", "destination", "departure_time", "arrival_time"
    ).join(ids, "flight_id", "left_semi")


def available_seats(seats: DataFrame, flight_ids: list[int] | None = None) -> DataFrame:
    """Free seats at the class fare, ordered by flight, then seat number in binary text order."""
    free = _only(seats, flight_ids).filter(F.col("is_available"))
    return free.select(
        "seat_id", "flight_id", "seat_number", "seat_class", C.class_fare("seat_class").alias("price")
    ).orderBy("flight_id", "seat_number", "seat_id")


def seat_map(seats: DataFrame, flight_ids: list[int] | None = None) -> DataFrame:
    """All seats at their stored price, in natural order: length of the number, then its text."""
    return _only(seats, flight_ids).select(
        "seat_id", "flight_id", "seat_number", "seat_class", "price", "is_available"
    ).orderBy("flight_id", F.length("seat_number"), "seat_number", "seat_id")


def upcoming_flights(flights: DataFrame, as_of: str) -> DataFrame:
    """Flights departing strictly after ``as_of``, soonest first."""
    return flights.filter(F.col("departure_time") > F.lit(as_of).cast("timestamp")).orderBy(
        "departure_time", "flight_id"
    )


def seat_availability_by_class(
    flights: DataFrame, seats: DataFrame, flight_ids: list[int] | None = None
) -> DataFrame:
    """Available and total seats per flight and seat class."""
    g = _only(seats, flight_ids).groupBy("flight_id", "seat_class").agg(
        F.sum(F.col("is_available").cast("long")).cast("long").alias("available_seats"),
        F.count(F.lit(1)).cast("long").alias("total_seats"),
    )
    return g.join(flights.select("flight_id", "flight_number"), "flight_id").select(
        "flight_id", "flight_number", "seat_class", "available_seats", "total_seats"
    )


def recent_bookings(bookings: DataFrame, customers: DataFrame, flights: DataFrame, limit: int = 10) -> DataFrame:
    """Newest bookings with reference, customer name and flight number (the booking's own flight)."""
    j = (
        bookings.join(customers.select("customer_id", "full_name"), "customer_id")
        .join(flights.select("flight_id", "flight_number"), "flight_id")
    )
    return j.select("booking_id", "booking_reference", "full_name", "flight_number", "booked_at").orderBy(
        F.desc("booked_at"), F.desc("booking_id")
    ).limit(limit)


def recent_booking_seats(
    items: DataFrame, bookings: DataFrame, customers: DataFrame, flights: DataFrame, seats: DataFrame,
    limit: int = 20,
) -> DataFrame:
    """Newest booked seats with customer, flight, seat, booking total and status."""
    j = (
        items.select("booking_id", "seat_id")
        .join(bookings.select("booking_id", "customer_id", "flight_id", "total_price", "status", "booked_at"),
              "booking_id")
        .join(customers.select("customer_id", F.col("full_name").alias("customer")), "customer_id")
        .join(flights.select("flight_id", "flight_number"), "flight_id")
        .join(seats.select("seat_id", "seat_number"), "seat_id")
    )
    return j.select(
        "booking_id", "customer", "flight_number", "seat_id", "seat_number", "total_price", "status", "booked_at"
    ).orderBy(F.desc("booked_at"), F.desc("booking_id"), "seat_id").limit(limit)


def live_occupancy(flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Total and booked seats and occupancy per flight from the live seat table, fullest first."""
    g = seats.groupBy("flight_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_seats"),
        F.sum((~F.col("is_available")).cast("long")).cast("long").alias("booked_seats"),
    )
    j = flights.join(g, "flight_id")
    return j.select(
        "flight_id",
        "flight_number",
        F.concat(F.col("origin"), F.lit(" → "), F.col("destination")).alias("route"),
        "total_seats",
        "booked_seats",
        C.pct("booked_seats", "total_seats").alias("occupancy_rate"),
    ).orderBy(F.desc("occupancy_rate"), "flight_id")


def daily_confirmed_revenue(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per UTC booking day: count, sum and 6-place mean of the totals callers sent."""
    g = bookings.filter(F.col("status") == "CONFIRMED").groupBy(F.to_date("booked_at").alias("booking_day")).agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        C.money_sum("total_price").alias("revenue"),
    )
    return g.select(
        "booking_day", "bookings", "revenue", C.exact_mean("revenue", "bookings", 6).alias("avg_booking_value")
    ).orderBy(F.desc("booking_day"))


def booking_status_counts(bookings: DataFrame) -> DataFrame:
    """Bookings per status value."""
    return bookings.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("count"))


UNKNOWN_ROUTE = ("Unknown", "Unknown")


def routes_by_flight_count(flights: DataFrame, limit: int = 5) -> DataFrame:
    """Routes with the most flights, keeping the placeholder route with its placeholder flight."""
    spark = flights.sparkSession
    placeholder = spark.createDataFrame([UNKNOWN_ROUTE], "origin string, destination string")
    g = flights.select("origin", "destination").unionByName(placeholder).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).cast("long").alias("total_flights")
    )
    is_unknown = (F.col("origin") == UNKNOWN_ROUTE[0]) & (F.col("destination") == UNKNOWN_ROUTE[1])
    return g.select(
        F.when(is_unknown, F.lit("UNK-UNK")).otherwise(C.route_code("origin", "destination")).alias("route_code"),
        "origin", "destination", "total_flights",
    ).orderBy(F.desc("total_flights"), "origin", "destination").limit(limit)


def inventory_totals(inventory: DataFrame) -> DataFrame:
    """One row of inventory totals; on an empty inventory 0 seats and NULL for the rest."""
    return inventory.agg(
        F.count(F.lit(1)).cast("long").alias("total_seats"),
        F.sum(F.col("is_available").cast("long")).cast("long").alias("available"),
        F.sum(F.col("is_booked").cast("long")).cast("long").alias("booked"),
    ).select(
        "total_seats", "available", "booked", C.pct("booked", "total_seats").alias("utilization")
    )


def find_customer(customers: DataFrame, email: str) -> DataFrame:
    """Customers whose email equals ``email`` exactly."""
    return customers.filter(F.col("email") == F.lit(email)).select("customer_id", "full_name", "email", "phone")


def quote_requests(seats: DataFrame, requests: DataFrame) -> DataFrame:
    """Prices each BOOK request at the class fares of its requested seats that are free; nothing is taken.

    Requests are exploded into (request, seat number) pairs and equi-joined to
    the free seats on (flight, seat number), so the work is a shuffle join,
    never a per-request scan of the seat table.
    """
    book = (
        requests.filter((F.col("action") == "BOOK") & (F.size("seat_numbers") > 0))
        .select("request_id", "flight_id", "seat_numbers")
        .dropDuplicates()
    )
    wanted = book.select("request_id", "flight_id", F.explode("seat_numbers").alias("seat_number")).distinct()
    free = seats.filter(F.col("is_available")).select("seat_id", "flight_id", "seat_number", "seat_class")
    matched = wanted.join(free, ["flight_id", "seat_number"]).select(
        "request_id", "seat_id", C.class_fare("seat_class").alias("fare")
    ).dropDuplicates(["request_id", "seat_id"])
    per_request = matched.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("quoted_seats"), C.money_sum("fare").alias("quote")
    )
    return book.join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce("quoted_seats", F.lit(0).cast("long")).alias("quoted_seats"),
        F.coalesce("quote", C.zero_money()).alias("quote"),
        (F.size("seat_numbers") > 1).alias("is_batch"),
    )
