"""Daily seat inventory snapshots.

A snapshot taken at instant ``t`` holds every seat whose flight departs
strictly after ``t``, whether it is available, and the whole days left to
departure. Inventory counts are semi-additive: they add up across seats,
never across snapshot days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import columns as C
from skyledger.sources.tables import Sources, stored_rows


def inventory_snapshot(src: Sources, as_of: str) -> DataFrame:
    """The inventory at ``as_of``, using the stored availability flag of each seat.

    The departure filter is applied to flights before the join, so the scan
    of flights is pruned by its Parquet statistics.
    """
    t = F.lit(as_of).cast("timestamp")
    flights = src.flights.filter(F.col("departure_time") > t).select(
        "flight_id", "flight_number", "origin", "destination", "departure_time"
    )
    seats = src.seats.select("seat_id", "flight_id", "seat_number", "seat_class", "is_available")
    return seats.join(flights, "flight_id").select(
        "seat_id",
        "flight_id",
        F.to_date(t).alias("snapshot_date"),
        "is_available",
        (~F.col("is_available")).alias("is_booked"),
        C.whole_days(t, F.col("departure_time")).alias("days_until_departure"),
        "seat_number",
        "seat_class",
        "flight_number",
        "origin",
        "destination",
        "departure_time",
    )


def with_sold_seats(src: Sources) -> Sources:
    """The sources with each seat's availability taken from the bookings: free unless a CONFIRMED one names it."""
    return with_more_sold(src.with_tables(seats=src.seats.withColumn("is_available", F.lit(True))))


def with_more_sold(src: Sources) -> Sources:
    """The sources with the seats that a CONFIRMED booking names taken, besides those taken already."""
    confirmed = src.bookings.filter(F.col("status") == "CONFIRMED").select("booking_id")
    sold = src.booking_items.join(confirmed, "booking_id", "left_semi").select("seat_id").distinct()
    seats = src.seats.join(sold.withColumn("_sold", F.lit(True)), "seat_id", "left")
    return src.with_tables(seats=seats.withColumn("is_available", F.col("is_available") & F.col("_sold").isNull()).select(*src.seats.columns))


def steady_and_changing(src: Sources, feeds: dict[str, DataFrame]) -> tuple[Sources, Sources]:
    """The sources in two parts, stored: what no change in ``feeds`` (by table name) bears upon, and the rest.

    A booking changes with its items and its customer, so each part holds whole bookings, and only the second can gain
    or lose facts. Seats that a changing item names, now or later, are in the second part too. In both, a seat is
    available unless a CONFIRMED booking of the first part names it. Flights are in both.
    """
    people = feeds["customers"].select("customer_id").distinct().withColumn("changing", F.lit(True))
    item_ids = feeds["booking_items"].select("booking_item_id").distinct()
    changing = (
        feeds["bookings"].select("booking_id").unionAll(feeds["booking_items"].select("booking_id"))
        .unionAll(src.booking_items.join(item_ids, "booking_item_id", "left_semi").select("booking_id"))
        .unionAll(src.bookings.select("booking_id", "customer_id").join(people, "customer_id", "left_semi").select("booking_id"))
    )
    marks = stored_rows(changing.select("booking_id", F.lit(True).alias("changing"), F.lit(False).alias("confirmed")).unionAll(
        src.bookings.select("booking_id", F.lit(False), F.col("status") == "CONFIRMED")
    ).groupBy("booking_id").agg(F.max("changing").alias("changing"), F.max("confirmed").alias("confirmed")), "booking_marks")

    def split(rows: DataFrame, marked: DataFrame, key: str, unmarked: F.Column) -> DataFrame:
        flag = F.coalesce("changing", unmarked).alias("changing")
        return rows.join(marked, key, "left").select(*rows.columns, flag, *[c for c in marked.columns if c not in (key, "changing")])

    # An item without a booking may be named by its own id only.
    items = stored_rows(split(src.booking_items, marks, "booking_id", F.col("booking_id").isNull()), "items_by_change", "changing")
    named = items.select("seat_id", "changing", (~F.col("changing") & F.coalesce("confirmed", F.lit(False))).alias("sold")).unionAll(
        feeds["booking_items"].select("seat_id", F.lit(True), F.lit(False)))
    seat_marks = named.groupBy("seat_id").agg(F.max("changing").alias("changing"), F.max("sold").alias("sold"))
    seats = split(src.seats, seat_marks, "seat_id", F.lit(False)).withColumn("is_available", ~F.coalesce("sold", F.lit(False))).drop("sold")
    parts = {
        "customers": stored_rows(split(src.customers, people, "customer_id", F.lit(False)), "customers_by_change", "changing"),
        "bookings": stored_rows(split(src.bookings, marks.filter("changing").drop("confirmed"), "booking_id", F.lit(False)),
                                "bookings_by_change", "changing"),
        "booking_items": items.drop("confirmed"),
        "seats": stored_rows(seats, "seats_by_change", "changing"),
    }
    return tuple(src.with_tables(**{name: rows.filter(part).drop("changing") for name, rows in parts.items()})
                 for part in ("NOT changing", "changing"))


SNAPSHOT_COLUMNS = ["seat_id", "flight_id", "snapshot_date", "is_available", "is_booked", "days_until_departure"]


def seat_hold_start(src: Sources) -> DataFrame:
    """Per seat, the earliest ``booked_at`` of a CONFIRMED booking item holding it."""
    confirmed = src.bookings.filter(F.col("status") == "CONFIRMED").select("booking_id", "booked_at")
    return (
        src.booking_items.select("booking_id", "seat_id")
        .join(confirmed, "booking_id")
        .groupBy("seat_id")
        .agg(F.min("booked_at").alias("held_since"))
    )


def historical_snapshots(src: Sources, first_day: str, last_day: str, at_time: str = "12:00:00") -> DataFrame:
    """Reconstructed snapshots for each day from ``first_day`` to ``last_day`` at ``at_time`` UTC.

    A seat counts as booked at instant ``t`` when a CONFIRMED booking that
    was made at or before ``t`` holds it. The day list is a generated table
    with one row per requested day (a bounded, parameter-sized side), so
    pairing it with flights by departure is a small broadcast range join.
    """
    spark = src.flights.sparkSession
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{first_day}', DATE'{last_day}', INTERVAL 1 DAY)) AS snapshot_date"
    ).select(
        "snapshot_date",
        F.to_timestamp(F.concat(F.col("snapshot_date").cast("string"), F.lit(" " + at_time))).alias("taken_at"),
    )
    flights = src.flights.select("flight_id", "departure_time")
    flight_days = flights.join(F.broadcast(days), F.col("departure_time") > F.col("taken_at"))
    seats = src.seats.select("seat_id", "flight_id").join(seat_hold_start(src), "seat_id", "left")
    snap = seats.join(flight_days, "flight_id")
    booked = F.coalesce(F.col("held_since") <= F.col("taken_at"), F.lit(False))
    return snap.select(
        "seat_id",
        "flight_id",
        "snapshot_date",
        (~booked).alias("is_available"),
        booked.alias("is_booked"),
        C.whole_days("taken_at", "departure_time").alias("days_until_departure"),
    )

