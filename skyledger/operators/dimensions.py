"""Warehouse dimensions: calendar, route, customer, flight and seat.

Surrogate keys must never change between loads, and there are no
sequences, so keys are derived from natural keys: customers, flights and
seats reuse their source id; routes take a 64-bit hash of the exact city
pair (the constraint audit watches for collisions). Each dimension carries
a placeholder member so that a fact never needs a NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import columns as C
from skyledger.operators import changes as CH
from skyledger.operators import customers as CU

EPOCH = "1970-01-01 00:00:00"

# Fixed holidays of the calendar: (month, day, name).
HOLIDAYS = [
    (1, 1, "New Year"),
    (6, 12, "Independence Day"),
    (12, 25, "Christmas"),
]


def dim_date(spark: SparkSession, start: str = C.CALENDAR_START, end: str = C.CALENDAR_END,
             pad_names: bool = False) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` with its parts and holiday flags.

    Month and day names are bare by default; ``pad_names`` pads them to 9
    characters as a fixed-width formatter would.
    """
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{start}', DATE'{end}', INTERVAL 1 DAY)) AS full_date"
    )
    holidays = spark.createDataFrame(HOLIDAYS, "h_month int, h_day int, holiday_name string")
    month = C.month_name("full_date")
    day = C.day_name("full_date")
    if pad_names:
        month, day = F.rpad(month, 9, " "), F.rpad(day, 9, " ")
    d = days.select(
        C.date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        month.alias("month_name"),
        F.dayofmonth("full_date").alias("day"),
        C.iso_weekday("full_date").alias("day_of_week"),
        day.alias("day_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        C.is_weekend("full_date").alias("is_weekend"),
    )
    joined = d.join(
        F.broadcast(holidays),
        (F.col("month") == F.col("h_month")) & (F.col("day") == F.col("h_day")),
        "left",
    )
    return joined.select(
        *d.columns,
        F.col("holiday_name").isNotNull().alias("is_holiday"),
        "holiday_name",
        F.col("year").alias("fiscal_year"),
        F.col("quarter").alias("fiscal_quarter"),
    )


def route_key(origin: str | F.Column, destination: str | F.Column) -> F.Column:
    """Stable 64-bit key of an exact (origin, destination) pair."""
    return F.xxhash64(C.col_(origin), C.col_(destination))


UNKNOWN_CITY = "Unknown"


def dim_route(flights: DataFrame) -> DataFrame:
    """One row per exact (origin, destination) pair flown, plus the placeholder route."""
    spark = flights.sparkSession
    pairs = flights.select("origin", "destination").distinct()
    real = pairs.select(
        route_key("origin", "destination").alias("route_key"),
        "origin",
        "destination",
        C.route_code("origin", "destination").alias("route_code"),
        F.lit(None).cast("int").alias("distance_km"),
        F.lit("Domestic").alias("region"),
    ).filter(~((F.col("origin") == UNKNOWN_CITY) & (F.col("destination") == UNKNOWN_CITY)))
    unknown = spark.createDataFrame(
        [(UNKNOWN_CITY, UNKNOWN_CITY, "UNK-UNK", None, "Unknown")],
        "origin string, destination string, route_code string, distance_km int, region string",
    ).select(route_key("origin", "destination").alias("route_key"), "*")
    return real.unionByName(unknown)


def add_new_routes(existing: DataFrame, flights: DataFrame) -> DataFrame:
    """Existing routes plus pairs not seen before; existing rows never change."""
    fresh = dim_route(flights).join(existing.select("origin", "destination"), ["origin", "destination"], "left_anti")
    return existing.unionByName(fresh)


def dim_flight(flights: DataFrame) -> DataFrame:
    """One row per flight with route key, duration, departure hour, ISO weekday and weekend flag."""
    spark = flights.sparkSession
    real = flights.filter(F.col("flight_id") != -1).select(
        F.col("flight_id").alias("flight_key"),
        "flight_id",
        "flight_number",
        "origin",
        "destination",
        route_key("origin", "destination").alias("route_key"),
        "departure_time",
        "arrival_time",
        C.minutes_rounded("departure_time", "arrival_time").alias("flight_duration_minutes"),
        F.hour("departure_time").cast("int").alias("departure_hour"),
        C.iso_weekday(F.to_date("departure_time")).alias("departure_day_of_week"),
        C.is_weekend(F.to_date("departure_time")).alias("is_weekend_flight"),
    )
    unknown = spark.createDataFrame(
        [(-1, -1, "UNK000", UNKNOWN_CITY, UNKNOWN_CITY)],
        "flight_key bigint, flight_id bigint, flight_number string, origin string, destination string",
    ).select(
        "flight_key", "flight_id", "flight_number", "origin", "destination",
        route_key("origin", "destination").alias("route_key"),
        F.lit(EPOCH).cast("timestamp").alias("departure_time"),
        F.lit(EPOCH).cast("timestamp").alias("arrival_time"),
        F.lit(0).alias("flight_duration_minutes"),
        F.lit(None).cast("int").alias("departure_hour"),
        F.lit(None).cast("int").alias("departure_day_of_week"),
        F.lit(None).cast("boolean").alias("is_weekend_flight"),
    )
    return real.unionByName(unknown)


def dim_seat(seats: DataFrame) -> DataFrame:
    """One row per seat with window and aisle flags and the row parsed from the seat number."""
    spark = seats.sparkSession
    last = F.substring(F.col("seat_number"), -1, 1)
    digits = F.regexp_extract(F.col("seat_number"), r"^[0-9]+", 0)
    real = seats.filter(F.col("seat_id") != -1).select(
        F.col("seat_id").alias("seat_key"),
        "seat_id",
        "seat_number",
        "seat_class",
        last.isin("A", "F").alias("is_window_seat"),
        last.isin("C", "D").alias("is_aisle_seat"),
        F.when(digits != "", digits.try_cast("int")).alias("seat_row"),
    )
    unknown = spark.createDataFrame(
        [(-1, -1, "UNK", "ECONOMY", False, False, 0)],
        "seat_key bigint, seat_id bigint, seat_number string, seat_class string, "
        "is_window_seat boolean, is_aisle_seat boolean, seat_row int",
    )
    return real.unionByName(unknown)


def add_new_seats(existing: DataFrame, seats: DataFrame) -> DataFrame:
    """Existing seats plus unseen ones; later class changes are ignored."""
    fresh = dim_seat(seats).join(existing.select("seat_id"), "seat_id", "left_anti")
    return existing.unionByName(fresh)


def dim_customer(customers: DataFrame, as_of: str) -> DataFrame:
    """First load of the customer dimension (placeholder included), metrics not yet set."""
    ts = F.lit(as_of).cast("timestamp")
    return CU.with_placeholder(customers).select(
        F.col("customer_id").alias("customer_key"),
        "customer_id", "full_name", "email", "phone",
        F.lit(None).cast("date").alias("first_booking_date"),
        F.lit(0).alias("total_bookings"),
        F.lit("0.00").cast("decimal(20,2)").alias("total_spent"),
        F.when(F.col("customer_id") == -1, F.lit("Unknown")).alias("customer_segment"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def upsert_customers(existing: DataFrame, source: DataFrame, as_of: str) -> DataFrame:
    """Type-1 upsert on ``customer_id``.

    A customer present in the source takes its name, email and phone (a
    NULL replaces a value, so a presence flag decides, not ``coalesce``),
    and ``updated_at``; key, ``created_at`` and metrics stay. New ids are
    added; customers missing from the source keep their row.
    """
    ts = F.lit(as_of).cast("timestamp")
    src = source.select(
        "customer_id",
        F.col("full_name").alias("s_full_name"),
        F.col("email").alias("s_email"),
        F.col("phone").alias("s_phone"),
        F.lit(True).alias("in_source"),
    )
    j = existing.join(src, "customer_id", "full")
    present = F.coalesce(F.col("in_source"), F.lit(False))
    known = F.col("customer_key").isNotNull()

    def pick(name: str) -> F.Column:
        return F.when(present, F.col(f"s_{name}")).otherwise(F.col(name)).alias(name)

    return j.select(
        F.when(known, F.col("customer_key")).otherwise(F.col("customer_id")).alias("customer_key"),
        "customer_id",
        pick("full_name"),
        pick("email"),
        pick("phone"),
        "first_booking_date",
        F.coalesce("total_bookings", F.lit(0)).alias("total_bookings"),
        F.coalesce("total_spent", F.lit("0.00").cast("decimal(20,2)")).alias("total_spent"),
        "customer_segment",
        F.when(known, F.col("created_at")).otherwise(ts).alias("created_at"),
        F.when(present, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def set_customer_metrics(dim: DataFrame, metrics: DataFrame) -> DataFrame:
    """Replaces the metric columns of the customer dimension with freshly computed ones."""
    m = metrics.select(
        "customer_id",
        F.col("first_booking_date").alias("m_first"),
        F.col("total_bookings").alias("m_bookings"),
        F.col("total_spent").alias("m_spent"),
        F.col("customer_segment").alias("m_segment"),
    )
    j = dim.join(m, "customer_id", "left")
    return j.select(
        "customer_key", "customer_id", "full_name", "email", "phone",
        F.col("m_first").alias("first_booking_date"),
        F.coalesce("m_bookings", F.lit(0)).cast("int").alias("total_bookings"),
        F.coalesce("m_spent", F.lit("0.00").cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_spent"),
        F.coalesce("m_segment", F.lit("One-time")).alias("customer_segment"),
        "created_at", "updated_at",
    )


def customers_after_changes(customers: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """The customer table with its change feed applied."""
    return CH.apply_changes(customers.select("customer_id", "full_name", "email", "phone"),
                            customer_changes, "customer_id")
