"""Analytical queries over the booking facts and the seat inventory.

These go beyond the served reports: moving averages, booking velocity,
repeat-customer mix, load factors from bookings, cohort retention and
route-level revenue measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import columns as C
from skyledger.operators import customers as CU
from skyledger.operators import facts as FX
from skyledger.plans.reports import ROUTE, _share_of_total


def daily_revenue_moving_avg(facts: DataFrame, today: str, days: int = 30) -> DataFrame:
    """Active revenue per booking day from ``today - days`` on, and its mean over the last 7 listed days.

    The window runs over the per-day rows (one per day with sales), so its
    single ordered partition holds at most one row per calendar day.
    """
    start = F.date_sub(F.lit(today).cast("date"), days)
    daily = (
        FX.in_calendar(FX.active(facts))
        .filter(F.col("booking_date") >= start)
        .groupBy(F.col("booking_date").alias("full_date"))
        .agg(C.money_sum("price").alias("daily_revenue"))
    )
    w = Window.orderBy("full_date").rowsBetween(-6, 0)
    return daily.select(
        "full_date",
        "daily_revenue",
        C.exact_mean(F.sum("daily_revenue").over(w), F.count(F.lit(1)).over(w), 6).alias("moving_avg_7_days"),
    ).orderBy("full_date")


def booking_velocity(facts: DataFrame, flight_number: str | None = None) -> DataFrame:
    """Running count of active booked seats per flight, from the longest lead time down.

    A flight's active facts are bounded by its seat count (a seat has at most
    one confirmed holder), so the per-flight window partitions stay small.
    """
    act = FX.active(facts)
    if flight_number is not None:
        act = act.filter(F.col("flight_number") == flight_number)
    w = Window.partitionBy("flight_id").orderBy(F.desc("booking_to_departure_days"), "booking_item_id")
    return act.select(
        "flight_id",
        "flight_number",
        "departure_time",
        F.col("booking_to_departure_days").alias("days_before_departure"),
        F.row_number().over(w).cast("long").alias("cumulative_bookings"),
    )


# Order-count classes of buying customers: (label, lowest number of orders).
REPEAT_CLASSES = [
    ("One-time", 1),
    ("Occasional (2-3)", 2),
    ("Frequent (4-10)", 4),
    ("Very Frequent (10+)", 11),
]


def repeat_customer_rate(facts: DataFrame) -> DataFrame:
    """Buying customers by number of active orders, with their share."""
    per_customer = CU.customer_totals(FX.active(facts))
    n = F.col("orders")
    kind = (
        F.when(n == 1, "One-time")
        .when(n <= 3, "Occasional (2-3)")
        .when(n <= 10, "Frequent (4-10)")
        .otherwise("Very Frequent (10+)")
    )
    g = per_customer.groupBy(kind.alias("customer_type")).agg(
        F.count(F.lit(1)).cast("long").alias("customer_count")
    )
    order = F.lit(None).cast("int")
    for label, low in reversed(REPEAT_CLASSES):
        order = F.when(F.col("customer_type") == label, F.lit(low)).otherwise(order)
    return g.select(
        "customer_type", "customer_count", _share_of_total("customer_count", "percentage")
    ).orderBy(order)


def load_factor_from_bookings(flights: DataFrame, seats: DataFrame, facts: DataFrame, today: str,
                              capacity_of: str = "own_seats") -> DataFrame:
    """Load factor of every flight departing from midnight ``today``: distinct active seats over its seats.

    ``capacity_of="all_seats"`` uses the seat count of all flights as every
    flight's capacity instead of the flight's own seats (one global count,
    joined as a one-row side).
    """
    upcoming = flights.filter(F.col("departure_time") >= F.lit(today).cast("timestamp"))
    if capacity_of == "all_seats":
        total = seats.agg(F.count(F.lit(1)).cast("long").alias("total_seats"))
        capacity = flights.select("flight_id").crossJoin(total)
    else:
        capacity = seats.groupBy("flight_id").agg(F.count(F.lit(1)).cast("long").alias("total_seats"))
    sold = (
        FX.active(facts)
        .select("flight_id", "seat_id")
        .distinct()
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).cast("long").alias("booked_seats"))
    )
    j = upcoming.join(capacity, "flight_id", "left").join(sold, "flight_id", "left")
    total = F.coalesce("total_seats", F.lit(0).cast("long"))
    booked = F.coalesce("booked_seats", F.lit(0).cast("long"))
    return j.select(
        "flight_id",
        "flight_number",
        C.route_code("origin", "destination").alias("route_code"),
        "departure_time",
        total.alias("total_seats"),
        booked.alias("booked_seats"),
        (total - booked).alias("available_seats"),
        C.pct(booked, total).alias("load_factor_pct"),
    ).orderBy("departure_time", "flight_id")


def class_utilization_trend(facts: DataFrame, today: str, days: int = 90) -> DataFrame:
    """Distinct active seats and revenue per departure day and seat class from ``today - days`` on."""
    start = F.date_sub(F.lit(today).cast("date"), days)
    act = FX.active(facts).filter(
        (F.col("departure_date") >= start) & (F.col("departure_date") <= F.lit(C.CALENDAR_END).cast("date"))
    )
    per_seat = act.groupBy("departure_date", "seat_class", "seat_id").agg(F.sum("price").alias("revenue"))
    return per_seat.groupBy(F.col("departure_date").alias("full_date"), "seat_class").agg(
        F.count(F.lit(1)).cast("long").alias("seats_booked"),
        C.money_sum("revenue").alias("revenue"),
    ).orderBy("full_date", "seat_class")


def availability_trend(snapshots: DataFrame, today: str, days: int = 30) -> DataFrame:
    """Inventory totals per snapshot day from ``today - days`` on."""
    start = F.date_sub(F.lit(today).cast("date"), days)
    g = snapshots.filter(F.col("snapshot_date") >= start).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("total_seats_tracked"),
        F.sum(F.col("is_available").cast("long")).cast("long").alias("available_seats"),
        F.sum(F.col("is_booked").cast("long")).cast("long").alias("booked_seats"),
    )
    return g.select(
        "snapshot_date", "total_seats_tracked", "available_seats", "booked_seats",
        C.pct("booked_seats", "total_seats_tracked").alias("occupancy_rate_pct"),
    ).orderBy("snapshot_date")


def booking_curve(inventory: DataFrame, max_days: int = 30) -> DataFrame:
    """Today's inventory by whole days until departure, 0 to ``max_days``, with the booked share."""
    g = inventory.filter(F.col("days_until_departure").between(0, max_days)).groupBy("days_until_departure").agg(
        F.count(F.lit(1)).cast("long").alias("total_seats"),
        F.sum(F.col("is_booked").cast("long")).cast("long").alias("booked_seats"),
    )
    return g.select(
        "days_until_departure", "total_seats", "booked_seats",
        C.pct("booked_seats", "total_seats").alias("booking_rate_pct"),
    ).orderBy("days_until_departure")


DEFAULT_DISTANCE_KM = 500


def rasm_by_route(facts: DataFrame, distance_km: int = DEFAULT_DISTANCE_KM) -> DataFrame:
    """Active revenue per seat-kilometre: revenue over (distance x distinct seats sold), 4 places."""
    routes = FX.active(facts).groupBy(*ROUTE).agg(
        F.countDistinct("booking_id").cast("long").alias("bookings"),
        C.money_sum("price").alias("total_revenue"),
        F.countDistinct("seat_id").cast("long").alias("total_seats"),
    )
    denom = (F.lit(distance_km) * F.col("total_seats")).cast("decimal(20,0)")
    rasm = F.round(F.try_divide(F.col("total_revenue").cast("decimal(20,2)"), denom), 4).cast("decimal(20,4)")
    return routes.select(
        C.route_code("origin", "destination").alias("route_code"),
        "origin",
        "destination",
        "bookings",
        "total_revenue",
        F.lit(distance_km).cast("int").alias("distance_km"),
        "total_seats",
        rasm.alias("rasm"),
    ).orderBy(F.desc("rasm"), "origin", "destination")


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Distinct customers per (cohort month, booking month).

    The cohort is the month of a customer's earliest active booking; every
    month in which the customer has any fact (cancelled or not) is counted.
    The window runs over one row per customer and calendar month.
    """
    dated = FX.in_calendar(facts).withColumn("booking_month", F.trunc("booking_date", "month"))
    months = dated.groupBy("customer_id", "booking_month").agg(F.max("is_active").alias("bought"))
    first = F.min(F.when(F.col("bought"), F.col("booking_month"))).over(Window.partitionBy("customer_id"))
    cohorts = months.withColumn("cohort_month", first).filter(F.col("cohort_month").isNotNull())
    g = cohorts.groupBy("cohort_month", "booking_month").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers")
    )
    elapsed = (
        (F.year("booking_month") - F.year("cohort_month")) * 12
        + (F.month("booking_month") - F.month("cohort_month"))
    ).cast("int")
    wrapped = elapsed - F.lit(12) * C.trunc_div(elapsed.cast("long"), 12).cast("int")
    return g.select(
        "cohort_month",
        "booking_month",
        "active_customers",
        wrapped.cast("int").alias("months_since_first_booking"),
        elapsed.alias("months_elapsed"),
    ).orderBy("cohort_month", "booking_month")


def peak_travel_days(facts: DataFrame, today: str, limit: int = 20) -> DataFrame:
    """Departure days from ``today`` ranked by active orders, with weekday, revenue and flights."""
    act = FX.active(facts).filter(
        (F.col("departure_date") >= F.lit(today).cast("date"))
        & (F.col("departure_date") <= F.lit(C.CALENDAR_END).cast("date"))
    )
    g = act.groupBy("departure_date").agg(
        F.countDistinct("booking_id").cast("long").alias("bookings"),
        C.money_sum("price").alias("revenue"),
        F.countDistinct("flight_id").cast("long").alias("flights"),
    )
    return g.select(
        "departure_date",
        C.day_name("departure_date").alias("day_name"),
        C.is_weekend("departure_date").alias("is_weekend"),
        "bookings",
        "revenue",
        "flights",
    ).orderBy(F.desc("bookings"), "departure_date").limit(limit)


def buyer_segments(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Segment measures over buying customers only, with an unrounded (6-place) mean seat price."""
    m = CU.metrics_from_profile(CU.with_placeholder(customers), CU.customer_profile(facts))
    g = m.filter(F.col("orders") > 0).groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        F.sum("orders").cast("long").alias("total_bookings"),
        F.sum("seats").cast("long").alias("seats"),
        C.money_sum("spent").alias("total_revenue"),
    )
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return g.select(
        "customer_segment",
        "customer_count",
        "total_bookings",
        "total_revenue",
        C.exact_mean("total_revenue", "seats", 6).alias("avg_booking_value"),
        C.pct("total_revenue", grand).alias("revenue_share_pct"),
    ).orderBy(F.desc("total_revenue"))


def top_buyers(customers: DataFrame, facts: DataFrame, limit: int = 20) -> DataFrame:
    """Buying customers with the highest active spend (calendar-dated facts), 6-place mean."""
    people = CU.with_placeholder(customers)
    m = CU.metrics_from_profile(people, CU.customer_profile(facts)).filter(F.col("orders_cal") > 0)
    j = m.join(customers.select("customer_id", "full_name", "email"), "customer_id")
    return j.select(
        "customer_id",
        "full_name",
        "email",
        "customer_segment",
        F.col("orders_cal").alias("total_bookings"),
        F.col("spent_cal").alias("total_spent"),
        C.exact_mean("spent_cal", "seats_cal", 6).alias("avg_booking_value"),
        F.col("first_cal").alias("first_booking_date"),
        F.col("last_cal").alias("last_booking_date"),
    ).orderBy(F.desc("total_spent"), "customer_id").limit(limit)


def route_seasonality(facts: DataFrame) -> DataFrame:
    """Active revenue per route code and month name, merging years and routes sharing a code."""
    act = FX.in_calendar(FX.active(facts))
    return act.groupBy(
        C.route_code("origin", "destination").alias("route_code"),
        C.month_name("booking_date").alias("month_name"),
    ).agg(C.money_sum("price").alias("revenue"))


def load_factor_fixed_capacity(flights: DataFrame, facts: DataFrame, capacity: int = 10) -> DataFrame:
    """Distinct active seats per flight number as an exact percentage of a fixed capacity.

    Flights are paired with their facts; pairs with a cancelled fact drop out
    and a flight without facts keeps one empty pair, so flights whose facts
    are all cancelled disappear.
    """
    spark = flights.sparkSession
    placeholder = spark.createDataFrame([(-1, "UNK000")], "flight_id bigint, flight_number string")
    all_flights = flights.select("flight_id", "flight_number").filter(F.col("flight_id") != -1).unionByName(
        placeholder
    )
    seats = facts.groupBy("flight_id", "seat_id").agg(
        F.max("is_active").alias("is_sold"), F.min("is_cancelled").alias("all_cancelled")
    )
    g = all_flights.join(seats, "flight_id", "left").groupBy("flight_number").agg(
        F.countDistinct(F.when(F.col("is_sold"), F.col("seat_id"))).alias("sold"),
        F.min(F.coalesce("all_cancelled", F.lit(False))).alias("all_cancelled"),
    ).filter(~F.col("all_cancelled"))
    pct = (F.col("sold").cast("decimal(20,2)") * 100 / F.lit(capacity)).cast("decimal(20,2)")
    return g.select("flight_number", pct.alias("load_factor_pct"))


def customer_lifetime_value(customers: DataFrame, facts: DataFrame, limit: int = 10) -> DataFrame:
    """The name-and-email pairs with the highest active spend."""
    per_customer = FX.active(facts).groupBy("customer_id").agg(F.sum("price").alias("spent"))
    named = per_customer.join(customers.select("customer_id", "full_name", "email"), "customer_id")
    g = named.groupBy("full_name", "email").agg(C.money_sum("spent").alias("lifetime_value"))
    return g.orderBy(
        F.desc("lifetime_value"), F.asc("full_name"), F.asc_nulls_last("email")
    ).limit(limit)


def net_revenue_by_route(facts: DataFrame) -> DataFrame:
    """Active revenue per route with seats, orders and 6-place mean seat price, highest first."""
    act = FX.active(facts)
    per_booking = act.groupBy(*ROUTE, "booking_id").agg(
        F.count(F.lit(1)).alias("seats"), F.sum("price").alias("revenue")
    )
    g = per_booking.groupBy(*ROUTE).agg(
        F.sum("seats").cast("long").alias("seats"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        C.money_sum("revenue").alias("total_revenue"),
    )
    return g.select(
        C.route_code("origin", "destination").alias("route_code"),
        "origin",
        "destination",
        "seats",
        "orders",
        "total_revenue",
        C.exact_mean("total_revenue", "seats", 6).alias("avg_price"),
    ).orderBy(F.desc("total_revenue"), "origin", "destination")


def bookings_by_weekday(facts: DataFrame) -> DataFrame:
    """Booked seats (cancelled included) and 6-place mean price per ISO weekday of booking."""
    g = FX.in_calendar(facts).groupBy(C.iso_weekday("booking_date").alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        C.money_sum("price").alias("revenue"),
        F.min("booking_date").alias("any_day"),
    )
    return g.select(
        "day_of_week",
        C.day_name("any_day").alias("day_name"),
        "bookings",
        C.exact_mean("revenue", "bookings", 6).alias("avg_price"),
    ).orderBy("day_of_week")


def segment_profile(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Customers, mean orders and mean lifetime spend per segment, from the customer metrics alone."""
    m = CU.metrics_from_profile(CU.with_placeholder(customers), CU.customer_profile(facts)).filter(
        F.col("customer_segment").isNotNull()
    )
    g = m.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("total_bookings").alias("sum_bookings"),
        F.sum("total_spent").alias("sum_spent"),
    )
    return g.select(
        "customer_segment",
        "customers",
        C.exact_mean("sum_bookings", "customers", 2).alias("avg_bookings"),
        C.exact_mean("sum_spent", "customers", 2).alias("avg_lifetime_value"),
    ).orderBy(F.desc("avg_lifetime_value"), "customer_segment")


def segment_value_per_customer(segments: DataFrame) -> DataFrame:
    """Per segment, orders and revenue divided by the segment's customers, as doubles."""
    n = F.col("customer_count")
    return segments.select(
        "customer_segment",
        n.alias("customers"),
        F.when(n > 0, F.col("total_bookings").cast("double") / n).otherwise(F.lit(0.0)).alias("avg_bookings"),
        F.when(n > 0, F.col("total_revenue").cast("double") / n).otherwise(F.lit(0.0)).alias("avg_lifetime_value"),
    )


def occupancy_alerts(occupancy: DataFrame, threshold: int = 80) -> DataFrame:
    """Occupancy as a whole percentage per flight label, flagged above ``threshold``."""
    seats = F.col("booked") + F.col("available")
    pct = F.coalesce(
        F.round(F.try_divide(F.col("booked").cast("decimal(20,0)") * 100, seats.cast("decimal(20,0)")), 0),
        F.lit(0),
    ).cast("int")
    return occupancy.select("flight", "booked", "available", pct.alias("occupancy_pct")).withColumn(
        "alert", F.col("occupancy_pct") > threshold
    )


def route_volume_index(top: DataFrame) -> DataFrame:
    """Flights of each top route as a percentage of the busiest top route."""
    busiest = F.greatest(F.max("total_flights").over(Window.partitionBy()), F.lit(1))
    return top.select(
        "route_code", "origin", "destination", "total_flights",
        (F.col("total_flights").cast("double") * 100 / busiest).alias("volume_pct"),
    )
