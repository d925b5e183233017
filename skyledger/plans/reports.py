"""The served reports: revenue, demand, customers and occupancy.

Each report is a function from DataFrames to a DataFrame. Reports that
read bookings take the wide fact view of ``operators.facts.booking_facts``
(or the same columns read back from a stored warehouse); reports on
inventory take the inventory rows of ``operators.inventory``.

Distinct order counts are computed by aggregating per booking first and
then per group, so no distinct-aggregate expansion multiplies the fact
rows, and both steps are partial (map-side) aggregations. Shares of a
total are a window over the handful of grouped rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import columns as C
from skyledger.operators import customers as CU
from skyledger.operators import facts as FX

ROUTE = ["origin", "destination"]


def _share_of_total(count_col: str, out: str, scale: int = 2) -> F.Column:
    total = F.sum(count_col).over(Window.partitionBy())
    return C.pct(F.col(count_col), total, scale).alias(out)


def _route_rollup(facts: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """Aggregates facts per (route, booking) and then per route."""
    per_booking = facts.groupBy(*ROUTE, "booking_id").agg(
        F.count(F.lit(1)).alias("seats"),
        F.sum("price").alias("revenue"),
        F.sum(F.when(F.col("is_active"), F.col("price"))).alias("active_revenue"),
        F.sum(F.when(F.col("is_cancelled"), F.lit(1)).otherwise(F.lit(0))).alias("cancelled_seats"),
    )
    return per_booking.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("seats").cast("long").alias("seats"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("active_revenue").cast("decimal(20,2)").alias("active_revenue"),
        F.sum("cancelled_seats").cast("long").alias("cancelled_seats"),
        *[v.alias(k) for k, v in measures.items()],
    )


def revenue_by_route(facts: DataFrame, limit: int = 10, mean_scale: int = 2) -> DataFrame:
    """Top routes by gross revenue, cancelled facts included.

    Orders are distinct bookings; the mean is per seat; revenue after
    cancellations sums the CONFIRMED facts only.
    """
    routes = _route_rollup(facts, {})
    out = routes.select(
        C.route_code("origin", "destination").alias("route_code"),
        "origin",
        "destination",
        F.col("orders").alias("total_bookings"),
        F.col("revenue").alias("total_revenue"),
        C.exact_mean("revenue", "seats", mean_scale).alias("avg_price_per_seat"),
        F.coalesce("active_revenue", C.zero_money()).alias("revenue_after_cancellations"),
    )
    return out.orderBy(F.desc("total_revenue"), "origin", "destination").limit(limit)


def revenue_after_settlement(facts: DataFrame, new_bookings: DataFrame) -> DataFrame:
    """Orders and revenue of every route, with how many of the orders are among ``new_bookings``."""
    created = facts.join(new_bookings, "booking_id", "left_semi").select(*ROUTE, "booking_id").distinct().groupBy(*ROUTE).agg(
        F.count("*").alias("new_bookings"))
    return _route_rollup(facts, {}).join(created, ROUTE, "left").select(
        C.route_code("origin", "destination").alias("route_code"), *ROUTE, F.col("orders").alias("total_bookings"),
        F.coalesce("new_bookings", F.lit(0)).alias("new_bookings"), F.col("revenue").alias("total_revenue"),
        F.coalesce("active_revenue", C.zero_money()).alias("revenue_after_cancellations"),
    )


def revenue_by_class(facts: DataFrame, mean_scale: int = 2) -> DataFrame:
    """Active booked seats and revenue per seat class with mean, min and max price."""
    g = FX.active(facts).groupBy("seat_class").agg(
        F.count(F.lit(1)).cast("long").alias("seats_booked"),
        C.money_sum("price").alias("total_revenue"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return g.select(
        "seat_class",
        "seats_booked",
        "total_revenue",
        C.exact_mean("total_revenue", "seats_booked", mean_scale).alias("avg_price"),
        "min_price",
        "max_price",
    ).orderBy(F.desc("total_revenue"), "seat_class")


def monthly_revenue(facts: DataFrame, year: int = 2025, fill: bool = True) -> DataFrame:
    """Orders, revenue, cancelled revenue and value-based cancellation rate per month of ``year``.

    With ``fill`` all twelve months appear, zero-filled, and an empty month's
    rate is 0; without it only months with facts appear and the rate is NULL
    when revenue is 0. A year outside the calendar gives no rows.
    """
    spark = facts.sparkSession
    in_range = 2020 <= year <= 2030
    dated = facts.filter(F.year("booking_date") == F.lit(year)).withColumn(
        "month", F.month("booking_date").cast("int")
    )
    per_booking = dated.groupBy("month", "booking_id").agg(
        F.sum("price").alias("revenue"),
        F.sum(F.when(F.col("is_cancelled"), F.col("price"))).alias("cancelled_revenue"),
    )
    per_month = per_booking.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        C.money_sum("revenue").alias("revenue"),
        F.coalesce(C.money_sum("cancelled_revenue"), C.zero_money()).alias("cancelled_revenue"),
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    if not in_range:
        months = months.limit(0)
    if fill:
        base = months.join(per_month, "month", "left")
        rate = F.coalesce(C.pct("cancelled_revenue", "revenue"), F.lit(0).cast("decimal(10,2)"))
    else:
        base = months.join(per_month, "month", "inner")
        rate = C.pct("cancelled_revenue", "revenue")
    return base.select(
        F.lit(year).cast("int").alias("year"),
        "month",
        C.month_name(F.make_date(F.lit(year), F.col("month"), F.lit(1))).alias("month_name"),
        F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings"),
        F.coalesce("revenue", C.zero_money()).alias("revenue"),
        F.coalesce("cancelled_revenue", C.zero_money()).alias("cancelled_revenue"),
        rate.alias("cancellation_rate_pct"),
    ).orderBy("month")


# Lead-time buckets: (label, lowest lead in days); a lead belongs to the last
# bucket whose lower bound it reaches, and anything below 2 is "0-1 days".
LEAD_BUCKETS = [
    ("0-1 days", 0),
    ("2-3 days", 2),
    ("4-7 days", 4),
    ("8-14 days", 8),
    ("15-30 days", 15),
    ("30+ days", 31),
]


def lead_time_bucket(days: F.Column) -> F.Column:
    return (
        F.when(days <= 1, "0-1 days")
        .when(days <= 3, "2-3 days")
        .when(days <= 7, "4-7 days")
        .when(days <= 14, "8-14 days")
        .when(days <= 30, "15-30 days")
        .otherwise("30+ days")
    )


def lead_time_distribution(facts: DataFrame) -> DataFrame:
    """Share of active booked seats per lead-time bucket, in bucket order."""
    g = FX.active(facts).groupBy(
        lead_time_bucket(F.col("booking_to_departure_days")).alias("lead_time_bucket")
    ).agg(F.count(F.lit(1)).cast("long").alias("booking_count"))
    order = F.lit(None).cast("int")
    for label, low in reversed(LEAD_BUCKETS):
        order = F.when(F.col("lead_time_bucket") == label, F.lit(low)).otherwise(order)
    return g.select(
        "lead_time_bucket", "booking_count", _share_of_total("booking_count", "percentage")
    ).orderBy(order)


def peak_booking_hours(facts: DataFrame) -> DataFrame:
    """Active booked seats, revenue and share of seats per UTC hour of booking."""
    g = FX.active(facts).groupBy("booking_hour").agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        C.money_sum("price").alias("revenue"),
    )
    return g.select(
        "booking_hour", "bookings", "revenue", _share_of_total("bookings", "booking_percentage")
    ).orderBy("booking_hour")


def booking_patterns(facts: DataFrame, mean_scale: int = 2) -> DataFrame:
    """Active booked seats, revenue and mean price on weekdays versus weekends of the booking date."""
    g = FX.in_calendar(FX.active(facts)).groupBy(C.is_weekend("booking_date").alias("is_weekend")).agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        C.money_sum("price").alias("revenue"),
    )
    return g.select(
        "is_weekend",
        F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday").alias("period_type"),
        "bookings",
        "revenue",
        C.exact_mean("revenue", "bookings", mean_scale).alias("avg_price"),
    ).orderBy("is_weekend")


def customer_segments(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Customers, active orders, revenue, mean seat price and revenue share per segment, zero-filled."""
    per_customer = CU.metrics_from_profile(CU.with_placeholder(customers), CU.customer_profile(facts))
    g = per_customer.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("total_bookings"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("long").alias("seats"),
        F.coalesce(C.money_sum("spent"), C.zero_money()).alias("total_revenue"),
    )
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return g.select(
        "customer_segment",
        "customer_count",
        "total_bookings",
        "total_revenue",
        F.coalesce(C.exact_mean("total_revenue", "seats", 2), F.lit(0).cast("decimal(20,2)")).alias(
            "avg_booking_value"
        ),
        F.coalesce(C.pct("total_revenue", grand), F.lit(0).cast("decimal(10,2)")).alias("revenue_share_pct"),
    ).orderBy(F.desc("total_revenue"), "customer_segment")


def top_customers(customers: DataFrame, facts: DataFrame, limit: int = 20) -> DataFrame:
    """Customers with the highest active spend.

    A customer with no fact at all is listed with zeros; one whose facts
    are all cancelled is left out.
    """
    people = CU.with_placeholder(customers)
    m = CU.metrics_from_profile(people, CU.customer_profile(facts))
    kept = m.filter(F.col("facts_all").isNull() | (F.col("orders") > 0)).join(
        people.select("customer_id", "full_name", "email"), "customer_id"
    )
    out = kept.select(
        "customer_id",
        "full_name",
        "email",
        "customer_segment",
        F.coalesce("orders", F.lit(0).cast("long")).alias("total_bookings"),
        F.coalesce("spent", C.zero_money()).alias("total_spent"),
        F.coalesce(C.exact_mean("spent", "seats", 2), F.lit(0).cast("decimal(20,2)")).alias("avg_booking_value"),
        F.col("first_cal").alias("first_booking_date"),
        F.col("last_cal").alias("last_booking_date"),
    )
    return out.orderBy(F.desc("total_spent"), "customer_id").limit(limit)


def seat_utilization(inventory: DataFrame) -> DataFrame:
    """Today's inventory per seat class: total, available, booked and booked percentage."""
    g = inventory.groupBy("seat_class").agg(
        F.count(F.lit(1)).cast("long").alias("total_seats"),
        F.sum(F.col("is_available").cast("long")).cast("long").alias("available_seats"),
        F.sum(F.col("is_booked").cast("long")).cast("long").alias("booked_seats"),
    )
    return g.select(
        "seat_class", "total_seats", "available_seats", "booked_seats",
        C.pct("booked_seats", "total_seats").alias("utilization_pct"),
    ).orderBy("seat_class")


def cancellation_rate(facts: DataFrame, more_than: int = 5) -> DataFrame:
    """Share of booked seats cancelled per route, for routes with more than ``more_than`` facts."""
    g = facts.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).cast("long").alias("total_bookings"),
        F.sum(F.col("is_cancelled").cast("long")).cast("long").alias("cancelled_bookings"),
    ).filter(F.col("total_bookings") > more_than)
    return g.select(
        C.route_code("origin", "destination").alias("route_code"),
        "origin",
        "destination",
        "total_bookings",
        "cancelled_bookings",
        C.pct("cancelled_bookings", "total_bookings").alias("cancellation_rate_pct"),
    ).orderBy(F.desc("cancellation_rate_pct"), "origin", "destination")


def load_factor(inventory: DataFrame, today: str, limit: int = 20) -> DataFrame:
    """Earliest flights in today's inventory departing from midnight today, with their load factor."""
    g = inventory.filter(F.col("departure_time") >= F.lit(today).cast("timestamp")).groupBy(
        "flight_id", "flight_number", "origin", "destination", "departure_time"
    ).agg(
        F.count(F.lit(1)).cast("long").alias("total_seats"),
        F.sum(F.col("is_booked").cast("long")).cast("long").alias("booked_seats"),
    )
    out = g.select(
        "flight_id",
        "flight_number",
        C.route_code("origin", "destination").alias("route_code"),
        "departure_time",
        "total_seats",
        "booked_seats",
        (F.col("total_seats") - F.col("booked_seats")).alias("available_seats"),
        C.pct("booked_seats", "total_seats").alias("load_factor_pct"),
    )
    return out.orderBy("departure_time", "flight_id").limit(limit)


def top_routes(flights: DataFrame, facts: DataFrame, limit: int = 10) -> DataFrame:
    """Routes with the most flights, with active orders and revenue.

    The placeholder route (an 'Unknown' city) and flight 'UNK000' are left out.
    """
    real = flights.filter(
        (F.col("origin") != "Unknown") & (F.col("destination") != "Unknown") & (F.col("flight_number") != "UNK000")
    )
    per_route = real.groupBy(*ROUTE).agg(F.count(F.lit(1)).cast("long").alias("total_flights"))
    act = FX.active(facts).filter(F.col("flight_number") != "UNK000")
    sold = act.groupBy(*ROUTE, "booking_id").agg(F.sum("price").alias("revenue")).groupBy(*ROUTE).agg(
        F.count(F.lit(1)).cast("long").alias("total_bookings"),
        C.money_sum("revenue").alias("total_revenue"),
    )
    out = per_route.join(sold, ROUTE, "left").select(
        C.route_code("origin", "destination").alias("route_code"),
        "origin",
        "destination",
        "total_flights",
        F.coalesce("total_bookings", F.lit(0).cast("long")).alias("total_bookings"),
        F.coalesce("total_revenue", C.zero_money()).alias("total_revenue"),
    )
    return out.orderBy(
        F.desc("total_flights"), F.desc("total_revenue"), "origin", "destination"
    ).limit(limit)


def dashboard_summary(customers: DataFrame, facts: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row: active revenue and orders, customers, mean seat price, utilization, cancelled share.

    Three one-row aggregates are combined; a one-row side is the only cross join used.
    """
    sales = facts.groupBy("booking_id").agg(
        F.sum(F.when(F.col("is_active"), F.col("price"))).alias("revenue"),
        F.count_if("is_active").alias("seats"),
        F.count(F.lit(1)).alias("facts"),
        F.count_if("is_cancelled").alias("cancelled"),
    ).agg(
        F.coalesce(C.money_sum("revenue"), C.zero_money()).alias("total_revenue"),
        F.count_if(F.col("seats") > 0).cast("long").alias("total_bookings"),
        F.sum("seats").cast("long").alias("active_seats"),
        F.sum("facts").alias("all_facts"),
        F.sum("cancelled").alias("cancelled_facts"),
    )
    people = customers.agg((F.count(F.lit(1)) + 1).cast("long").alias("total_customers"))
    inv = inventory.agg(
        F.count(F.lit(1)).alias("inv_total"),
        F.sum(F.col("is_booked").cast("long")).alias("inv_booked"),
    )
    one = sales.crossJoin(people).crossJoin(inv)
    return one.select(
        "total_revenue",
        "total_bookings",
        "total_customers",
        C.exact_mean("total_revenue", "active_seats", 2).alias("avg_booking_value"),
        C.pct("inv_booked", "inv_total").alias("utilization_pct"),
        C.pct("cancelled_facts", "all_facts").alias("cancellation_rate"),
    )


def flight_occupancy(inventory: DataFrame) -> DataFrame:
    """Booked and free seats per flight number and route in the given snapshot, with a label."""
    g = inventory.groupBy("flight_number", "origin", "destination").agg(
        F.sum(F.col("is_booked").cast("int")).cast("int").alias("booked"),
        F.sum(F.col("is_available").cast("int")).cast("int").alias("available"),
    )
    label = F.concat(
        F.col("flight_number"), F.lit(" ("), F.col("origin"), F.lit(" → "), F.col("destination"), F.lit(")")
    )
    return g.orderBy("flight_number", "origin", "destination").select(
        label.alias("flight"), "booked", "available"
    )
