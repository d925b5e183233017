"""Customer lifetime metrics and segments.

Metrics are aggregated per booking first and then per customer. A booking
belongs to exactly one customer, so the two-step aggregation gives exact
distinct order counts without a distinct-aggregate expansion, and both
steps combine partially on the map side, which keeps a customer that owns
a large share of all bookings from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import columns as C

# Placeholder customer that the warehouse adds so that facts never need a NULL key.
UNKNOWN_CUSTOMER = {
    "customer_id": -1,
    "full_name": "Unknown Customer",
    "email": "unknown@example.com",
    "phone": "N/A",
}


def with_placeholder(customers: DataFrame) -> DataFrame:
    """Customers plus the placeholder row (added once, even if already present)."""
    spark = customers.sparkSession
    unknown = spark.createDataFrame(
        [tuple(UNKNOWN_CUSTOMER.values())],
        "customer_id bigint, full_name string, email string, phone string",
    )
    base = customers.select("customer_id", "full_name", "email", "phone")
    return base.filter(F.col("customer_id") != -1).unionByName(unknown)


def per_booking(facts: DataFrame) -> DataFrame:
    """One row per booking: customer, seats, spend and dates."""
    return facts.groupBy("booking_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("seats"),
        F.sum("price").alias("spent"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"),
    )


def customer_totals(facts: DataFrame) -> DataFrame:
    """Per customer: orders, seats, spend, first and last booking date of the given facts."""
    return per_booking(facts).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("seats").cast("long").alias("seats"),
        F.sum("spent").cast("decimal(20,2)").alias("spent"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def segment(total_spent, total_bookings) -> F.Column:
    """Live segment rule, first match: VIP by spend, then Regular, Occasional, One-time."""
    return (
        F.when(total_spent >= 50000, "VIP")
        .when(total_bookings >= 5, "Regular")
        .when(total_bookings > 1, "Occasional")
        .otherwise("One-time")
    )


def segment_initial(total_spent, total_bookings) -> F.Column:
    """First-load segment rule: strictly above the spend and order thresholds."""
    return (
        F.when(total_spent > 50000, "VIP")
        .when(total_bookings > 5, "Regular")
        .otherwise("One-time")
    )


def customer_profile(facts: DataFrame) -> DataFrame:
    """Everything the customer reports need, per customer, from one pass over the facts.

    A booking's items share its status and booking time, so bookings are
    aggregated first; per customer the measures are then split by active
    (CONFIRMED) bookings and by active bookings dated inside the calendar.
    """
    per_booking = facts.groupBy("booking_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.max(F.col("is_active").cast("int")).alias("active"),
        F.count(F.lit(1)).alias("seats"),
        F.sum("price").alias("spent"),
        F.min("booking_date").alias("d"),
    )
    act = F.col("active") == 1
    cal = F.col("d").between(F.lit(C.CALENDAR_START).cast("date"), F.lit(C.CALENDAR_END).cast("date"))

    def when(cond, value):
        return F.when(cond, value)

    return per_booking.groupBy("customer_id").agg(
        F.sum("seats").cast("long").alias("facts_all"),
        F.count(when(act, F.lit(1))).cast("long").alias("orders"),
        F.coalesce(F.sum(when(act, F.col("seats"))), F.lit(0)).cast("long").alias("seats"),
        F.sum(when(act, F.col("spent"))).cast("decimal(20,2)").alias("spent"),
        F.count(when(act & cal, F.lit(1))).cast("long").alias("orders_cal"),
        F.coalesce(F.sum(when(act & cal, F.col("seats"))), F.lit(0)).cast("long").alias("seats_cal"),
        F.sum(when(act & cal, F.col("spent"))).cast("decimal(20,2)").alias("spent_cal"),
        F.min(when(act & cal, F.col("d"))).alias("first_cal"),
        F.max(when(act & cal, F.col("d"))).alias("last_cal"),
        F.min(when(cal, F.col("d"))).alias("first_any_cal"),
    )


def metrics_from_profile(people: DataFrame, profile: DataFrame) -> DataFrame:
    """Lifetime metrics and live segment for every id in ``people`` (placeholder included)."""
    return _with_metrics(people.select("customer_id").join(profile, "customer_id", "left"))


def _with_metrics(profile: DataFrame) -> DataFrame:
    total_bookings = F.coalesce(F.col("orders_cal"), F.lit(0)).cast("int")
    total_spent = F.coalesce(F.col("spent_cal"), F.lit(0)).cast("decimal(20,2)")
    return profile.select(
        "customer_id",
        F.col("first_cal").alias("first_booking_date"),
        total_bookings.alias("total_bookings"),
        total_spent.alias("total_spent"),
        segment(total_spent, total_bookings).alias("customer_segment"),
        *[c for c in profile.columns if c != "customer_id"],
    )


def buyer_metrics(facts: DataFrame) -> DataFrame:
    """Lifetime metrics and segment of the customers that have facts, for a dimension where all others have none."""
    return _with_metrics(customer_profile(facts)).select(
        "customer_id", "first_booking_date", "total_bookings", "total_spent", "customer_segment")


def customer_metrics(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Lifetime metrics and segment for every customer plus the placeholder.

    Only active facts dated inside the calendar count. A customer without
    such a fact gets NULL, 0 and 0.00, and the One-time segment.
    """
    m = metrics_from_profile(with_placeholder(customers), customer_profile(facts))
    return m.select("customer_id", "first_booking_date", "total_bookings", "total_spent", "customer_segment")


def customer_metrics_initial(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """First-load variant: the first date counts cancelled facts; segments use the strict rule."""
    j = with_placeholder(customers).select("customer_id").join(customer_profile(facts), "customer_id", "left")
    total_bookings = F.coalesce(F.col("orders"), F.lit(0)).cast("int")
    total_spent = F.coalesce(F.col("spent"), F.lit(0)).cast("decimal(20,2)")
    return j.select(
        "customer_id",
        F.col("first_any_cal").alias("first_booking_date"),
        total_bookings.alias("total_bookings"),
        total_spent.alias("total_spent"),
        segment_initial(total_spent, total_bookings).alias("customer_segment"),
    )
