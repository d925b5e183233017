"""Histories: one row per period in which a customer's data or segment stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.operators import customers as CU
from skyledger.operators import facts as FX

CONTACT = ["full_name", "email", "phone"]


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of a customer's name, email and phone, from the snapshot and its row change feed.

    The snapshot opens the first version, with no known start. An insert or update opens a new one if no version is
    open or any value differs (NULL equals NULL), a delete only ends the open one. Since an unchanged update leaves
    the values as they are, each change needs to be compared with the one before it only.
    """
    given = customers.select("customer_id", F.lit(-1).cast("long").alias("seq"), F.lit("I").alias("op"),
                             F.lit(None).cast("timestamp").alias("committed_at"), *CONTACT)
    events = given.unionByName(changes.select(given.columns).dropDuplicates(["seq"]))
    order = Window.partitionBy("customer_id").orderBy("seq")
    values = F.struct(*CONTACT)
    compared = events.withColumn("before", F.lag(F.struct("op", values.alias("values"))).over(order))
    unchanged = (F.col("before.op") != "D") & F.col("before.values").eqNullSafe(values)
    turns = compared.withColumn("opens", (F.col("op") != "D") & ~F.coalesce(unchanged, F.lit(False))).filter("opens OR op = 'D'")
    ended = turns.withColumn("valid_to", F.lead("committed_at").over(order)).withColumn("last", F.lead("seq").over(order).isNull())
    return ended.filter("opens").select(
        "customer_id", F.row_number().over(order).alias("version"), *CONTACT, F.col("committed_at").alias("valid_from"),
        "valid_to", F.col("last").alias("is_current"),
    )


def segment_history(facts: DataFrame) -> DataFrame:
    """Every period that a customer spent in one segment, from the first active booking on, with the totals at its start.

    Totals run within each booking day on top of those of the days before, so a customer with a large share of all
    bookings is spread over as many tasks as there are days.
    """
    orders = FX.in_calendar(FX.active(facts)).groupBy("customer_id", "booking_id", "booked_at", "booking_date").agg(F.sum("price").alias("spent"))
    moments = orders.groupBy("customer_id", "booking_date", "booked_at").agg(F.count("*").alias("orders"), F.sum("spent").alias("spent"))
    earlier = Window.partitionBy("customer_id").orderBy("booking_date").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("customer_id", "booking_date").agg(F.sum("orders").alias("orders"), F.sum("spent").alias("spent")).select(
        "customer_id", "booking_date", F.sum("orders").over(earlier).alias("orders_before"), F.sum("spent").over(earlier).alias("spent_before"))
    within = Window.partitionBy("customer_id", "booking_date").orderBy("booked_at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.join(days, ["customer_id", "booking_date"]).select(
        "customer_id", "booked_at",
        (F.sum("orders").over(within) + F.coalesce("orders_before", F.lit(0))).alias("total_bookings"),
        (F.sum("spent").over(within) + F.coalesce("spent_before", F.lit(0))).cast("decimal(20,2)").alias("total_spent"),
    )
    # Totals only grow, and so does the segment: each has one period, which its first moment begins.
    begun = running.withColumn("customer_segment", CU.segment(F.col("total_spent"), F.col("total_bookings"))).groupBy(
        "customer_id", "customer_segment").agg(F.min(F.struct("booked_at", "total_bookings", "total_spent")).alias("start"))
    order = Window.partitionBy("customer_id").orderBy("start.booked_at")
    return begun.select(
        "customer_id", F.row_number().over(order).alias("version"), "customer_segment", F.col("start.booked_at").alias("valid_from"),
        F.lead("start.booked_at").over(order).alias("valid_to"), F.col("start.total_bookings").alias("total_bookings"),
        F.col("start.total_spent").alias("total_spent"),
    )
