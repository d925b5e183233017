"""The customer dimension of a streaming refresh: contact data, lifetime orders and spend, and segment.

Orders are cancelled, moved and deleted long after they were counted. So totals
are kept per customer and booking day, and a micro-batch first takes back what the
facts it affects stood for and then adds what they stand for now. Even a
customer with a large share of all bookings has one small row a day, and the
first day with an order is known without reading old facts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import columns as C
from skyledger.operators import changes as CH
from skyledger.operators import customers as CU
from skyledger.operators import dimensions as DM
from skyledger.sources.store import Segment, TableStore, Upsert

CONTACT = ["full_name", "email", "phone"]


def order_days(facts: DataFrame, sign: int) -> DataFrame:
    """Orders and spend per customer and booking day of the facts that count, or what to take back of them."""
    day = F.to_date("booked_at").alias("day")
    orders = facts.filter("is_active").groupBy("booking_id", "customer_id", day).agg(F.sum("price").alias("spent"))
    return orders.filter(C.in_calendar("day")).groupBy("customer_id", "day").agg(
        (sign * F.count("*")).alias("orders"), (sign * F.sum("spent")).cast("decimal(20,2)").alias("spent"))


def refreshed_customers(customers: DataFrame, store: TableStore, segs: list[Segment], batch: DataFrame, before: DataFrame,
                        after: DataFrame, as_of: str) -> dict[str, Upsert]:
    """Changes of the order days and of the customer dimension by a micro-batch.

    ``before`` and ``after`` are the facts of the affected bookings. Contact data is that of the latest insert or update
    of a customer, or else of the snapshot ``customers``; a deleted customer keeps the row that old facts refer to.
    """
    first = not any(s.table_name == "dim_customer" for s in segs)
    moved = order_days(after, 1).unionAll(order_days(before, -1))
    changed = moved.select("customer_id").distinct()
    if not first:
        moved = moved.unionAll(store.read("customer_days", segs).join(changed, "customer_id", "left_semi").select(moved.columns))
    days = moved.groupBy("customer_id", "day").agg(
        F.sum("orders").alias("orders"), F.sum("spent").cast("decimal(20,2)").alias("spent")).filter("orders > 0").checkpoint()
    changed = changed.checkpoint()
    totals = changed.join(days, "customer_id", "left").groupBy("customer_id").agg(
        F.min("day").alias("_first"), F.coalesce(F.sum("orders"), F.lit(0)).cast("int").alias("_orders"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(20,2)").alias("_spent"))

    written = batch.filter((F.col("table_name") == "customers") & F.col("op").isin("I", "U"))
    contact = CH.latest_changes(written, "customer_id", CONTACT).select(
        "customer_id", F.col("seq").alias("_seq"), *(F.col(c).alias(f"_{c}") for c in CONTACT))
    named = contact.select("customer_id").union(changed).distinct()
    if first:
        known = DM.dim_customer(customers, as_of).withColumn("contact_seq", F.lit(-1).cast("long"))
        known = known.withColumn("customer_segment", F.coalesce("customer_segment", F.lit("One-time")))
        named = named.union(known.select("customer_id")).distinct()
    else:
        known = store.read("dim_customer", segs).join(named, "customer_id", "left_semi")
    row = known.join(contact, "customer_id", "full").join(totals, "customer_id", "left")
    newer = F.coalesce(F.col("_seq") > F.coalesce("contact_seq", F.lit(-1)), F.lit(False))
    now, counted = F.lit(as_of).cast("timestamp"), F.col("_orders").isNotNull()
    orders = F.coalesce("_orders", "total_bookings", F.lit(0))
    spent = F.coalesce("_spent", "total_spent", F.lit(0)).cast("decimal(20,2)")
    rows = row.select(
        F.coalesce("customer_key", "customer_id").alias("customer_key"), "customer_id",
        *(F.when(newer, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in CONTACT),
        F.when(counted, F.col("_first")).otherwise(F.col("first_booking_date")).alias("first_booking_date"),
        orders.alias("total_bookings"), spent.alias("total_spent"),
        F.when(F.col("customer_id") == -1, F.col("customer_segment")).otherwise(CU.segment(spent, orders)).alias("customer_segment"),
        F.coalesce("created_at", now).alias("created_at"), F.when(newer | counted, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(newer, F.col("_seq")).otherwise(F.col("contact_seq")).alias("contact_seq"),
    )
    return {"customer_days": Upsert("customer_id", changed, days), "dim_customer": Upsert("customer_id", named, rows)}
