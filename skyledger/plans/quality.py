"""Data quality checks, source validation and reconciliation.

Checks return small DataFrames of counts. In a warehouse load they are
warnings only and never stop the load. The constraint audit and the
validating source load restate the operational tables' declared rules
(keys, unique, not-null, value sets, lengths and references) as one
aggregation pass per rule family: ``count_if`` for row rules, a grouped
count for uniqueness and anti joins for references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import columns as C
from skyledger.sources import schemas
from skyledger.sources.store import Segment, TableStore
from skyledger.sources.tables import Sources, stored_rows


def _issue(df: DataFrame, issue: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("issue_count")).select(
        F.lit(issue).alias("issue_type"), "issue_count"
    )


def orphan_facts(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Facts whose customer has no row in the customer dimension."""
    return _issue(facts.join(dim_customer.select("customer_id"), "customer_id", "left_anti"), "orphan_facts")


def missing_date_keys(facts: DataFrame, start: str = C.CALENDAR_START, end: str = C.CALENDAR_END) -> DataFrame:
    """Facts whose booking date falls outside the calendar dimension's range."""
    d = F.to_date("booked_at")
    return _issue(facts.filter(~C.in_calendar(d, start, end) | d.isNull()), "missing_date_keys")


def negative_lead_times(facts: DataFrame) -> DataFrame:
    """Facts booked at least one whole day after their flight departed."""
    return _issue(facts.filter(F.col("booking_to_departure_days") < 0), "negative_lead_times")


def orphan_items(src: Sources) -> DataFrame:
    """Source items that cannot become facts: missing booking, NULL or unknown customer, or missing seat."""
    bookings = src.bookings.select("booking_id", "customer_id")
    known = src.customers.select("customer_id").withColumn("_known", F.lit(True))
    seats = src.seats.select("seat_id").withColumn("_seat", F.lit(True))
    j = (
        src.booking_items.select("booking_item_id", "booking_id", "seat_id")
        .join(bookings.withColumn("_booking", F.lit(True)), "booking_id", "left")
        .join(known, "customer_id", "left")
        .join(seats, "seat_id", "left")
    )
    bad = F.col("_booking").isNull() | F.col("customer_id").isNull() | F.col("_known").isNull() | F.col("_seat").isNull()
    return _issue(j.filter(bad), "orphan_items")


def warehouse_warnings(store: TableStore, segs: list[Segment]) -> dict[str, int]:
    """The three load-time checks over a warehouse commit, as counts."""
    facts = store.read("fact_bookings", segs)
    dims = store.read("dim_customer", segs)
    checks = orphan_facts(facts, dims).unionByName(missing_date_keys(facts)).unionByName(negative_lead_times(facts))
    return {r.issue_type: r.issue_count for r in checks.collect()}


# ---- declared rules of the operational tables ------------------------------------------------

REQUIRED = {
    "flights": ["flight_id", "flight_number", "origin", "destination", "departure_time", "arrival_time"],
    "seats": ["seat_id", "flight_id", "seat_number", "seat_class", "price", "is_available"],
    "customers": ["customer_id", "full_name"],
    "bookings": ["booking_id", "booking_reference", "flight_id", "total_price", "booked_at", "status"],
    "booking_items": ["booking_item_id", "booking_id", "seat_id", "price"],
}

# Unique column sets other than the primary key: (rule name, columns).
UNIQUE = {
    "flights": [("unique_schedule", ["flight_number", "origin", "destination", "departure_time"])],
    "seats": [("unique_seat", ["flight_id", "seat_number"])],
    "customers": [("unique_email", ["email"])],
    "bookings": [],
    "booking_items": [("unique_item", ["booking_id", "seat_id"])],
}

# Value rules: (rule name, builder of a predicate that is true for a violating row).
VALUE_RULES = {
    "flights": [("length_flight_number", lambda: F.length("flight_number") > 10)],
    "seats": [
        ("length_seat_number", lambda: F.length("seat_number") > 5),
        ("enum_seat_class", lambda: ~F.col("seat_class").isin("ECONOMY", "BUSINESS")),
    ],
    "customers": [],
    "bookings": [("enum_status", lambda: ~F.col("status").isin("CONFIRMED", "CANCELLED"))],
    "booking_items": [],
}

# References: (rule name, column, parent table, parent key).
REFERENCES = {
    "flights": [],
    "seats": [("fk_flight", "flight_id", "flights", "flight_id")],
    "customers": [],
    "bookings": [
        ("fk_customer", "customer_id", "customers", "customer_id"),
        ("fk_flight", "flight_id", "flights", "flight_id"),
    ],
    "booking_items": [
        ("fk_booking", "booking_id", "bookings", "booking_id"),
        ("fk_seat", "seat_id", "seats", "seat_id"),
    ],
}


def rule_flags(src: Sources) -> dict[str, DataFrame]:
    """Each table with one boolean column per rule, true where the row breaks the rule.

    Values that repeat and references that lead nowhere are found from their columns alone and stored. They are
    few as a rule, so they can be sent to the tables, whose whole rows needn't be shuffled. Every copy of a repeated
    value is flagged; NULL passes unique and reference rules.
    """
    out = {}
    for table in schemas.SOURCE_SCHEMAS:
        df = getattr(src, table)
        key = schemas.KEYS[table]
        flagged = df
        groups = [("primary_key", [key]), *UNIQUE[table]]
        for rule, cols in groups:
            repeated = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).groupBy(
                *cols
            ).agg((F.count(F.lit(1)) > 1).alias(f"_dup_{rule}")).filter(f"_dup_{rule}")
            flagged = flagged.join(stored_rows(repeated, "repeated_values"), cols, "left")
        for rule, col, parent, pkey in REFERENCES[table]:
            keys = getattr(src, parent).select(F.col(pkey).alias(col))
            missing = df.select(col).filter(F.col(col).isNotNull()).distinct().join(keys, col, "left_anti")
            flagged = flagged.join(stored_rows(missing.withColumn(f"_ref_{rule}", F.lit(True)), "missing_keys"), col, "left")
        required = REQUIRED[table]
        exprs = {
            "primary_key": F.col(key).isNull() | F.coalesce(F.col("_dup_primary_key"), F.lit(False)),
            "not_null": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]),
        }
        for rule, _ in UNIQUE[table]:
            exprs[rule] = F.coalesce(F.col(f"_dup_{rule}"), F.lit(False))
        for rule, pred in VALUE_RULES[table]:
            exprs[rule] = F.coalesce(pred(), F.lit(False))
        for rule, col, _, _ in REFERENCES[table]:
            exprs[rule] = F.col(f"_ref_{rule}").isNotNull()
        out[table] = flagged.select(*df.columns, *[e.alias(f"rule_{r}") for r, e in exprs.items()])
    return out


def constraint_audit(src: Sources) -> DataFrame:
    """Violations per (table, rule), zero counts included."""
    parts = []
    for table, df in rule_flags(src).items():
        rules = [c for c in df.columns if c.startswith("rule_")]
        counts = df.agg(*[F.sum(F.col(r).cast("long")).alias(r) for r in rules])
        stacked = counts.select(
            F.explode(F.array(*[
                F.struct(F.lit(r[len("rule_"):]).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
                for r in rules
            ])).alias("x")
        ).select(F.lit(table).alias("table_name"), "x.rule", "x.violations")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)


def validate_sources(src: Sources) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Splits every table into (valid rows, rejected rows with the rules they break)."""
    out = {}
    for table, df in rule_flags(src).items():
        rules = [c for c in df.columns if c.startswith("rule_")]
        broken = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r[len("rule_"):])) for r in rules]))
        tagged = df.withColumn("broken_rules", broken)
        base = [c for c in df.columns if not c.startswith("rule_")]
        valid = tagged.filter(F.size("broken_rules") == 0).select(*base)
        rejected = tagged.filter(F.size("broken_rules") > 0).select(*base, "broken_rules")
        out[table] = (valid, rejected)
    return out


def reconcile(source: DataFrame, copy: DataFrame, key: str, table_name: str) -> DataFrame:
    """Row counts of a table and its copy, and keys missing from, extra in or changed in the copy."""
    cols = [c for c in source.columns if c != key]
    s = source.select(key, F.struct(*cols).alias("s"), F.lit(True).alias("in_s"))
    c = copy.select(key, F.struct(*cols).alias("c"), F.lit(True).alias("in_c"))
    j = s.join(c, key, "full")
    both = F.col("in_s").isNotNull() & F.col("in_c").isNotNull()
    changed = both & ~F.col("s").eqNullSafe(F.col("c"))
    agg = j.agg(
        F.count(F.col("in_s")).cast("long").alias("source_rows"),
        F.count(F.col("in_c")).cast("long").alias("copy_rows"),
        F.count(F.when(F.col("in_c").isNull(), 1)).cast("long").alias("missing_keys"),
        F.count(F.when(F.col("in_s").isNull(), 1)).cast("long").alias("extra_keys"),
        F.count(F.when(changed, 1)).cast("long").alias("changed_keys"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "source_rows", "copy_rows", "missing_keys", "extra_keys", "changed_keys",
        ((F.col("missing_keys") == 0) & (F.col("extra_keys") == 0) & (F.col("changed_keys") == 0)).alias("in_sync"),
    )


def seat_sale_audit(seats: DataFrame, bookings: DataFrame, items: DataFrame) -> DataFrame:
    """Seats sold to more than one confirmed booking, and seats whose stored flag disagrees with the bookings."""
    confirmed = bookings.filter(F.col("status") == "CONFIRMED").select("booking_id")
    sold = items.join(confirmed, "booking_id", "left_semi").select("seat_id", "booking_id").distinct()
    held = seats.join(sold.groupBy("seat_id").agg(F.count("*").alias("n")), "seat_id", "left")
    n = F.coalesce("n", F.lit(0))
    return held.select(
        "seat_id", "flight_id", "seat_number", "is_available", n.alias("confirmed_bookings"), (n > 1).alias("double_sold"),
        (F.col("is_available") == (n > 0)).alias("wrong_flag"),
    ).filter("double_sold OR wrong_flag")


def booking_total_audit(bookings: DataFrame, items: DataFrame) -> DataFrame:
    """Bookings whose total, stored as the caller sent it, differs from the sum of their item prices."""
    sums = items.groupBy("booking_id").agg(F.sum("price").alias("sum"))
    total = F.coalesce("sum", F.lit(0)).cast("decimal(20,2)")
    return bookings.join(sums, "booking_id", "left").select(
        "booking_id", "customer_id", "status", "total_price", total.alias("items_total"),
        (F.col("total_price") - total).cast("decimal(20,2)").alias("difference"),
    ).filter("difference != 0")


def load_status(metadata: DataFrame, failed_only: bool = False) -> DataFrame:
    """Load records, newest first, or only the failed ones."""
    m = metadata.filter(F.col("status") == "FAILED") if failed_only else metadata
    return m.orderBy(F.desc("last_etl_timestamp"), "table_name")
