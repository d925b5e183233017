"""Hand-computed cases for the shared column rules: lead days, buckets, segments, seat parsing, rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from skyledger.functions import columns as C
from skyledger.operators import customers as CU
from skyledger.operators import dimensions as DM
from skyledger.plans import reports as RP


def test_whole_days_truncate_toward_zero(spark):
    rows = [("2025-12-01 00:00:00", "2025-12-02 23:00:00"), ("2025-12-01 00:00:00", "2025-12-03 00:00:00"),
            ("2025-12-02 23:00:00", "2025-12-02 00:00:00"), ("2025-12-03 12:00:00", "2025-12-02 00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        C.whole_days(F.col("a").cast("timestamp"), F.col("b").cast("timestamp")).alias("d"))
    assert [r.d for r in df.collect()] == [1, 2, 0, -1]


def test_lead_time_buckets(spark):
    df = spark.createDataFrame([(-1,), (1,), (2,), (30,), (31,)], "d int").select(
        RP.lead_time_bucket(F.col("d")).alias("b"))
    assert [r.b for r in df.collect()] == ["0-1 days", "0-1 days", "2-3 days", "15-30 days", "30+ days"]


def test_segment_rules(spark):
    df = spark.createDataFrame([(50000, 1), (10, 5), (10, 2), (0, 0)], "spent int, orders int")
    live = [r.s for r in df.select(CU.segment(F.col("spent"), F.col("orders")).alias("s")).collect()]
    first = [r.s for r in df.select(CU.segment_initial(F.col("spent"), F.col("orders")).alias("s")).collect()]
    assert live == ["VIP", "Regular", "Occasional", "One-time"]
    assert first == ["One-time", "One-time", "One-time", "One-time"]


def test_seat_parsing(spark):
    seats = spark.createDataFrame(
        [(1, 1, "12A", "ECONOMY", Decimal("1.00"), True), (2, 1, "7C", "ECONOMY", Decimal("1.00"), True),
         (3, 1, "3B", "ECONOMY", Decimal("1.00"), True), (4, 1, "XF", "ECONOMY", Decimal("1.00"), True),
         (5, 1, "12a", "ECONOMY", Decimal("1.00"), True)],
        "seat_id long, flight_id long, seat_number string, seat_class string, price decimal(10,2), is_available boolean",
    )
    got = {r.seat_number: (r.seat_row, r.is_window_seat, r.is_aisle_seat) for r in DM.dim_seat(seats).collect()}
    assert got["12A"] == (12, True, False)
    assert got["7C"] == (7, False, True)
    assert got["3B"] == (3, False, False)
    assert got["XF"] == (None, True, False)
    assert got["12a"] == (12, False, False)
    assert got["UNK"] == (0, False, False)


def test_duration_and_utc_calendar(spark):
    # Made-up flight: departs Monday 2025-12-01 07:00 at +08, i.e. Sunday 23:00 UTC.
    flights = spark.createDataFrame(
        [(1, "XX1", "A", "B", "2025-11-30 23:00:00", "2025-12-01 00:30:30")],
        "flight_id long, flight_number string, origin string, destination string, d string, a string",
    ).select("flight_id", "flight_number", "origin", "destination",
             F.col("d").cast("timestamp").alias("departure_time"), F.col("a").cast("timestamp").alias("arrival_time"))
    row = DM.dim_flight(flights).filter("flight_id = 1").first()
    assert row.flight_duration_minutes == 91
    assert (row.departure_hour, row.departure_day_of_week, row.is_weekend_flight) == (23, 7, True)


def test_percentages_round_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0)], "n long, d long").select(C.pct("n", "d").alias("p"))
    assert [r.p for r in df.collect()] == [Decimal("12.50"), Decimal("33.33"), None]
    means = spark.createDataFrame([(Decimal("10.05"), 2)], "s decimal(20,2), c long").select(
        C.exact_mean("s", "c", 2).alias("m")).first().m
    assert means == Decimal("5.03")
