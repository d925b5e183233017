"""Splitting the sources of successive loads into rows that stay and rows that may change."""

from __future__ import annotations

from skyledger.operators import inventory
from skyledger.sources.tables import Sources


def _sources(spark) -> Sources:
    at = "timestamp'2025-01-01 00:00:00'"
    return Sources(
        flights=spark.sql(f"SELECT 1L flight_id, 'F1' flight_number, 'A' origin, 'B' destination, {at} departure_time, {at} arrival_time"),
        seats=spark.createDataFrame(
            [(n, 1, f"{n}A", "ECONOMY", True) for n in range(1, 8)],
            "seat_id long, flight_id long, seat_number string, seat_class string, is_available boolean"),
        customers=spark.createDataFrame([(n, f"c{n}", None, None) for n in (1, 2, 3)],
                                        "customer_id long, full_name string, email string, phone string"),
        bookings=spark.createDataFrame(
            [(1, 1, "CONFIRMED"), (2, 1, "CONFIRMED"), (3, 2, "CONFIRMED"), (4, 3, "CANCELLED"), (5, None, "CONFIRMED")],
            "booking_id long, customer_id long, status string"),
        booking_items=spark.createDataFrame(
            [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 4), (5, 5, 5), (6, None, 6)],
            "booking_item_id long, booking_id long, seat_id long"),
    )


def test_bookings_change_with_their_items_and_customers(spark):
    feeds = {
        "customers": spark.createDataFrame([(2,)], "customer_id long"),
        "bookings": spark.createDataFrame([(9,)], "booking_id long"),
        "booking_items": spark.createDataFrame([(2, None, None), (7, 9, 7)], "booking_item_id long, booking_id long, seat_id long"),
    }
    steady, changing = inventory.steady_and_changing(_sources(spark), feeds)

    def ids(part: Sources, table: str) -> list:
        return sorted(r[0] for r in getattr(part, table).collect())

    assert (ids(steady, "customers"), ids(changing, "customers")) == ([1, 3], [2])
    assert (ids(steady, "bookings"), ids(changing, "bookings")) == ([1, 4, 5], [2, 3])
    assert (ids(steady, "booking_items"), ids(changing, "booking_items")) == ([1, 4, 5], [2, 3, 6])
    assert (ids(steady, "seats"), ids(changing, "seats")) == ([1, 4, 5], [2, 3, 6, 7])
    free = {r.seat_id: r.is_available for part in (steady, changing) for r in part.seats.collect()}
    assert free == {1: False, 2: True, 3: True, 4: True, 5: False, 6: True, 7: True}
    assert steady.seats.columns == _sources(spark).seats.columns
