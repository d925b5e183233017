"""Runnable jobs: each reads the operational tables from a location and returns one result.

Every job takes ``(spark, location)`` where ``location`` holds one Parquet
dataset per table (``flights.parquet``, ``seats.parquet``, ...). Optional
keyword parameters carry the report parameters; ``as_of`` replaces the
clock, so a job rerun on the same input gives the same answer.

The default ``as_of`` is the moment the operational snapshot was taken
(the booking system's tables are a snapshot at 2025-12-01 12:00 UTC, and
the change feeds and request log follow it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import session
from skyledger.operators import facts as FX
from skyledger.operators import inventory as INV
from skyledger.plans import analyses as AN
from skyledger.plans import lookups as LK
from skyledger.plans import reports as RP
from skyledger.sources import tables as TB

SNAPSHOT_AS_OF = "2025-12-01 12:00:00"
SNAPSHOT_DAY = "2025-12-01"


def open_sources(spark: SparkSession, location: str) -> TB.Sources:
    """Applies the session settings and opens the operational tables at ``location``."""
    session.configure(spark)
    return TB.read_sources(spark, location)


def open_facts(spark: SparkSession, location: str) -> tuple[TB.Sources, DataFrame]:
    """The operational tables and the booking fact view over them."""
    src = open_sources(spark, location)
    return src, FX.booking_facts(src)


# ---- served reports -------------------------------------------------------------------------

def revenue_by_route(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """Top routes by gross booking revenue with orders, mean seat price and net revenue."""
    return RP.revenue_by_route(open_facts(spark, location)[1], limit)


def revenue_by_route_unrounded(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """As revenue_by_route with the mean seat price kept to 6 places."""
    return RP.revenue_by_route(open_facts(spark, location)[1], limit, mean_scale=6)


def revenue_by_class(spark: SparkSession, location: str) -> DataFrame:
    """Active booked seats and revenue per seat class."""
    return RP.revenue_by_class(open_facts(spark, location)[1])


def revenue_by_class_unrounded(spark: SparkSession, location: str) -> DataFrame:
    """As revenue_by_class with the mean price kept to 6 places."""
    return RP.revenue_by_class(open_facts(spark, location)[1], mean_scale=6)


def monthly_revenue(spark: SparkSession, location: str, year: int = 2025) -> DataFrame:
    """Orders, revenue and cancellation rate by value for all twelve months of ``year``."""
    return RP.monthly_revenue(open_facts(spark, location)[1], year, fill=True)


def monthly_revenue_with_sales(spark: SparkSession, location: str, year: int = 2025) -> DataFrame:
    """As monthly_revenue, only months that have bookings."""
    return RP.monthly_revenue(open_facts(spark, location)[1], year, fill=False)


def lead_time_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Share of active booked seats per lead-time bucket."""
    return RP.lead_time_distribution(open_facts(spark, location)[1])


def peak_booking_hours(spark: SparkSession, location: str) -> DataFrame:
    """Active booked seats, revenue and share per hour of booking."""
    return RP.peak_booking_hours(open_facts(spark, location)[1])


def booking_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Weekday versus weekend bookings."""
    return RP.booking_patterns(open_facts(spark, location)[1])


def booking_patterns_unrounded(spark: SparkSession, location: str) -> DataFrame:
    """Weekday versus weekend bookings with a 6-place mean price."""
    return RP.booking_patterns(open_facts(spark, location)[1], mean_scale=6)


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Measures per customer segment, every customer counted."""
    src, facts = open_facts(spark, location)
    return RP.customer_segments(src.customers, facts)


def top_customers(spark: SparkSession, location: str, limit: int = 20) -> DataFrame:
    """Customers with the highest active spend."""
    src, facts = open_facts(spark, location)
    return RP.top_customers(src.customers, facts, limit)


def seat_utilization(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Today's inventory per seat class."""
    return RP.seat_utilization(INV.inventory_snapshot(open_sources(spark, location), as_of))


def cancellation_rate(spark: SparkSession, location: str, more_than: int = 5) -> DataFrame:
    """Cancelled share of booked seats per route above a volume threshold."""
    return RP.cancellation_rate(open_facts(spark, location)[1], more_than)


def cancellation_rate_busy_routes(spark: SparkSession, location: str) -> DataFrame:
    """Cancelled share of booked seats on routes with more than ten booked seats."""
    return RP.cancellation_rate(open_facts(spark, location)[1], 10)


def load_factor(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF, limit: int = 20) -> DataFrame:
    """Earliest upcoming flights in today's inventory with their load factor."""
    inv = INV.inventory_snapshot(open_sources(spark, location), as_of)
    return RP.load_factor(inv, as_of[:10], limit)


def top_routes(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """Routes with the most flights, with active orders and revenue."""
    src, facts = open_facts(spark, location)
    return RP.top_routes(src.flights, facts, limit)


def dashboard_summary(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """One-row dashboard."""
    src, facts = open_facts(spark, location)
    return RP.dashboard_summary(src.customers, facts, INV.inventory_snapshot(src, as_of))


def flight_occupancy(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Booked and free seats per flight number and route in the latest snapshot."""
    return RP.flight_occupancy(INV.inventory_snapshot(open_sources(spark, location), as_of))


# ---- analyses -------------------------------------------------------------------------------

def daily_revenue_moving_avg(spark: SparkSession, location: str, today: str = SNAPSHOT_DAY,
                             days: int = 30) -> DataFrame:
    """Active revenue per booking day with a 7-row moving average."""
    return AN.daily_revenue_moving_avg(open_facts(spark, location)[1], today, days)


def booking_velocity(spark: SparkSession, location: str, flight_number: str | None = None) -> DataFrame:
    """Running count of active booked seats per flight from the longest lead down."""
    return AN.booking_velocity(open_facts(spark, location)[1], flight_number)


def repeat_customer_rate(spark: SparkSession, location: str) -> DataFrame:
    """Buying customers by number of active orders."""
    return AN.repeat_customer_rate(open_facts(spark, location)[1])


def load_factor_from_bookings(spark: SparkSession, location: str, today: str = SNAPSHOT_DAY) -> DataFrame:
    """Load factor of upcoming flights from active booked seats."""
    src, facts = open_facts(spark, location)
    return AN.load_factor_from_bookings(src.flights, src.seats, facts, today)


def class_utilization_trend(spark: SparkSession, location: str, today: str = SNAPSHOT_DAY,
                            days: int = 90) -> DataFrame:
    """Active seats and revenue per departure day and class."""
    return AN.class_utilization_trend(open_facts(spark, location)[1], today, days)


def booking_curve(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Today's inventory by days until departure."""
    return AN.booking_curve(INV.inventory_snapshot(open_sources(spark, location), as_of))


def rasm_by_route(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per seat-kilometre by route."""
    return AN.rasm_by_route(open_facts(spark, location)[1])


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Customer cohorts by month of first active booking."""
    return AN.cohort_retention(open_facts(spark, location)[1])


def peak_travel_days(spark: SparkSession, location: str, today: str = SNAPSHOT_DAY, limit: int = 20) -> DataFrame:
    """Upcoming departure days ranked by active orders."""
    return AN.peak_travel_days(open_facts(spark, location)[1], today, limit)


def buyer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Segment measures over buying customers only."""
    src, facts = open_facts(spark, location)
    return AN.buyer_segments(src.customers, facts)


def top_buyers(spark: SparkSession, location: str, limit: int = 20) -> DataFrame:
    """Buying customers with the highest active spend."""
    src, facts = open_facts(spark, location)
    return AN.top_buyers(src.customers, facts, limit)


def route_seasonality(spark: SparkSession, location: str) -> DataFrame:
    """Active revenue by route code and month name."""
    return AN.route_seasonality(open_facts(spark, location)[1])


def load_factor_fixed_capacity(spark: SparkSession, location: str, capacity: int = 10) -> DataFrame:
    """Distinct active seats per flight number over a fixed capacity."""
    src, facts = open_facts(spark, location)
    return AN.load_factor_fixed_capacity(src.flights, facts, capacity)


def customer_lifetime_value(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """Name-and-email pairs with the highest active spend."""
    src, facts = open_facts(spark, location)
    return AN.customer_lifetime_value(src.customers, facts, limit)


def net_revenue_by_route(spark: SparkSession, location: str) -> DataFrame:
    """Active revenue per route."""
    return AN.net_revenue_by_route(open_facts(spark, location)[1])


def bookings_by_weekday(spark: SparkSession, location: str) -> DataFrame:
    """Booked seats and mean price per weekday of booking."""
    return AN.bookings_by_weekday(open_facts(spark, location)[1])


def segment_profile(spark: SparkSession, location: str) -> DataFrame:
    """Customers, mean orders and mean spend per segment."""
    src, facts = open_facts(spark, location)
    return AN.segment_profile(src.customers, facts)


def segment_value_per_customer(spark: SparkSession, location: str) -> DataFrame:
    """Orders and revenue per customer of each segment."""
    return AN.segment_value_per_customer(customer_segments(spark, location))


def occupancy_alerts(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF,
                     threshold: int = 80) -> DataFrame:
    """Latest-snapshot occupancy per flight label, flagged above a threshold."""
    return AN.occupancy_alerts(flight_occupancy(spark, location, as_of), threshold)


def route_volume_index(spark: SparkSession, location: str) -> DataFrame:
    """Flights of each top route relative to the busiest."""
    return AN.route_volume_index(top_routes(spark, location))


# ---- operational lookups --------------------------------------------------------------------

def list_flights(spark: SparkSession, location: str) -> DataFrame:
    """Every flight by id."""
    return LK.list_flights(open_sources(spark, location).flights)


def flight_details(spark: SparkSession, location: str) -> DataFrame:
    """Details of every flight named in the booking requests."""
    src = open_sources(spark, location)
    return LK.flight_details(src.flights, TB.read_requests(spark, location))


def available_seats(spark: SparkSession, location: str) -> DataFrame:
    """Free seats of every flight at the class fare."""
    return LK.available_seats(open_sources(spark, location).seats)


def seat_map(spark: SparkSession, location: str) -> DataFrame:
    """All seats of every flight in natural order."""
    return LK.seat_map(open_sources(spark, location).seats)


def upcoming_flights(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Flights departing after ``as_of``."""
    return LK.upcoming_flights(open_sources(spark, location).flights, as_of)


def seat_availability_by_class(spark: SparkSession, location: str) -> DataFrame:
    """Available and total seats per flight and class."""
    src = open_sources(spark, location)
    return LK.seat_availability_by_class(src.flights, src.seats)


def recent_bookings(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """Newest bookings."""
    src = open_sources(spark, location)
    return LK.recent_bookings(src.bookings, src.customers, src.flights, limit)


def recent_booking_seats(spark: SparkSession, location: str, limit: int = 20) -> DataFrame:
    """Newest booked seats."""
    src = open_sources(spark, location)
    return LK.recent_booking_seats(src.booking_items, src.bookings, src.customers, src.flights, src.seats, limit)


def live_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """Occupancy per flight from the live seat table."""
    src = open_sources(spark, location)
    return LK.live_occupancy(src.flights, src.seats)


def daily_confirmed_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Confirmed bookings per day with the totals callers sent."""
    return LK.daily_confirmed_revenue(open_sources(spark, location).bookings)


def booking_status_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bookings per status."""
    return LK.booking_status_counts(open_sources(spark, location).bookings)


def routes_by_flight_count(spark: SparkSession, location: str, limit: int = 5) -> DataFrame:
    """Routes with the most flights."""
    return LK.routes_by_flight_count(open_sources(spark, location).flights, limit)


def inventory_totals(spark: SparkSession, location: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """One row of today's inventory totals."""
    return LK.inventory_totals(INV.inventory_snapshot(open_sources(spark, location), as_of))


TRAVEL_DESK_EMAIL = "desk@larkspur-travel.example"


def find_customer(spark: SparkSession, location: str, email: str = TRAVEL_DESK_EMAIL) -> DataFrame:
    """Customers by exact email (by default the travel desk's address)."""
    return LK.find_customer(open_sources(spark, location).customers, email)


def quote_requests(spark: SparkSession, location: str) -> DataFrame:
    """Quotes for every booking request at the class fares of its free seats."""
    src = open_sources(spark, location)
    return LK.quote_requests(src.seats, TB.read_requests(spark, location))


# ---- load-test request log ------------------------------------------------------------------

def request_log_summary(spark: SparkSession, location: str) -> DataFrame:
    """Requests, failures, error rate, mean response time and error band of a load test."""
    from skyledger.plans import requestlog as RL

    session.configure(spark)
    return RL.request_log_summary(TB.read_request_log(spark, location))


def request_stats_by_label(spark: SparkSession, location: str) -> DataFrame:
    """Per-label samples, errors, latency statistics with exact percentiles, and throughput."""
    from skyledger.plans import requestlog as RL

    session.configure(spark)
    return RL.request_stats_by_label(TB.read_request_log(spark, location))


def request_latency_percentiles_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate latency percentiles per label and overall."""
    from skyledger.plans import requestlog as RL

    session.configure(spark)
    return RL.request_latency_percentiles_approx(TB.read_request_log(spark, location))
