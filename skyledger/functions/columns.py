"""Column expressions shared by the warehouse loads and the reports.

Every helper returns a JVM-side ``Column`` so that it stays inside
whole-stage code generation. Money stays decimal end to end; ratios are
computed in decimal arithmetic and rounded half away from zero, which is
what Spark's ``round`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed fares the booking rules charge per seat class; the stored list
# price of a seat is never used for a booking.
BUSINESS_FARE = "10000.00"
ECONOMY_FARE = "5000.00"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# Calendar bounds of the date dimension.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    47 hours gives 1, minus 36 hours gives -1. Computed on epoch
    microseconds, so it does not depend on the session time zone.
    """
    diff = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    return trunc_div(diff, MICROS_PER_DAY).cast("int")


def trunc_div(numerator: Column, denominator: int) -> Column:
    """Integral division of a long by a positive constant, truncating toward zero."""
    mag = F.abs(numerator)
    whole = ((mag - F.pmod(mag, F.lit(denominator))) / F.lit(denominator)).cast("long")
    return F.when(numerator < 0, -whole).otherwise(whole)


def minutes_rounded(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end``, rounded half away from zero (90 min 30 s gives 91)."""
    diff = (F.unix_micros(col_(end)) - F.unix_micros(col_(start))).cast("decimal(20,0)")
    return F.round(diff / F.lit(MICROS_PER_MINUTE).cast("decimal(20,0)"), 0).cast("int")


def date_key(ts: str | Column) -> Column:
    """yyyyMMdd integer of the calendar date of an instant in the session zone (UTC)."""
    d = F.to_date(col_(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(col_(d)) + 1).cast("int")


def is_weekend(d: str | Column) -> Column:
    return F.weekday(col_(d)) >= 5


def in_calendar(d: str | Column, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    return col_(d).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def route_code(origin: str | Column, destination: str | Column) -> Column:
    """First three characters of each city joined by '-'; codes may collide."""
    return F.concat(F.substring(col_(origin), 1, 3), F.lit("-"), F.substring(col_(destination), 1, 3))


def class_fare(seat_class: str | Column, business: str = BUSINESS_FARE, economy: str = ECONOMY_FARE) -> Column:
    """The fare charged for a seat class: BUSINESS pays the business fare, any other class economy."""
    return F.when(col_(seat_class) == "BUSINESS", F.lit(business).cast("decimal(10,2)")).otherwise(
        F.lit(economy).cast("decimal(10,2)")
    )


def pct(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """numerator * 100 / denominator in exact decimal arithmetic, rounded half-up.

    NULL when the denominator is 0 or NULL.
    """
    # decimal(22,2) / decimal(20,2) keeps 16 fractional digits before rounding.
    n = (col_(numerator).cast("decimal(20,2)") * F.lit(100)).cast("decimal(22,2)")
    d = col_(denominator).cast("decimal(20,2)")
    return F.round(F.try_divide(n, d), scale).cast(f"decimal(10,{scale})")


def exact_mean(total: str | Column, count: str | Column, scale: int = 2, precision: int = 20) -> Column:
    """Exact decimal mean ``total / count`` rounded half-up to ``scale`` places."""
    # decimal(20,2) / decimal(20,0) keeps 20 fractional digits before rounding.
    q = F.try_divide(col_(total).cast("decimal(20,2)"), col_(count).cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def money_sum(c: str | Column) -> Column:
    return F.sum(col_(c)).cast("decimal(20,2)")


def zero_money() -> Column:
    return F.lit("0.00").cast("decimal(20,2)")


def month_name(d: str | Column) -> Column:
    """English month name, not padded."""
    return F.date_format(col_(d), "MMMM")


def day_name(d: str | Column) -> Column:
    """English day name, not padded."""
    return F.date_format(col_(d), "EEEE")
