"""Declared schemas of the operational tables, their change feeds and the logs.

Reads always pass these schemas, so nothing is inferred and a file with a
drifting type fails loudly instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _TS = T.LongType(), T.StringType(), T.TimestampType()
_MONEY = T.DecimalType(10, 2)

FLIGHTS = T.StructType([
    T.StructField("flight_id", _L),
    T.StructField("flight_number", _S),
    T.StructField("origin", _S),
    T.StructField("destination", _S),
    T.StructField("departure_time", _TS),
    T.StructField("arrival_time", _TS),
])

SEATS = T.StructType([
    T.StructField("seat_id", _L),
    T.StructField("flight_id", _L),
    T.StructField("seat_number", _S),
    T.StructField("seat_class", _S),
    T.StructField("price", _MONEY),
    T.StructField("is_available", T.BooleanType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", _L),
    T.StructField("full_name", _S),
    T.StructField("email", _S),
    T.StructField("phone", _S),
])

BOOKINGS = T.StructType([
    T.StructField("booking_id", _L),
    T.StructField("booking_reference", _S),
    T.StructField("customer_id", _L),
    T.StructField("flight_id", _L),
    T.StructField("total_price", _MONEY),
    T.StructField("booked_at", _TS),
    T.StructField("status", _S),
])

BOOKING_ITEMS = T.StructType([
    T.StructField("booking_item_id", _L),
    T.StructField("booking_id", _L),
    T.StructField("seat_id", _L),
    T.StructField("price", _MONEY),
])

_CHANGE_HEAD = [
    T.StructField("seq", _L),
    T.StructField("op", _S),
    T.StructField("committed_at", _TS),
]

BOOKING_CHANGES = T.StructType(_CHANGE_HEAD + list(BOOKINGS.fields))
ITEM_CHANGES = T.StructType(_CHANGE_HEAD + list(BOOKING_ITEMS.fields))
CUSTOMER_CHANGES = T.StructType(_CHANGE_HEAD + list(CUSTOMERS.fields))

BOOKING_REQUESTS = T.StructType([
    T.StructField("request_id", _L),
    T.StructField("requested_at", _TS),
    T.StructField("action", _S),
    T.StructField("customer_id", _L),
    T.StructField("flight_id", _L),
    T.StructField("seat_numbers", T.ArrayType(_S)),
    T.StructField("total_price", _MONEY),
    T.StructField("booking_id", _L),
])

REQUEST_LOG = T.StructType([
    T.StructField("timeStamp", _L),
    T.StructField("elapsed", T.IntegerType()),
    T.StructField("label", _S),
    T.StructField("responseCode", _S),
    T.StructField("responseMessage", _S),
    T.StructField("threadName", _S),
    T.StructField("dataType", _S),
    T.StructField("success", T.BooleanType()),
    T.StructField("failureMessage", _S),
    T.StructField("bytes", _L),
    T.StructField("sentBytes", _L),
    T.StructField("grpThreads", T.IntegerType()),
    T.StructField("allThreads", T.IntegerType()),
    T.StructField("URL", _S),
    T.StructField("Latency", T.IntegerType()),
    T.StructField("IdleTime", T.IntegerType()),
    T.StructField("Connect", T.IntegerType()),
])

SOURCE_SCHEMAS = {
    "flights": FLIGHTS,
    "seats": SEATS,
    "customers": CUSTOMERS,
    "bookings": BOOKINGS,
    "booking_items": BOOKING_ITEMS,
}

FEED_SCHEMAS = {
    "booking_changes": BOOKING_CHANGES,
    "item_changes": ITEM_CHANGES,
    "customer_changes": CUSTOMER_CHANGES,
}

# Primary key (first column) of each operational table and of each feed's rows.
KEYS = {
    "flights": "flight_id",
    "seats": "seat_id",
    "customers": "customer_id",
    "bookings": "booking_id",
    "booking_items": "booking_item_id",
    "booking_changes": "booking_id",
    "item_changes": "booking_item_id",
    "customer_changes": "customer_id",
}
