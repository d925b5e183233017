"""Typed scans of the operational tables, feeds, request table and request log.

A ``Sources`` value bundles the five operational tables. Everything is read
with a declared schema from a location holding one Parquet dataset per
table (``<location>/<table>.parquet``); CSV and JSON are accepted for the
load-test log and for exported sources.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from skyledger import session
from skyledger.sources import schemas


@dataclass(frozen=True)
class Sources:
    """The five operational tables of the booking system."""

    flights: DataFrame
    seats: DataFrame
    customers: DataFrame
    bookings: DataFrame
    booking_items: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Sources":
        return replace(self, **tables)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one table with its declared schema."""
    schema = {**schemas.SOURCE_SCHEMAS, **schemas.FEED_SCHEMAS,
              "booking_requests": schemas.BOOKING_REQUESTS,
              "request_log": schemas.REQUEST_LOG}[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(location, name))
    if fmt == "csv":
        return reader.option("header", True).csv(f"{location.rstrip('/')}/{name}.csv")
    if fmt == "json":
        return reader.json(f"{location.rstrip('/')}/{name}.json")
    raise ValueError(f"unsupported format {fmt!r}")


def read_sources(spark: SparkSession, location: str, fmt: str = "parquet") -> Sources:
    """Typed scan of the five operational tables."""
    return Sources(**{name: read_table(spark, location, name, fmt) for name in schemas.SOURCE_SCHEMAS})


def stored_sources(src: Sources, folder: str) -> Sources:
    """Writes the operational tables to the new ``folder`` and returns them as read from there."""
    for name in schemas.SOURCE_SCHEMAS:
        getattr(src, name).write.parquet(table_path(folder, name))
    return read_sources(src.flights.sparkSession, folder)


def stored_rows(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Writes ``df`` to a new shared folder and reads it from there, so that joins are planned by its real size."""
    folder = session.run_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_requests(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "booking_requests")


def read_feed(spark: SparkSession, location: str, name: str) -> DataFrame:
    return read_table(spark, location, name)


def read_request_log(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, location, "request_log", fmt)
