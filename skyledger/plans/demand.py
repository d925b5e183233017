"""Demand that the booking system turned away, and how much of it the same flights still had room for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.operators.settlement import CONFIRMED, SEAT_UNAVAILABLE, Settlement
from skyledger.sources.tables import Sources


def seat_moves(seats: DataFrame, events: DataFrame) -> DataFrame:
    """How the number of free seats of each flight moves: ``flight_id, requested_at, request_id, move int``.

    Seats that are free at first count as moves without a request. An event that leaves a seat as it was, such as a
    cancel of a seat already free, is no move.
    """
    nobody = [F.lit(None).cast("timestamp").alias("requested_at"), F.lit(None).cast("long").alias("request_id")]
    first = seats.select("seat_id", "flight_id", *nobody, "is_available")
    later = events.join(seats.select("seat_id", "flight_id"), "seat_id").select(*first.columns)
    touched = first.join(events.select("seat_id"), "seat_id", "left_semi")
    in_order = Window.partitionBy("seat_id").orderBy(F.asc_nulls_first("requested_at"), F.asc_nulls_first("request_id"))
    free = F.col("is_available").cast("int")
    moves = touched.unionByName(later).withColumn("move", free - F.coalesce(F.lag(free).over(in_order), F.lit(0)))
    still = first.join(events.select("seat_id"), "seat_id", "left_anti").withColumn("move", free)
    return moves.unionByName(still).filter("move <> 0").select("flight_id", "requested_at", "request_id", "move")


def free_seats_at(moves: DataFrame, moments: DataFrame) -> DataFrame:
    """Free seats of a flight just before each of ``moments``: ``flight_id, seats, free_seats long``.

    ``moments`` has ``flight_id, requested_at, request_id`` and the ``seats`` asked for. Running sums are taken within an
    hour of a flight and then over its hours, so a flight that draws most requests is spread over as many tasks as it
    has hours.
    """
    line = moves.withColumn("seats", F.lit(None).cast("long")).unionByName(
        moments.select("flight_id", "requested_at", "request_id", F.lit(0).alias("move"), "seats")
    ).withColumn("hour", F.date_trunc("hour", "requested_at"))
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    hours = moves.groupBy("flight_id", F.date_trunc("hour", "requested_at").alias("hour")).agg(F.sum("move").alias("moved")).unionByName(
        moments.select("flight_id", F.date_trunc("hour", "requested_at").alias("hour")).distinct().withColumn("moved", F.lit(0).cast("long"))
    ).groupBy("flight_id", "hour").agg(F.sum("moved").alias("moved")).select(
        "flight_id", "hour",
        F.sum("moved").over(so_far.partitionBy("flight_id").orderBy(F.asc_nulls_first("hour"))).alias("before_hour"),
    )
    within = F.sum("move").over(so_far.partitionBy("flight_id", "hour").orderBy("requested_at", "request_id"))
    asked = line.filter("hour IS NOT NULL").withColumn("within_hour", within).filter("seats IS NOT NULL")
    return asked.join(hours, ["flight_id", "hour"]).select(
        "flight_id", "seats", (F.coalesce("before_hour", F.lit(0)) + F.coalesce("within_hour", F.lit(0))).alias("free_seats"))


def unmet_demand(src: Sources, requests: DataFrame, settled: Settlement) -> DataFrame:
    """Per route how many booking requests were refused for their seats, and how many of these had room elsewhere.

    A refused request had room if its flight still had as many free seats, of any class, as the request names. Such
    demand could have been served by offering other seats; the rest needs a larger plane. Requests for unknown
    flights are left out.
    """
    seats = F.size(F.array_distinct(F.array_compact(F.coalesce("seat_numbers", F.array().cast("array<string>")))))
    # Copies of a request meet under its id, with no more columns than the report needs, and its outcome joins it there.
    asked = (
        requests.filter((F.col("action") == "BOOK") & F.col("flight_id").isNotNull())
        .select("request_id", "requested_at", "flight_id", seats.cast("long").alias("seats"))
        .repartition("request_id").dropDuplicates()
        .join(settled.outcomes.select("request_id", "outcome"), "request_id").checkpoint()
    )
    refused = F.col("outcome") == SEAT_UNAVAILABLE
    room = free_seats_at(seat_moves(src.seats, settled.seat_events), asked.filter(refused & (F.col("seats") > 0)))
    by_flight = asked.groupBy("flight_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("outcome") == CONFIRMED).alias("confirmed"),
        F.count_if(refused).alias("refused"),
        F.coalesce(F.sum(F.when(refused, F.col("seats"))), F.lit(0)).alias("refused_seats"),
    )
    with_room = room.groupBy("flight_id").agg(F.count_if(F.col("free_seats") >= F.col("seats")).alias("refused_with_room"))
    counts = ["requests", "confirmed", "refused", "refused_seats", "refused_with_room"]
    return by_flight.join(with_room, "flight_id", "left").join(
        src.flights.select("flight_id", "origin", "destination"), "flight_id",
    ).groupBy("origin", "destination").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
