"""Settling booking and cancel requests in bulk, with the result of applying them one by one.

Requests are applied in (``requested_at``, ``request_id``) order. Almost
every rule can be decided by set operations: a NULL customer or flight, a
NULL, empty or repeated seat list, a seat number the flight does not have,
a NULL price and an unknown customer do not depend on earlier requests, and
neither does the outcome of a cancel (the first cancel of a booking that is
not cancelled yet wins). Cancels are therefore settled with one
aggregation, and their effect on seats becomes a stream of "seat freed"
events.

The only order-dependent question is whether all seats of a booking
request are free at its moment. Cancels free seats at known moments, which
cut the time of each seat into stretches, and in a stretch the seat is given
away at most once. So every request claims one stretch of each of its seats,
and ``first_come`` serves the claims in rounds: no task holds a flight, however
many requests crowd onto it.

A seat number should name one seat of a flight. Where two seats share a
number, a request that names it fails unless exactly one of them is free, which
depends on all that happened to both. Only the flights with such a number are
walked event by event, each in one task. Where every request names one seat
and no cancel frees any, the first requests for a number take its free seats
one after the other, which needs no rounds at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.functions import columns as C
from skyledger.operators.first_come import first_come
from skyledger.operators.seat_walk import EVENT_SCHEMA, walk_flights
from skyledger.sources.tables import Sources, stored_rows

CONFIRMED = "CONFIRMED"
SEAT_UNAVAILABLE = "SEAT_UNAVAILABLE"
INVALID_REQUEST = "INVALID_REQUEST"
INVALID_CUSTOMER = "INVALID_CUSTOMER"
CANCELLED = "CANCELLED"
NO_OP = "NO_OP"

#: Outcomes of booking requests; of two that hold for a request the later one counts.
BOOK_OUTCOMES = [SEAT_UNAVAILABLE, INVALID_REQUEST, INVALID_CUSTOMER, CONFIRMED]
#: What is kept of a confirmed request, besides the seats it takes.
CONFIRMED_COLUMNS = ["request_id", "requested_at", "customer_id", "flight_id", "total_price"]


@dataclass(frozen=True)
class Settlement:
    """Outcome per request, what the requests changed, and the tables after applying them.

    ``seat_events`` lists each time that a seat was taken or freed, ``seat_changes`` only where that left each seat.
    """

    outcomes: DataFrame
    new_bookings: DataFrame
    new_items: DataFrame
    cancelled: DataFrame
    seat_events: DataFrame
    seat_changes: DataFrame
    bookings: DataFrame
    seats: DataFrame


def _ordered() -> F.Column:
    """Sort key of request order."""
    return F.struct(F.col("requested_at"), F.col("request_id"))


def settle_cancels(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Outcome of every CANCEL request: request_id, booking_id, requested_at, outcome.

    The first cancel (in request order) of a booking that exists and is not
    yet cancelled cancels it; every other cancel is a no-op. The first cancel
    per booking comes from a partial ``min`` aggregation, so a booking named
    by very many requests is still combined map-side.
    """
    cancels = requests.filter(F.col("action") == "CANCEL").select("request_id", "requested_at", "booking_id")
    cancellable = bookings.filter(F.col("status") != "CANCELLED").select("booking_id")
    first = (
        cancels.filter(F.col("booking_id").isNotNull())
        .join(cancellable, "booking_id", "left_semi")
        .groupBy("booking_id")
        .agg(F.min(_ordered()).alias("first"))
        .select("booking_id", F.col("first.request_id").alias("winner"))
    )
    j = cancels.join(first, "booking_id", "left")
    outcome = (
        F.when(F.col("booking_id").isNull(), F.lit(INVALID_REQUEST))
        .when(F.col("winner") == F.col("request_id"), F.lit(CANCELLED))
        .otherwise(F.lit(NO_OP))
    )
    return j.select("request_id", "booking_id", "requested_at", outcome.alias("outcome"))


def _book_requests(requests: DataFrame, single_only: bool) -> DataFrame:
    book = requests.filter(F.col("action") == "BOOK")
    if single_only:
        book = book.filter(F.size("seat_numbers") == 1)
    return book


def _flight_seats(seats: DataFrame, freed: DataFrame | None) -> DataFrame:
    """One row per flight with the seats that can be had at some moment, by number: flight_id, by_number.

    A number has the seats that bear it, each with the ``moments`` at which cancels freed it. Seats that start out taken
    and are never freed are left out. A plane has some hundred seats, so such a row stays small however many requests
    name them.
    """
    state = seats.filter(F.col("flight_id").isNotNull() & F.col("seat_number").isNotNull()).select(
        "seat_id", "flight_id", "seat_number", "is_available")
    if freed is None:
        state = state.withColumn("moments", F.lit(None).cast("array<struct<requested_at:timestamp,request_id:bigint>>"))
    else:
        state = state.join(freed.groupBy("seat_id").agg(F.collect_list(_ordered()).alias("moments")), "seat_id", "left")
    on_flight = state.filter("is_available OR moments IS NOT NULL").groupBy("flight_id").agg(
        F.collect_set(F.struct("seat_number", "seat_id", "is_available", "moments")).alias("seats"))
    bearing = F.transform(F.array_distinct("seats.seat_number"), lambda number: F.struct(
        number, F.transform(F.filter("seats", lambda s: s["seat_number"] == number), lambda s: s.dropFields("seat_number"))))
    return on_flight.select("flight_id", F.map_from_entries(bearing).alias("by_number"))


def _named_seats() -> F.Column:
    """The seats with the numbers that a request names, by ``seat_id``, from the seats ``by_number`` of its flight.

    Each has the place ``pos`` of its number in the list, and the ``stretch`` of the seat's time that the request's
    moment lies in. A cancel opens a new stretch of each seat it frees; the first stretch of a seat that starts out
    taken can't be had and is NULL.
    """
    def seat(s: F.Column, pos: F.Column) -> F.Column:
        before = F.size(F.filter(s["moments"], lambda at: at < _ordered()))
        stretch = F.when(s["moments"].isNotNull() & (before > 0), before).when(s["is_available"], 0)
        return F.struct(s["seat_id"].alias("seat_id"), pos.alias("pos"), stretch.alias("stretch"))

    found = F.transform("seat_numbers", lambda number, pos: F.transform(
        F.coalesce(F.try_element_at("by_number", number), F.array()), lambda s: seat(s, pos)))
    return F.array_sort(F.flatten(found))


def _static_checks(requests: DataFrame, seats: DataFrame, customers: DataFrame, freed: DataFrame | None) -> DataFrame:
    """Per BOOK request the seats it names and the rules that do not depend on order; copies of a request stay.

    ``hopeful`` is true when the list is non-empty, has no NULL or repeated entry, and every entry is the number of a
    seat of the flight that can be had at the request's moment, if no earlier request took it. ``seat_ids`` are the
    seats with these numbers that can be had at some moment, more than there are entries where such seats share a
    number. Only hopeful requests keep their
    columns; of the others no more is needed than ``bad_request`` and how many numbers they name.
    """
    # Few customers are unknown. They are found from the ids alone, so requests needn't be shuffled by customer.
    asking = requests.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    unknown = stored_rows(asking.join(customers.select("customer_id"), "customer_id", "left_anti"), "unknown_customers")
    # Stored first, the seats of flights are joined as they are, so the requests of a popular flight can be split.
    on_flight = stored_rows(_flight_seats(seats, freed), "flight_seats")
    book = requests.select("request_id", "requested_at", "customer_id", "flight_id", "seat_numbers", "total_price")
    j = book.join(on_flight, "flight_id", "left").withColumn("named", _named_seats()).drop("by_number").join(
        unknown.withColumn("_unknown", F.lit(True)), "customer_id", "left")
    n = F.size(F.coalesce(F.col("seat_numbers"), F.array()))
    open_entries = F.array_distinct(F.transform(F.filter("named", lambda s: s["stretch"].isNotNull()), lambda s: s["pos"]))
    whole = (n > 0) & (F.size(F.array_distinct("seat_numbers")) == n) & F.coalesce(F.size(open_entries) == n, F.lit(False))
    bad = F.col("customer_id").isNull() | F.col("flight_id").isNull()
    checked = j.withColumn("bad_request", bad).withColumn("hopeful", whole & ~bad).select(
        "request_id", "bad_request", "hopeful", n.alias("numbers"),
        F.col("total_price").isNotNull().alias("priced"), F.col("_unknown").isNull().alias("known_customer"),
        *[F.when(F.col("hopeful"), F.col(c)).alias(c)
          for c in ("requested_at", "customer_id", "flight_id", "seat_numbers", "total_price", "named")])
    return stored_rows(checked, "checked_requests").withColumn("seat_ids", F.col("named.seat_id"))


def first_takers(contested: DataFrame, seats: DataFrame) -> DataFrame:
    """Which one-seat requests find a seat free when nothing frees seats: request_id, seats_free, taken.

    Requests for the same seat number of a flight match the same seats, so they share ``seat_ids``. Each that can
    take a seat gets the next free one, until none is left.
    """
    free = (
        contested.select("seat_ids").distinct()
        .withColumn("seat_id", F.explode("seat_ids"))
        .join(seats.filter(F.col("is_available")).select("seat_id"), "seat_id")
        .groupBy("seat_ids")
        .agg(F.array_sort(F.collect_list("seat_id")).alias("free"))
    )
    # A constant limit on the rank drops later requests before they are shuffled; it is 1 unless seats share a number.
    most = free.agg(F.max(F.size("free"))).first()[0] or 0
    turn = F.row_number().over(Window.partitionBy("seat_ids").orderBy("requested_at", "request_id"))
    takers = (
        contested.filter("can_take").withColumn("turn", turn).filter(F.col("turn") <= most)
        .join(free, "seat_ids").filter(F.col("turn") <= F.size("free"))
        .select("seat_ids", "request_id", "turn", _ordered().alias("at"), F.element_at("free", F.col("turn")).alias("seat_id"))
    )
    last = takers.groupBy("seat_ids").agg(F.max("turn").alias("turns"), F.max("at").alias("last"))
    j = (
        contested.join(free.join(last, "seat_ids", "left"), "seat_ids", "left")
        .join(takers.select("request_id", "seat_id"), "request_id", "left")
    )
    sold_out = F.coalesce(F.col("turns") == F.size("free"), F.lit(False))
    seats_free = F.col("free").isNotNull() & (~sold_out | (_ordered() <= F.col("last")))
    return j.select("request_id", seats_free.alias("seats_free"), F.array_compact(F.array("seat_id")).alias("taken"))


def served_requests(contested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests that take their seats and those that only find them free, on flights whose seat numbers are distinct.

    A request claims the stretch of each seat that its moment lies in, as ``seat:stretch``, and competes for it. Requests
    that may not take seats (no price, unknown customer) only find out whether theirs were still free.
    """
    slots = F.transform("named", lambda s: F.concat_ws(":", s["seat_id"], s["stretch"]))
    claims = contested.select(F.col("request_id").alias("claimant"), _ordered().alias("place"), "can_take", "priced",
                              F.size("named").alias("wants"), F.explode(slots).alias("slot"))
    served = first_come(claims.filter("can_take").select("claimant", "place", "slot", "wants")).withColumnRenamed("claimant", "request_id")
    takers = (
        contested.filter("can_take").select(*CONFIRMED_COLUMNS, "seat_ids", F.col("named.stretch").alias("stretches"))
        .join(served, "request_id", "left_semi").dropDuplicates(["request_id"]).checkpoint()
    )
    given = takers.select(_ordered().alias("since"), F.explode(F.arrays_zip("seat_ids", "stretches")).alias("s")).select(
        "since", F.concat_ws(":", "s.seat_ids", "s.stretches").alias("slot"))
    onlookers = claims.filter("NOT can_take").join(given, "slot", "left").groupBy("claimant", "priced").agg(
        F.every(F.col("since").isNull() | (F.col("place") < F.col("since"))).alias("seats_free"))
    return takers.select(*CONFIRMED_COLUMNS, F.col("seat_ids").alias("taken")), onlookers.filter("seats_free").select(F.col("claimant").alias("request_id"), "priced")


def walked_requests(contested: DataFrame, seats: DataFrame, freed: DataFrame | None) -> DataFrame:
    """Which requests find their seats free, by walking each flight's events in order: request_id, seats_free, taken."""
    wanted = contested.select("flight_id", F.explode("seat_ids").alias("seat_id")).distinct()
    nobody = F.array().cast("array<string>").alias("seat_names")
    names = F.transform("named", lambda s: F.get("seat_numbers", s["pos"])).alias("seat_names")
    stream = contested.select(
        "flight_id", "requested_at", "request_id", F.lit(2).alias("kind"), "seat_ids", names, "can_take",
    ).unionByName(wanted.join(seats.filter("is_available").select("seat_id"), "seat_id").select(
        "flight_id", F.lit(None).cast("timestamp").alias("requested_at"), F.lit(None).cast("long").alias("request_id"),
        F.lit(0).alias("kind"), F.array("seat_id").alias("seat_ids"), nobody, F.lit(False).alias("can_take"),
    ))
    if freed is not None:
        stream = stream.unionByName(freed.join(wanted, "seat_id").select(
            "flight_id", "requested_at", "request_id", F.lit(1).alias("kind"), F.array("seat_id").alias("seat_ids"), nobody,
            F.lit(False).alias("can_take"),
        ))
    return (
        stream.repartition("flight_id")
        .sortWithinPartitions("flight_id", F.asc_nulls_first("requested_at"), F.asc_nulls_first("request_id"), "kind")
        .mapInPandas(walk_flights, EVENT_SCHEMA)
    )


def with_found(contested: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests that take the seats ``found`` for them, and those that find theirs free but may not take them."""
    free = contested.select(*CONFIRMED_COLUMNS, "priced", "can_take").join(
        found.filter("seats_free").select("request_id", "taken"), "request_id").checkpoint()
    return free.filter("can_take").select(*CONFIRMED_COLUMNS, "taken"), free.filter("NOT can_take").select("request_id", "priced")


def seats_found(contested: DataFrame, seats: DataFrame, freed: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The requests for several seats that take them, and those that find them free but may not take them."""
    unclear = contested.filter(F.size("seat_ids") > F.size("seat_numbers")).select("flight_id").distinct()
    if unclear.isEmpty():
        return served_requests(contested)
    takers, onlookers = served_requests(contested.join(unclear, "flight_id", "left_anti"))
    walked = contested.join(unclear, "flight_id", "left_semi").dropDuplicates(["request_id"])
    more_takers, more_onlookers = with_found(walked, walked_requests(walked, seats, freed))
    return takers.unionByName(more_takers), onlookers.unionByName(more_onlookers)


def settle(src: Sources, requests: DataFrame, *, books: bool = True, single_only: bool = False,
           cancels: bool = True) -> Settlement:
    """Applies the requests in order and returns outcomes and the updated tables.

    ``books``/``cancels`` select which request kinds are settled (the others
    are ignored); ``single_only`` restricts bookings to one-seat requests.
    Exact duplicate requests (same ``request_id``) count once.
    """
    spark = src.seats.sparkSession
    seats = src.seats

    # Cancel outcomes and the static checks each feed several outputs; they are
    # materialised once rather than recomputed per use.
    cancel_out = freed = None
    if cancels:
        asked = requests.filter(F.col("action") == "CANCEL").select("request_id", "requested_at", "action", "booking_id")
        cancel_out = settle_cancels(asked.dropDuplicates(), src.bookings).checkpoint()
        freed = cancel_out.filter(F.col("outcome") == CANCELLED).join(
            src.booking_items.select("booking_id", "seat_id"), "booking_id").select("seat_id", "requested_at", "request_id").checkpoint()

    checked = book_out = confirmed = None
    if books:
        checked = _static_checks(_book_requests(requests, single_only), seats, src.customers, freed)
        contested = checked.filter("hopeful").withColumn("can_take", F.col("priced") & F.col("known_customer"))
        if single_only and freed is None:
            once = contested.dropDuplicates(["request_id"]).checkpoint()
            confirmed, onlookers = with_found(once, first_takers(once, seats))
        else:
            confirmed, onlookers = seats_found(contested, seats, freed)
        # A request fails for its seats unless something else is known of it. Copies of a request meet here.
        rank = {outcome: F.lit(k) for k, outcome in enumerate(BOOK_OUTCOMES, 1)}
        known = (
            checked.select("request_id", F.when(F.col("bad_request"), rank[INVALID_REQUEST]).otherwise(rank[SEAT_UNAVAILABLE]).alias("rank"))
            .unionAll(onlookers.select("request_id", F.when(F.col("priced"), rank[INVALID_CUSTOMER]).otherwise(rank[INVALID_REQUEST])))
            .unionAll(confirmed.select("request_id", rank[CONFIRMED]))
        )
        book_out = known.groupBy("request_id").agg(F.max("rank").alias("rank")).select(
            "request_id", F.element_at(F.array(*map(F.lit, BOOK_OUTCOMES)), F.col("rank")).alias("outcome"))

    parts = []
    if book_out is not None:
        parts.append(book_out.select("request_id", F.lit("BOOK").alias("action"), "outcome"))
    if cancel_out is not None:
        parts.append(cancel_out.select("request_id", F.lit("CANCEL").alias("action"), "outcome"))
    outcomes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    new_bookings, new_items = _new_rows(spark, src, checked, confirmed)
    cancelled = src.bookings.select("booking_id").limit(0)
    if cancel_out is not None:
        cancelled = cancel_out.filter(F.col("outcome") == CANCELLED).select("booking_id")
    events = _seat_events(src, confirmed, freed)
    changes = events.groupBy("seat_id").agg(F.max_by("is_available", _ordered()).alias("is_available"))
    return Settlement(outcomes, new_bookings, new_items, cancelled, events, changes,
                      with_cancelled(src.bookings, cancelled).unionByName(new_bookings), with_changes(src.seats, changes))


def with_cancelled(bookings: DataFrame, cancelled: DataFrame) -> DataFrame:
    """The bookings, those whose ``booking_id`` is in ``cancelled`` with that status."""
    done = cancelled.select("booking_id", F.lit(True).alias("_done"))
    return bookings.join(done, "booking_id", "left").select(
        *[F.when(F.col("_done"), F.lit("CANCELLED")).otherwise(F.col("status")).alias("status")
          if c == "status" else F.col(c) for c in bookings.columns]
    )


def with_changes(seats: DataFrame, changes: DataFrame) -> DataFrame:
    """The seats with the availability that ``changes`` gives some of them."""
    return seats.join(changes.select("seat_id", F.col("is_available").alias("_avail")), "seat_id", "left").select(
        *[F.coalesce("_avail", "is_available").alias("is_available") if c == "is_available" else F.col(c) for c in seats.columns]
    )


def _new_rows(spark, src: Sources, checked: DataFrame | None, confirmed: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """New bookings and items of the confirmed requests, with ids above every existing id."""
    empty_b = spark.createDataFrame([], src.bookings.schema)
    empty_i = spark.createDataFrame([], src.booking_items.schema)
    if confirmed is None:
        return empty_b, empty_i
    bounds = (
        src.bookings.agg(F.max("booking_id").alias("max_booking"))
        .crossJoin(src.booking_items.agg(F.max("booking_item_id").alias("max_item")))
        .crossJoin(checked.agg(F.min("request_id").alias("min_request"),
                                (F.max("numbers") + 1).alias("stride")))
    )
    j = confirmed.crossJoin(bounds)
    offset = F.col("request_id") - F.col("min_request")
    with_id = j.withColumn("booking_id", F.coalesce("max_booking", F.lit(0)) + 1 + offset)
    bookings = with_id.select(
        "booking_id",
        F.md5(F.col("request_id").cast("string")).alias("booking_reference"),
        "customer_id", "flight_id", "total_price",
        F.col("requested_at").alias("booked_at"),
        F.lit(CONFIRMED).alias("status"),
    )
    items = with_id.select(
        "booking_id", "request_id", "max_item", "min_request", "stride",
        F.posexplode("taken").alias("pos", "seat_id"),
    ).join(src.seats.select("seat_id", "seat_class"), "seat_id").select(
        (F.coalesce("max_item", F.lit(0)) + 1 + (F.col("request_id") - F.col("min_request")) * F.col("stride")
         + F.col("pos")).alias("booking_item_id"),
        "booking_id",
        "seat_id",
        C.class_fare(F.col("seat_class")).alias("price"),
    )
    return bookings.select(*src.bookings.columns), items.select(*src.booking_items.columns)


def _seat_events(src: Sources, confirmed: DataFrame | None, freed: DataFrame | None) -> DataFrame:
    """Each time that a request took or freed a seat, with the seat's availability afterwards."""
    events = src.seats.select("seat_id", F.lit(None).cast("timestamp").alias("requested_at"),
                              F.lit(None).cast("long").alias("request_id"), "is_available").limit(0)
    if confirmed is not None:
        events = events.unionAll(confirmed.select(
            F.explode("taken"), "requested_at", "request_id", F.lit(False)))
    if freed is not None:
        events = events.unionAll(freed.select("seat_id", "requested_at", "request_id", F.lit(True)))
    return events
