"""Bulk settlement equals applying the requests one by one."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from skyledger import loads
from skyledger.operators import settlement as ST
from skyledger.operators.first_come import first_come
from skyledger.sources import tables as TB

FARES = {"BUSINESS": 10000, "ECONOMY": 5000}


def sequential(seats: pd.DataFrame, customers: pd.DataFrame, bookings: pd.DataFrame,
               items: pd.DataFrame, requests: pd.DataFrame, books=True, cancels=True, single_only=False, room=None):
    """Reference model: applies requests in order against in-memory state.

    ``room`` receives how many seats of the flight were free when a request was refused for its seats.
    """
    on_flight = seats.groupby("flight_id").seat_id.apply(list).to_dict()
    free = dict(zip(seats.seat_id, seats.is_available))
    by_number: dict[tuple, list[int]] = {}
    for sid, fid, num in zip(seats.seat_id, seats.flight_id, seats.seat_number):
        by_number.setdefault((fid, num), []).append(sid)
    status = dict(zip(bookings.booking_id, bookings.status))
    seats_of = items.groupby("booking_id").seat_id.apply(list).to_dict()
    known = set(customers.customer_id)
    reqs = requests.drop_duplicates("request_id").sort_values(["requested_at", "request_id"])
    out = {}
    for r in reqs.itertuples():
        if r.action == "CANCEL":
            if not cancels:
                continue
            if pd.isna(r.booking_id):
                out[r.request_id] = "INVALID_REQUEST"
            elif r.booking_id in status and status[r.booking_id] != "CANCELLED":
                status[r.booking_id] = "CANCELLED"
                for s in seats_of.get(r.booking_id, []):
                    if s in free:  # items may name a seat that has no seat row
                        free[s] = True
                out[r.request_id] = "CANCELLED"
            else:
                out[r.request_id] = "NO_OP"
            continue
        if not books:
            continue
        wanted = r.seat_numbers
        if single_only and (wanted is None or len(wanted) != 1):
            continue
        if pd.isna(r.customer_id) or pd.isna(r.flight_id):
            out[r.request_id] = "INVALID_REQUEST"
            continue
        names = list(wanted) if wanted is not None else []
        open_seats = [[s for s in sorted(by_number.get((r.flight_id, n), [])) if free[s]] for n in names]
        if single_only:  # any free seat with the number will do
            open_seats = [found[:1] for found in open_seats]
        if not names or len(set(names)) < len(names) or any(len(found) != 1 for found in open_seats):
            out[r.request_id] = "SEAT_UNAVAILABLE"
            if room is not None:
                room[r.request_id] = sum(bool(free[s]) for s in on_flight.get(r.flight_id, []))
        elif pd.isna(r.total_price):
            out[r.request_id] = "INVALID_REQUEST"
        elif r.customer_id not in known:
            out[r.request_id] = "INVALID_CUSTOMER"
        else:
            for [s] in open_seats:
                free[s] = False
            out[r.request_id] = "CONFIRMED"
    return out, free


@pytest.mark.parametrize("mode", [
    {"books": True, "cancels": True},
    {"books": True, "cancels": False, "single_only": True},
    {"books": True, "cancels": False},
    {"books": False, "cancels": True},
])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_settlement_matches_sequential_model(spark, data_dir, mode, scale):
    loc = str(data_dir / scale)
    src = TB.read_sources(spark, loc)
    requests = TB.read_requests(spark, loc)
    result = ST.settle(src, requests, **mode)
    got = {r.request_id: r.outcome for r in result.outcomes.collect()}
    pdf = {n: getattr(src, n).toPandas() for n in ("seats", "customers", "bookings", "booking_items")}
    expected, free = sequential(pdf["seats"], pdf["customers"], pdf["bookings"], pdf["booking_items"],
                                requests.toPandas(), **mode)
    assert got == expected
    final = {r.seat_id: r.is_available for r in result.seats.collect()}
    assert final == {k: bool(v) for k, v in free.items()}
    if mode.get("books"):
        held = result.new_items.groupBy("seat_id").count().filter("count > 1").count()
        assert held == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unmet_demand_matches_sequential_model(spark, data_dir, scale):
    loc = str(data_dir / scale)
    src, requests = TB.read_sources(spark, loc), TB.read_requests(spark, loc).toPandas()
    pdf = {n: getattr(src, n).toPandas() for n in ("seats", "customers", "bookings", "booking_items", "flights")}
    room: dict[int, int] = {}
    outcomes, _ = sequential(pdf["seats"], pdf["customers"], pdf["bookings"], pdf["booking_items"], requests, room=room)
    routes = {f.flight_id: (f.origin, f.destination) for f in pdf["flights"].itertuples()}
    want: dict[tuple, list[int]] = {}
    for r in requests.drop_duplicates("request_id").itertuples():
        if r.action != "BOOK" or r.flight_id not in routes:
            continue
        row = want.setdefault(routes[r.flight_id], [0] * 5)
        refused = outcomes[r.request_id] == "SEAT_UNAVAILABLE"
        seats = len({n for n in (r.seat_numbers if r.seat_numbers is not None else []) if n is not None})
        row[0] += 1
        row[1] += outcomes[r.request_id] == "CONFIRMED"
        row[2] += refused
        row[3] += seats * refused
        row[4] += refused and 0 < seats <= room[r.request_id]
    got = {(r.origin, r.destination): list(r)[2:] for r in loads.unmet_demand(spark, loc).collect()}
    assert got == want and sum(row[4] for row in want.values()) > 0


def test_first_request_takes_a_seat_without_python_or_a_task_per_flight(spark):
    # All requests are for one flight: seat 1 is wanted by most, seat 2 is taken, 3 and 4 share a number.
    seats = spark.createDataFrame([(1, True), (2, False), (3, True), (4, True)], "seat_id long, is_available boolean")
    rows = [(k, k // 2, [1], k != 0) for k in range(200)]
    rows += [(300, 0, [2], True), (301, 5, [3, 4], True), (302, 4, [3, 4], False), (303, 6, [3, 4], True), (304, 7, [3, 4], True)]
    contested = spark.createDataFrame(rows, "request_id long, second long, seat_ids array<long>, can_take boolean").selectExpr(
        "request_id", "timestamp_seconds(second) AS requested_at", "seat_ids", "can_take")
    found = ST.first_takers(contested, seats)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan and "flight_id" not in plan
    got = {r.request_id: (r.seats_free, r.taken) for r in found.collect()}
    assert got.pop(300) == (False, [])
    assert got.pop(301) == (True, [3])
    assert got.pop(302) == (True, [])
    assert got.pop(303) == (True, [4])
    assert got.pop(304) == (False, [])
    assert got.pop(0) == (True, [])  # it can't take the seat, so the next one does
    assert got.pop(1) == (True, [1])
    assert len(got) == 198 and set(map(str, got.values())) == {"(False, [])"}


def made_up_requests(seats: pd.DataFrame, bookings: pd.DataFrame, n: int, seed: int) -> pd.DataFrame:
    """Invented requests that crowd onto one flight: neighbouring seats, unknown ones, repeats, cancels between them."""
    random = np.random.default_rng(seed)
    numbers = [*dict.fromkeys(seats.seat_number), "99Z"]
    rows = []
    for k in range(n):
        at = pd.Timestamp("2025-12-01") + pd.Timedelta(seconds=int(random.integers(0, n // 3)))
        if random.random() < 0.1:
            rows.append((k, at, "CANCEL", None, None, None, None, int(random.choice(bookings.booking_id))))
            continue
        start, size = random.integers(0, len(numbers)), random.integers(0, 4)
        wanted = [str(numbers[(start + i) % len(numbers)]) for i in range(size)]
        price = None if random.random() < 0.2 else Decimal("1.00")
        rows.append((k, at, "BOOK", int(random.choice([1, 2, 99])), 7, wanted + wanted[:1] * int(random.random() < 0.05), price, None))
    columns = ["request_id", "requested_at", "action", "customer_id", "flight_id", "seat_numbers", "total_price", "booking_id"]
    return pd.DataFrame(rows, columns=columns).astype({"customer_id": "Int64", "flight_id": "Int64", "booking_id": "Int64"})


@pytest.mark.parametrize("mode", [{}, {"cancels": False}, {"cancels": False, "single_only": True}])
@pytest.mark.parametrize("shared", [False, True])
def test_one_busy_flight_is_settled_in_rounds(spark, monkeypatch, mode, shared):
    from skyledger.sources import schemas

    # 60 seats; where numbers are shared, two of them are 1A and two 2B. Every fifth starts out booked.
    numbers = [f"{row}{letter}" for row in range(1, 11) for letter in "ABCDEF"]
    if shared:
        numbers[30], numbers[31] = "1A", "2B"
    seats = pd.DataFrame({
        "seat_id": range(100, 160), "flight_id": 7, "seat_number": numbers, "seat_class": "ECONOMY", "price": Decimal("9.00"),
        "is_available": [k % 5 != 0 for k in range(60)],
    })
    held = seats[~seats.is_available].seat_id.tolist()
    bookings = pd.DataFrame({
        "booking_id": range(1, len(held) + 1), "booking_reference": "x", "customer_id": 1, "flight_id": 7,
        "total_price": Decimal("9.00"), "booked_at": pd.Timestamp("2025-11-01"), "status": "CONFIRMED",
    })
    items = pd.DataFrame({"booking_item_id": range(len(held)), "booking_id": bookings.booking_id, "seat_id": held, "price": Decimal("9.00")})
    customers = pd.DataFrame({"customer_id": [1, 2], "full_name": "made up", "email": "", "phone": ""})
    requests = made_up_requests(seats, bookings, 900, seed=3)

    def frame(pdf, schema):
        plain = lambda v: v if isinstance(v, list) else None if pd.isna(v) else v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        rows = pdf[schema.names].astype(object).itertuples(index=False, name=None)
        return spark.createDataFrame([tuple(map(plain, row)) for row in rows], schema)

    tables = {"seats": seats, "bookings": bookings, "booking_items": items, "customers": customers}
    src = TB.Sources(flights=None, **{name: frame(pdf, schemas.SOURCE_SCHEMAS[name]) for name, pdf in tables.items()})
    log = frame(requests, schemas.BOOKING_REQUESTS)
    most_in_one_task = []

    def few_at_last(claims):
        most_in_one_task.append(claims.count())
        return first_come(claims, last_claims=10)

    monkeypatch.setattr(ST, "first_come", few_at_last)
    result = ST.settle(src, log, **mode)
    expected, free = sequential(seats, customers, bookings, items, requests, **mode)
    assert {r.request_id: r.outcome for r in result.outcomes.collect()} == expected
    if not mode.get("single_only"):
        assert {r.seat_id: r.is_available for r in result.seats.collect()} == {k: bool(v) for k, v in free.items()}
        assert shared or max(most_in_one_task) > 100
    assert len(set(expected.values())) > 3


def test_first_come_equals_serving_one_by_one(spark):
    random = np.random.default_rng(8)
    wants = {k: {int(x) for x in random.integers(0, 40, random.integers(1, 4))} for k in range(300)}
    given, want = set(), set()
    for k, slots in wants.items():
        if not given & slots:
            given |= slots
            want.add(k)
    claims = spark.createDataFrame([(k, k, str(slot)) for k, slots in wants.items() for slot in slots], "claimant long, place long, slot string")
    for last in (0, 50, 1_000_000):
        assert {r.claimant for r in first_come(claims, last).collect()} == want
    assert first_come(claims.limit(0)).count() == 0


def test_a_round_shuffles_claims_once_by_slot_and_once_by_claimant(spark, monkeypatch):
    rows = [(k, k, str((k * 7 + i) % 50), 2) for k in range(300) for i in range(2)]
    claims = spark.createDataFrame(rows, "claimant long, place long, slot string, wants int")
    shuffles = []
    checkpoint = type(claims).checkpoint

    def noted(df, *args):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return checkpoint(df, *args)

    monkeypatch.setattr(type(claims), "checkpoint", noted)
    served = {r.claimant for r in first_come(claims, last_claims=10).collect()}
    assert shuffles and set(shuffles) == {2}
    assert served == {r.claimant for r in first_come(claims.unionAll(claims)).collect()}


def test_seats_are_looked_up_without_taking_requests_apart(spark, data_dir, monkeypatch):
    location, plans = str(data_dir / "sf0.001"), {}
    stored = ST.stored_rows

    def noted(df, name, *partition_by):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name, *partition_by)

    monkeypatch.setattr(ST, "stored_rows", noted)
    ST.settle(TB.read_sources(spark, location), TB.read_requests(spark, location))
    assert "Generate" not in plans["checked_requests"] and "Aggregate" not in plans["checked_requests"]


def test_streamed_settlement_equals_batch_over_several_micro_batches(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from skyledger import session, streams
    from skyledger.sources.store import TableStore

    location = str(data_dir / "sf0.001")
    src = TB.read_sources(spark, location)
    requests = TB.read_requests(spark, location)
    # The log arrives as four files in time order, so no request is late.
    bounds = requests.agg(F.min("requested_at"), F.max("requested_at")).first()
    span = (bounds[1] - bounds[0]) / 4
    for i in range(4):
        lo, hi = bounds[0] + span * i, bounds[0] + span * (i + 1)
        part = requests.filter((F.col("requested_at") >= lo) & ((F.col("requested_at") < hi) if i < 3 else F.lit(True)))
        part.coalesce(1).write.parquet(str(tmp_path / "requests" / f"part={i}"))
        if i in (1, 3):  # stopped after two files and started again for the others
            store = TableStore(spark, str(tmp_path / "tables"))
            streams.settle_stream(spark, src, str(tmp_path / "requests" / "part=*"), store, str(tmp_path / "checkpoint"),
                                  max_files_per_trigger=1, ended=i == 3)
    got = {r.request_id: (r.action, r.outcome) for r in store.read("request_outcomes").collect()}
    want = {r.request_id: (r.action, r.outcome) for r in ST.settle(src, requests).outcomes.collect()}
    assert got == want


@pytest.mark.parametrize("files", [1, 3])
def test_late_requests_are_marked_in_row_order_however_the_log_is_cut(spark, data_dir, tmp_path, monkeypatch, files):
    import pyarrow.parquet as pq

    from skyledger import streams
    from skyledger.sources.store import TableStore
    from skyledger.streaming import settle as SS

    monkeypatch.setattr(SS, "STRETCH", 700)
    location = str(data_dir / "odd")
    log = pq.read_table(TB.table_path(location, "booking_requests"))
    latest, late = None, {}
    for row in log.select(["request_id", "requested_at"]).to_pylist():
        at = row["requested_at"]
        late.setdefault(row["request_id"], latest is not None and (latest - at).total_seconds() > 6 * 3600)
        latest = at if latest is None else max(latest, at)
    assert 0 < sum(late.values()) < len(late)

    src = TB.read_sources(spark, location)
    folder, size = tmp_path / "requests", -(-log.num_rows // files)
    folder.mkdir()
    for i in range(files):  # each file lands after the stream has stopped, which then goes on
        pq.write_table(log.slice(i * size, size), folder / f"{files - i}.parquet")
        store = TableStore(spark, str(tmp_path / "tables"))
        streams.settle_stream(spark, src, str(folder), store, str(tmp_path / "checkpoint"), ended=i == files - 1)
    got = {r.request_id: r.outcome for r in store.read("request_outcomes").collect()}
    in_time = spark.createDataFrame([(k,) for k, is_late in late.items() if not is_late], "request_id long")
    rest = ST.settle(src, TB.read_requests(spark, location).join(in_time, "request_id", "left_semi"))
    want = {r.request_id: r.outcome for r in rest.outcomes.collect()}
    assert got == {k: "LATE" if is_late else want[k] for k, is_late in late.items()}
    assert store.read("new_bookings").count() == sum(outcome == "CONFIRMED" for outcome in got.values())


def test_folders_of_a_table_are_merged(spark, tmp_path):
    from skyledger.sources.store import TableStore

    store, segments = TableStore(spark, str(tmp_path)), []
    for k in range(5):
        segments = store.merged(segments + store.write("t", spark.createDataFrame([(k, k % 2)], "id long, day long"), "day"), "t", most=3)
    assert len({s.base for s in segments}) == 2
    store.commit(segments)
    assert sorted(r.id for r in store.read("t").collect()) == list(range(5))


def test_report_after_settlement_adds_up(spark, data_dir):
    from pyspark.sql import functions as F

    from skyledger import loads

    location = str(data_dir / "odd")
    report = loads.book_to_report(spark, location).toPandas()
    src = TB.read_sources(spark, location)
    result = ST.settle(src, TB.read_requests(spark, location))
    given = loads.fact_bookings(spark, location)
    on_flights = src.seats.join(src.flights, "flight_id", "left_semi")
    booked = result.new_items.join(on_flights.select("seat_id"), "seat_id", "left_semi")
    total = lambda df: df.agg(F.sum("price")).first()[0] or 0
    assert report.total_revenue.sum() == total(given) + total(booked)
    assert report.new_bookings.sum() == booked.select("booking_id").distinct().count() > 0
    confirmed = result.bookings.filter("status = 'CONFIRMED'").select("booking_id")
    kept = given.select("booking_id", "price").join(confirmed, "booking_id", "left_semi")
    assert report.revenue_after_cancellations.sum() == total(kept) + total(booked)
