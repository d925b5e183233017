"""Change feeds: batch application rules, insert-if-absent order, and stream equals batch across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger import session
from skyledger.operators import changes as CH
from skyledger.sources import schemas
from skyledger.sources import tables as TB
from skyledger.sources.store import TableStore
from skyledger.streaming import changes as SC

T0 = dt.datetime(2025, 12, 1, 12, 0)


def _customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def test_latest_seq_wins_whatever_the_arrival_order(spark):
    # Made-up customers and changes.
    snap = _customers(spark, [(1, "Ann", "a@x.test", "1"), (2, "Bob", "b@x.test", "2"), (3, "Cy", None, None)])
    changes = spark.createDataFrame([
        (5, "U", T0, 1, "Ann", None, "1"),        # clears the email
        (2, "U", T0, 1, "Ann Old", "old@x", "1"),  # older, arrives later in the file
        (7, "D", T0, 2, None, None, None),
        (7, "D", T0, 2, None, None, None),         # exact duplicate delivery
        (9, "I", T0, 4, "Dee", "d@x.test", None),
    ], schemas.CUSTOMER_CHANGES)
    got = {r.customer_id: (r.full_name, r.email) for r in CH.apply_changes(snap, changes, "customer_id").collect()}
    assert got == {1: ("Ann", None), 3: ("Cy", None), 4: ("Dee", "d@x.test")}


def test_insert_ignore_skips_collisions_in_order(spark):
    # Made-up table and candidates: a collides with nothing, b shares a's email, c shares b's id.
    table = _customers(spark, [(1, "Ann", "a@x.test", None)])
    cand = spark.createDataFrame([
        (1, "I", T0, 10, "A", "x@x.test", None),
        (2, "I", T0, 11, "B", "x@x.test", None),
        (3, "I", T0, 11, "C", "y@x.test", None),
        (4, "I", T0, 12, "D", "a@x.test", None),
        (5, "I", T0, 13, "E", None, None),
        (6, "I", T0, 14, "F", None, None),
    ], schemas.CUSTOMER_CHANGES)
    got = sorted(r.customer_id for r in CH.insert_ignore(table, cand, "seq", "customer_id", ["email"]).collect())
    assert got == [1, 10, 11, 13, 14]


def test_stream_equals_batch_across_restart(spark, data_dir, tmp_path):
    location = str(data_dir / "odd")
    feed = TB.read_feed(spark, location, "booking_changes")
    # The feed is delivered as four files in two rounds; the stream is stopped after the first
    # round and restarted from its checkpoint for the second, then run once more with no new input.
    inbox = tmp_path / "inbox"
    parts = feed.withColumn("_part", F.abs(F.hash("seq")) % 4)
    src = TB.read_sources(spark, location)
    store = TableStore(spark, session.run_folder(spark, "test_stream_restart"))
    ckpt = str(tmp_path / "checkpoint")
    paths = {"bookings": str(inbox / "batch=*")}

    def deliver(i):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(inbox / f"batch={i}"))

    def run():
        stream = SC.feed_stream(spark, paths, max_files_per_trigger=1)
        SC.run_to_end(stream, SC.ChangeApplier(store, {"bookings": src.bookings}), ckpt)

    deliver(0)
    deliver(1)
    run()
    deliver(2)
    deliver(3)
    run()
    run()
    streamed = {tuple(r) for r in store.read("bookings").collect()}
    batch = {tuple(r) for r in CH.apply_changes(src.bookings, feed, "booking_id").collect()}
    assert streamed == batch
    assert store.read("bookings").count() == len(batch)


def test_insert_ignore_equals_sequential_inserts(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        location = str(data_dir / scale)
        customers = TB.read_sources(spark, location).customers
        feed = TB.read_feed(spark, location, "customer_changes").filter(F.col("op") == "I")
        got = {r.customer_id: (r.full_name, r.email, r.phone)
               for r in CH.insert_ignore(customers, feed, "seq", "customer_id", ["email"]).collect()}
        ids = {r.customer_id for r in customers.collect()}
        emails = {r.email for r in customers.collect() if r.email is not None}
        expected = {r.customer_id: (r.full_name, r.email, r.phone) for r in customers.collect()}
        for r in sorted({r.seq: r for r in feed.collect()}.values(), key=lambda r: r.seq):
            if r.customer_id in ids or (r.email is not None and r.email in emails):
                continue
            ids.add(r.customer_id)
            if r.email is not None:
                emails.add(r.email)
            expected[r.customer_id] = (r.full_name, r.email, r.phone)
        assert got == expected


def test_streamed_fact_refresh_equals_batch_facts(spark, data_dir, tmp_path):
    from skyledger import streams
    from skyledger.operators import customers as CU
    from skyledger.operators import dimensions as DM
    from skyledger.operators import facts as FX

    location = str(data_dir / "odd")
    src = TB.read_sources(spark, location)
    paths = {}
    # Each feed arrives as three files, so facts are refreshed incrementally over several micro-batches.
    for table, (feed_name, _) in SC.FEEDS.items():
        feed = TB.read_feed(spark, location, feed_name).withColumn("_part", F.abs(F.hash("seq")) % 3)
        for i in range(3):
            feed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
                str(tmp_path / feed_name / f"batch={i}"))
        paths[table] = str(tmp_path / feed_name / "batch=*")
    store = TableStore(spark, session.run_folder(spark, "test_stream_refresh"))
    streams.refresh_facts_stream(spark, src, paths, store, str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    current = src.with_tables(**{
        t: CH.apply_changes(getattr(src, t), TB.read_feed(spark, location, f), k) for t, (f, k) in SC.FEEDS.items()
    })
    expected = {tuple(r) for r in FX.booking_facts(current).select(*streams.STREAM_FACT_COLUMNS).collect()}
    got = [tuple(r) for r in store.read("fact_bookings").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected

    def people(df):
        rows = df.filter("customer_id IS NOT NULL AND customer_id != -1")
        return {tuple(r) for r in rows.select("customer_id", "full_name", "email", "phone").collect()}

    totals = store.read("dim_customer").select("customer_id", "first_booking_date", "total_bookings", "total_spent", "customer_segment")
    metrics = CU.customer_metrics(current.customers, FX.booking_facts(current)).filter("customer_id != -1")
    assert metrics.exceptAll(totals).isEmpty()
    stored, present = people(store.read("dim_customer")), people(current.customers)
    assert present <= stored
    assert not {r[0] for r in stored - present} & {r[0] for r in present}  # only deleted customers are left over
    assert store.read("dim_customer").filter("customer_id = -1").count() == 1
    for table, batch in {"dim_route": DM.dim_route(src.flights), "dim_flight": DM.dim_flight(src.flights),
                         "dim_seat": DM.dim_seat(src.seats)}.items():
        assert store.read(table).exceptAll(batch).isEmpty() and batch.exceptAll(store.read(table)).isEmpty()


def test_streamed_availability_equals_batch(spark, data_dir, tmp_path):
    from skyledger import streams

    location = str(data_dir / "odd")
    src = TB.read_sources(spark, location)
    paths = {}
    # Each feed arrives as three files, so availability is maintained over several micro-batches.
    for table in ("bookings", "booking_items"):
        feed_name = SC.FEEDS[table][0]
        feed = TB.read_feed(spark, location, feed_name).withColumn("_part", F.abs(F.hash("seq")) % 3)
        for i in range(3):
            feed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
                str(tmp_path / feed_name / f"batch={i}"))
        paths[table] = str(tmp_path / feed_name / "batch=*")
    store = TableStore(spark, session.run_folder(spark, "test_stream_availability"))
    streams.availability_stream(spark, src, paths, store, str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    bookings = CH.apply_changes(src.bookings, TB.read_feed(spark, location, "booking_changes"), "booking_id")
    items = CH.apply_changes(src.booking_items, TB.read_feed(spark, location, "item_changes"), "booking_item_id")
    expected = {tuple(r) for r in streams.seat_availability(src.seats, bookings, items).collect()}
    got = [tuple(r) for r in store.read("seat_availability").collect()]
    assert len(got) == len(set(got)) == src.seats.count()
    assert set(got) == expected


def test_a_small_micro_batch_rewrites_few_buckets(spark, data_dir):
    src = TB.read_sources(spark, str(data_dir / "sf0.001"))
    store = TableStore(spark, session.run_folder(spark, "test_buckets"))
    applier = SC.ChangeApplier(store, {"customers": src.customers})
    # Made-up changes: the second micro-batch has one customer, the third an older change of the same one.
    changes = [(k, "U", T0, k, f"Name {k}", None, None) for k in range(1, 9)], [(50, "D", T0, 3, None, None, None)], [(40, "U", T0, 3, "Old", None, None)]
    written = []
    for k, rows in enumerate(changes):
        before = {s for s in store.current() if s.table_name == "customers"}
        applier(spark.createDataFrame(rows, schemas.CUSTOMER_CHANGES).withColumn("table_name", F.lit("customers")), k)
        written.append(len({s for s in store.current() if s.table_name == "customers"} - before))
    assert written[0] > 10 and written[1:] == [1, 0]
    people = {r.customer_id: r.full_name for r in store.read("customers").collect()}
    assert 3 not in people and people[4] == "Name 4" and len(people) >= src.customers.count() - 1
