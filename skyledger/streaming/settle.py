"""Settling booking and cancel requests as a stream, in event-time order with bounded lateness.

Requests arrive out of order. One that comes after a request made more than
the allowed lateness later is ``LATE`` and changes nothing. That is decided row
by row in the order of the log, so it doesn't matter how the log is cut into
micro-batches. All others wait until no request that precedes them can still
arrive in time; then they are settled in request order against the state that
earlier ones left, by the bulk settlement of ``operators.settlement``. When the
caller says that no more requests will come, whatever still waits is settled; a
stream that is merely stopped keeps it for the next start.

The state is the given tables plus what settled requests changed: seats taken
or freed, bookings made or cancelled, new items. A micro-batch writes only its own
changes, published together with the batch id, so a restart resumes from the
checkpoint and a replayed batch is skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from skyledger.operators import settlement as ST
from skyledger.sources.store import Segment, TableStore, replace_table
from skyledger.sources.tables import Sources
from skyledger.streaming.changes import PROGRESS, last_batch

LATE = "LATE"
#: Rows of the log whose latest moment is tracked together.
STRETCH = 1_000_000
#: Where a row stands in the log: its file, by age and name, and its place there.
POSITION = ["file_modification_time", "file_path", "row_index"]


def in_log_order(requests: DataFrame) -> DataFrame:
    """A file stream of requests with the position of each row."""
    return requests.select("*", *(F.col(f"_metadata.{c}") for c in POSITION))


def mark_late(requests: DataFrame, latest_before: datetime | None, hours: int) -> DataFrame:
    """Adds ``late``: a row before this one has a ``requested_at`` more than ``hours`` after its own.

    ``latest_before`` is the latest ``requested_at`` of the log up to these rows. The running maximum within them comes
    from stretches of the log: first their latest moments, one row each, then the rows inside each stretch.
    """
    rows = requests.withColumn("stretch", F.struct(*POSITION[:2], F.floor(F.col("row_index") / STRETCH).alias("part")))
    so_far = (Window.unboundedPreceding, -1)
    stretches = rows.groupBy("stretch").agg(F.max("requested_at").alias("latest")).select(
        "stretch", F.max("latest").over(Window.orderBy("stretch").rowsBetween(*so_far)).alias("latest"))
    inside = F.max("requested_at").over(Window.partitionBy("stretch").orderBy("row_index").rowsBetween(*so_far))
    latest = F.greatest(inside, "latest", F.lit(latest_before).cast("timestamp"))
    late = F.coalesce(F.col("requested_at") < latest - F.expr(f"INTERVAL {int(hours)} HOURS"), F.lit(False))
    return rows.join(stretches, "stretch").withColumn("late", late).drop("stretch", "latest")


class StreamSettler:
    """foreachBatch sink for requests ``in_log_order`` that settles them once no earlier one can arrive in time."""

    def __init__(self, store: TableStore, src: Sources, request_schema: T.StructType, lateness_hours: int = 6):
        self.store = store
        self.src = src
        self.lateness = lateness_hours
        self.schemas = {
            "pending_requests": request_schema,
            "request_outcomes": "request_id bigint, action string, outcome string",
            "request_clock": "latest timestamp",
            "new_bookings": src.bookings.schema,
            "new_items": src.booking_items.schema,
            "cancelled_bookings": "booking_id bigint",
            "seat_changes": "seat_id bigint, is_available boolean, run bigint",
        }

    def _table(self, name: str, segs: list[Segment]) -> DataFrame:
        if any(s.table_name == name for s in segs):
            return self.store.read(name, segs)
        return self.store.spark.createDataFrame([], self.schemas[name])

    def state(self, segs: list[Segment]) -> Sources:
        """The given tables with the changes of all requests settled so far."""
        changes = self._table("seat_changes", segs).groupBy("seat_id").agg(F.max_by("is_available", "run").alias("is_available"))
        bookings = ST.with_cancelled(self.src.bookings, self._table("cancelled_bookings", segs))
        return self.src.with_tables(
            seats=ST.with_changes(self.src.seats, changes),
            bookings=bookings.unionByName(self._table("new_bookings", segs)),
            booking_items=self.src.booking_items.unionByName(self._table("new_items", segs)),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        segs = self.store.current()
        if batch_id <= last_batch(segs):
            return
        clock = self._table("request_clock", segs).first()
        latest = clock["latest"] if clock else None
        columns = self.schemas["pending_requests"].names
        marked = mark_late(batch, latest, self.lateness)
        # Of copies the first counts, here as well as among earlier micro-batches.
        first = marked.groupBy("request_id").agg(F.min_by(F.struct("late", *columns[1:]), F.struct(*POSITION)).alias("first"))
        arrived = (
            first.select("request_id", "first.*")
            .join(self._table("pending_requests", segs).select("request_id"), "request_id", "left_anti")
            .join(self._table("request_outcomes", segs).select("request_id"), "request_id", "left_anti")
        ).checkpoint()
        latest = max((t for t in (latest, batch.agg(F.max("requested_at")).first()[0]) if t is not None), default=None)
        late = arrived.filter("late").select("request_id", "action", F.lit(LATE).alias("outcome"))
        waiting = self._table("pending_requests", segs).unionByName(arrived.filter("NOT late").select(columns))
        safe = F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {self.lateness} HOURS")
        out = self._settle(segs, waiting.filter(F.col("requested_at") < safe), batch_id)
        out += self.store.write("request_outcomes", late)
        still = waiting.filter(~F.coalesce(F.col("requested_at") < safe, F.lit(False)))
        out = replace_table(out, "pending_requests", self.store.write("pending_requests", still))
        clock = self.store.spark.createDataFrame([(latest,)], self.schemas["request_clock"])
        out = replace_table(out, "request_clock", self.store.write("request_clock", clock))
        self.store.commit([*out, Segment(PROGRESS, "", "batch", str(batch_id))])

    def _settle(self, segs: list[Segment], ready: DataFrame, run: int) -> list[Segment]:
        """Adds the outcomes and changes of the requests that are ready to the tables."""
        out = [s for s in segs if s.table_name != PROGRESS]
        if ready.isEmpty():
            return out
        result = ST.settle(self.state(segs), ready)
        tables = {
            "request_outcomes": result.outcomes,
            "new_bookings": result.new_bookings,
            "new_items": result.new_items,
            "cancelled_bookings": result.cancelled,
            "seat_changes": result.seat_changes.withColumn("run", F.lit(run).cast("long")),
        }
        for name, df in tables.items():
            out = self.store.merged(out + self.store.write(name, df), name)
        return out

    def finish(self) -> None:
        """Settles every request still waiting when the log has ended."""
        segs = self.store.current()
        done = last_batch(segs)
        waiting = self._table("pending_requests", segs)
        out = self._settle(segs, waiting, done + 1)
        out = replace_table(out, "pending_requests", self.store.write("pending_requests", waiting.limit(0)))
        self.store.commit([*out, Segment(PROGRESS, "", "batch", str(done))])
