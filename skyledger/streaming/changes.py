"""Keeping copies of the operational tables current from their row change feeds, as streams.

The three feeds (bookings, booking items, customers) are read with their
declared schemas by Structured Streaming, tagged with their table and
unioned into one stream. The first micro-batch copies each table; from then on
a micro-batch reads and writes only the buckets of keys it changes. Which change
a key has seen last is kept beside the table, for deleted keys too, so arrival
order and duplicate deliveries never matter.

Progress is checkpointed by the streaming query; every micro-batch
publishes its results with one commit record that carries the batch id,
and a batch that was already published (a restart replaying its last
batch) is skipped, so restarts neither lose nor double-apply changes.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import changes as CH
from skyledger.sources import schemas
from skyledger.sources.store import Segment, TableStore, Upsert, replace_table, upsert

# table -> (feed name, key)
FEEDS = {
    "bookings": ("booking_changes", "booking_id"),
    "booking_items": ("item_changes", "booking_item_id"),
    "customers": ("customer_changes", "customer_id"),
}

PROGRESS = "_stream_progress"


def read_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files with a declared schema.

    ``path`` is a folder that new files land in; a single Parquet file is
    read as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of all given feeds, tagged with ``table_name``; ``paths`` maps table to feed location."""
    streams = []
    for table, path in paths.items():
        feed, _ = FEEDS[table]
        stream = read_stream(spark, schemas.FEED_SCHEMAS[feed], path, max_files_per_trigger)
        streams.append(stream.withColumn("table_name", F.lit(table)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def last_batch(segments: list[Segment]) -> int:
    """Id of the last micro-batch published in a commit (-1 before the first)."""
    done = [int(s.part_value) for s in segments if s.table_name == PROGRESS]
    return max(done) if done else -1


class ChangeApplier:
    """Applies micro-batches of change rows to the current tables and publishes these.

    ``snapshots`` maps each table to its snapshot DataFrame. ``derive`` is
    called after the tables are updated, with a function giving the current
    version of a table, the segments published so far, the micro-batch's
    change rows and a function giving a table as it was before the batch.
    It returns more tables to publish, whole or as an ``Upsert``.
    """

    def __init__(self, store: TableStore, snapshots: dict[str, DataFrame],
                 derive: Callable[..., dict[str, DataFrame | Upsert]] | None = None):
        self.store = store
        self.snapshots = snapshots
        self.derive = derive

    def current(self, table: str, segs: list[Segment]) -> DataFrame:
        """A table with all changes published in ``segs``."""
        stored = any(s.table_name == table for s in segs)
        return self.store.read(table, segs) if stored else self.snapshots[table]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        segs = self.store.current()
        if batch_id <= last_batch(segs):
            return
        out = [s for s in segs if s.table_name != PROGRESS]
        for table, snapshot in self.snapshots.items():
            key, seen = FEEDS[table][1], f"{table}_seen"
            rows = CH.latest_changes(batch.filter(F.col("table_name") == table), key, snapshot.columns)
            if any(s.table_name == seen for s in segs):
                known = self.store.read(seen, segs).select(key, F.col("seq").alias("_seen"))
                rows = rows.join(known, key, "left").filter(F.col("_seen").isNull() | (F.col("seq") > F.col("_seen"))).drop("_seen")
            rows = rows.checkpoint()
            changed = rows.select(key)
            out = upsert(self.store, out, seen, Upsert(key, changed, rows.select(key, "seq")))
            present = rows.filter(F.col("op") != "D").select(snapshot.columns)
            out = upsert(self.store, out, table, Upsert(key, changed, present), initial=snapshot)
        if self.derive is not None:
            derived = self.derive(lambda t: self.current(t, out), out, batch, lambda t: self.current(t, segs))
            for name, change in derived.items():
                out = upsert(self.store, out, name, change) if isinstance(change, Upsert) else replace_table(
                    out, name, self.store.write(name, change))
        out.append(Segment(PROGRESS, "", "batch", str(batch_id)))
        self.store.commit(out)


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Runs a stream over everything available now, then stops (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
