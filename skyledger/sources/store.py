"""Versioned Parquet tables with an atomic commit record.

Plain Parquet folders cannot be updated in place, and a refresh must be all
or nothing: readers keep seeing the previous warehouse until every table of
a run is written. So every write goes to a new folder, and a small commit
record (a JSON dataset under ``_commits``) lists, per table, the folders and
partition values that make up its current contents. A run publishes its
tables by writing one new commit record last; a failed run leaves no record,
and the previous commit stays current. Nothing is ever deleted or
overwritten, so a reader never sees a half-written table.

Partitioned tables are tracked per partition value, which lets a load
replace one snapshot day or rewrite only the booking months touched by
cancellations while every other partition keeps its files.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

ENTRY_SCHEMA = T.StructType([
    T.StructField("commit_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("part_col", T.StringType()),
    T.StructField("part_value", T.StringType()),
])


#: Partition column of tables that are split by a key only to be rewritten in parts; readers don't see it.
BUCKET = "key_bucket"


@dataclass(frozen=True)
class Segment:
    """A folder holding part of a table; ``part_value`` names the one partition it contributes."""

    table_name: str
    base: str
    part_col: str | None = None
    part_value: str | None = None


class TableStore:
    """Versioned tables under ``root`` with commit records in ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        """Opens the tables under ``root``, a new folder or one that earlier runs have written."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}
        self.rows: dict[str, int] = {}
        self.parts: dict[str, set[str]] = {}

    # ---- writing -------------------------------------------------------------------------
    def write(self, table: str, df: DataFrame, partition_by: str | None = None, gather: bool = True) -> list[Segment]:
        """Writes ``df`` to a new folder and returns the segments it holds.

        The rows of a partition are gathered first, so that many small pieces make few files. Large tables do
        without (``gather=False``): each task then writes a file per partition, and whole rows aren't shuffled again.

        Row count and partition values are collected by an ``Observation`` during
        the write itself, so no second pass over the data is needed; the set of
        partition values is bounded by the months or days one write covers.
        """
        base = f"{self.root}/{table}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"write-{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if partition_by is not None:
            metrics.append(F.collect_set(F.col(partition_by).cast("string")).alias("parts"))
        if partition_by is None:
            df.observe(obs, *metrics).write.mode("errorifexists").parquet(base)
            self.rows[base] = obs.get["rows"]
            return [Segment(table, base)]
        # A rebalance by the partition column lets adaptive execution size the
        # write tasks (splitting a large partition value, merging small ones),
        # so each partition folder gets a few well-sized files.
        balanced = df.hint("rebalance", partition_by) if gather else df
        balanced.observe(obs, *metrics).write.mode("errorifexists").partitionBy(partition_by).parquet(base)
        values = sorted(v for v in obs.get["parts"] if v is not None)
        if obs.get["rows"] == 0 or not values:
            # An empty write still records the table's schema in an empty file.
            empty = f"{base}-empty"
            df.limit(0).write.mode("errorifexists").parquet(empty)
            self.rows[empty] = 0
            return [Segment(table, empty)]
        self.rows[base] = obs.get["rows"]
        self.parts[base] = set(values)
        return [Segment(table, base, partition_by, v) for v in values]

    def written_rows(self, segments: list[Segment], table: str) -> int | None:
        """Rows this store wrote for ``table`` in ``segments`` (None when a folder predates this store)."""
        mine = [s for s in segments if s.table_name == table]
        bases = {s.base for s in mine}
        if any(b not in self.rows for b in bases):
            return None
        for b in bases:
            present = {s.part_value for s in mine if s.base == b and s.part_col is not None}
            if b in self.parts and present != self.parts[b]:
                return None
        return sum(self.rows[b] for b in bases)

    def merged(self, segments: list[Segment], table: str, most: int = 16) -> list[Segment]:
        """The segments, with those of ``table`` written anew as one folder once they lie in more than ``most``.

        Jobs that add a folder per run call this before they commit, so a table never has more folders than that.
        """
        mine = [s for s in segments if s.table_name == table]
        if len({s.base for s in mine}) <= most:
            return segments
        return replace_table(segments, table, self.write(table, self._rows(table, mine), mine[0].part_col))

    def commit(self, segments: list[Segment], schemas: dict[str, T.StructType] | None = None) -> str:
        """Publishes a new commit record listing every segment of every table."""
        commit_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows = [(commit_id, s.table_name, s.base, s.part_col, s.part_value) for s in segments]
        self.spark.createDataFrame(rows, ENTRY_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/commit={commit_id}"
        )
        if schemas:
            self._schemas.update(schemas)
        return commit_id

    # ---- reading -------------------------------------------------------------------------
    def current(self) -> list[Segment]:
        """Segments of the latest commit (an empty list before the first commit)."""
        # Only the commit folder names are listed (binaryFile reads no content unless asked),
        # then the one latest record is read, so the cost does not grow with the history.
        try:
            listing = self.spark.read.format("binaryFile").load(f"{self.root}/_commits")
            latest = listing.agg(F.max(F.col("commit").cast("string"))).first()[0]
        except AnalysisException:
            return []
        if latest is None:
            return []
        rows = self.spark.read.schema(ENTRY_SCHEMA).json(f"{self.root}/_commits/commit={latest}").collect()
        return [Segment(r.table_name, r.base, r.part_col, r.part_value) for r in rows]

    def read(self, table: str, segments: list[Segment] | None = None,
             schema: T.StructType | None = None) -> DataFrame:
        """The current contents of ``table``; partition filters prune whole folders."""
        return self._rows(table, segments, schema).drop(BUCKET)

    def _rows(self, table: str, segments: list[Segment] | None = None, schema: T.StructType | None = None) -> DataFrame:
        segs = [s for s in (self.current() if segments is None else segments) if s.table_name == table]
        parts: list[DataFrame] = []
        by_base: dict[str, list[Segment]] = {}
        for s in segs:
            by_base.setdefault(s.base, []).append(s)
        for base, group in sorted(by_base.items()):
            df = self.spark.read.parquet(base)
            col = group[0].part_col
            if col is not None:
                df = df.filter(F.col(col).cast("string").isin([s.part_value for s in group]))
            parts.append(df)
        if not parts:
            schema = schema or self._schemas.get(table)
            if schema is None:
                raise KeyError(f"table {table!r} has no data and no known schema")
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out


@dataclass(frozen=True)
class Upsert:
    """A change of a table: rows whose ``key`` is among the ``changed`` keys give way to ``rows``."""

    key: str
    changed: DataFrame
    rows: DataFrame


def upsert(store: TableStore, segments: list[Segment], table: str, change: Upsert, initial: DataFrame | None = None,
           buckets: int = 32) -> list[Segment]:
    """The segments after ``change``, of which only the buckets that hold a changed key are read and written.

    A table that isn't stored yet starts from ``initial``, or empty.
    """
    of_key = F.pmod(F.xxhash64(change.key), F.lit(buckets)).cast("int").alias(BUCKET)
    if any(s.table_name == table for s in segments):
        touched = [str(r[0]) for r in change.changed.select(of_key).distinct().collect()]
        if not touched:
            return segments
        mine = [s for s in segments if s.table_name == table and s.part_value in touched]
        before = store.read(table, mine) if mine else None
    else:
        touched, before = [], initial
    rows = change.rows
    if before is not None:
        rows = before.join(change.changed, change.key, "left_anti").select(rows.columns).unionByName(rows)
    written = store.write(table, rows.withColumn(BUCKET, of_key), BUCKET)
    return store.merged(replace_partitions(segments, table, written, touched), table)


def replace_partitions(current: list[Segment], table: str, new: list[Segment],
                       replaced_values: list[str]) -> list[Segment]:
    """Segments of ``table`` with the given partition values swapped for ``new``."""
    keep = [s for s in current if not (s.table_name == table and s.part_value in set(replaced_values))]
    return keep + new


def replace_table(current: list[Segment], table: str, new: list[Segment]) -> list[Segment]:
    """Segments with every segment of ``table`` replaced by ``new``."""
    return [s for s in current if s.table_name != table] + new

