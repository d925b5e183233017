"""Assigning documents to shards on a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring. A document's key is hashed to a place on the ring and belongs to
the next point clockwise. Shards have a capacity; keys that reach a full shard go on clockwise to the next
shard with room. With capacities that add up to the number of documents, counts differ by one at most, and a
new shard or document moves few others.

Only counts per arc of the ring reach the driver: their number is shards times points, whatever the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Places on the ring.
RING = 1 << 31


def ring(shards: int, points: int) -> list[tuple[int, int]]:
    """The points of all shards in ring order, as (place, shard); a shard's points don't depend on the others."""
    placed = {}
    for shard in range(shards):
        for k in range(points):
            place = int.from_bytes(hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest(), "little") % RING
            placed.setdefault(place, shard)
    return sorted(placed.items())


def capacities(total: int, shards: int) -> list[int]:
    """Room per shard: equal shares, the remainder spread over the first shards."""
    return [total // shards + (s < total % shards) for s in range(shards)]


def route(arcs: Sequence[tuple[int, int]], counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the keys of each arc go: rows of (arc, first rank, end rank, shard, slot of the first rank).

    First every arc fills its own shard, in ring order; what finds no room then walks clockwise to the next
    shard that has some.
    """
    room = capacities(sum(counts.values()), shards)
    used = [0] * shards
    out, over = [], []

    def put(arc: int, start: int, end: int, shard: int) -> int:
        taken = min(end - start, room[shard] - used[shard])
        if taken:
            out.append((arc, start, start + taken, shard, used[shard]))
            used[shard] += taken
        return start + taken

    for arc, (_, shard) in enumerate(arcs):
        n = counts.get(arc, 0)
        at = put(arc, 0, n, shard)
        if at < n:
            over.append((arc, at, n))
    for arc, at, n in over:
        step = arc
        while at < n:
            step = (step + 1) % len(arcs)
            at = put(arc, at, n, arcs[step][1])
    return out


def shard_documents(docs: DataFrame, shards: int, points: int = 64, key: str = "doc_id") -> DataFrame:
    """Adds ``shard int`` (from 0) and ``slot long`` (gapless from 0 in each shard) to ``docs``.

    Shards hold equal numbers of rows, at most one apart. The key places a row; rows with equal or null keys
    share a place on the ring, and stay together as far as room allows. ``key`` should be nearly unique: the
    rows of one arc are ranked together. An empty table gives an empty result. Columns of ``docs`` that are
    named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    arcs = ring(shards, points)
    places = np.array([place for place, _ in arcs])

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        """The first point at or after each place; beyond the last point the ring starts anew."""
        return pd.Series(np.searchsorted(places, place.to_numpy()) % len(places), dtype="int32")

    rows = docs.drop("shard", "slot").withColumn("_place", F.pmod(F.xxhash64(key), F.lit(RING)))
    rows = rows.withColumn("_arc", arc_of("_place"))
    counts = {r["_arc"]: r["n"] for r in rows.groupBy("_arc").agg(F.count("*").alias("n")).collect()}
    routes = spark.createDataFrame(
        route(arcs, counts, shards), "_route int, _from long, _to long, shard int, _slot long"
    )
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_place", F.col(key).asc_nulls_first())) - 1
    ranked = rows.withColumn("_rank", rank)
    # As many routes as arcs and overflows: a table of fixed size.
    placed = ranked.join(
        F.broadcast(routes),
        (F.col("_arc") == F.col("_route")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    )
    return placed.withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from")).drop(
        "_place", "_arc", "_rank", "_route", "_from", "_to", "_slot"
    )

