"""Exact search for the largest integer inner products, as tiles of a matrix product.

Components become integers, so scores are exact and ties are real ties. Vectors are packed into shards and queries
into blocks, one row each, and every block meets every shard in a task of its own. There a shard is multiplied tile
by tile; each tile keeps only the best of every query, which join the query's list so far. The lists of all shards
are then merged in a tree: at each level a few lists of one query become one, so no task ever holds more than that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

#: Numbers in a shard and in a block of queries; vectors and queries of one tile.
SHARD_VALUES, BLOCK_VALUES = 2**21, 2**19
TILE_VECTORS, TILE_QUERIES = 8_192, 256
#: Tasks that the pairs of shards and blocks are dealt to, at most.
MOST_TASKS = 20_000
#: Lists that one step of the tree merges.
MERGED = 16

PACKED = "length int, part int, ids binary, codes binary"
FOUND = "query_id long, part int, best array<struct<lost: long, vec_id: long>>"


def integer_codes(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` per component, cut to what keeps every inner product within 64 bits."""
    most = math.isqrt((2**63 - 1) // max(1, vectors.shape[1]))
    return np.clip(np.floor(scale * vectors), -most, most).astype(np.int64)


def narrowest(codes: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest integer type that holds them."""
    largest = int(np.abs(codes).max(initial=0))
    return codes.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if largest <= np.iinfo(t).max))


def packed(rows: DataFrame, values: int, scale: int) -> DataFrame:
    """Vectors of one length dealt by id to parts of about ``values`` numbers, one row for each part.

    Of rows that share an id the smallest vector counts; they meet in one part.
    """
    sizes = rows.groupBy("length").agg(F.ceil(F.count("*") * F.greatest("length", F.lit(1)) / values).cast("int").alias("parts"))
    dealt = rows.join(sizes, "length").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        length, part = (k.as_py() for k in key)
        ids = table["vec_id"].to_numpy()
        vectors = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), length)
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        codes = narrowest(integer_codes(vectors[order], scale))
        return pa.table({
            "length": pa.array([length], pa.int32()), "part": pa.array([part], pa.int32()),
            "ids": pa.array([ids[order].tobytes()], pa.binary()), "codes": pa.array([codes.tobytes()], pa.binary()),
        })

    return dealt.select("length", "part", "vec_id", "embedding").groupBy("length", "part").applyInArrow(pack, PACKED)


def unpack(ids: bytes, codes: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors of a packed row; the width of its numbers follows from its size."""
    numbers = np.frombuffer(ids, np.int64)
    width = len(codes) // (len(numbers) * length) if length else 1
    return numbers, np.frombuffer(codes, f"i{width}").reshape(len(numbers), length)


def best_of_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ``k`` best scores in a shard and their ids, best first; missing ones have the id of the query."""
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    # Floating-point products are exact, and much faster, as long as no sum outgrows the mantissa.
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    queries = queries.astype(kind)
    top = np.zeros((len(queries), 0), np.int64), np.zeros((len(queries), 0), np.int64)
    for at in range(0, len(vectors), TILE_VECTORS):
        tile, names = vectors[at:at + TILE_VECTORS].astype(kind).T, ids[at:at + TILE_VECTORS]
        found = []
        for q in range(0, len(queries), TILE_QUERIES):
            scores = queries[q:q + TILE_QUERIES] @ tile
            own = query_ids[q:q + TILE_QUERIES]
            found.append(best_of_tile(scores, own, names, k))
        scores, names = (np.concatenate(side) for side in zip(*found, strict=True))
        scores, names = np.concatenate([top[0], scores], axis=1), np.concatenate([top[1], names], axis=1)
        order = np.lexsort((names, -scores), axis=1)[:, :k]
        top = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
    return top


def best_of_tile(scores: np.ndarray, own: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of a tile of scores the ``k`` best with their ids, in any order; ``names`` ascend.

    A partial selection finds the k-th score. All above it belong to the result, and of those equal to it the first.
    """
    held = min(k + 1, scores.shape[1])  # one more, since a query may meet itself
    least = np.partition(scores, -held, axis=1)[:, -held][:, None]
    rows, places = np.nonzero(scores >= least)
    found, ids = scores[rows, places].astype(np.int64), names[places]
    other = ids != own[rows]
    rows, found, ids = rows[other], found[other], ids[other]
    order = np.lexsort((ids, -found, rows))
    rows, found, ids = rows[order], found[order], ids[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    rows, found, ids, rank = (side[rank < k] for side in (rows, found, ids, rank))
    top = np.full((len(own), k), -np.iinfo(np.int64).max), np.repeat(own[:, None], k, axis=1)
    top[0][rows, rank], top[1][rows, rank] = found, ids
    return top


def exact_top_k(table: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product of integer vectors for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; a component ``x`` counts as ``floor(scale * x)``. Returns ``query_id long,
    rank int, vec_id long, score long``, ranks from 1, equal scores by the smaller id; with fewer than ``k``
    candidates all are returned. A query's own id is no candidate. Null ids and vectors that are null or hold null or
    non-finite components take no part, and only vectors of equal length meet. Of rows that share an id the smallest
    vector counts. Components so large that a score could outgrow 64 bits are cut to the largest that can't.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = lambda df: df.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
    ).filter(F.col("vec_id").isNotNull() & finite).withColumn("length", F.size("embedding"))
    shards = stored(packed(valid(table), SHARD_VALUES, scale), "shards")
    blocks = stored(packed(valid(queries), BLOCK_VALUES, scale), "blocks").toDF("length", "block", "query_ids", "asked")

    # Each side is copied to its partners under the key of the pair, so pairs spread over all tasks.
    pair = ["length", "part", "block"]
    partners = shards.select("length", "part").join(blocks.select("length", "block"), "length")
    tasks = min(max(1, partners.count()), MOST_TASKS)
    pairs = shards.join(partners, ["length", "part"]).repartition(tasks, *pair).join(
        blocks.join(partners, ["length", "block"]).repartition(tasks, *pair), pair)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                asking, asked = unpack(row["query_ids"], row["asked"], row["length"])
                scores, names = best_of_shard(asking, asked, *unpack(row["ids"], row["codes"], row["length"]), k)
                real = names != asking[:, None]
                ends = np.concatenate([[0], np.cumsum(real.sum(1))]).astype(np.int32)
                best = pa.StructArray.from_arrays([pa.array(-scores[real]), pa.array(names[real])], ["lost", "vec_id"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asking), pa.array(np.full(len(asking), row["part"], np.int32)), pa.ListArray.from_arrays(ends, best)],
                    ["query_id", "part", "best"],
                )

    found = pairs.select("length", "part", "ids", "codes", "query_ids", "asked").mapInArrow(search, FOUND)
    lists = shards.agg(F.max("part")).first()[0] or 0
    while True:
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        found = found.groupBy("query_id", F.floor(F.col("part") / MERGED).cast("int").alias("part")).agg(merged)
        lists //= MERGED
        if not lists:
            break
    ranked = found.select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.lost")).alias("score"),
    )
