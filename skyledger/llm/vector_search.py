"""Nearest vectors by inner product with collision-counting hashing.

Many random lines split the sphere in halves. A vector and a query collide on a line if they lie on the same side, and
the more lines they collide on, the smaller their angle is likely to be. So collisions are counted first, on packed
bits, and only vectors with enough of them are compared exactly. How many are enough follows from the k-th best score
found so far: the search begins with the vectors that collide most and widens to all that may still be better. Inner
products become angles by one added component, taken anew for each tile of vectors of similar length. Queries meet the
table in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.llm.tables import stored
from skyledger.llm.vectors import usable

#: Random lines, a multiple of 64.
LINES = 512
#: Deviations below the mean number of collisions, at the angle of the k-th best, from which a vector is still compared.
DEVIATIONS = 3.0
#: Numbers in a block of vectors and in a block of queries; vectors and queries whose collisions are counted at once.
BLOCK_VALUES, ASKED_VALUES = 2**22, 2**20
TILE_VECTORS, TILE_QUERIES = 8_192, 64
#: Pairs compared exactly at once.
PAIRS = 50_000
#: Tasks that the pairs of blocks are dealt to, at most.
MOST_TASKS = 20_000


def sides(points: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """On which side of each line the points lie, as packed bits: 64 lines a row, a point in each column."""
    return np.ascontiguousarray(np.packbits(points @ lines > 0, axis=1).view(np.uint64).T)


def scores_of(queries: np.ndarray, vectors: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Inner products of the pairs that ``q`` and ``v`` list."""
    parts = [np.einsum("ij,ij->i", queries[q[at:at + PAIRS]], vectors[v[at:at + PAIRS]]) for at in range(0, len(q), PAIRS)]
    return np.concatenate([np.zeros(0), *parts])


class Best:
    """The ``k`` best scores found for each query of a tile; missing ones are minus infinity."""

    def __init__(self, queries: int, k: int):
        self.scores, self.ids = np.full((queries, k), -np.inf), np.zeros((queries, k), np.int64)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in scores of queries; equal ones rank by the smaller id."""
        wanted = scores >= self.scores[rows, -1]
        rows, scores, ids = rows[wanted], scores[wanted], ids[wanted]
        touched = np.unique(rows)
        k = self.scores.shape[1]
        rows = np.concatenate([np.repeat(touched, k), rows])
        scores, ids = np.concatenate([self.scores[touched].ravel(), scores]), np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, rows))
        rows = rows[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        order, rows, rank = order[rank < k], rows[rank < k], rank[rank < k]
        self.scores[rows, rank], self.ids[rows, rank] = scores[order], ids[order]


def enough(cosines: np.ndarray) -> np.ndarray:
    """Collisions that nearly all vectors with at least these cosines have."""
    same = 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi
    return np.where(cosines > -1, np.floor(LINES * same - DEVIATIONS * np.sqrt(LINES * same * (1 - same))), 0)


def search(ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors found for each query, without those with its ``own`` id: query ids, ids and scores."""
    lines = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, LINES))
    lengths, asked = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    query_sides = sides(queries / asked[:, None], lines[:-1])
    starts = range(0, len(queries), TILE_QUERIES)
    best = [Best(len(queries[at:at + TILE_QUERIES]), k) for at in starts]
    for first in range(0, len(ids), TILE_VECTORS):
        names, tile, longest = ids[first:first + TILE_VECTORS], vectors[first:first + TILE_VECTORS], lengths[first]
        scaled = tile / longest
        held = sides(np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))]), lines)
        for at, top in zip(starts, best, strict=True):
            part = slice(at, at + TILE_QUERIES)
            apart = sum(np.bitwise_count(q[:, None] ^ v).astype(np.int16) for q, v in zip(query_sides[:, part], held, strict=True))
            collisions = LINES - apart
            # Until a query has k scores, the vectors that collide most give it some to go by.
            most = min(len(names), 16 * k + 1)
            least = enough(top.scores[:, -1] / (asked[part] * longest))
            if not first:
                least = np.partition(collisions, -most, axis=1)[:, -most]
            done = np.full(len(least), LINES + 1)
            while (least < done).any():
                q, v = np.nonzero((collisions >= least[:, None]) & (collisions < done[:, None]))
                other = names[v] != own[part][q]
                q, v = q[other], v[other]
                top.add(q, scores_of(queries[part], tile, q, v), names[v])
                done = np.minimum(done, least)
                least = enough(top.scores[:, -1] / (asked[part] * longest))
    scores, found = np.concatenate([b.scores for b in best]), np.concatenate([b.ids for b in best])
    real = scores > -np.inf
    return np.repeat(own, real.sum(1)), found[real], scores[real]


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id long, rank int, vec_id long, score double``, ranks
    from 1, equal scores by the smaller id. A query's own id is no candidate; with fewer than ``k`` candidates all
    are returned. Null ids, and vectors that are null, zero or hold null or non-finite components, take no part;
    candidates have the length of the query. Scores are inner products of the original vectors in double precision.
    """
    select = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter("vec_id IS NOT NULL")
    sized = lambda df: usable(select(df)).withColumn("length", F.size("embedding"))
    vectors, asked = sized(table), sized(queries)
    blocks = lambda values: F.ceil(F.count("*") * F.col("length") / values).cast("int")
    sizes = stored(vectors.groupBy("length").agg(blocks(BLOCK_VALUES).alias("t")).join(
        asked.groupBy("length").agg(blocks(ASKED_VALUES).alias("q")), "length"), "sizes")
    pairs = sizes.agg(F.sum(F.col("t") * F.col("q"))).first()[0] or 1

    def deal(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return df.join(sizes, "length").select(
            "length", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), F.lit(asks).alias("asks"), "vec_id", "embedding",
        )

    met = deal(vectors, "t", "q", False).unionByName(deal(asked, "q", "t", True))

    def meet(group: pa.Table) -> pa.Table:
        ids, asks = group["vec_id"].to_numpy(), group["asks"].to_numpy()
        vectors = group["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = search(ids[~asks], vectors[~asks], ids[asks], vectors[asks], k) if 0 < asks.sum() < len(ids) else ([], [], [])
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(types.items(), found, strict=True)})

    dealt = met.repartition(min(pairs, MOST_TASKS), "length", "t", "q")
    found = dealt.groupBy("length", "t", "q").applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
