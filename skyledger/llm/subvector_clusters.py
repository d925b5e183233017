"""Clustering by centroids with distances from dictionaries of subvectors.

Vectors of integers are kept in chunks. In a chunk the dimensions fall into blocks of neighbours, and every block
becomes a dictionary of its distinct subvectors plus one code per vector, without loss. A round computes the distance
between each dictionary entry and each centroid once; a vector's distance is the sum of those of its codes. The new
centroids come from how often each entry was dealt to each of them. Chunks report sums per centroid only, and all
arithmetic is in integers, so the result doesn't depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

#: Vectors of a chunk, and by how many times they must outnumber the entries of a dictionary that spans dimensions.
CHUNK, OUTNUMBER = 16_384, 4
#: Components are cut to this size, so that squared distances fit in 64 bits.
LARGEST = 2**26

#: A chunk: ids, then per block its number of dimensions, its dictionary and its codes.
ENCODED = "ids binary, widths array<int>, entries array<binary>, codes array<binary>"
#: One dimension block: the distinct subvectors and the place of each vector's own among them.
Block = tuple[np.ndarray, np.ndarray]


def dictionaries(vectors: np.ndarray) -> list[Block]:
    """The blocks of a chunk of integer vectors.

    A block takes in the next dimension as long as the vectors outnumber its distinct subvectors well; chunks with
    many copies get few wide blocks.
    """
    blocks, at = [], 0
    while at < vectors.shape[1]:
        first, codes = np.unique(vectors[:, at], return_inverse=True)
        entries, end = first[:, None], at + 1
        while end < vectors.shape[1]:
            more, places = np.unique(vectors[:, end], return_inverse=True)
            both, joined = np.unique(codes * len(more) + places, return_inverse=True)
            if OUTNUMBER * len(both) > len(vectors):
                break
            entries = np.column_stack([entries[both // len(more)], more[both % len(more)]])
            codes, end = joined, end + 1
        blocks.append((entries, codes))
        at = end
    return blocks


def encode(dimensions: int, scale: int):
    """Packs rows of ``vec_id, embedding`` into chunks of dictionaries and codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK:
                yield chunk(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
        if rows:
            yield chunk(pa.Table.from_batches(waiting))

    def chunk(table: pa.Table) -> pa.RecordBatch:
        vectors = table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, dimensions)
        blocks = dictionaries(np.clip(np.floor(scale * vectors), -LARGEST, LARGEST).astype(np.int64))
        return pa.RecordBatch.from_arrays([
            pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
            pa.array([[entries.shape[1] for entries, _ in blocks]], pa.list_(pa.int32())),
            pa.array([[entries.astype(np.int32).tobytes() for entries, _ in blocks]], pa.list_(pa.binary())),
            pa.array([[codes.astype(np.uint32).tobytes() for _, codes in blocks]], pa.list_(pa.binary())),
        ], ["ids", "widths", "entries", "codes"])

    return run


def decoded(row: dict) -> Iterator[Block]:
    for width, entries, codes in zip(row["widths"], row["entries"], row["codes"], strict=True):
        yield np.frombuffer(entries, np.int32).reshape(-1, width).astype(np.int64), np.frombuffer(codes, np.uint32)


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it per vector; the smaller number wins ties."""
    total, at = np.zeros((len(centroids), len(blocks[0][1])), np.int64), 0
    for entries, codes in blocks:
        parts = centroids[:, at:at + entries.shape[1]]
        at += entries.shape[1]
        table = np.zeros((len(centroids), len(entries)), np.int64)
        for column, part in zip(entries.T, parts.T, strict=True):
            table += (column - part[:, None]) ** 2
        total += table[:, codes]
    cluster = total.argmin(axis=0)
    return cluster, total[cluster, np.arange(total.shape[1])]


def sums(blocks: list[Block], cluster: np.ndarray, k: int) -> np.ndarray:
    """Componentwise sums of the vectors of each cluster, from how often it holds each dictionary entry."""
    out = []
    for entries, codes in blocks:
        held = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, len(entries))
        out.append(held @ entries)
    return np.concatenate(out, axis=1)


def subvector_clusters(table: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1_024,
                       seed: int = 3) -> DataFrame:
    """Clusters the rows of ``vec_id, embedding`` around ``k`` centroids.

    A component ``x`` counts as ``floor(scale * x)``, cut to ``LARGEST``. The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256. Each of ``rounds`` deals every vector to its nearest centroid by squared
    Euclidean distance (ties: the smaller number) and moves the centroids that got any to the floor of their mean.

    Returns ``vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string`` for
    the final centroids: the squared distance, summed over the cluster and over all, and the digest of the centroid's
    components joined by commas. Left out are rows without an id and vectors that are null, have other than
    ``dimensions`` components or hold null or non-finite ones. Rows that repeat an id each count. With fewer than
    ``k`` vectors there are fewer clusters; an empty table gives an empty result.
    """
    spark = table.sparkSession
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & finite)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(digest, "embedding").limit(k).collect()
    centroids = np.array([np.clip(np.floor(scale * np.array(r.embedding)), -LARGEST, LARGEST) for r in first], np.int64)
    centroids = centroids.reshape(len(first), dimensions)
    chunks = stored(rows.mapInArrow(encode(dimensions, scale), ENCODED), "chunks")

    for _ in range(rounds if first else 0):
        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            counts, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
            for batch in batches:
                for i in range(batch.num_rows):
                    blocks = list(decoded(batch.slice(i, 1).to_pylist()[0]))
                    cluster, _ = nearest(blocks, centroids)
                    counts += np.bincount(cluster, minlength=len(centroids))
                    total += sums(blocks, cluster, len(centroids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(counts)), pa.int32()), pa.array(counts), pa.array(total.tolist(), pa.list_(pa.int64()))],
                ["cluster", "n", "total"])

        per_task = chunks.mapInArrow(add_up, "cluster int, n long, total array<long>")
        components = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(dimensions)]
        moved = centroids.copy()
        for row in per_task.groupBy("cluster").agg(F.sum("n").alias("n"), *components).collect():
            if row.n:
                moved[row.cluster] = [row[f"c{i}"] // row.n for i in range(dimensions)]
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                cluster, distance = nearest(list(decoded(row)), centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["ids"], np.int64)), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    placed = stored(chunks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    names = pd.DataFrame({
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid_sha256": [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()],
    })
    names = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    overall = placed.agg(F.sum("distance").alias("inertia"))
    # As many rows as there are clusters, so both joins copy a few numbers to the tasks.
    about = F.broadcast(inertia.join(names, "cluster").crossJoin(overall))
    return placed.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
