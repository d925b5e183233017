"""Groups of near-duplicate texts by SetSketch registers over word shingles.

The sketch of a set has many registers. Each holds the smallest of exponentially distributed hash values, on a
logarithmic scale and cut to 16 bits; the registers of a union are the maxima of those of its parts, and two sets
agree in a register about as often as they overlap. Registers are put into bands. Texts that agree in a whole band
may be similar; they are gathered into loose groups, by links to the smallest id of each band value only. Within
a loose group the similarity of texts is estimated from the registers by likelihood and confirmed on full sets.
Large groups are compared in blocks of bounded size, which report links that join components, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.tables import stored

#: With 40 bands of 6 registers, texts with a similarity of 0.8 miss each other in all bands 5 times in a million.
BANDS, ROWS = 40, 6
#: Base of the logarithm, rate of the exponential distribution and largest register value.
BASE, RATE, LIMIT = 1.001, 20.0, 65_535
#: How far below the threshold an estimate may lie for the full sets to be compared: more than four deviations.
SLACK = 0.12
#: Texts and shingles that one block holds, about.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1_000_000

#: Rows of 40 bytes that are broadcast at most.
MOST_LISTED = 1_000_000

_random = np.random.default_rng(20_240_601)
FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
BAND_FACTORS = _random.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; equal values stay equal and different ones different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """Per UTF-8 text the sorted 64-bit hashes of its distinct shingles of ``size`` words.

    A-Z are lower-cased; words are runs of bytes other than blanks and the controls 9 to 13. A text with fewer
    words has its whole sequence as its one shingle, one without words an empty set.
    """
    split = [text.lower().split() if text else [] for text in texts]
    flat = [word for words in split for word in words]
    if not flat:
        return [np.zeros(0, np.uint64) for _ in texts]
    hashes = hash_array(np.array([*flat, None], dtype=object)[:-1], categorize=False)
    runs = np.zeros(max(len(flat) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = (runs + hashes[k:k + len(runs)]) * STEP
    runs = mix(runs)
    out, start = [], 0
    for words in split:
        n = len(words)
        if n >= size:
            out.append(np.unique(runs[start:start + n - size + 1]))
        elif n:
            whole = np.uint64(n)
            with np.errstate(over="ignore"):
                for h in hashes[start:start + n]:
                    whole = (whole + h) * STEP
            out.append(mix(np.array([whole])))
        else:
            out.append(np.zeros(0, np.uint64))
        start += n
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty, as unsigned 16-bit registers."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at:at + 512, None] * FACTORS).min(axis=0), out=least)
    value = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, LIMIT).astype(np.uint16)


def band_values(sketch: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band's registers, different for equal registers in different bands."""
    total = (sketch.reshape(BANDS, ROWS).astype(np.uint64) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return mix(total + np.arange(BANDS, dtype=np.uint64) * STEP).view(np.int64)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, two hashes that identify the set, and its ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = shingle_sets(part[1].to_pylist(), size)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part[0], "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "set_b": np.array([mix(s ^ STEP).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "bands": pa.array([band_values(registers(s)) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def likely_similar(sketch: np.ndarray, others: np.ndarray, n: int, sizes: np.ndarray, at_least: float) -> np.ndarray:
    """Whether the joint maximum-likelihood estimate of the Jaccard similarity is ``at_least`` that much.

    The likelihood of the numbers of larger, smaller and equal registers is concave in the similarity, so its
    slope at ``at_least`` tells on which side the estimate lies.
    """
    above, below = (sketch > others).sum(axis=1), (sketch < others).sum(axis=1)
    equal = len(sketch) - above - below
    u, v = n / (n + sizes), sizes / (n + sizes)
    possible = np.minimum(u / v, v / u) > at_least
    share = (BASE - 1) / BASE
    x, y = np.maximum(u - v * at_least, 1e-12), np.maximum(v - u * at_least, 1e-12)
    p, q = -np.log1p(-x * share) / np.log(BASE), -np.log1p(-y * share) / np.log(BASE)
    dp, dq = v * share / ((1 - x * share) * np.log(BASE)), u * share / ((1 - y * share) * np.log(BASE))
    slope = -above * dp / p - below * dq / q + equal * (dp + dq) / np.maximum(1 - p - q, 1e-12)
    return possible & (slope >= 0)


def joining_links(ids: np.ndarray, sets: list[np.ndarray], percent: int, apart: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Confirmed links among a block of texts that join all its components, and no more.

    ``apart`` marks the two halves of a block when only links between them are wanted.
    """
    sketch, sizes = np.array([registers(s) for s in sets]), np.array([len(s) for s in sets])
    root = list(range(len(ids)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    links = []
    for k in range(len(ids) - 1):
        near = likely_similar(sketch[k], sketch[k + 1:], sizes[k], sizes[k + 1:], percent / 100 - SLACK)
        if apart is not None:
            near &= apart[k + 1:] != apart[k]
        for other in (np.flatnonzero(near) + k + 1).tolist():
            a, b = find(k), find(other)
            if a != b:
                shared = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                if 100 * shared >= percent * (sizes[k] + sizes[other] - shared):
                    root[b] = a
                    links.append((int(ids[k]), int(ids[other])))
    return links


def confirmed_links(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join the near-duplicates within each loose group of texts.

    ``groups`` has ``doc_id``, ``component_id`` and ``n_shingles``. Small groups share a block; a group too large
    for one is dealt into blocks, of which every two meet in a task.
    """
    blocks = lambda: F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    total = groups.agg(blocks().alias("blocks"), F.count("*").alias("texts")).first()
    shared = max(1, total["blocks"] or 1)
    sizes = groups.groupBy("component_id").agg(blocks().alias("blocks"))
    placed = groups.join(sizes, "component_id").select(
        F.col("doc_id").alias("id"), "blocks",
        F.when(F.col("blocks") > 1, F.col("component_id")).otherwise(-1 - F.pmod(F.xxhash64("component_id"), F.lit(shared))).alias("key"),
        F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"),
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # Most texts are in no group. While the list of those that are stays small, they needn't all be shuffled.
    listed = F.broadcast(placed) if total["texts"] <= MOST_LISTED else placed
    members = texts.join(listed, F.col("doc_id") == F.col("id"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [s.tobytes() for s in shingle_sets(part[4].to_pylist(), size)]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(sets, pa.binary())], names=["id", "key", "block", "blocks", "shingles"])

    columns = "id long, key long, block int, blocks int, shingles binary"
    sets = members.select("id", "key", "block", "blocks", "text").mapInArrow(shingle, columns)
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "key", "block", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["id", "shingles"])
        found = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        apart = None if group["low"].iloc[0] == group["high"].iloc[0] else group["block"].to_numpy()
        return pd.DataFrame(joining_links(group["id"].to_numpy(), found, percent, apart), columns=["a", "b"], dtype="int64")

    return met.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles long, component_id long, kept boolean``.

    Two texts are linked if their sets of shingles of ``size`` words overlap by ``percent`` of their union.
    ``component_id`` is the smallest id that a document reaches over links, ``kept`` whether that is its own.
    Texts that are null or have no words are linked with nothing. Rows that share an id are one document; a null
    id is linked with nothing, and kept. Copies of a text are compared once, however many there are.
    """
    rows = stored(sketches(docs, size), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    copies = rows.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first"))
    copies = stored(copies, "copies")
    firsts = rows.join(copies.select("first"), F.col("doc_id") == F.col("first"), "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    loose = connected_components(banded.join(shared.select("band", "low"), "band").select("doc_id", "low"), "doc_id", "low")
    groups = loose.join(copies, F.col("id") == F.col("first")).select(F.col("id").alias("doc_id"), "component_id", "n_shingles")
    links = confirmed_links(docs, stored(groups, "groups"), size, percent)
    linked = connected_components(links)
    classes = copies.join(linked, F.col("first") == F.col("id"), "left").select(*same, F.coalesce("component_id", "first").alias("component_id"))
    found = rows.drop("bands").join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
