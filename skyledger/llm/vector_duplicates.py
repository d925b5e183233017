"""Near-duplicate embeddings by product quantisation.

Unit vectors are put into inverted lists by their nearest coarse centre, and what is left after subtracting it is
coded per subspace by the nearest entry of a small codebook. Vectors of one label meet in pairs of blocks of bounded
size. There each list is compared with all lists that can hold a vector within the wanted distance, which follows from
the planes between centres, so no link is lost. Distances to all codes come from a matrix product; codes that can't be
near, given how far each lies from its vector, are dropped and the rest is compared exactly. Blocks report counts per
vector and links that join components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.tables import stored
from skyledger.llm.vectors import k_means, matrix, samples, usable

#: Rows that the index is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Subspaces and codebook entries of each.
PARTS, CODES = 8, 32
#: Coarse lists, at most.
LISTS = 64
#: Numbers in a block of vectors, vectors that are compared with a block at once, and pairs compared exactly at once.
BLOCK_VALUES, TILE, PAIRS = 2**21, 256, 50_000
#: Tasks that the pairs of blocks are dealt to, at most.
MOST_TASKS = 20_000


@dataclass
class ProductQuantiser:
    """Coarse centres, and per subspace its columns and codebook."""

    centres: np.ndarray
    columns: list[np.ndarray]
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, units: np.ndarray, lists: int) -> ProductQuantiser:
        centres = k_means(units, lists)
        rest = units - centres[cls.nearest(units, centres)]
        columns = [c for c in np.array_split(np.arange(units.shape[1]), PARTS) if len(c)]
        return cls(centres, columns, [k_means(rest[:, c], CODES) for c in columns])

    @classmethod
    def unfitted(cls, length: int) -> ProductQuantiser:
        """One list and one code for all vectors of a length so rare that none was sampled: all are compared exactly."""
        return cls(np.zeros((1, length)), [np.arange(length)], [np.zeros((1, length))])

    @staticmethod
    def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and distance between vector and code of each unit vector."""
        lists = self.nearest(units, self.centres)
        rest = units - self.centres[lists]
        codes = np.stack([self.nearest(rest[:, c], book) for c, book in zip(self.columns, self.codebooks, strict=True)], axis=1)
        coded = np.concatenate([book[codes[:, k]] for k, book in enumerate(self.codebooks)], axis=1)
        return lists, codes.astype(np.uint8), np.linalg.norm(rest - coded, axis=1)

    def reached(self, units: np.ndarray, of_list: int, distance: float) -> np.ndarray:
        """For each list whether it can hold a vector within ``distance`` of one of these vectors of ``of_list``.

        A vector in another list lies beyond the plane halfway between the two centres, so that plane must be
        within reach.
        """
        squares = (self.centres**2).sum(1) - 2 * units @ self.centres.T
        between = np.linalg.norm(self.centres - self.centres[of_list], axis=1)
        return (squares - squares[:, [of_list]] <= 2 * distance * between + 1e-9).any(axis=0)

    def decode(self, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The vectors that lists and codes stand for."""
        return self.centres[lists] + np.concatenate([book[codes[:, k]] for k, book in enumerate(self.codebooks)], axis=1)


def units_of(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, first by their largest component so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1)[:, None]
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def near_pairs(index: ProductQuantiser, queries: pd.DataFrame, targets: pd.DataFrame, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all pairs with at least this cosine, a tile of queries at a time."""
    distance = math.sqrt(2 - 2 * cosine)
    a, b = (np.frombuffer(b"".join(side["unit"])).reshape(len(side), -1) for side in (queries, targets))
    lists, of = targets["list"].to_numpy(), queries["list"].to_numpy()
    coded = index.decode(lists, np.frombuffer(b"".join(targets["codes"]), np.uint8).reshape(len(targets), -1))
    # A code within reach has at least this inner product with the vector; the last term is more than rounding takes.
    least = (1 + (coded**2).sum(1) - (distance + targets["error"].to_numpy()) ** 2) / 2 - 1e-5
    coded, least = coded.astype(np.float32), least.astype(np.float32)
    for of_list in np.unique(of):
        members = np.flatnonzero(of == of_list)
        for rows in (members[at:at + TILE] for at in range(0, len(members), TILE)):
            places = np.flatnonzero(index.reached(a[rows], of_list, distance)[lists])
            q, t = np.nonzero(a[rows].astype(np.float32) @ coded[places].T >= least[places])
            q, t = rows[q], places[t]
            exact = [np.einsum("ij,ij->i", a[q[at:at + PAIRS]], b[t[at:at + PAIRS]]) >= cosine for at in range(0, len(q), PAIRS)]
            linked = np.concatenate([np.zeros(0, bool), *exact])
            yield q[linked], t[linked]


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between ids as one link per id, to the smallest id that it reaches over them."""
    ids, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = place[:len(left)], place[len(left):]
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
        if (root == before).all():
            return ids, ids[root]


def compare(index: ProductQuantiser, queries: pd.DataFrame, targets: pd.DataFrame | None, cosine: float) -> pd.DataFrame:
    """Per vector of two blocks, or of one, the copies it is linked with, and the smallest id it reaches within them."""
    other = queries if targets is None else targets
    ids, names = queries["id"].to_numpy(), other["id"].to_numpy()
    copies, held = queries["copies"].to_numpy(), other["copies"].to_numpy()
    links, back = np.zeros(len(ids), np.int64), np.zeros(len(names), np.int64)
    joined = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for q, t in near_pairs(index, queries, other, cosine):
        wanted = (ids[q] != names[t]) & ((q < t) | (targets is not None))
        q, t = q[wanted], t[wanted]
        if len(q):
            np.add.at(links, q, held[t])
            np.add.at(back, t, copies[q])
            joined = stars(np.concatenate([joined[0], ids[q]]), np.concatenate([joined[1], names[t]]))
    counted = pd.DataFrame({"id": np.concatenate([ids, names]), "links": np.concatenate([links, back])}).query("links > 0")
    return pd.concat([counted.assign(root=counted["id"]), pd.DataFrame({"id": joined[0], "links": 0, "root": joined[1]})]).astype("int64")


def vector_duplicates(table: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Per row of ``vec_id, embedding, label``: ``vec_id, n_links long, component_id long, kept boolean``.

    Vectors are linked if their labels are equal and their cosine is ``cosine`` or more, in double precision.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reached over links,
    ``kept`` says whether that is the row's own. Null labels, and vectors that are null, zero or hold null or
    non-finite components, link with nothing. Equal vectors are compared once. A null ``vec_id`` takes no
    part and is kept. Vectors of different lengths aren't linked.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    valid = usable(rows.filter("vec_id IS NOT NULL AND label IS NOT NULL"))
    first = stored(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    number = first.count()
    if not number:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lists = min(LISTS, max(1, round(math.sqrt(number) / 4)))
    fitted = {points.shape[1]: ProductQuantiser.fit(units_of(points), lists) for points in samples(first, SAMPLE_ROWS, key="id")}
    index = lambda length: fitted.get(length) or ProductQuantiser.unfitted(length)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for length, same in whole.groupby(whole["embedding"].map(len)):
                for at in range(0, len(same), 1_000):
                    batch = same.iloc[at:at + 1_000]
                    units = units_of(matrix(batch["embedding"]))
                    lists, codes, error = index(length).encode(units)
                    yield pd.DataFrame({
                        "label": batch["label"].to_numpy(), "length": length, "id": batch["id"].to_numpy(), "copies": batch["copies"].to_numpy(),
                        "list": lists, "codes": [c.tobytes() for c in codes],
                        "error": error, "unit": [u.tobytes() for u in units],
                    })

    kind = first.schema["label"].dataType.simpleString()
    coded = stored(first.mapInPandas(encode, (
        f"label {kind}, length int, id long, copies long, list int, codes binary, error double, unit binary"
    )), "codes")
    of = ["label", "length"]
    sizes = stored(coded.groupBy(of).agg(F.ceil(F.count("*") * F.col("length") / BLOCK_VALUES).cast("int").alias("blocks")), "sizes")
    pairs = sizes.agg(F.sum(F.col("blocks") * (F.col("blocks") + 1) / 2)).first()[0]
    met = coded.join(sizes, of).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).select(
        *of, "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "id", "copies", "list", "codes", "error", "unit",
    ).withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("other")
    pair = [*of, "a", "b"]

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        a, b = int(group["a"].iloc[0]), int(group["b"].iloc[0])
        side = lambda block: group[group["block"] == block].reset_index(drop=True)
        return compare(index(int(group["length"].iloc[0])), side(a), side(b) if a != b else None, cosine)

    dealt = met.repartition(min(int(pairs), MOST_TASKS), *pair)
    found = stored(dealt.groupBy(pair).applyInPandas(meet, "id long, links long, root long"), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root"), "id", "root")
    classes = first.join(counts, "id", "left").join(components, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    placed = valid.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = rows.select("vec_id").join(placed.select("vec_id"), "vec_id", "left_anti")
    rest = rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed.unionAll(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
