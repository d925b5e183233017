"""Reading embedding columns: which vectors count, and their form in numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector can be compared, with the column cast to ``array<double>``.

    Left out are vectors that are null, empty or zero, or hold null or non-finite components. Vectors may differ in
    length; only those of one length can be compared with each other.
    """
    rows = table.withColumn(column, F.col(column).cast("array<double>"))
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(finite & F.exists(column, lambda x: x != 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def samples(table: DataFrame, rows: int, key: str = "vec_id", column: str = "embedding") -> list[np.ndarray]:
    """At most ``rows`` vectors with the smallest hashes of their keys, for fitting an index; a matrix per length."""
    chosen = table.select(key, column).orderBy(F.xxhash64(key), key).limit(rows).select(column).toPandas()[column]
    return [matrix(vectors) for _, vectors in chosen.groupby(chosen.map(len))]


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of at most ``k`` clusters of the rows of ``points``."""
    random = np.random.default_rng(seed)
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres
