"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.near_duplicates import FACTORS, shingle_sets

#: Most labelled rows that a classifier is fitted on.
SAMPLE_ROWS = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label int`` of at most ``rows`` labelled documents that aren't held out.

    The rows are those with the smallest hashes of their ids, so the sample is random and stays the same. Its
    ids are few enough to broadcast, so ``docs`` isn't shuffled. Null labels, ids and texts are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .filter(F.col("_id").isNotNull() & F.col("label").isNotNull() & ~held_out("_id"))
        .orderBy(F.xxhash64("_id"), "_id").limit(rows)
    )
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label")


def without_copies(sample: DataFrame) -> DataFrame:
    """Thins out near-copies in a sample of ``text`` and ``label``, whose words would pass for typical of a label.

    Of texts that agree in one of two minima over hashed shingles of four words one stays, so that few members of
    a group of copies are left. The sample is small enough for one more shuffle.
    """

    def least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets([text.encode() for text in batch["text"]], 4)
            for k in range(2):
                batch[f"least_{k}"] = np.array([(s * FACTORS[k]).min() if len(s) else k for s in sets], np.uint64).view(np.int64)
            yield batch

    marked = sample.mapInPandas(least, "text string, label int, least_0 long, least_1 long")
    return marked.dropDuplicates(["label", "least_0"]).dropDuplicates(["label", "least_1"]).select("text", "label")
