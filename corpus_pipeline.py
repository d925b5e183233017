"""From raw documents to packed training sequences.

Toxic and low-quality documents are dropped, one document of each group of near-duplicates stays, and what is left
is tokenised and packed. Every stage reads all that the one before kept.

Null texts count as empty: they get a score like any other, are no near-duplicates, and are packed as an end token.
The filtering stages keep rows with a null id and all columns as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import labelled, near_duplicates, quality, queries, toxicity
from skyledger.llm.tables import stored


def beside_text(docs: DataFrame) -> DataFrame:
    """``text`` and the whole ``row`` of each document, so that scores can't clash with its columns."""
    return docs.select("text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity lexicon doesn't reject."""
    sample = labelled.labelled_sample(docs, queries.read(spark, sf_dir, "labels"), "toxic")
    scored = toxicity.score_toxicity(beside_text(docs), toxicity.fit_lexicon(sample))
    return scored.filter(F.col("toxicity") < queries.TOXIC).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules don't reject."""
    sample = labelled.labelled_sample(docs, queries.read(spark, sf_dir, "labels"), "quality")
    scored = quality.score_quality(beside_text(docs), quality.fit_rules(sample))
    return scored.filter(F.col("quality") >= queries.GOOD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id."""
    others = near_duplicates.near_duplicates(docs, size=5, percent=80).filter(~F.col("kept"))
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents lies in the training sequences."""
    return queries.packed_pieces(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each written to the shared folder and read again by the next."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
