"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels`` and ``embeddings``.

Each takes ``(spark, location)`` and returns one row per document, vector or piece. Tokenizer files are read from
``tokenizers``, by default the folder that the environment variable TOKENIZER_DIR names on all machines.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    byte_bpe, divergence, exact_search, labelled, licenses, near_duplicates, packing, quality, sharding, subvector_clusters, token_files,
    toxicity, vector_duplicates, vector_search, words,
)
from skyledger.llm.tables import stored
from skyledger.session import run_folder

#: A document counts as good from this quality on, and as toxic from this toxicity on.
GOOD, TOXIC = 0.3, 0.5
#: The id that ends every document, and the tokens of a training sequence.
END, SEQUENCE = 2, 1024


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more, as classes with the number of links of each vector."""
    return vector_duplicates.vector_duplicates(read(spark, location, "embeddings"), cosine=0.93)


def text_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality scores of all documents by rules fitted on the labelled ones that aren't held out."""
    docs, labels = read(spark, location, "documents"), read(spark, location, "labels")
    scored = quality.score_quality(docs, quality.fit_rules(labelled.labelled_sample(docs, labels, "quality")))
    return scored_rows(scored, F.col("quality"), GOOD)


def text_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity scores of all documents by a lexicon fitted on the labelled ones that aren't held out."""
    docs, labels = read(spark, location, "documents"), read(spark, location, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.fit_lexicon(labelled.labelled_sample(docs, labels, "toxic")))
    return scored_rows(scored, F.col("toxicity"), TOXIC)


def scored_rows(scored: DataFrame, score: Column, threshold: float) -> DataFrame:
    rows = scored.select("doc_id", labelled.held_out().alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def text_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Documents that share 80% of their four-word shingles, as classes named by their smallest id."""
    return near_duplicates.near_duplicates(read(spark, location, "documents"), size=4, percent=80)


def byte_bpe_round_trip(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes all documents with byte-level BPE and decodes the ids, with digests of ids and decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode_documents(read(spark, location, "documents"), ranks)
    decoded = byte_bpe.decode_documents(encoded, ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        byte_bpe.decimal_digest("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth vector."""
    table = read(spark, location, "embeddings")
    return vector_search.nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=20)


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    return licenses.scan_licenses(read(spark, location, "documents"), licenses.known_digests(spark))


def packed_pieces(spark: SparkSession, docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of the tokenised documents lies in sequences of 1,024 tokens, with a checksum of its ids."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    pieces = packing.token_pieces(docs, ranks, SEQUENCE, END)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    packed = packing.pack_pieces(pieces, SEQUENCE)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_packing(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Packs all documents into training sequences of 1,024 tokens."""
    return packed_pieces(spark, read(spark, location, "documents"), tokenizers)


def token_id_files(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to binary files and reads them back, with a checksum of the ids."""
    encoder = partial(words.library_encoder, tokenizer_file("word_bpe_49k.json", tokenizers))
    folder = f"{run_folder(spark, 'llm')}/token_files"
    token_files.write_token_files(read(spark, location, "documents"), folder, encoder, END)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Deals all documents to 24 shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, location, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
    )
    placed = sharding.shard_documents(stored(rows, "sizes"), shards=24)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def exact_nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 embeddings with the largest integer inner product for every twentieth vector, without exception."""
    table = read(spark, location, "embeddings")
    return exact_search.exact_top_k(table, table.filter("vec_id % 20 = 0"), k=20, scale=64)


def source_divergence(spark: SparkSession, location: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.source_divergence(read(spark, location, "documents"), min_docs=10, top_terms=10)


def embedding_clusters(spark: SparkSession, location: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters, with their inertia and a digest of each centroid."""
    return subvector_clusters.subvector_clusters(read(spark, location, "embeddings"), k=8, rounds=10, dimensions=64, scale=1_024)
