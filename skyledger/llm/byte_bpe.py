"""Byte-level BPE over a whole corpus that encodes each distinct word once.

Frequent words (a word is a run of visible characters with the blank before it), which make up nearly all of a text,
are encoded first and reach all documents as a broadcast table of bounded size. Documents are taken in chunks of
bounded size. The distinct other words of every chunk are shuffled by word, so that each is encoded once for all
chunks, and their ids go back to the chunk, where the words' places in the texts are. A very frequent word leaves a
chunk once at the most, so it never meets in one task, and there may be any number of distinct words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.ranks import PATTERN, encoding, token_bytes
from skyledger.llm.words import slices, split_words

#: Longer words are never broadcast, which bounds the size of that table.
LONGEST_COMMON = 40
#: Characters of a chunk, about; a longer text is a chunk of its own.
CHUNK = 1_000_000
#: Stands between texts or words, in none of which the byte occurs, and four times between the ids of words.
BETWEEN = b"\xff"


def other_words(texts: Iterable[str], table: Container[str], groups: int) -> dict[int, list[str]]:
    """The distinct words of ``texts`` that aren't in ``table``, in groups by their hash and in a fixed order."""
    found = defaultdict(list)
    for word in sorted({word for text in texts for word in split_words(text) if word not in table}):
        found[crc32(word.encode()) % groups].append(word)
    return found


def frequent_words(docs: DataFrame, ranks_path: str, pattern: str, rows: int, most: int) -> dict[str, bytes]:
    """The most frequent words, ``most`` at the most, of ``rows`` random documents, with their ids.

    Which words are among them decides only how they reach the documents, not their ids.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch[0]:
                found.update(word for word in split_words(text.as_py()) if len(word) <= LONGEST_COMMON)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
        )

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(rows).withColumnRenamed("doc_id", "id")
    some = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"), "left_semi").select("text")
    counts = some.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = counts.filter("n > 1").orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()["word"].to_pylist()
    ids = word_ids(ranks_path, pattern)
    return {word: ids(word) for word in words}


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, sampled: int = 20_000,
                     common: int = 300_000) -> DataFrame:
    """Token ids of every text: ``doc_id long, ids binary`` (little-endian unsigned 32-bit integers).

    The ids equal those of encoding each text at once without special tokens. A null text is empty and has no
    ids. Each row gives one row, also if rows or ids repeat or ``doc_id`` is null; other columns are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = spark.sparkContext.broadcast(frequent_words(rows, ranks_path, pattern, sampled, common))
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, pa.Array, list[str], bytes]]:
        """Key, document ids, texts and joined texts of each chunk. The key depends on the texts alone."""
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part[1].to_pylist()
                for start, end in slices(texts, CHUNK):
                    joined = BETWEEN.join(text.encode() for text in texts[start:end])
                    yield blake2b(joined, digest_size=16).digest(), part[0][start:end], texts[start:end], joined

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, texts, _ in chunks(batches):
            found = other_words(texts, known.value, groups)
            yield pa.RecordBatch.from_arrays([
                pa.array([key] * len(found), pa.binary()), pa.array(found.keys(), pa.int32()),
                pa.array([BETWEEN.join(word.encode() for word in words) for words in found.values()], pa.binary()),
            ], names=["chunk", "group", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = lru_cache(100_000)(word_ids(ranks_path, pattern))
        for batch in batches:
            found = [(4 * BETWEEN).join(ids(word.decode()) for word in words.split(BETWEEN)) for words in batch[2].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(found, pa.binary())], names=["asked", "group", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 6)
        for key, doc_ids, _, joined in chunks(batches):
            yield pa.RecordBatch.from_arrays([
                pa.array([key], pa.binary()), pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())),
                pa.array([len(joined)], pa.int64()), pa.array([codec.compress(joined, asbytes=True)], pa.binary()),
            ], names=["chunk", "doc_ids", "size", "packed"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, codec, encode_word = known.value, pa.Codec("zstd"), word_ids(ranks_path, pattern)
        for batch in batches:
            for k in range(batch.num_rows):
                doc_ids, size, packed, answers = (column[k].as_py() for column in batch.columns)
                texts = [text.decode() for text in codec.decompress(packed, size, asbytes=True).split(BETWEEN)]
                asked, others = other_words(texts, table, groups), {}
                for answer in answers or ():
                    others.update(zip(asked.pop(answer["group"]), answer["ids"].split(4 * BETWEEN), strict=True))
                # Should a table be read in other batches the second time, a chunk has no answers.
                others.update((word, encode_word(word)) for words in asked.values() for word in words)
                ids = [b"".join([table[w] if w in table else others[w] for w in split_words(text)]) for text in texts]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    asked = rows.mapInArrow(ask, "chunk binary, group int, words binary")
    # A word meets its equals from all chunks and gets the ids of one encoding.
    met = asked.repartition("group").mapInArrow(encode, "asked binary, group int, ids binary")
    # Equal chunks ask for the same words, and a set holds their answers once.
    answers = met.groupBy("asked").agg(F.collect_set(F.struct("group", "ids")).alias("answers"))
    # Texts cross the network once, compressed.
    texts = rows.mapInArrow(pack, "chunk binary, doc_ids array<long>, size long, packed binary")
    joined = texts.join(answers, F.col("chunk") == F.col("asked"), "left").select("doc_ids", "size", "packed", "answers")
    return joined.mapInArrow(assemble, "doc_id long, ids binary")


def word_ids(ranks_path: str, pattern: str) -> Callable[[str], bytes]:
    """A function that encodes one word; the rank file is read when the first word comes."""
    return lambda word: encoding(ranks_path, pattern).encode_to_numpy(word).astype("<u4", copy=False).tobytes()


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded binary`` to rows with ``ids``: the bytes of their tokens, looked up in the token table."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        look_up = token_bytes(ranks_path).__getitem__
        return pa.array([
            None if ids.as_py() is None else b"".join(map(look_up, np.frombuffer(ids.as_buffer(), "<u4").tolist()))
            for ids in column
        ], pa.binary())

    return encoded.withColumn("decoded", decode("ids"))


def decimal_digest(column: str):
    """SHA-256 of ids written as decimal numbers and joined by single blanks, without keeping that long form."""

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        return pa.array([
            None if x.as_py() is None else sha256(" ".join(map(str, np.frombuffer(x.as_buffer(), "<u4").tolist())).encode()).hexdigest()
            for x in ids
        ], pa.string())

    return digest(column)
