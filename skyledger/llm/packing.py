"""Packing tokenised documents into training sequences of one length, with little left empty.

Sum-of-squares packing: of the open sequences that have room for a piece, it takes the one that leaves the
smallest sum of squared counts of open sequences per residual gap. That keeps gaps of many sizes on offer, so
later pieces find one that fits. Pieces come longest first, and a new sequence is opened only if none has room.

Pieces are dealt at random into groups of a fixed size that are packed side by side; each group has the corpus'
mix of lengths and leaves at most a few sequences partly empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.ranks import PATTERN, encoding

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int, pattern: str = PATTERN) -> DataFrame:
    """The token ids of every document and an end token, cut into pieces of ``capacity`` at most.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and gives one piece, the end token.
    Only longer documents are cut, so that the first piece takes the remainder and all others are full. Per
    piece: ``piece`` from 0, ``start`` (ids before it in the document), ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks_path, pattern)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                ids = encoder.encode_to_numpy(text.as_py() or "").astype("<u4", copy=False).tobytes() + end
                n = len(ids) // 4
                at, stop = 0, (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    rows.append((doc_id, piece, at, stop - at, ids[4 * at:4 * stop]))
                    at, stop = stop, stop + capacity
                held += len(ids)
                if held > 16_000_000:
                    yield as_batch(rows)
                    rows, held = [], 0
            yield as_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_COLUMNS)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids"]
    )


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Per piece the sequence (from 0) and the offset it gets; lengths lie between 1 and ``capacity``."""
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, dtype=np.int64)
    made = 0
    for k in np.argsort(-lengths, kind="stable"):
        size = int(lengths[k])
        gaps = counts[size:capacity]
        used = np.flatnonzero(gaps)
        if len(used):
            # Moving a sequence from gap g to g - size changes the sum by 2 (count[g - size] - count[g] + 1);
            # a sequence that becomes full leaves the sum.
            change = np.where(used > 0, counts[used] + 1, 0) - gaps[used]
            gap = size + int(used[np.argmin(change)])
            counts[gap] -= 1
            target = open_by_gap[gap].pop()
        else:
            gap, target = capacity, made
            made += 1
        sequence[k], offset[k] = target, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_by_gap[gap - size].append(target)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int, group_rows: int = 50_000) -> DataFrame:
    """Adds ``sequence_id long`` and ``offset long`` to a table with ``doc_id``, ``piece`` and ``length``.

    Every sequence is filled from 0 without gaps and holds ``capacity`` tokens at most. The table is read
    twice, for its size and for packing, so store it first if it is costly. Equal rows are packed each on its
    own; an empty table gives an empty result; columns named as the two new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-pieces.count() // group_rows))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(packer(capacity), schema)


def packer(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares(group["length"].to_numpy(np.int64), capacity)
        first = int(group["_group"].iloc[0]) << 32
        return group.drop(columns="_group").assign(sequence_id=first + sequence, offset=offset)

    return pack


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of packed pieces that hold their ``ids``: ``sequence_id, ids binary, doc_ids``.

    A sequence holds a bounded number of pieces, which are put together in the order of their offsets.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b"").cast("binary"), lambda all_, part: F.concat(all_, part["ids"])).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
    )
