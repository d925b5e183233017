"""Token ids in flat binary files that training jobs can map into memory.

A data set is a folder with, per part, ``*.tokens`` (all ids one after another, unsigned 16- or 32-bit
little-endian integers), ``*.offsets`` (signed 64-bit: where each document begins in the part, and the end) and
``*.documents`` (signed 64-bit document ids), and ``parts.json`` with one line per part: its files and ``base``,
the number of ids in all parts before it. Documents lie in ascending order of their ids. A task that is run
again writes new files, and only those of the attempt that Spark accepted are listed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import WordEncoder, slices

PART = "part int, name string, bits int, documents long, tokens long"
#: Bytes of ids that a reader hands on at a time.
CHUNK = 16_000_000


def write_token_files(docs: DataFrame, folder: str, make_encoder: Callable[[], WordEncoder], end_id: int,
                      bits: int = 16, parts: int | None = None) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``) and writes them to a new ``folder`` in any file system of Arrow.

    ``end_id`` ends every document. A null text is empty; rows with a null id come first and are written with
    id -1. An empty table gives a data set without documents. ``bits`` must hold the largest id; else it fails.
    """
    dtype = {16: "<u2", 32: "<u4"}[bits]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"part-{context.partitionId():05d}-{context.taskAttemptId()}"
        encoder, store, path = make_encoder(), *fs.FileSystem.from_uri(f"{folder}/{name}")
        store.create_dir(path.rpartition("/")[0], recursive=True)
        ids, counts = [], []
        with store.open_output_stream(f"{path}.tokens") as out:
            for batch in batches:
                ids += [-1 if x is None else x for x in batch[0].to_pylist()]
                texts = batch[1].to_pylist()
                for start, end in slices(texts):
                    for found in encoder.encode(texts[start:end]):
                        tokens = np.append(np.frombuffer(found, "<u4"), np.uint32(end_id))
                        if tokens.max() >> bits:
                            raise ValueError(f"token id {tokens.max()} doesn't fit into {bits} bits")
                        out.write(tokens.astype(dtype).tobytes())
                        counts.append(len(tokens))
        with store.open_output_stream(f"{path}.offsets") as out:
            out.write(np.array([0, *accumulate(counts)], dtype="<i8").tobytes())
        with store.open_output_stream(f"{path}.documents") as out:
            out.write(np.array(ids, dtype="<i8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([context.partitionId()], pa.int32()), "name": [name], "bits": pa.array([bits], pa.int32()),
            "documents": [len(ids)], "tokens": [sum(counts)],
        })

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange(parts, "doc_id") if parts else rows.repartitionByRange("doc_id")
    written = ordered.sortWithinPartitions("doc_id").mapInArrow(write, PART).collect()  # one row per part
    listed, base = [], 0
    for part in sorted(written, key=lambda r: r["part"]):
        if part["documents"]:
            listed.append(json.dumps(part.asDict() | {"base": base}))
            base += part["tokens"]
    store, path = fs.FileSystem.from_uri(f"{folder}/parts.json")
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as out:
        out.write("\n".join(listed).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reads a data set back: ``doc_id long, start long, ids binary``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit integers with the
    end token. Files in a local or mounted folder are mapped into memory, others are read in ranges.
    """
    store, path = fs.FileSystem.from_uri(f"{folder}/parts.json")
    with store.open_input_stream(path) as file:
        parts = [json.loads(line) for line in file.read().decode().splitlines()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch[0].to_pylist():
                yield from read_part(folder, parts[k])

    n = len(parts)
    return spark.range(0, n, 1, max(1, n)).mapInArrow(read, "doc_id long, start long, ids binary")


def read_part(folder: str, part: dict) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(f"{folder}/{part['name']}")
    with store.open_input_file(f"{path}.offsets") as file:
        offsets = np.frombuffer(file.read(), "<i8")
    with store.open_input_file(f"{path}.documents") as file:
        ids = np.frombuffer(file.read(), "<i8")
    width = part["bits"] // 8
    local = isinstance(store, fs.LocalFileSystem)
    with pa.memory_map(f"{path}.tokens") if local else store.open_input_file(f"{path}.tokens") as file:
        start = 0
        while start < len(ids):
            # As many documents as fit into a chunk, one at least.
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK // 4, side="right")) - 1)
            file.seek(int(offsets[start]) * width)
            tokens = np.frombuffer(file.read_buffer(int(offsets[end] - offsets[start]) * width), f"<u{width}").astype("<u4")
            bounds = ((offsets[start:end + 1] - offsets[start]) * 4).astype(np.int64)
            binary = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), end - start, [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(tokens.tobytes())]
            )
            doc_ids = pa.array(ids[start:end], mask=ids[start:end] == -1)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(part["base"] + offsets[start:end]), binary.cast(pa.binary())], names=["doc_id", "start", "ids"]
            )
            start = end
