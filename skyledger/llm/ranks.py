"""Byte-level BPE from rank files: one line per token, its bytes in Base64 and its id."""

from __future__ import annotations

import base64
from functools import lru_cache
from typing import TYPE_CHECKING

from pyspark import SparkFiles

if TYPE_CHECKING:
    import tiktoken

#: How rank files cut a text before encoding: contractions, letters, digits and marks with a blank before, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file; on executors it may also be a file shipped with ``addFile``."""
    try:
        file = open(path, "rb")
    except FileNotFoundError:
        file = open(SparkFiles.get(path.rsplit("/", 1)[-1]), "rb")
    with file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


@lru_cache(maxsize=2)
def encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoder of a rank file without special tokens, read once per process."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token id, read once per process."""
    return {rank: token for token, rank in read_ranks(path).items()}
