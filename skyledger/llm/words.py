"""Encoding texts word by word, so that a tokenizer sees each distinct word once.

Byte-pair tokenizers first cut a text by a pattern and then encode every match on its own. None of the
patterns in use lets a match run across a single blank or line feed between two visible characters, so a
text can be cut there beforehand and the ids of the parts put together: the result equals that of the whole
text. Words repeat so often that looking their ids up is several times faster than encoding the text.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Sequence

CUT = "\x1e"
TWO_BLANKS = re.compile(r"\s\s")
MARKS = string.punctuation
#: Byte-level BPE files write printable bytes as themselves and the rest, in order, from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - PRINTABLE))}
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n]\S)")


def split_words(text: str) -> list[str]:
    """The words of ``text``, each with the one blank or line feed before it; joined, they are the text."""
    if CUT in text or TWO_BLANKS.search(text):
        return BOUNDARY.split(text)
    return text.replace(" ", CUT + " ").replace("\n", CUT + "\n").split(CUT)


class WordEncoder:
    """Encodes texts through a table of words already seen.

    ``encode`` gets a list of new words and returns their ids, or these as bytes; ``prepare`` changes a text first. The table is emptied when it would hold more
    than ``most`` words, which bounds its memory; frequent words are back at once.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int] | bytes]],
                 prepare: Callable[[str], str] | None = None, most: int = 500_000):
        self.encode_new = encode
        self.prepare = prepare or str
        self.most = most
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; a null text has none."""
        split = [split_words(self.prepare(t)) if t else [] for t in texts]
        wanted = set().union(*split)
        new = wanted - self.known.keys()
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = wanted
        if new:
            words = list(new)
            for word, ids in zip(words, self.encode_new(words), strict=True):
                self.known[word] = ids if isinstance(ids, bytes) else array("I", ids).tobytes()
        look_up = self.known.__getitem__
        return [b"".join(map(look_up, words)) for words in split]


def slices(texts: Sequence[str | None], most_chars: int = 4_000_000) -> Iterable[tuple[int, int]]:
    """Cuts a batch of texts into ranges of about ``most_chars`` characters, so that long texts don't add up."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def library_encoder(path: str) -> WordEncoder:
    """A word encoder over a byte-level BPE file of the ``tokenizers`` library.

    Special tokens in a text are ordinary text. A word of letters with marks behind it goes straight to the BPE
    model, as the split pattern would hand it over; all other words take the library's whole way. A tokenizer
    with a normalizer is expected to compose, lower-case and drop blanks, one without keeps the text as it is.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs as many tasks as there are cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    lowers = tokenizer.normalizer is not None
    tokenize = tokenizer.model.tokenize
    tails: dict[str, list] = {"": []}

    def tokens(part: str) -> list:
        """The tokens of one match of the split pattern."""
        printable = part.isascii() and part[0] != " "
        return tokenize(part if printable else part.encode().decode("latin-1").translate(BYTE_SYMBOLS))

    def encode(words: list[str]) -> Iterable[Sequence[int] | bytes]:
        for word in words:
            bare = word.rstrip(MARKS)
            stem = bare[1:] if bare[:1] == " " else bare
            if not stem.isalpha():
                yield tokenizer.encode(word, add_special_tokens=False).ids
                continue
            tail = word[len(bare):]
            if tail not in tails:
                if len(tails) > 10_000:
                    tails.clear()
                tails[tail] = tokens(tail) if tail else []
            yield [token.id for token in tokens(stem if lowers else bare) + tails[tail]]

    return WordEncoder(encode, lower if lowers else None)


def lower(text: str) -> str:
    """Composed, on one line and lower-cased letter by letter; a final sigma gets no form of its own."""
    return unicodedata.normalize("NFC", text.replace("\n", " ")).replace("\u03a3", "\u03c3").lower()
