"""How far the sources of a language differ in the words they use.

Every source of a language, and the language itself, gives each of its common terms a share of all their occurrences,
smoothed so that no share is zero. The difference of two shares ``p`` and ``q`` is ``(p - q)² / (p + q)``. Sources
are compared in pairs: each holds its terms as sorted arrays of term ids and counts, and the arrays of two sources
meet in a task. A search of the shorter in the longer finds the terms of both; those of only one side, and those of
neither, which all differ alike, are priced without being listed. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.llm.tables import stored

#: Shares are counted in parts of this, and every term gets so many occurrences on top of its own.
WHOLE, ADDED = 1_000_000_000, 2
#: Term ids of one array, and sources on either side of a comparison.
SEGMENT, TILE = 65_536, 16
#: Bytes of a text split at once, and distinct terms counted before they are handed on.
PIECE, HELD = 4_000_000, 300_000

#: Letters A to Z become lower case; all other characters of ASCII separate terms.
FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)
COUNTED = "lang string, source string, term binary, n long, docs long"


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, some millions of bytes at a time."""
    folded, start = text.encode().translate(FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed up as far as memory allows."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            before, seen = len(n), set()
            for words in terms(text):
                n.update(words)
                seen.update(words)
            docs.update(seen)
            held += len(n) - before
            if held >= HELD:
                yield from counted(counts)
                counts, held = {}, 0
    yield from counted(counts)


def counted(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, docs) in counts.items():
        names = list(n)
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(names, pa.binary()),
            pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in names], pa.int64()),
        ], ["lang", "source", "term", "n", "docs"])


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(WHOLE * (count + ADDED) / total)`` by long division, so that nothing outgrows 64 bits."""
    rest, share, total = counts + ADDED, np.zeros_like(counts), max(1, total)  # without common terms it is 0
    for _ in range(3):
        rest = rest * 1_000
        share = share * 1_000 + rest // total
        rest = rest % total
    return 1 + share


def share(count: Column, total: Column) -> Column:
    """``shares`` for columns."""
    product = F.lit(WHOLE).cast("decimal(18,0)") * (count + ADDED).cast("decimal(19,0)")
    return 1 + F.call_function("div", product, total.cast("decimal(19,0)"))


def difference(p: np.ndarray | int, q: np.ndarray | int) -> np.ndarray | int:
    """``(p - q)² / (p + q)``, rounded down."""
    return (p - q) * (p - q) // (p + q)


@dataclass(frozen=True)
class Side:
    """The terms of a source, by ascending id, with their shares, and the share of terms it lacks."""

    ids: np.ndarray
    shares: np.ndarray
    none: int

    @classmethod
    def of(cls, counts: pa.ListArray, total: int) -> Side:
        """From one row of term ids and counts; a source may have none."""
        pairs = counts.flatten()
        return cls(pairs.field("id").to_numpy(), shares(pairs.field("n").to_numpy(), total), int(shares(np.zeros(1, np.int64), total)[0]))


def merge(a: Side, b: Side, kept: int) -> int:
    """The difference of two sources over ``kept`` terms, those that neither lists among them."""
    if len(a.ids) > len(b.ids):
        a, b = b, a
    at = np.searchsorted(b.ids, a.ids)
    inside = at < len(b.ids)
    both = np.zeros(len(a.ids), bool)
    both[inside] = b.ids[at[inside]] == a.ids[inside]
    alone = np.ones(len(b.ids), bool)
    alone[at[both]] = False
    absent = kept - len(a.ids) - int(alone.sum())
    return int(
        difference(a.shares[both], b.shares[at[both]]).sum() + difference(a.shares[~both], b.none).sum()
        + difference(b.shares[alone], a.none).sum()
    ) + absent * difference(a.none, b.none)


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Differences between the sources of each language, and the terms that set a source apart.

    Reads ``text, lang, source`` of ``docs``, nulls as ''. A term is a run of letters A to Z, case ignored, and
    characters beyond ASCII; those in at least ``min_docs`` documents of a language count. Returns ``lang, source,
    part, item, value long, rank int``. With part 'pair', ``item`` is another source of the language and ``value`` their
    difference, summed over all terms, for every pair both ways. With part 'term' it is a term that the source uses
    more than the language does, ``top_terms`` at most. Ranks start at 1 with the largest value, equal values by item.
    A source without terms is compared like any other, and a language without common terms has differences of 0.
    Other columns of ``docs`` are ignored, repeated rows count each time, and an empty table gives an empty result.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = stored(read.select("lang", "source").distinct(), "sources")
    counts = read.mapInArrow(count_terms, COUNTED).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One row per term, with its count in each source; that many sources a language can have.
    common = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("all"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"),
    ).filter(F.col("docs") >= min_docs)
    common = stored(common.select("lang", "term", "all", "held", F.monotonically_increasing_id().alias("id")), "terms")
    found = common.select("lang", "term", "all", "id", F.inline("held"))

    # Smoothed numbers of occurrences: of each language, with its number of terms, and of each source.
    langs = common.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all").alias("lang_total"))
    sums = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(langs, "lang", "left").join(sums, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"),
        *((F.coalesce(c, F.lit(0)) + ADDED * F.coalesce("kept", F.lit(0))).alias(c) for c in ("total", "lang_total")),
    )
    value, item = F.col("value").desc(), F.col("item")
    order = Window.partitionBy("lang", "source").orderBy(value, item)
    ranked = lambda df, part: df.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    priced = found.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").cast("string").alias("item"),
        share(F.col("n"), F.col("total")).alias("p"), share(F.col("all"), F.col("lang_total")).alias("q"),
    ).filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
    telling = ranked(priced, "term").filter(F.col("rank") <= top_terms)
    return ranked(pair_differences(groups, found), "pair").unionAll(telling)


def pair_differences(groups: DataFrame, found: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, both ways.

    ``groups`` has the totals of each source, ``found`` its terms. Sources meet in tiles of ``TILE`` by ``TILE``, so that
    an array is copied once per tile and not once per partner. Long arrays are split by term id, and the values of
    their parts add up; so a task holds a bounded part of a bounded number of sources.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    segments = F.ceil(F.greatest("kept", F.lit(1)) / SEGMENT).cast("int")
    sources = stored(groups.select("lang", "source", "total", segments.alias("segments"), F.floor(place / TILE).cast("int").alias("tile")), "totals")
    sizes = sources.groupBy("lang").agg(F.max("segments").alias("segments"), F.max("tile").alias("last"))
    segment = F.pmod(F.xxhash64("id"), F.col("segments")).cast("int").alias("segment")
    dealt = found.join(sizes, "lang").select("lang", "source", segment, "id", "n")
    arrays = dealt.groupBy("lang", "source", "segment").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("counts"))
    kept = found.select("lang", "id").distinct().join(sizes, "lang").groupBy("lang", segment).agg(F.count("*").alias("kept"))
    every = sources.join(sizes.select("lang", "last"), "lang").withColumn("segment", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)))
    sides = every.join(arrays, ["lang", "source", "segment"], "left").join(kept, ["lang", "segment"], "left").na.fill(0, ["kept"])
    met = sides.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last")))).select(
        "lang", "segment", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
        "tile", "source", "total", "kept", "counts",
    )

    def price(table: pa.Table) -> pa.Table:
        first, second, kept_here = (table[c][0].as_py() for c in ("first", "second", "kept"))
        rows = zip(*(table[c].to_pylist() for c in ("source", "tile", "total")), strict=True)
        counts = table["counts"].combine_chunks()
        held = [(source, tile, Side.of(counts.slice(i, 1), total)) for i, (source, tile, total) in enumerate(rows)]
        out = [
            (a, b, merge(left, right, kept_here))
            for a, in_tile, left in held if in_tile == first
            for b, other_tile, right in held if other_tile == second and (first != second or a < b)
        ]
        names, others, values = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * len(out), pa.string()), "a": pa.array(names, pa.string()),
            "b": pa.array(others, pa.string()), "value": pa.array(values, pa.int64()),
        })

    parts = met.groupBy("lang", "segment", "first", "second").applyInArrow(price, "lang string, a string, b string, value long")
    summed = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return summed.select("lang", "value", F.inline(ways)).select("lang", "source", "item", "value")
