"""Finding licence texts and notices in documents by canonical digests.

A text is brought into a canonical form in which copies of a licence are equal: lower case, without punctuation,
copyright statements, names of parties and differences of spelling. Its digest is then joined to those of known
licences. Every document is looked up as a whole, and so is each of its lines, since notices mostly stand on a line of
their own.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known notices and short licences, by SPDX identifier; full texts are in ``license_texts.jsonl``.
LICENSES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS "
     "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE "
     "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
     "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
     "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
)
#: Known digests, at most, that are sent to all executors; with more, lines are shuffled to meet them.
MOST_BROADCAST = 100_000
#: Spellings that licence comparison treats as equal.
SPELLINGS = (
    ("licence", "license"), ("organisation", "organization"), ("favour", "favor"), ("honour", "honor"),
    ("judgement", "judgment"), ("merchantibility", "merchantability"), ("acknowledgement", "acknowledgment"),
    ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("https", "http"), ("per cent", "percent"),
)
#: How the wording of licences begins, where nothing but a blank parts it from the holder's name.
OPENING = r"\b(?:" + "|".join((
    "permission (?:is|to)", "redistribution and use", "licensed under", "released under", "everyone is permitted", "all rights reserved", "you may",
    "this (?:software|work|program|library|file|licen[sc]e)", "the (?:above|software|mit|isc|bsd|apache)", r"\S+ comes with absolutely no warranty",
)).replace(" ", r"\s+") + r")\b"
#: The word copyright with a sign, a year or a place for one.
SIGN = r"(?:\bcopyright:?\s*(?:\(c\)|©|(?=[\[{<]?(?:\d{4}|yyyy|year)\b))|(?:\(c\)|©)\s*(?:copyright\b|(?=\d{4}\b)))\s*"
#: A full stop that ends a sentence.
STOP = r"(?<!\b(?:inc|ltd|corp|co|llc|jr|dr|st|al|\p{L}))\.(?=\s)"
#: A holder's name up to licence wording, over several lines if need be but within a sentence and paragraph.
NAME = rf"(?!{OPENING})(?:(?!{STOP})\S)++(?:(?:[ \t\r]++\n?|\n)[ \t\r]*+(?!{OPENING})(?:(?!{STOP})\S)++){{0,30}}+\.?(?=\s*{OPENING})"
#: A copyright statement. In quotes it ends with them, else before licence wording, or with its sentence or line.
#: Without a sign or year it must stand before licence wording or be a paragraph of one line.
STATEMENT = (
    rf"(?i)(?:(?<=[\"“])copyright\s*(?:\(c\)|©|\d{{4}})[^\"”]{{0,300}}(?=[\"”])"
    rf"|{SIGN}(?:{NAME}|(?:(?!{OPENING}|{STOP})[^\n])*+\.?)"
    rf"|\b(?-i:Copyright)\s+{NAME}"
    r"|(?<=\A|\n[ \t\r]{0,9}\n)[ \t]*(?-i:Copyright)[ \t][^\n]{1,120}(?=\n\s*?\n))"
    r"(?:\s*all\s+rights\s+reserved\b\.?)?"
)
#: The parties that a licence names in its conditions and disclaimer, in canonical form; they differ between copies.
PARTIES = (
    r"(?<=neither the names? of ).{1,200}?(?= nor the names? of )|(?<=provided by ).{1,100}?(?= as is )"
    r"|(?<= as is and ).{1,100}? disclaims?(?= all warranties )|(?<=in no event shall ).{1,100}?(?= be liable )"
)


def once(value: Column, rule: Callable[[Column], Column]) -> Column:
    """``rule(value)``, with the value computed once however often the rule names it."""
    return F.transform(F.array(value), rule)[0]


def canonical(text: Column) -> Column:
    """Texts that are the same licence have equal canonical forms; texts without words have an empty one."""
    signed = lambda low: F.contains(low, F.lit("copyright")) | F.contains(low, F.lit("(c)")) | F.contains(low, F.lit("©"))
    kept = once(F.lower(text), lambda low: F.when(signed(low), F.lower(F.regexp_replace(text, STATEMENT, " "))).otherwise(low))
    out = F.trim(F.regexp_replace(kept, r"[^\p{L}\p{N}]+", " "))
    for variant, spelling in SPELLINGS:
        out = F.replace(out, F.lit(variant), F.lit(spelling))
    return once(out, lambda words: F.when(
        F.contains(words, F.lit("in no event shall ")), F.regexp_replace(words, PARTIES, "the holder")
    ).otherwise(words))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_texts() -> list[tuple[str, str]]:
    """(Identifier, text) pairs of all notices and full licences that ship with the library.

    A licence is listed with and without its titles, and with and without what follows its terms.
    """
    pairs = list(LICENSES)
    lines = (resources.files("skyledger.llm") / "license_texts.jsonl").read_text(encoding="utf-8").strip().split("\n")
    for entry in map(json.loads, lines):
        terms, end, _ = entry["text"].partition("END OF TERMS AND CONDITIONS")
        for text in sorted({entry["text"], terms, terms + end}):
            pairs += ((entry["license_id"], f"{title}\n\n{text}") for title in ("", *entry["titles"]))
    return pairs


def known_digests(spark: SparkSession, known: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """The lookup table ``license_id, digest`` of (identifier, text) pairs, by default ``known_texts()``."""
    table = spark.createDataFrame(list(known_texts() if known is None else known), "license_id string, text string")
    return table.select("license_id", digest(F.col("text")).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``license_id`` (null unless the whole text is a licence) and ``notices``.

    ``notices`` lists the licences of which a line is the whole text, sorted and without repeats; it is empty if
    there are none, and for null or empty texts. Repeated ids give one row each with the findings of all. ``known``
    holds ``license_id`` and ``digest``.
    """
    whole = docs.select("doc_id", F.lit(True).alias("whole"), F.col("text").alias("unit"))
    lines = docs.select("doc_id", F.lit(False).alias("whole"), F.explode(F.split("text", "\n")).alias("unit"))
    units = whole.unionAll(lines).filter(F.length("unit") > 0)
    if known.count() <= MOST_BROADCAST:  # then frequent lines needn't share a task
        known = F.broadcast(known)
    hits = units.select("doc_id", "whole", digest(F.col("unit")).alias("digest")).join(known, "digest")
    found = hits.groupBy(F.col("doc_id").alias("id")).agg(
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"),
    )
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
