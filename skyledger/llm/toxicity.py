"""Toxicity scores from a weighted lexicon that is learnt from labelled documents.

The lexicon holds words and word beginnings that are much more frequent in toxic documents, each weighted by its
log odds. Texts are folded first: look-alike letters of other scripts and digits or signs in words become the
letters they stand for. All entries are found in one pass by an Aho-Corasick automaton. A hit inside an exception
phrase, a neighbourhood in which the entry is harmless, doesn't count. The sum of the weights is normalised by
the length of the text and turned into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.labelled import without_copies
from skyledger.llm.tables import stored

#: Letters that look like a Latin one in either case, after the Unicode confusables, and lower-case forms of capitals
#: that do.
LETTERS_LIKE = {
    "a": "ɑΑαАаᎪ", "b": "ƄΒВЬᏏᏴꞴв", "c": "СсᏟᴄⲤⲥꮯ", "d": "ԁᎠᏧ", "e": "ΕЕеҽᎬꬲε", "f": "ϜքẝꞘꞙꬵ", "g": "ƍɡԌցᏀᏳᶃ",
    "h": "ΗНһհᎻᏂⲎн", "i": "ıɩɪιіӏᎥꙇꭵ", "j": "ͿϳЈјᎫꞲ", "k": "ΚКᏦⲔкκ", "l": "ƖǀΙІӀᏞⲒⳐ", "m": "ΜϺМᎷⲘм", "n": "ΝոռⲚ",
    "o": "ΟοσОоՕօᴏᴑⲞⲟꬽ", "p": "ΡρРрᏢⲢⲣ", "q": "ԛգզ", "r": "ƦгᎡᏒᴦⲅꭇꭈꮁ", "s": "ƽЅѕՏᏕᏚꜱꮪ", "t": "ΤТᎢⲦтτ",
    "u": "ʋυՍսᴜꞟꭎꭒ", "v": "νѴѵᏙᴠꮩ", "w": "ɯѡԜԝաᎳᏔᴡꮃ", "x": "ΧХхⲬꞳχ", "y": "ɣʏΥγУуҮүᎩᎽᶌỿⲨꭚ", "z": "ΖᏃᴢꮓ",
}
#: The same for translation, with full-width and mathematical forms.
LOOK_ALIKES = str.maketrans({char: letter for letter, chars in LETTERS_LIKE.items() for char in chars} | {
    char: unicodedata.normalize("NFKC", char) for char in map(chr, (*range(0xFF21, 0xFF5B), *range(0x1D400, 0x1D6A4)))
})
#: Digits and signs written for letters.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
SUBSTITUTED = re.compile(r"[013457@$]+")
WORD = re.compile(r"[^\W\d_]+")
#: Shortest and longest word beginning that may become an entry.
SHORTEST, LONGEST = 4, 8
#: Entries and phrases that a lexicon holds at most.
MOST_ENTRIES = 5_000


def letters_meant(run: re.Match[str]) -> str:
    """The letters that a run of digits and signs stands for if it touches a letter, else the run itself."""
    text, start, end = run.string, run.start(), run.end()
    return run[0].translate(SUBSTITUTES) if text[end:end + 1].isalpha() or text[max(0, start - 1):start].isalpha() else run[0]


def fold(text: str) -> str:
    """Lower case, with look-alike letters and substitutes replaced.

    A 1 is written for i and for l, so both letters become i.
    """
    if not text.isascii():
        text = text.translate(LOOK_ALIKES)
    return SUBSTITUTED.sub(letters_meant, text.lower()).replace("l", "i")


def word_before(text: str, start: int) -> str:
    """The last word that ends before ``start``, however long it is or far away; empty if there is none."""
    while start and not text[start - 1].isalpha():
        start -= 1
    end = start
    while start and text[start - 1].isalpha():
        start -= 1
    return text[start:end]


def candidates(words: Iterable[str]) -> Iterator[str]:
    """The entries that match any of the distinct ``words``; one that ends in a blank matches whole words only."""
    starts = set()
    for word in words:
        yield word + " "
        starts.update(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
    yield from starts


@dataclass
class Lexicon:
    """A fitted model: entries with weights, exception phrases, and how a weight becomes a probability."""

    weights: dict[str, float]
    exceptions: set[tuple[str, str]] = field(default_factory=set)
    typical_words: float = 300.0
    slope: float = 1.0
    intercept: float = -3.0

    def __post_init__(self) -> None:
        """Entries and phrases are compared with folded texts; of entries that become equal the heaviest counts."""
        self.weights = {fold(entry): weight for entry, weight in sorted(self.weights.items(), key=lambda item: item[1])}
        self.exceptions = {(fold(first), fold(second)) for first, second in self.exceptions}

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry in self.weights:
            stem = entry.rstrip(" ")
            found.add_word(stem, sorted({stem, stem + " "} & self.weights.keys()))
        if self.weights:
            found.make_automaton()
        return found

    def hits(self, text: str, automaton) -> Iterator[tuple[float, tuple[str, str], tuple[str, str]]]:
        """Of a folded text each hit's weight, and the phrases it forms with the words before and after."""
        if not self.weights:
            return
        for last, entries in automaton.iter(text):
            start, end = last + 1 - len(entries[0].rstrip(" ")), last + 1
            if start and text[start - 1].isalpha():
                continue
            whole = end == len(text) or not text[end].isalpha()
            entry = max((e for e in entries if whole or e[-1] != " "), key=self.weights.__getitem__, default=None)
            if entry is not None:
                after = WORD.search(text, end if whole else end + 1)
                yield self.weights[entry], (word_before(text, start), entry), (entry, after[0] if after else "")

    def density(self, text: str, automaton) -> float:
        """Log of the weight of all hits over the root of the length in typical documents."""
        folded = fold(text)
        total = sum(
            weight for weight, before, after in self.hits(folded, automaton)
            if before not in self.exceptions and after not in self.exceptions
        )
        words = folded.count(" ") + 1
        return math.log1p(10 * total / math.sqrt(0.2 + 0.8 * words / self.typical_words))


def densities(texts: DataFrame, lexicon: Lexicon, column: str = "text"):
    """A column expression: the density of each text; null texts are empty."""

    @F.pandas_udf("double")
    def density(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.Series([lexicon.density(text or "", automaton) for text in batch], dtype="float64")

    return density(texts[column])


def fit_lexicon(sample: DataFrame, exceptions: Iterable[tuple[str, str]] = ()) -> Lexicon:
    """Learns a lexicon from rows of ``text`` and ``label`` (1: toxic).

    Near-copies are thinned out first. An entry must be associated with toxic documents beyond what chance brings about among so many candidates.
    Of entries that contain each other the best one stays, the longest if they are equal. Phrases around an entry
    that occur in clean documents at least as often as documents are clean become exceptions. Without any toxic
    or clean documents the lexicon is empty and all scores are low.
    """
    sample = stored(without_copies(sample), "labelled")
    sizes = {r["label"]: (r["n"], r["words"]) for r in sample.groupBy("label").agg(
        F.count("*").alias("n"), F.avg(F.length("text") / 6).alias("words")).collect()}
    clean, toxic = sizes.get(0, (0, 0))[0], sizes.get(1, (0, 0))[0]
    if not clean or not toxic:
        return Lexicon({})
    counts = stored(document_counts(sample, lambda text: candidates(set(WORD.findall(fold(text))))), "terms")
    total = counts.count()
    best = counts.withColumns({"g": association(toxic, clean)}).filter(F.col("g") > 2 * math.log(total + 1) + 4)
    rows = best.orderBy(F.desc("g"), F.desc(F.length("term")), "term").limit(MOST_ENTRIES).collect()
    weights: dict[str, float] = {}
    taken: set[str] = set()  # all beginnings of entries
    for row in rows:
        term = row["term"]
        if term in taken or any(term[:n] in weights for n in range(SHORTEST, len(term))):
            continue
        weights[term] = math.log((row["toxic"] + 0.5) / (toxic + 1)) - math.log((row["clean"] + 0.5) / (clean + 1))
        taken.update(term[:n] for n in range(1, len(term)))
    words = (clean * sizes[0][1] + toxic * sizes[1][1]) / (clean + toxic)
    lexicon = Lexicon(weights, set(exceptions), max(words, 1.0))

    def phrases(text: str, automaton=lexicon.automaton()) -> Iterator[str]:
        return iter({"\t".join(phrase) for _, *both in lexicon.hits(fold(text), automaton) for phrase in both})

    harmless = document_counts(sample, phrases).filter(
        (F.col("clean") >= 5) & (F.col("clean") * toxic >= F.col("toxic") * clean)
    )
    for row in harmless.orderBy(F.desc("clean"), "term").limit(MOST_ENTRIES).collect():
        lexicon.exceptions.add(tuple(row["term"].split("\t")))
    points = sample.select("label", array_to_vector(F.array(densities(sample, lexicon))).alias("features")).cache()
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(points)
    points.unpersist()
    lexicon.slope, lexicon.intercept = float(model.coefficients[0]), float(model.intercept)
    return lexicon


def document_counts(sample: DataFrame, terms) -> DataFrame:
    """In how many toxic and clean documents each term occurs: ``term, toxic, clean``, two documents at least."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found[int(label == 1)].update(terms(text))
                if len(found[0]) + len(found[1]) > 500_000:
                    yield table(found)
                    found[0].clear()
                    found[1].clear()
        yield table(found)

    def table(found: tuple[Counter[str], Counter[str]]) -> pd.DataFrame:
        clean, toxic = found
        names = list(clean.keys() | toxic.keys())
        return pd.DataFrame({"term": names, "toxic": [toxic[t] for t in names], "clean": [clean[t] for t in names]}).astype(
            {"term": "object", "toxic": "int64", "clean": "int64"})

    rows = sample.select("text", "label").mapInPandas(count, "term string, toxic long, clean long")
    return rows.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic + clean > 1")


def association(toxic: int, clean: int):
    """Log-likelihood ratio of a term's counts against equal shares in both classes; 0 if it isn't toxic."""
    share = toxic / (toxic + clean)
    n = F.col("toxic") + F.col("clean")
    part = lambda k, expected: F.when(k > 0, k * F.log(k / (n * expected))).otherwise(0.0)
    return F.when(F.col("toxic") > n * share, 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))).otherwise(0.0)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds ``toxicity double``, the probability that a document is toxic, to ``docs``.

    Whole texts are read; null texts count as empty. Columns of ``docs`` named ``toxicity`` are replaced.
    """
    z = densities(docs, lexicon) * lexicon.slope + lexicon.intercept
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-z)))
