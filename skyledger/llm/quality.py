"""Text quality scores from a sparse ensemble of readable rules.

Small trees are grown over statistics of labelled texts. Every path from a root to a node is a rule, a
conjunction of comparisons such as "capitals > 0.4 and distinct words <= 0.5". A logistic regression with a lasso
penalty weighs the rules and drops most of them. What is left is a column expression that Spark compiles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

STATISTICS = (
    "capitals",  # share of A-Z among a-z and A-Z
    "digits",  # share of all bytes, as are the next four
    "marks",  # . , ; : ! ? ' " ( ) -
    "signs",  # all other ASCII punctuation
    "blanks",
    "line_feeds",
    "word_length",  # mean bytes
    "distinct_words",  # share
    "repeated_words",  # share of words equal to the one before
    "log_words",
)
LOWER, UPPER, DIGIT, MARK, SIGN, BLANK, FEED, OTHER = range(8)
#: The kind of every byte.
KINDS = np.full(256, OTHER, dtype=np.uint8)
for _kind, _bytes in (
    (LOWER, range(97, 123)), (UPPER, range(65, 91)), (DIGIT, range(48, 58)), (SIGN, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]),
    (MARK, b".,;:!?'\"()-"), (BLANK, b" \t\r\x0b\x0c"), (FEED, b"\n"),
):
    KINDS[list(_bytes)] = _kind


def text_statistics(text: bytes) -> list[float]:
    """The statistics of one UTF-8 text, in the order of ``STATISTICS``; all 0 for an empty one."""
    n = np.bincount(KINDS[np.frombuffer(text, np.uint8)], minlength=8).tolist()
    size, words = max(len(text), 1), text.split()
    count = max(len(words), 1)
    return [
        n[UPPER] / max(n[UPPER] + n[LOWER], 1), n[DIGIT] / size, n[MARK] / size, n[SIGN] / size, n[BLANK] / size,
        n[FEED] / size, (len(text) - n[BLANK] - n[FEED]) / count, len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count, float(np.log1p(len(words))),
    ]


def with_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """Adds ``statistics array<double>`` of the whole text; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([text_statistics(t.as_py() or b"") for t in batch], pa.list_(pa.float64()))

    return docs.withColumn("statistics", measure(F.col(column).cast("binary")))


@dataclass(frozen=True)
class Rule:
    """Comparisons that all must hold: (statistic, whether it must be above, threshold)."""

    tests: tuple[tuple[int, bool, float], ...]

    def column(self, statistics: str = "statistics") -> Column:
        value = F.col(statistics)
        return reduce(Column.__and__, [value[k] > t if above else value[k] <= t for k, above, t in self.tests])

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[k]} {'>' if above else '<='} {t:.4g}" for k, above, t in self.tests)


@dataclass
class RuleEnsemble:
    """A fitted model: rules with weights, and an intercept."""

    rules: dict[Rule, float]
    intercept: float

    def column(self) -> Column:
        """The probability of good quality, over a column ``statistics``."""
        total = reduce(Column.__add__, [F.when(r.column(), w).otherwise(0.0) for r, w in self.rules.items()], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> set[Rule]:
    """The rules of all paths in a forest's description, one indented line per comparison."""
    rules, path = set(), []
    for line in description.splitlines():
        if "Tree" in line:
            path = []
        elif found := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [(d, test) for d, test in path if d < depth]
            path.append((depth, (int(found[3]), found[4] == ">", float(found[5]))))
            rules.add(Rule(tuple(sorted({test for _, test in path}))))
    return rules


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 2e-4) -> RuleEnsemble:
    """Learns an ensemble from rows of ``text`` and ``label`` (1: good).

    Without rows of both kinds every text gets the share of good ones, or 1 if there are no rows.
    """
    rows = stored(with_statistics(sample).select(F.col("label").cast("double"), "statistics"), "statistics")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({}, -20.0 if 0.0 in counts else 20.0)
    points = rows.select("label", array_to_vector("statistics").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(points)
    rules = sorted(tree_rules(forest.toDebugString), key=str)
    held = F.array(*[r.column().cast("double") for r in rules])
    points = rows.select("label", array_to_vector(held).alias("features")).cache()
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(points)
    points.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients, strict=True) if abs(w) > 1e-6}
    return RuleEnsemble(weights, float(model.intercept))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Adds ``quality double``, the probability that a document is good, to ``docs``.

    Whole texts are measured; null texts count as empty. Columns of ``docs`` named ``quality`` or ``statistics``
    are replaced or dropped.
    """
    return with_statistics(docs).withColumn("quality", model.column()).drop("statistics")
