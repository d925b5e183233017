"""Serving claims in order, decided in rounds of set operations instead of one claimant at a time.

Every claimant wants a set of slots, all or nothing, and each slot is given away once. A claimant that is first in
line for all its slots gets them, whatever happens elsewhere, and all others that want one of these slots are out. So
a round serves all such claimants at once, however many of them crowd onto few slots, and the next round looks at
those still waiting. A round shuffles claims once by slot, and those still open once by claimant. What is left below a
fixed number of claims is served in order by one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Claims that one task may serve in order.
LAST_CLAIMS = 250_000


def serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The claimants, given in order with their slots, that find all of these free."""
    given: set[str] = set()
    for batch in batches:
        served = []
        for claimant, slots in zip(batch["claimant"], batch["slots"], strict=True):
            if given.isdisjoint(slots):
                given.update(slots)
                served.append(claimant)
        yield pd.DataFrame({"claimant": served}, dtype="int64")


def first_come(claims: DataFrame, last_claims: int = LAST_CLAIMS) -> DataFrame:
    """The ``claimant`` values that get all their slots.

    ``claims`` has one row per ``claimant long`` and ``slot string``, with the claimant's ``place`` in line, which no
    other claimant shares; copies count once. ``wants``, how many slots the claimant has, is counted if it is missing.
    Claims are read more than once, so they should come from a stored table. What each round leaves is checkpointed, so a
    lost executor doesn't repeat the rounds before.
    """
    if "wants" not in claims.columns:
        claims = claims.withColumn("wants", F.size(F.collect_set("slot").over(Window.partitionBy("claimant"))))
    waiting = claims.select("claimant", "place", "slot", "wants", F.lit(False).alias("served"))
    in_line = Window.partitionBy("slot").orderBy("place")
    whole = Window.partitionBy("claimant")
    rounds = []
    while waiting.count() > last_claims:
        # Whoever wants a single slot takes it, unless it is gone already. So nobody behind such a claimant can have it,
        # nor anybody behind one that was served.
        gone = F.min(F.when(F.col("served") | (F.col("wants") == 1), F.col("place"))).over(in_line)
        lined = waiting.select(
            "*", (F.row_number().over(in_line) == 1).alias("first"), gone.alias("gone"), F.lag("place").over(in_line).alias("before"))
        open_claims = lined.filter("NOT served AND (gone IS NULL OR place <= gone) AND (before IS NULL OR before <> place)")
        rounds.append(waiting.filter("served").select("claimant").distinct())
        waiting = open_claims.select(
            "claimant", "place", "slot", "wants", F.every("first").over(whole).alias("served"), F.count("*").over(whole).alias("open"),
        ).filter("open = wants").drop("open").checkpoint()
    rest = waiting.groupBy("claimant", "place").agg(F.collect_set("slot").alias("slots"))
    in_order = rest.repartition(1).sortWithinPartitions("place").select("claimant", "slots")
    out = in_order.mapInPandas(serve, "claimant long")
    for served in rounds[1:]:
        out = out.unionAll(served)
    return out


# Executors need nothing but pandas to run ``serve``, even when the package is not installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
