"""Connected components of a link table, for links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Per linked id the smallest id it can reach: ``id long, component_id long``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then every node hands its smaller neighbours to the smallest. Components turn into stars around
    their smallest id after a number of rounds that grows with the logarithm of their size. A round is a
    grouped minimum, which combines before the shuffle, and a join that adaptive execution may split, so a hub
    with a large share of the links doesn't end up in one task. Each round is written to the checkpoint folder.
    Nulls and self links are ignored; an empty table gives an empty result.
    """
    edges = (
        links.select(F.least(left, right).cast("long").alias("low"), F.greatest(left, right).cast("long").alias("high"))
        .filter("low < high").distinct().checkpoint()
    )
    while True:
        both = edges.unionAll(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        both = both.toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        larger = both.join(least, "node").filter("other > node").select(F.col("root").alias("low"), F.col("other").alias("high"))
        larger = larger.filter("low < high").distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(smallest, "high")
        after = (
            smaller.select(F.col("root").alias("low"), F.col("low").alias("high"))
            .unionAll(smaller.select(F.col("root").alias("low"), "high"))
            .filter("low < high").distinct().checkpoint()
        )
        if state(after) == state(edges):
            break
        edges = after
    roots = after.select("low").distinct()
    return (
        after.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        .unionAll(roots.select(F.col("low").alias("id"), F.col("low").alias("component_id")))
    )


def state(edges: DataFrame) -> tuple:
    """A fingerprint of an edge table in one row: equal before and after a round that changed nothing."""
    digest = F.xxhash64("low", "high")
    return tuple(edges.agg(F.count("*"), F.bit_xor(digest), F.sum(digest % 1_000_003)).first())
