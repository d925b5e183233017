"""Applying row change feeds to a table snapshot.

A feed row carries ``seq`` (one commit order shared by all feeds), ``op``
(I insert, U update with the full new row, D delete with only the key) and
the table's columns. Per key only the change with the highest ``seq``
counts, so exact duplicate deliveries and arrival order do not matter.

The latest change per key is an aggregation (``max_by`` on ``seq``) that
combines partially on the map side; the snapshot is then merged with it by
an anti join plus a union, never by rewriting rows one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.first_come import first_come
from skyledger.sources.tables import Sources


def latest_changes(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key: the ``seq``, ``op`` and columns of its highest-``seq`` change."""
    payload = F.struct(*[F.col(c) for c in ["seq", "op", *columns] if c != key])
    latest = changes.groupBy(key).agg(F.max_by(payload, F.col("seq")).alias("c"))
    return latest.select(key, "c.*")


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The snapshot with the feed applied: inserts and updates set the row, deletes remove it."""
    columns = snapshot.columns
    latest = latest_changes(changes, key, columns)
    untouched = snapshot.join(latest.select(key), key, "left_anti")
    upserts = latest.filter(F.col("op").isin("I", "U")).select(*columns)
    return untouched.unionByName(upserts)


def sources_at(src: Sources, feeds: dict[str, DataFrame], as_of: str) -> Sources:
    """The operational tables as they stood at ``as_of``: ``feeds`` by table name, applied as far as committed by then."""
    moment = F.lit(as_of).cast("timestamp")
    return src.with_tables(**{
        name: apply_changes(getattr(src, name), feed.filter(F.col("committed_at") <= moment), getattr(src, name).columns[0])
        for name, feed in feeds.items()
    })


def insert_ignore(table: DataFrame, candidates: DataFrame, order_col: str, key: str,
                  unique_cols: list[str]) -> DataFrame:
    """Bulk insert that skips every candidate colliding on ``key`` or a non-NULL unique column.

    Candidates are taken in ``order_col`` order, and a candidate also
    collides with an earlier *accepted* candidate (a skipped one blocks
    nothing). Candidates colliding with the table are removed by anti joins;
    among the rest each claims its values, and ``first_come`` serves the claims.
    """
    cols = [key, *unique_cols]
    cand = candidates.dropDuplicates([order_col])
    for c in cols:
        existing = table.select(c).filter(F.col(c).isNotNull()).distinct()
        cand = cand.join(existing, c, "left_anti")
    cand = cand.checkpoint()
    # A candidate also claims its own place, so that one without values is served too.
    values = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in (order_col, *cols)]
    place = F.col(order_col).cast("long")
    claims = cand.select(place.alias("claimant"), place.alias("place"), F.explode(F.array_compact(F.array(*values))).alias("slot"))
    accepted = cand.join(first_come(claims).withColumnRenamed("claimant", order_col), order_col, "left_semi")
    return table.unionByName(accepted.select(*table.columns))
