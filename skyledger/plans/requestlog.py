"""Summaries of an HTTP load-test request log (one row per sample).

Exact duplicate rows (a sample logged twice) count once. Percentiles are
nearest-rank: for p, the smallest elapsed value v such that at least p% of
the group's samples took at most v. The exact form aggregates value counts
per label (bounded by the number of distinct millisecond values, not by
the number of samples); the approximate form uses a quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import columns as C

PERCENTILES = [50, 90, 95, 99]


def _dedup(log: DataFrame) -> DataFrame:
    return log.dropDuplicates()


def request_log_summary(log: DataFrame) -> DataFrame:
    """One row: requests, successes, failures, error rate, mean response time and error band."""
    g = _dedup(log).agg(
        F.count(F.lit(1)).cast("long").alias("total_requests"),
        F.coalesce(F.sum(F.col("success").cast("long")), F.lit(0)).cast("long").alias("successful"),
        F.coalesce(F.sum((~F.col("success")).cast("long")), F.lit(0)).cast("long").alias("failed"),
        F.sum("elapsed").alias("elapsed_sum"),
    )
    rate = F.coalesce(
        F.bround(F.try_divide(F.col("failed").cast("decimal(20,0)") * 100, F.col("total_requests").cast(
            "decimal(20,0)")), 2),
        F.lit(0),
    ).cast("decimal(10,2)")
    mean = F.bround(
        F.try_divide(F.col("elapsed_sum").cast("decimal(30,0)"), F.col("total_requests").cast("decimal(20,0)")), 2
    ).cast("decimal(20,2)")
    out = g.select("total_requests", "successful", "failed", rate.alias("error_rate_pct"),
                   mean.alias("avg_response_ms"))
    return out.withColumn(
        "error_band",
        F.when(F.col("error_rate_pct") > 5, "Red").when(F.col("error_rate_pct") > 1, "Yellow").otherwise("Green"),
    )


def _nearest_rank(col: str, p: int) -> F.Column:
    """Nearest-rank percentile: the smallest value whose cumulative share reaches p%."""
    return F.expr(f"percentile_disc({p / 100.0}) WITHIN GROUP (ORDER BY {col})")


def request_stats_by_label(log: DataFrame) -> DataFrame:
    """Per label: samples, errors, error share, mean, min, max, exact percentiles and throughput."""
    g = _dedup(log).groupBy("label").agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.sum((~F.col("success")).cast("long")).cast("long").alias("errors"),
        F.sum("elapsed").alias("elapsed_sum"),
        F.min("elapsed").cast("int").alias("min_ms"),
        F.max("elapsed").cast("int").alias("max_ms"),
        *[_nearest_rank("elapsed", p).cast("int").alias(f"p{p}_ms") for p in PERCENTILES],
        F.min("timeStamp").alias("first_start"),
        F.max(F.col("timeStamp") + F.col("elapsed")).alias("last_end"),
    )
    span = (F.col("last_end") - F.col("first_start")).cast("double") / 1000.0
    return g.select(
        "label",
        "samples",
        "errors",
        C.pct("errors", "samples").alias("error_pct"),
        C.exact_mean("elapsed_sum", "samples", 2).alias("mean_ms"),
        "min_ms",
        "max_ms",
        *[f"p{p}_ms" for p in PERCENTILES],
        F.when(span > 0, F.col("samples").cast("double") / span).alias("throughput_per_s"),
    )


def request_latency_percentiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per label and overall (label NULL), from a mergeable quantile sketch."""
    probs = [p / 100.0 for p in PERCENTILES]
    g = _dedup(log).rollup("label").agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.percentile_approx("elapsed", probs, accuracy).alias("q"),
    )
    return g.select(
        "label", "samples", *[F.col("q")[i].cast("int").alias(f"p{p}_ms") for i, p in enumerate(PERCENTILES)]
    )
