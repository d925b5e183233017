"""Session settings the jobs rely on, and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# All instants are read and bucketed in UTC: date keys, booking hours and
# weekday flags are defined on the UTC calendar.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows go to Python in batches bounded by bytes, not only by number, since single texts can be long.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Booking references are random hex digits, which zstd stores in half the space that snappy needs.
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the runtime SQL settings every job expects (UTC, adaptive execution, small Arrow batches)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that must materialise tables (sinks, streams, lineage cuts) write
    below it. There is deliberately no fallback to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/skyledger/{job}/run-{uuid.uuid4().hex}"
