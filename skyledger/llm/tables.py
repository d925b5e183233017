"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder that all executors share and reads it from there.

    Later steps then survive the loss of an executor without running the earlier ones again.
    """
    folder = f"{run_folder(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
