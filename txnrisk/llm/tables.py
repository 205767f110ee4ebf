"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.session import run_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once and read again.

    Unlike a checkpoint, the table has a known size and no fixed partitioning,
    so Spark broadcasts it if it is small and splits skewed joins with it.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
