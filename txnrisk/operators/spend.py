"""Spend per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_spend(df: DataFrame, key: str = "user_id", amount: str = "amount") -> DataFrame:
    """Total and count of rows per user; a null user is its own group.

    Runs as a partial (map-side) and a final aggregate, so a hot user costs one
    partial row per input task rather than one task holding all its rows.
    """
    return df.groupBy(key).agg(
        F.sum(amount).alias("total_spend"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
