"""One-row summaries of a batch of feature rows or predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_summary(df: DataFrame) -> DataFrame:
    """Row count and mean total spend (0.0 when there is no non-null spend)."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.avg("total_spend"), F.lit(0.0)).alias("avg_total_spend"),
    )


def score_summary(df: DataFrame) -> DataFrame:
    """Scored row count and how many were predicted as fraud (exactly 1.0)."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("prediction") == F.lit(1.0)).alias("fraud_count"),
    )
