"""Rule labels and training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.schemas import FEATURES, LABEL_THRESHOLD


def label_by_threshold(df: DataFrame, threshold: float = LABEL_THRESHOLD, col: str = "total_spend") -> DataFrame:
    """Add ``label``: 1 when ``col`` is strictly above ``threshold``, else 0.

    Null gives 0; NaN compares above every number in Spark, so it gives 1.
    """
    return df.withColumn("label", F.when(F.col(col) > F.lit(float(threshold)), 1).otherwise(0))


def is_usable(features: tuple[str, ...] = FEATURES) -> Column:
    """Whether a classifier can use a row: no feature is null or NaN."""
    cond = F.lit(True)
    for name in features:
        c = F.col(name).cast("double")
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def usable_features(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Drop rows a classifier cannot use."""
    return df.where(is_usable(features))


def training_rows(df: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Rule-labelled usable feature rows with ``features`` as an array of doubles."""
    labelled = label_by_threshold(usable_features(df), threshold)
    return labelled.select(
        "window_start",
        "window_end",
        "user_id",
        "label",
        F.array(*[F.col(n).cast("double") for n in FEATURES]).alias("features"),
    )
