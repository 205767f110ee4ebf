"""Logistic scoring as a column expression.

Given fixed coefficients the score is plain arithmetic, so it runs inside
generated code with no model object on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.columns import as_column


def margin(features: Sequence[Column | str], weights: Sequence[float], intercept: float) -> Column:
    """``weights · x + intercept`` with the features in model order."""
    if len(features) != len(weights):
        raise ValueError(f"{len(features)} features but {len(weights)} weights")
    total = None
    for feature, weight in zip(features, weights):
        term = as_column(feature).cast("double") * F.lit(float(weight))
        total = term if total is None else total + term
    return total + F.lit(float(intercept))


def fraud_probability(features: Sequence[Column | str], weights: Sequence[float], intercept: float) -> Column:
    """``p = 1 / (1 + exp(-(w · x + b)))``, the probability of class 1."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin(features, weights, intercept)))


def probability_pair(p: Column) -> Column:
    """``[1 - p, p]``: class probabilities as an array of two doubles."""
    return F.array(F.lit(1.0) - p, p)


def predicted_class(p: Column, threshold: float) -> Column:
    """1.0 when ``p`` is strictly above ``threshold``, else 0.0."""
    return F.when(p > F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))
