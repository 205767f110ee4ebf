"""Fitting, saving and loading the MLlib fraud classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.schemas import FEATURES

# MLlib defaults, stated so a saved model records what it was fitted with.
DEFAULT_PARAMS = {"maxIter": 100, "regParam": 0.0, "tol": 1e-6, "fitIntercept": True, "standardization": True}


class TrainingInputError(ValueError):
    """Training input is empty or holds a single class."""


def assembler(features: tuple[str, ...] = FEATURES) -> VectorAssembler:
    """Feature vector in model order; a null feature is an error, as in MLlib."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def check_classes(df: DataFrame, label: str = "label") -> tuple[int, int]:
    """Return (rows, positives); raise when the input is empty or one-class."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("pos")).first()
    n, pos = int(row["n"]), int(row["pos"] or 0)
    if n == 0:
        raise TrainingInputError("no training rows")
    if pos in (0, n):
        raise TrainingInputError(f"all {n} training rows have label {1 if pos else 0}")
    return n, pos


def train(df: DataFrame, features: tuple[str, ...] = FEATURES, label: str = "label", **params) -> PipelineModel:
    """Fit assembler + logistic regression on every row (no split)."""
    check_classes(df, label)
    lr = LogisticRegression(featuresCol="features", labelCol=label, **{**DEFAULT_PARAMS, **params})
    return Pipeline(stages=[assembler(features), lr]).fit(df)


def train_boosted(df: DataFrame, features: tuple[str, ...] = FEATURES, label: str = "label", **params) -> PipelineModel:
    """Fit assembler + gradient-boosted trees on every row (no split)."""
    check_classes(df, label)
    # Many bins, so that a tree can cut close to a rule's threshold.
    settings = {"maxIter": 10, "maxDepth": 3, "maxBins": 1024, "seed": 1} | params
    return Pipeline(stages=[assembler(features), GBTClassifier(featuresCol="features", labelCol=label, **settings)]).fit(df)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the pipeline, replacing any model saved at ``path`` before."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def mllib_predictions(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Score with a fitted pipeline; probability comes back as an array."""
    scored = model.transform(df)
    cols = keep if keep is not None else tuple(c for c in df.columns)
    return scored.select(
        *cols,
        F.col("prediction"),
        vector_to_array("probability").alias("probability"),
    )
