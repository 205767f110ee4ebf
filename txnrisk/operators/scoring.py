"""Scoring feature rows with a fixed logistic fraud model.

A model here is a row of a coefficients table (weights per feature, an
intercept and a class threshold). Loading reads that single row to the
driver; scoring then is a column expression, so it runs in generated code on
tables and streams alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.payloads import encode_json
from txnrisk.functions.scoring import fraud_probability, predicted_class, probability_pair
from txnrisk.operators.labels import is_usable, usable_features
from txnrisk.schemas import FEATURES, PREDICTION_COLUMNS


@dataclass(frozen=True)
class LinearModel:
    """Coefficients of a binary logistic classifier."""

    weights: tuple[float, ...]
    intercept: float
    threshold: float = 0.5
    features: tuple[str, ...] = FEATURES
    model_id: int | None = None
    name: str | None = None


def load_linear_model(models: DataFrame, model_id: int = 1) -> LinearModel:
    """Read one model row (by its unique id) from a coefficients table."""
    rows = models.where(F.col("model_id") == F.lit(model_id)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one model with model_id={model_id}, found {len(rows)}")
    return _linear_model(rows[0])


def load_linear_models(models: DataFrame) -> list[LinearModel]:
    """All models of a coefficients table, which must be small: one row per trained model."""
    return [_linear_model(row) for row in models.orderBy("model_id").collect()]


def _linear_model(row) -> LinearModel:
    names = tuple(row["feature_names"])
    weights = tuple(float(w) for w in row["weights"])
    if len(names) != len(weights):
        raise ValueError(f"model {row['model_id']}: {len(names)} feature names but {len(weights)} weights")
    return LinearModel(
        weights=weights,
        intercept=float(row["intercept"]),
        threshold=float(row["threshold"]),
        features=names,
        model_id=int(row["model_id"]),
        name=row["model_name"],
    )


def score(df: DataFrame, model: LinearModel, skip_unusable: bool = True) -> DataFrame:
    """Add ``prediction`` and ``probability`` ([1-p, p]) to feature rows.

    Rows with a null or NaN feature are skipped unless ``skip_unusable`` is off.
    """
    rows = usable_features(df, model.features) if skip_unusable else df
    p = fraud_probability(list(model.features), model.weights, model.intercept)
    return rows.withColumn("_p", p).select(
        "*",
        predicted_class(F.col("_p"), model.threshold).alias("prediction"),
        probability_pair(F.col("_p")).alias("probability"),
    ).drop("_p")


def score_with(df: DataFrame, model) -> DataFrame:
    """Score with fixed coefficients (:class:`LinearModel`) or a fitted MLlib pipeline.

    A pipeline (assembler + classifier, as :func:`txnrisk.operators.training.train`
    fits) is applied with ``transform``; its probability vector becomes an
    array. Rows with a null or NaN feature are skipped either way.
    """
    if isinstance(model, LinearModel):
        return score(df, model)
    from txnrisk.operators.training import mllib_predictions

    return mllib_predictions(model, usable_features(df, FEATURES))


def score_each(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Usable feature rows once per model, with ``model_id``, its probability ``p`` and ``prediction``.

    All models are applied in one scan. Their number multiplies the rows, so aggregate next.
    """
    results = []
    for model in models:
        p = fraud_probability(list(model.features), model.weights, model.intercept)
        usable, positive = is_usable(model.features), predicted_class(p, model.threshold)
        results.append(F.struct(F.lit(model.model_id).cast("long").alias("model_id"), usable.alias("usable"), p.alias("p"), positive.alias("prediction")))
    return df.select("*", F.inline(F.array(*results))).where("usable").drop("usable")


def quality_by_bin(scored: DataFrame, models: Sequence[LinearModel], label_threshold: float, bins: int = 10) -> DataFrame:
    """Precision, recall and calibration of each model per bin of equal width of its probability.

    ``scored`` comes from :func:`score_each`. A row is fraud if its spend is above
    ``label_threshold``. ``precision`` and ``recall`` take every row from the bin up
    as predicted fraud. Only one row per model and bin is shuffled.
    """
    number = sum((F.col("p") >= F.lit(b / bins)).cast("int") for b in range(1, bins))
    counts = scored.groupBy("model_id", number.alias("bin")).agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("total_spend") > label_threshold).alias("fraud"), F.avg("p").alias("mean_probability")
    )
    grid = [(m.model_id, b) for m in models for b in range(bins)]
    rows = scored.sparkSession.createDataFrame(grid, "model_id long, bin int").join(counts, ["model_id", "bin"], "left")
    own = Window.partitionBy("model_id")
    up = own.orderBy(F.desc("bin"))
    zero = F.lit(0).cast("long")
    rows = rows.withColumns({"scored_rows": F.coalesce("scored", zero), "fraud_rows": F.coalesce("fraud", zero)})
    caught = F.sum("fraud_rows").over(up)
    return rows.select(
        "model_id",
        "bin",
        "scored_rows",
        "fraud_rows",
        "mean_probability",
        F.try_divide(caught, F.sum("scored_rows").over(up)).alias("precision"),
        F.try_divide(caught, F.sum("fraud_rows").over(own)).alias("recall"),
    )


def prediction_view(df: DataFrame, keep_window: bool = True) -> DataFrame:
    """The published prediction columns, optionally with the window bounds."""
    cols = PREDICTION_COLUMNS if keep_window else PREDICTION_COLUMNS[2:]
    return df.select(*cols)


def prediction_messages(predictions: DataFrame, keep: tuple[str, ...] = ("window_start", "user_id")) -> DataFrame:
    """One JSON ``value`` per prediction, in the order the topic documents.

    Keys: user_id, total_spend, transaction_count, avg_amount, prediction,
    probability (an array). Null fields are left out. ``keep`` columns ride
    along for reference and are not part of the message.
    """
    return predictions.select(*keep, encode_json(*PREDICTION_COLUMNS[2:]).alias("value"))
