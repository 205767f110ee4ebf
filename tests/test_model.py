"""Training, saving, loading and scoring the fraud classifier."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import rows_of
from txnrisk.operators.labels import label_by_threshold, training_rows, usable_features
from txnrisk.operators.scoring import LinearModel, load_linear_model, score
from txnrisk.operators.training import TrainingInputError, load_model, mllib_predictions, save_model, train
from txnrisk.schemas import FEATURE_ROW, SCORE_MODEL

W = dt.datetime(2024, 1, 1)


def feature_rows(spark, spends):
    rows = [(W, W + dt.timedelta(minutes=5), f"u{i}", s, n, (None if s is None else s / n)) for i, (s, n) in enumerate(spends)]
    return spark.createDataFrame(rows, FEATURE_ROW)


def test_labels_follow_the_threshold(spark):
    df = feature_rows(spark, [(10000.0, 1), (10000.01, 1), (None, 1), (-5.0, 1), (float("nan"), 1)])
    assert [r.label for r in label_by_threshold(df).orderBy("user_id").collect()] == [0, 1, 0, 0, 1]


def test_training_rows_skip_unusable_features(spark):
    df = feature_rows(spark, [(250.0, 2), (None, 1), (float("nan"), 1), (-5.0, 1)])
    rows = training_rows(df, threshold=200).orderBy("user_id").collect()
    assert [(r.user_id, r.label, r.features) for r in rows] == [("u0", 1, [250.0, 2.0, 125.0]), ("u3", 0, [-5.0, 1.0, -5.0])]


@pytest.mark.parametrize("spends", [[], [(5.0, 1), (6.0, 2)], [(50000.0, 1)]])
def test_training_refuses_empty_or_one_class_input(spark, spends):
    df = label_by_threshold(feature_rows(spark, spends)) if spends else label_by_threshold(feature_rows(spark, [(1.0, 1)])).limit(0)
    with pytest.raises(TrainingInputError):
        train(df)


def test_saved_model_scores_like_the_fitted_one_and_like_the_formula(spark, scratch):
    spends = [(float(s), 1 + s % 3) for s in range(0, 30000, 700)]
    df = label_by_threshold(usable_features(feature_rows(spark, spends)))
    model = train(df)
    save_model(model, f"{scratch}/model")
    save_model(model, f"{scratch}/model")  # a second save replaces the first
    reloaded = load_model(f"{scratch}/model")
    a = rows_of(mllib_predictions(model, df, keep=("user_id",)).orderBy("user_id"))
    b = rows_of(mllib_predictions(reloaded, df, keep=("user_id",)).orderBy("user_id"))
    assert a == b
    lr = reloaded.stages[-1]
    coef = LinearModel(weights=tuple(lr.coefficients.toArray()), intercept=lr.intercept, threshold=0.5)
    c = rows_of(score(df, coef).select("user_id", "prediction", "probability").orderBy("user_id"))
    assert [r["prediction"] for r in c] == [r["prediction"] for r in b]
    for x, y in zip(c, b):
        assert x["probability"] == pytest.approx(y["probability"], abs=1e-12)
    spend_of = {f"u{i}": s for i, (s, _) in enumerate(spends)}
    assert sum(r["prediction"] == (1.0 if spend_of[r["user_id"]] > 10000 else 0.0) for r in b) >= 0.95 * len(spends)


def test_fixed_model_is_read_by_id(spark):
    rows = [(1, "m1", ["total_spend", "transaction_count", "avg_amount"], [0.1, 0.2, 0.3], -1.0, 0.5, W),
            (2, "m2", ["total_spend", "transaction_count", "avg_amount"], [1.0, 2.0, 3.0], -2.0, 0.8, W)]
    models = spark.createDataFrame(rows, SCORE_MODEL)
    m = load_linear_model(models, 2)
    assert m.weights == (1.0, 2.0, 3.0) and m.intercept == -2.0 and m.threshold == 0.8 and m.name == "m2"
    with pytest.raises(ValueError):
        load_linear_model(models, 9)


def test_threshold_is_strict(spark):
    # weights 0 and intercept 0 give p = 0.5 exactly: not above a 0.5 threshold
    df = feature_rows(spark, [(1.0, 1)])
    out = score(df, LinearModel(weights=(0.0, 0.0, 0.0), intercept=0.0, threshold=0.5)).first()
    assert out.prediction == 0.0 and out.probability == [0.5, 0.5]
