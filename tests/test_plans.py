"""Physical plans: pruned scans, pushed filters, one exchange, no Python."""

from __future__ import annotations

import re

import pytest
from txnrisk.operators.decode import decode
from txnrisk.operators.labels import usable_features
from txnrisk.operators.scoring import LinearModel, score
from txnrisk.operators.summaries import feature_summary
from txnrisk.operators.windows import window_features
from txnrisk.plans import queries as q
from txnrisk.sources.tables import read_feature_store, read_topic_records

SLOW_PATHS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(p: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\]]*?>)(?:,|$|\n)", p)


def test_window_features_parse_each_payload_once(spark, data_root):
    topic = read_topic_records(spark, f"{data_root}/sf0.01/txn_messages.parquet")
    p = plan(window_features(decode(topic, keep=()), "5 minutes"))
    assert read_schemas(p) == ["struct<value:binary>"]
    assert p.count("Generate inline") == 1 and p.split("Generate inline")[0].count("from_json") == 0
    assert p.count("Exchange") == 1 and "partial_sum" in p


def test_scoring_pushes_null_filters_and_does_not_shuffle(spark, data_root):
    store = read_feature_store(spark, f"{data_root}/sf0.01/feature_store.parquet")
    p = plan(score(store, LinearModel(weights=(0.1, 0.2, 0.3), intercept=-1.0)))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", p).group(1)
    for name in ("total_spend", "transaction_count", "avg_amount"):
        assert f"IsNotNull({name})" in pushed
    assert "Exchange" not in p


def test_summary_reads_only_spend(spark, data_root):
    store = read_feature_store(spark, f"{data_root}/sf0.01/feature_store.parquet")
    assert read_schemas(plan(feature_summary(store))) == ["struct<total_spend:double>"]
    assert read_schemas(plan(feature_summary(usable_features(store))))[0].count(":") == 3


BATCH_QUERIES = [
    "window_features_5min", "window_features_30s", "window_features_daily", "serving_features_aligned",
    "feature_summary", "rule_labels", "training_rows", "decode_payloads", "parse_event_times",
     "spend_preview", "score_feature_store",
    "score_summary",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_cross_join_in_query_plans(spark, data_root, name):
    p = plan(getattr(q, name)(spark, str(data_root / "sf0.01")))
    for slow in SLOW_PATHS:
        assert slow not in p, (name, slow)


def test_late_cut_reads_the_topic_once_and_broadcasts_watermarks(spark, data_root):
    from pyspark.sql import functions as F

    from txnrisk.operators.lateness import kept_features, late_cut

    topic = read_topic_records(spark, f"{data_root}/sf0.01/txn_messages.parquet")
    rows = decode(topic, keep=("timestamp",)).withColumn("hour", F.window("timestamp", "1 hour").start)
    cut = late_cut(rows, "5 minutes", batch_col="hour")  # partials are checkpointed here
    p = plan(kept_features(cut))
    assert "FileScan" not in p and "from_json" not in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
