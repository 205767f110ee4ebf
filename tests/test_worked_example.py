"""A worked example: three payers around the bounds of windows and of the label threshold.

The events are made up for the test. One payer crosses the threshold only by
adding up, one pays on both sides of a minute, one pays at a window's edge.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from txnrisk.operators.decode import decode
from txnrisk.operators.labels import label_by_threshold
from txnrisk.operators.scoring import LinearModel
from txnrisk.operators.spend import user_spend
from txnrisk.operators.windows import window_features
from txnrisk.schemas import TOPIC_RECORD
from txnrisk.sources.tables import read_feature_store
from txnrisk.streaming import replay, start_feature_job, start_scoring_job

DAY = dt.datetime(2026, 5, 2, 8, 10, 0)
# (seconds after 08:10, user, amount)
EVENTS = [
    (0, "ana", 4000.0), (29, "ana", 6000.25), (30, "bo", 2500.5), (59, "bo", 0.5),
    (61, "ana", 20000.0), (120, "cy", 25.0), (299, "cy", 75.0),
]
TOTALS = {"ana": (30000.25, 3), "bo": (2501.0, 2), "cy": (100.0, 2)}
# (seconds of the window's start, user): (spend, count)
HALF_MINUTES = {
    (0, "ana"): (10000.25, 2), (30, "bo"): (2501.0, 2), (60, "ana"): (20000.0, 1),
    (120, "cy"): (25.0, 1), (270, "cy"): (75.0, 1),
}


def records(spark, events, delivery=1):
    rows = []
    for i, (sec, user, amount) in enumerate(events):
        t = DAY + dt.timedelta(seconds=sec)
        value = json.dumps({"event_id": f"e{i + 1}", "user_id": user, "amount": amount, "device": "web",
                            "location": "Oslo", "event_time": t.strftime("%Y-%m-%dT%H:%M:%S.%f")})
        rows.append((None, bytearray(value.encode()), "transaction_events", 0, i, t, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD).withColumn("delivery", F.lit(delivery))


@pytest.fixture
def txns(spark):
    return decode(records(spark, EVENTS), keep=())


def test_spend_per_user(txns):
    assert {r.user_id: (r.total_spend, r.transaction_count) for r in user_spend(txns).collect()} == TOTALS


def test_five_minute_features_and_labels(txns):
    rows = label_by_threshold(window_features(txns, "5 minutes")).collect()
    assert {r.user_id for r in rows} == set(TOTALS) and {r.window_start for r in rows} == {DAY}
    assert {r.user_id: (r.total_spend, r.transaction_count) for r in rows} == TOTALS
    assert {r.user_id: r.label for r in rows} == {"ana": 1, "bo": 0, "cy": 0}
    assert [r.avg_amount for r in rows if r.user_id == "ana"][0] == pytest.approx(30000.25 / 3)


def test_thirty_second_windows_start_on_the_half_minute(txns):
    rows = window_features(txns, "30 seconds", average="per_row").collect()
    found = {((r.window_start - DAY).seconds, r.user_id): (r.total_spend, r.transaction_count) for r in rows}
    assert found == HALF_MINUTES


def test_stream_emits_only_after_the_watermark_passes(spark, scratch):
    late_a = [(11 * 60, "z", 1.0)]
    late_b = [(15 * 60, "z", 1.0)]
    topic = records(spark, EVENTS, 1).unionByName(records(spark, late_a, 2)).unionByName(records(spark, late_b, 3))
    store = f"{scratch}/store"
    model = LinearModel(weights=(0.001, 0.0, 0.0), intercept=-9.5, threshold=0.5)
    emitted_5min, emitted_30s = [], []
    for step in (1, 2, 3):
        replay(spark, topic, [F.col("delivery") == step], f"{scratch}/in_f",
               lambda s: start_feature_job(s, store, f"{scratch}/ck_f", available_now=True))
        replay(spark, topic, [F.col("delivery") == step], f"{scratch}/in_s",
               lambda s: start_scoring_job(s, model, f"{scratch}/ck_s", predictions_table=f"{scratch}/preds",
                                           topic_table=f"{scratch}/msgs", available_now=True))
        try:
            emitted_5min.append(len(rows_of(read_feature_store(spark, store))))
        except Exception:  # nothing written yet
            emitted_5min.append(0)
        try:
            emitted_30s.append(spark.read.parquet(f"{scratch}/preds").count())
        except Exception:  # nothing written yet
            emitted_30s.append(0)
    # The later events move the watermark to 1 and then 5 minutes after the start.
    assert emitted_30s == [0, 2, 5]
    assert emitted_5min == [0, 0, 3]
    scored = spark.read.parquet(f"{scratch}/preds").where("prediction = 1.0").collect()
    assert {((r.window_start - DAY).seconds, r.user_id) for r in scored} == {(0, "ana"), (60, "ana")}
