"""Streaming jobs on small topics built by the tests, run for real.

Each delivery is appended to a replay folder and the job is run with
``availableNow`` on one checkpoint, so stops and restarts happen between
deliveries.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from helpers import rows_of
from txnrisk.operators.lateness import late_cut, late_cut_features, late_row_count
from txnrisk.operators.decode import decode
from txnrisk.operators.scoring import LinearModel
from txnrisk.plans import queries
from txnrisk.schemas import FEATURE_ROW, SCORE_MODEL, TOPIC_RECORD
from txnrisk.sources.tables import read_feature_store
from txnrisk.streaming import StageMetrics, replay, start_feature_job, start_scoring_job, topic_file_stream
from txnrisk.streaming.metrics import FEATURE_FIGURE

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def payload(user, at, amount):
    return json.dumps({"event_id": f"e-{user}-{at}", "user_id": user, "amount": amount, "event_time": at.strftime("%Y-%m-%dT%H:%M:%S.%f")})


def topic(spark, events):
    """events: (delivery, user, event time, amount, ingest time) → topic records + delivery column."""
    rows = [
        (None, bytearray(payload(u, t, a).encode()), "transaction_events", 0, i, ingest, 0, d)
        for i, (d, u, t, a, ingest) in enumerate(events)
    ]
    schema = T.StructType(TOPIC_RECORD.fields + [T.StructField("delivery", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def at(minutes, seconds=0.0):
    return (T0 + dt.timedelta(minutes=minutes, seconds=seconds)).replace(tzinfo=None)


# The late-data walk-through: (delivery, user, event minute, amount).
STEPS = [
    (1, "a", at(1), 10), (1, "a", at(4, 59.999999), 20), (1, "a", at(5), 40),
    (2, "b", at(14), 1),
    (3, "a", at(2), 5),
    (4, "b", at(15), 2),
    (5, "a", at(3), 999), (5, "a", at(6), 7),
    (6, "z", at(60), 1),
]


def features(spark, store):
    try:
        rows = rows_of(read_feature_store(spark, store))
    except Exception:  # no batch has written yet
        return set()
    return {(r["window_start"], r["user_id"], r["total_spend"], r["transaction_count"]) for r in rows}


def us(t):
    return int((t.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)


def test_late_rows_and_restarts_follow_the_watermark(spark, scratch):
    records = topic(spark, [(d, u, t, a, t) for d, u, t, a in STEPS])
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    metrics = StageMetrics(FEATURE_FIGURE)
    expected_after = {
        1: set(), 2: set(), 3: set(),
        4: {(us(at(0)), "a", 35.0, 3)},
        5: {(us(at(0)), "a", 35.0, 3)},
        6: {(us(at(0)), "a", 35.0, 3), (us(at(5)), "a", 47.0, 2), (us(at(10)), "b", 1.0, 1), (us(at(15)), "b", 2.0, 1)},
    }
    dropped = {}
    for step in range(1, 7):
        (run,) = replay(
            spark, records, [F.col("delivery") == step], f"{scratch}/in",
            lambda s: start_feature_job(s, store, ck, metrics=metrics, available_now=True),
        )
        dropped[step] = sum(
            op.get("numRowsDroppedByWatermark", 0) for p in run.query.recentProgress for op in (p["stateOperators"] or [])
        )
        assert features(spark, store) == expected_after[step], step
    assert dropped[5] == 1 and sum(dropped.values()) == 1
    # The same outcome in one pass over all deliveries.
    rows = decode(records, keep=("delivery",))
    cut = late_cut(rows, "5 minutes", batch_col="delivery")
    one_pass = rows_of(late_cut_features(rows, "5 minutes", batch_col="delivery"))
    assert {(r["window_start"], r["user_id"], r["total_spend"], r["transaction_count"]) for r in one_pass} == expected_after[6]
    assert late_row_count(cut) == 1
    # Every batch has its three metrics; records read add up to the input.
    m = metrics.rows()
    assert sum(v for _, _, name, v in m if name == "input_rows") == len(STEPS)
    assert sum(v for _, _, name, v in m if name == "records_ingested") == 4


@pytest.mark.parametrize("seed", [7, 11, 19])
def test_hour_fed_stream_equals_one_pass_and_brute_force(spark, scratch, seed):
    rnd = random.Random(seed)
    events = []
    for i in range(400):
        ingest = at(rnd.uniform(0, 4 * 60))
        lag = rnd.choice([0, 0, 0, 0, 3, 12, 45, 130])  # minutes behind ingest
        users = ["u7", "u7", "u7", "u13", "u42", "u99", None, "u1"]
        events.append((int((ingest - at(0)).total_seconds() // 3600), rnd.choice(users), ingest - dt.timedelta(minutes=lag, seconds=rnd.uniform(0, 30)), round(rnd.uniform(-5, 500), 2), ingest))
    records = topic(spark, events)
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    hours = sorted({e[0] for e in events})
    replay(
        spark, records, [F.col("delivery") == h for h in hours], f"{scratch}/in",
        lambda s: start_feature_job(s, store, ck, available_now=True),
    )
    streamed = {(r["window_start"], r["user_id"]): (r["total_spend"], r["transaction_count"], r["avg_amount"]) for r in rows_of(read_feature_store(spark, store))}
    rows = decode(records, keep=("delivery",))
    one_pass = {(r["window_start"], r["user_id"]): (r["total_spend"], r["transaction_count"], r["avg_amount"]) for r in rows_of(late_cut_features(rows, "5 minutes", batch_col="delivery"))}
    batches = [[(us(t), u, a) for d, u, t, a, _ in events if d == h] for h in hours]
    exp, dropped = brute.stream_by_batches(batches, 5 * brute.MINUTE)
    assert dropped > 0
    for got in (streamed, one_pass):
        assert set(got) == set(exp)
        assert all(all(brute.close(x, y) for x, y in zip(got[k], exp[k])) for k in exp)


def test_failing_write_stops_the_query_and_reports_the_batch(spark, scratch, caplog):
    records = topic(spark, [(1, "a", at(1), 10, at(1)), (1, "a", at(30), 5, at(30))])
    records.write.parquet(f"{scratch}/in")
    blocker = f"{scratch}/not_a_folder"
    with open(blocker, "w") as fh:
        fh.write("a file where the store should be")
    caplog.set_level(logging.ERROR)
    run = start_feature_job(topic_file_stream(spark, f"{scratch}/in"), f"{blocker}/store", f"{scratch}/ck", available_now=True)
    with pytest.raises(StreamingQueryException):
        run.finish()
    assert any("failed in batch 1" in r.getMessage() for r in caplog.records)


def test_empty_batches_write_nothing_but_report_metrics(spark, scratch):
    records = topic(spark, [(1, "a", at(1), 10, at(1)), (1, "b", at(2), 5, at(2))])
    records.write.parquet(f"{scratch}/in")
    run = start_feature_job(topic_file_stream(spark, f"{scratch}/in"), f"{scratch}/store", f"{scratch}/ck", available_now=True).finish()
    assert features(spark, f"{scratch}/store") == set()
    m = run.metrics.rows()
    assert (0, "ingestion", "records_ingested", 0.0) in m and (0, "ingestion", "input_rows", 2.0) in m
    assert (0, "features", "avg_total_spend", 0.0) in m


def test_scoring_stream_publishes_json_predictions(spark, scratch):
    events = [(1, "a", at(0, 1), 12150.0, at(0, 1)), (1, "a", at(0, 5), None, at(0, 5)), (1, "b", at(0, 40), 300.0, at(0, 40)), (1, "z", at(15), 1.0, at(15))]
    records = topic(spark, events)
    records.write.parquet(f"{scratch}/in")
    model = LinearModel(weights=(0.00121, -0.0483, 0.000212), intercept=-12.37, threshold=0.5)
    run = start_scoring_job(
        topic_file_stream(spark, f"{scratch}/in"), model, f"{scratch}/ck",
        topic_table=f"{scratch}/topic", predictions_table=f"{scratch}/preds", available_now=True,
    ).finish()
    msgs = [json.loads(r.value) for r in spark.read.parquet(f"{scratch}/topic").collect()]
    assert sorted(m["user_id"] for m in msgs) == ["a", "b"]
    a = [m for m in msgs if m["user_id"] == "a"][0]
    assert a["transaction_count"] == 2 and a["avg_amount"] == pytest.approx(6075.0)
    assert list(a) == ["user_id", "total_spend", "transaction_count", "avg_amount", "prediction", "probability"]
    pred, prob = brute.score((12150.0, 2, 6075.0), model.weights, model.intercept, model.threshold)
    assert a["prediction"] == pred and a["probability"] == pytest.approx(prob, rel=1e-12)
    frauds = sum(v for _, _, name, v in run.metrics.rows() if name == "frauds_detected")
    assert frauds == sum(1 for m in msgs if m["prediction"] == 1.0)


def test_scoring_stream_accepts_a_saved_mllib_pipeline(spark, scratch):
    from txnrisk.operators.labels import label_by_threshold
    from txnrisk.operators.training import load_model, save_model, train
    from txnrisk.schemas import FEATURE_ROW

    w = dt.datetime(2024, 1, 1)
    rows = [(w, w, f"u{i}", float(s), 1, float(s)) for i, s in enumerate(range(0, 30000, 500))]
    save_model(train(label_by_threshold(spark.createDataFrame(rows, FEATURE_ROW))), f"{scratch}/model")
    events = [(1, "a", at(0, 1), 25000.0, at(0, 1)), (1, "b", at(0, 2), 30.0, at(0, 2)), (1, "z", at(15), 1.0, at(15))]
    topic(spark, events).write.parquet(f"{scratch}/in")
    run = start_scoring_job(
        topic_file_stream(spark, f"{scratch}/in"), load_model(f"{scratch}/model"), f"{scratch}/ck",
        topic_table=f"{scratch}/topic", predictions_table=f"{scratch}/preds", available_now=True,
    ).finish()
    preds = {r.user_id: r.prediction for r in spark.read.parquet(f"{scratch}/preds").collect()}
    assert preds == {"a": 1.0, "b": 0.0}
    assert sum(v for _, _, name, v in run.metrics.rows() if name == "frauds_detected") == 1


def test_metrics_keep_every_batch_beyond_the_progress_history(spark, scratch):
    events = [(h, "a", at(h * 60 + 1), 10.0, at(h * 60 + 1)) for h in range(5)]
    records = topic(spark, events)
    metrics = StageMetrics(FEATURE_FIGURE)
    old = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        replay(
            spark, records, [F.col("delivery") == h for h in range(5)], f"{scratch}/in",
            lambda s: start_feature_job(s, f"{scratch}/store", f"{scratch}/ck", metrics=metrics, available_now=True),
        )
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", old)
    rows = metrics.rows()
    assert sum(v for _, _, name, v in rows if name == "input_rows") == 5
    batches = sorted({b for b, _, _, _ in rows})
    assert batches == list(range(len(batches))) and len(batches) >= 5


def test_state_partitions_apply_to_the_query_only(spark, scratch):
    import glob

    records = topic(spark, [(1, "a", at(1), 10, at(1)), (1, "a", at(30), 5, at(30))])
    records.write.parquet(f"{scratch}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    start_feature_job(topic_file_stream(spark, f"{scratch}/in"), f"{scratch}/store", f"{scratch}/ck",
                      available_now=True, state_partitions=3).finish()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = sorted(glob.glob(f"{scratch}/ck/offsets/[0-9]*"))
    with open(offsets[0]) as fh:
        meta = json.loads(fh.read().splitlines()[1])
    assert meta["conf"]["spark.sql.shuffle.partitions"] == "3"
    assert len(glob.glob(f"{scratch}/ck/state/0/[0-9]*")) == 3


def stored_tables(spark, folder, events):
    """A topic in several files, one model and a feature store with both classes, all made up."""
    records = topic(spark, [(0, u, t, a, t) for u, t, a in events]).drop("delivery")
    records.repartition(3).write.parquet(f"{folder}/txn_messages.parquet")
    model = (1, "m", ["total_spend", "transaction_count", "avg_amount"], [0.001, 0.0, 0.0], -10.0, 0.5, at(0))
    spark.createDataFrame([model], SCORE_MODEL).write.parquet(f"{folder}/score_models.parquet")
    rows = [(at(5 * i), at(5 * i + 5), "a", s, 1, s) for i, s in enumerate([10.0, 500.0, 9000.0, 12000.0, 30000.0, 50000.0] * 5)]
    spark.createDataFrame(rows, FEATURE_ROW).write.parquet(f"{folder}/feature_store.parquet")


@pytest.mark.parametrize(
    "name", ["stream_fraud_scoring", "stream_scoring_boosted_trees", "stream_scoring_trained_model", "stream_window_features"]
)
def test_a_stream_reads_a_topic_of_several_files(spark, scratch, name):
    stored_tables(spark, f"{scratch}/some", [("a", at(0), 10), ("b", at(10), 40000), ("a", at(20), 5), ("z", at(60), 1)])
    got = rows_of(getattr(queries, name)(spark, f"{scratch}/some"))
    assert {(r["window_start"], r["user_id"], r["total_spend"]) for r in got} == {
        (us(at(0)), "a", 10.0), (us(at(10)), "b", 40000.0), (us(at(20)), "a", 5.0)
    }
    assert all(r.get("prediction", r["total_spend"] > 10000) == (r["total_spend"] > 10000) for r in got)
    # No window has closed yet.
    stored_tables(spark, f"{scratch}/none", [("a", at(0), 10)])
    nothing = getattr(queries, name)(spark, f"{scratch}/none")
    assert nothing.count() == 0 and nothing.columns == list(got[0])
