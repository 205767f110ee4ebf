"""Shared stores, odd payloads, lossless exports, overlapping paths and metrics over restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from txnrisk.operators.decode import decode
from txnrisk.plans import jobs, queries
from txnrisk.schemas import TOPIC_RECORD
from txnrisk.sinks.files import OverlappingPathError, check_no_overlap, write_csv
from txnrisk.sources.tables import read_feature_store
from txnrisk.streaming import StageMetrics, replay, start_feature_job, topic_file_stream
from txnrisk.streaming.metrics import FEATURE_FIGURE

# Made-up payloads: one object, and what only begins like one.
ONE = '{"event_id":"e1","user_id":"u1","amount":5,"event_time":"2026-01-01T00:00:01"}'
NOT_ONE = [ONE + '{"x":1}', ONE + " junk}", ONE + "}", ONE + "] " + ONE, ONE + "," + ONE, "[" + ONE + "]", "null"]


def topic(spark, payloads):
    rows = [(None, bytearray(p), "transaction_events", 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_nested_fields_do_not_mislead(spark):
    rows = decode(topic(spark, [b'{"meta":{"user_id":true},"user_id":"true"}', b'{"meta":{"x":1},"user_id":true}'])).collect()
    assert [r.user_id for r in rows] == ["true", None]


def test_one_store_keeps_the_rows_of_all_its_writers(spark, tables, scratch):
    store, messages = f"{scratch}/store", f"{tables}/txn_messages.parquet"
    records = spark.read.parquet(messages)
    sizes = []
    for part in (0, 1):
        start = lambda s, part=part: start_feature_job(s, store, f"{scratch}/ck{part}", available_now=True)
        replay(spark, records, [F.col("offset") % 2 == part], f"{scratch}/in{part}", start)
        sizes.append(read_feature_store(spark, store).count())
    jobs.backfill_job(spark, f"{tables}/raw_txns.parquet", store)
    backfilled = jobs.raw_features(spark.read.parquet(f"{tables}/raw_txns.parquet")).count()
    assert 0 < sizes[0] < sizes[1]
    assert read_feature_store(spark, store).count() == sizes[1] + backfilled


def test_csv_export_keeps_every_id(spark, scratch):
    ids = ["", " ", "a,b", '"', '""', "line\nbreak", "cr\r\nlf", "\\", '\\"', "null", "NULL", "é", " pad "]
    rows = [(x, float(i), i) for i, x in enumerate(ids)] + [(None, 0.5, 99)]
    write_csv(spark.createDataFrame(rows, jobs.USER_SPEND), f"{scratch}/csv", order_by="user_id")
    back = [tuple(r) for r in jobs.read_csv_export(spark, f"{scratch}/csv").collect()]
    assert sorted(back, key=str) == sorted(rows, key=str)


def test_overlaps_are_refused_in_any_spelling(spark, scratch):
    for other in (f"{scratch}//raw", f"{scratch}/x/../raw", f"file:{scratch}/raw", f"file://{scratch}/raw/out", scratch, os.path.relpath(f"{scratch}/raw")):
        with pytest.raises(OverlappingPathError):
            check_no_overlap(other, [f"{scratch}/raw"])
    check_no_overlap(f"{scratch}/raw2", [f"{scratch}/raw"])


def test_metrics_of_every_batch_survive_a_restart(spark, tables, scratch):
    table, records = f"{scratch}/metrics", spark.read.parquet(f"{tables}/txn_messages.parquet")
    for part in (0, 1):
        metrics = StageMetrics(FEATURE_FIGURE, table)
        records.where(F.col("offset") % 2 == part).write.mode("append").parquet(f"{scratch}/in")
        start_feature_job(
            topic_file_stream(spark, f"{scratch}/in"), f"{scratch}/s", f"{scratch}/ck", metrics=metrics, available_now=True
        ).finish()
        assert len(metrics.rows()) <= 3  # nothing piles up
    stored = spark.read.parquet(table)
    batches = [r.batch_id for r in stored.where("metric = 'input_rows'").orderBy("batch_id").collect()]
    assert batches == list(range(len(batches))) and len(batches) >= 2
    assert stored.where("metric = 'input_rows'").agg(F.sum("value")).first()[0] == records.count()


def test_compacted_store_and_latest_transactions(spark, tables):
    store = [str(tuple(r)) for r in read_feature_store(spark, f"{tables}/feature_store.parquet").collect()]
    assert sorted(str(tuple(r)) for r in queries.compact_feature_store(spark, tables).collect()) == sorted(set(store))

    latest = {}
    for r in decode(spark.read.parquet(f"{tables}/txn_messages.parquet"), keep=("timestamp", "partition", "offset")).collect():
        if r.event_id is not None:
            latest[r.event_id] = max(latest.get(r.event_id, r), r, key=lambda x: (x.timestamp, x.partition, x.offset))
    found = queries.latest_transactions(spark, tables)
    expected = sorted(str(tuple(r[c] for c in found.columns)) for r in latest.values())
    assert sorted(str(tuple(r)) for r in found.collect()) == expected


def test_compared_models_add_up(spark, tables):
    for r in queries.compare_score_models(spark, tables).collect():
        scored = queries.score_feature_store(spark, tables, r.model_id).collect()
        pairs = [(x.prediction == 1.0, x.total_spend > 10000) for x in scored]
        counts = [pairs.count(x) for x in ((True, True), (True, False), (False, False), (False, True))]
        assert [r.true_positives, r.false_positives, r.true_negatives, r.false_negatives] == counts
        assert r.scored_rows == len(pairs)
        assert r.precision == (counts[0] / (counts[0] + counts[1]) if counts[0] + counts[1] else None)
