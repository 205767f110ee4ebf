"""Streams and training rows that go beyond single windows, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

import brute
from helpers import assert_keyed_equal, rows_of, table_rows
from txnrisk.operators.decode import RECORD_ID, decode
from txnrisk.operators.windows import features_once, spending_bursts
from txnrisk.plans import queries as q
from txnrisk.schemas import TOPIC_RECORD
from txnrisk.streaming.jobs import start_table_job
from txnrisk.streaming.source import topic_file_stream

MIN5, SEC30 = 5 * brute.MINUTE, 30_000_000


@pytest.fixture(scope="module")
def decoded(tables):
    rows = table_rows(tables, "txn_messages")
    return [brute.decode_value(r["value"]) | {k: r[k] for k in ("partition", "offset", "timestamp")} for r in rows]


@pytest.fixture(scope="module")
def closed(decoded):
    latest = max(d["event_time"] for d in decoded if d["event_time"] is not None)
    return latest - latest % 1000 - 10 * brute.MINUTE


def first_deliveries(decoded):
    """Events with the earliest of their deliveries."""
    events = {}
    for d in sorted(decoded, key=lambda d: (d["timestamp"], d["partition"], d["offset"])):
        if d["event_time"] is not None:
            alone = (d["partition"], d["offset"]) if d["event_id"] is None else None
            events.setdefault((d["event_id"], d["event_time"], alone), d)
    return [(d["event_time"], d["user_id"], d["amount"]) for d in events.values()]


def bursts(rows, gap):
    """Runs of a user's payments at most ``gap`` apart."""
    users = defaultdict(list)
    for time, user, amount in sorted(rows, key=lambda r: r[0]):
        if not users[user] or time - users[user][-1][-1][0] > gap:
            users[user].append([])
        users[user][-1].append((time, amount))
    out = {}
    for user, runs in users.items():
        for run in runs:
            some = [a for _, a in run if a is not None]
            total = brute.fsum(some)
            out[run[0][0], user] = (run[-1][0], total, len(run), total / len(some) if some else None)
    return out


def test_features_once(spark, tables, decoded, closed):
    windows = brute.window_features(first_deliveries(decoded), MIN5)
    expected = {k: v for k, v in windows.items() if k[0] + MIN5 <= closed}
    got = rows_of(q.stream_features_once(spark, tables))
    assert_keyed_equal({(r["window_start"], r["user_id"]): (r["total_spend"], r["transaction_count"], r["avg_amount"]) for r in got}, expected)
    assert len(got) == len(expected)


def test_spending_bursts(spark, tables, decoded, closed):
    rows = [(d["event_time"], d["user_id"], d["amount"]) for d in decoded if d["event_time"] is not None]
    expected = {k: v for k, v in bursts(rows, MIN5).items() if v[0] + MIN5 <= closed}
    got = rows_of(q.stream_spending_bursts(spark, tables))
    assert_keyed_equal(
        {(r["burst_start"], r["user_id"]): (r["burst_end"], r["total_spend"], r["transaction_count"], r["avg_amount"]) for r in got}, expected
    )
    assert len(got) == len(expected)


def test_fraud_alerts_are_the_transactions_behind_the_predictions(spark, tables, decoded):
    frauds = {
        (r["window_start"], r["user_id"]): (r["total_spend"], r["transaction_count"], r["probability"][1])
        for r in rows_of(q.stream_fraud_scoring(spark, tables)) if r["prediction"] == 1.0
    }
    expected = {}
    for d in decoded:
        start = None if d["event_time"] is None else d["event_time"] - d["event_time"] % SEC30
        if (start, d["user_id"]) in frauds:
            expected[d["partition"], d["offset"]] = (*[d[f] for f in brute.FIELDS], start, *frauds[start, d["user_id"]])
    got = rows_of(q.stream_fraud_alerts(spark, tables))
    columns = (*brute.FIELDS, "window_start", "total_spend", "transaction_count", "fraud_probability")
    assert_keyed_equal({(r["partition"], r["offset"]): tuple(r[c] for c in columns) for r in got}, expected)
    assert len(got) == len(expected)


def test_training_rows_as_of(spark, tables, decoded):
    timed = [d for d in decoded if d["event_time"] is not None]
    recent = brute.window_features([(d["event_time"], d["user_id"], d["amount"]) for d in timed], MIN5)
    known = defaultdict(dict)
    for (start, user), values in recent.items():
        known[user][start] = values
    for r in table_rows(tables, "feature_store"):
        known[r["user_id"]][r["window_start"]] = (r["total_spend"], r["transaction_count"], r["avg_amount"])
    starts = {user: sorted(rows) for user, rows in known.items()}
    expected = {}
    for d in timed:
        user, time = d["user_id"], d["event_time"]
        start = max((s for s in starts[user] if s + MIN5 + 10 * brute.MINUTE <= time), default=None)
        spend = recent[time - time % MIN5, user][0]
        label = int(spend is not None and (math.isnan(spend) or spend > 10000))
        expected[d["partition"], d["offset"]] = (user, d["amount"], time, start, *(known[user][start] if start is not None else [None] * 3), label)
    columns = ("user_id", "amount", "event_time", "feature_window_start", "total_spend", "transaction_count", "avg_amount", "label")
    got = rows_of(q.training_rows_as_of(spark, tables))
    assert_keyed_equal({(r["partition"], r["offset"]): tuple(r[c] for c in columns) for r in got}, expected)
    assert len(got) == len(expected)


def test_score_model_quality(spark, tables, decoded):
    windows = brute.window_features([(d["event_time"], d["user_id"], d["amount"]) for d in decoded], SEC30, "per_row")
    expected = {}
    for m in table_rows(tables, "score_models"):
        scored = []
        for (start, _), x in windows.items():
            if start >= m["trained_at"] and brute.usable(*x):
                scored.append((brute.score(x, m["weights"], m["intercept"], m["threshold"])[1][1], x[0] > 10000))
        frauds = sum(f for _, f in scored)
        for b in range(10):
            own = [(p, f) for p, f in scored if b / 10 <= p and (p < (b + 1) / 10 or b == 9)]
            up = [f for p, f in scored if p >= b / 10]
            expected[m["model_id"], b] = (
                len(own), sum(f for _, f in own), sum(p for p, _ in own) / len(own) if own else None,
                sum(up) / len(up) if up else None, sum(up) / frauds if frauds else None,
            )
    columns = ("scored_rows", "fraud_rows", "mean_probability", "precision", "recall")
    got = rows_of(q.score_model_quality(spark, tables))
    assert_keyed_equal({(r["model_id"], r["bin"]): tuple(r[c] for c in columns) for r in got}, expected)


def test_repeats_and_late_joins_survive_a_restart(spark, tmp_path):
    # Made-up deliveries: a repeat with another amount, and a payment that joins two bursts, arrive after the restart.
    deliveries = [
        [("e1", "u", 5.0, "00:00:00"), ("e2", "u", 1.0, "00:08:00")],
        [("e1", "u", 9.0, "00:00:00"), ("e3", "u", 2.0, "00:04:00"), ("e9", "v", 1.0, "01:00:00")],
    ]
    plans = {
        "once": lambda s: features_once(decode(s, keep=("timestamp", *RECORD_ID)), "5 minutes", lateness="10 minutes"),
        "bursts": lambda s: spending_bursts(decode(s), "5 minutes", lateness="10 minutes"),
    }
    number = 0
    for rows in deliveries:
        records = []
        for event, user, amount, time in rows:
            value = json.dumps({"event_id": event, "user_id": user, "amount": amount, "event_time": f"2026-01-01T{time}"})
            records.append((None, bytearray(value.encode()), "t", 0, number, None, 0))
            number += 1
        spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        for name, plan in plans.items():
            stream = topic_file_stream(spark, f"{tmp_path}/topic")
            start_table_job(plan(stream), f"{tmp_path}/{name}", f"{tmp_path}/ck-{name}", available_now=True).finish()
    once = {(r.total_spend, r.transaction_count) for r in spark.read.parquet(f"{tmp_path}/once").collect()}
    assert once == {(7.0, 2), (1.0, 1)}
    (burst,) = spark.read.parquet(f"{tmp_path}/bursts").collect()
    assert (burst.total_spend, burst.transaction_count) == (17.0, 4)


def test_repaired_store_is_complete(spark, tables, decoded, closed):
    rows = [(d["event_time"], d["user_id"], d["amount"]) for d in decoded]
    complete = {k: v for k, v in brute.window_features(rows, MIN5).items() if k[0] + MIN5 <= closed}
    cut = 1_768_521_600_000_000  # 2026-01-16 in UTC, when the stream restarts
    runs = [[(d["event_time"], d["user_id"], d["amount"]) for d in decoded if (d["timestamp"] < cut) == early] for early in (True, False)]
    store, dropped = brute.stream_by_batches(runs, MIN5)
    count = lambda k: store[k][1] if k in store else 0
    expected = {k: (*v, count(k)) for k, v in complete.items() if v[1] > count(k)}
    got = rows_of(q.repair_feature_store(spark, tables))
    columns = ("total_spend", "transaction_count", "avg_amount", "stored_count")
    assert_keyed_equal({(r["window_start"], r["user_id"]): tuple(r[c] for c in columns) for r in got}, expected)
    assert sum(r["transaction_count"] - r["stored_count"] for r in got) == dropped


def test_a_repair_leaves_nothing_to_repair(spark):
    from txnrisk.operators.history import repaired_windows

    columns = "window_start timestamp, user_id string, transaction_count long"
    table = lambda rows: spark.sql("select timestamp'2026-01-01' as window_start").crossJoin(
        spark.createDataFrame(rows, "user_id string, transaction_count long")
    ).to(spark.createDataFrame([], columns).schema)
    store, complete = table([("a", 1), (None, 2), ("c", 3)]), table([("a", 2), (None, 2), ("b", 1), ("c", 3)])
    repaired, short = repaired_windows(store, complete)
    assert {(r.user_id, r.stored_count) for r in short.collect()} == {("a", 1), ("b", 0)}
    assert sorted(map(str, repaired.collect())) == sorted(map(str, complete.collect()))
    assert repaired_windows(repaired, complete)[1].count() == 0


def test_feature_drift(spark, tables, decoded):
    serving = brute.window_features([(d["event_time"], d["user_id"], d["amount"]) for d in decoded], SEC30, "per_row").values()
    store = table_rows(tables, "feature_store")
    got = {r["feature"]: r for r in rows_of(q.feature_drift(spark, tables))}
    for i, name in enumerate(("total_spend", "transaction_count", "avg_amount")):
        sides = [sorted(float(v) for v in side if brute.usable(v)) for side in ([r[name] for r in store], [s[i] for s in serving])]
        share = lambda values, x: bisect_right(values, x) / len(values)
        distance = max(abs(share(sides[0], x) - share(sides[1], x)) for x in {*sides[0], *sides[1]})
        row = got[name]
        assert (row["training_rows"], row["serving_rows"]) == tuple(map(len, sides))
        assert abs(row["distance"] - distance) <= 0.01
        for values, median in zip(sides, (row["training_median"], row["serving_median"]), strict=True):
            assert bisect_left(values, median) <= 0.51 * len(values) and bisect_right(values, median) >= 0.49 * len(values)


def test_activity_by_period(spark, tables, decoded):
    groups = defaultdict(list)
    for d in decoded:
        if d["event_time"] is not None:
            time = dt.datetime.fromtimestamp(d["event_time"] // 10**6, dt.UTC).replace(tzinfo=None, minute=0, second=0)
            for period, start in (("hour", time), ("day", time.replace(hour=0)), ("month", time.replace(hour=0, day=1))):
                groups[period, (start - brute.EPOCH) // dt.timedelta(microseconds=1)].append(d)
    got = {(r["period"], r["period_start"]): r for r in rows_of(q.activity_by_period(spark, tables))}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        users = len({d["user_id"] for d in rows} - {None})
        assert got[key]["transaction_count"] == len(rows) and abs(got[key]["active_users"] - users) <= max(0.05 * users, 0.5)
        amounts = sorted(d["amount"] for d in rows if brute.valid_amount(d["amount"]))
        for share, value in ((0.5, got[key]["median_amount"]), (0.95, got[key]["p95_amount"])):
            if not amounts:
                assert value is None
            else:
                assert bisect_left(amounts, value) <= (share + 0.02) * len(amounts) and bisect_right(amounts, value) >= (share - 0.02) * len(amounts)


def test_weekly_models_catch_fraud(spark, data_root):
    tables = str(data_root / "sf0.01")
    weeks = rows_of(q.retrain_weekly(spark, tables))
    total = {name: sum(w[name] for w in weeks) for name in weeks[0]}
    assert total["scored_rows"] == q.train_and_score(spark, tables).count()
    assert total["caught_rows"] >= 0.9 * total["fraud_rows"] > 0
    assert total["false_alarms"] <= 0.01 * (total["scored_rows"] - total["fraud_rows"])


@pytest.mark.parametrize("query", ["stream_scoring_trained_model", "stream_scoring_boosted_trees"])
def test_trained_models_score_the_stream(spark, data_root, query):
    tables = str(data_root / "sf0.01")
    got = rows_of(getattr(q, query)(spark, tables))
    features = lambda rows: {(r["window_start"], r["user_id"]): (r["total_spend"], r["transaction_count"], r["avg_amount"]) for r in rows}
    assert_keyed_equal(features(got), features(rows_of(q.stream_fraud_scoring(spark, tables))))
    found = [[r["prediction"] for r in got if (r["total_spend"] > 10000) == fraud] for fraud in (True, False)]
    assert sum(found[0]) >= 0.95 * len(found[0]) > 0 and sum(found[1]) <= 0.01 * len(found[1])
    assert all((r["probability"][1] > 0.5) == (r["prediction"] == 1.0) for r in got)
