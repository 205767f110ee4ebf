"""Named queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``txn_messages``, ``raw_txns``, ``txn_lines``, ``feature_store``,
``score_models``, one Parquet file or folder each) and returns a DataFrame.
Jobs that must write something (a table, an export, a model, a stream sink)
write it under a fresh run folder in the session's checkpoint root and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from txnrisk.functions.times import parse_event_time, truncate_to_millis
from txnrisk.operators import activity, alerts, drift
from txnrisk.operators.decode import RECORD_ID, decode, quarantine
from txnrisk.operators.history import repaired_windows, rows_as_of
from txnrisk.operators.labels import label_by_threshold, training_rows as labelled_training_rows, usable_features
from txnrisk.operators.lateness import arrival_report, judged_partials, kept_features, late_cut, late_row_count
from txnrisk.operators.scoring import (
    load_linear_model,
    load_linear_models,
    prediction_messages as encode_predictions,
    prediction_view,
    quality_by_bin,
    score,
    score_each,
)
from txnrisk.operators.spend import user_spend
from txnrisk.operators.summaries import feature_summary as summarize_features, score_summary as summarize_scores
from txnrisk.operators.training import load_model, mllib_predictions, save_model, train, train_boosted
from txnrisk.operators.windows import (
    features_from_partials,
    features_once,
    rollup_partials,
    spending_bursts,
    window_features,
    window_partials,
)
from txnrisk.plans import jobs
from txnrisk.schemas import (
    FEATURE_COLUMNS,
    FEATURE_ROW,
    LABEL_THRESHOLD,
    LATENESS,
    PREDICTION_COLUMNS,
    PREDICTION_ROW,
    PREDICTION_TOPIC,
    SERVING_WINDOW,
    TRAINING_WINDOW,
    TXN_FIELDS,
    WINDOW_FIELDS,
)
from txnrisk.session import cut_lineage, run_folder, table_path
from txnrisk.sinks.files import schema_rows, write_table
from txnrisk.sinks.kafka import publish
from txnrisk.sources.tables import (
    read_feature_store,
    read_lines_table,
    read_raw_transactions,
    read_score_models,
    read_topic_records,
)
from txnrisk.streaming.jobs import start_decode_job, start_feature_job, start_scoring_job, start_table_job
from txnrisk.streaming.metrics import FEATURE_FIGURE, StageMetrics
from txnrisk.streaming.replay import replay
from txnrisk.streaming.source import topic_file_stream

log = logging.getLogger(__name__)

# Default broker time (UTC) at which restart rehearsals stop the first run.
RESTART_AT = "2026-01-16 00:00:00"


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic_records(spark, table_path(tables, "txn_messages"))


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_raw_transactions(spark, table_path(tables, "raw_txns"))


def _store(spark: SparkSession, tables: str) -> DataFrame:
    return read_feature_store(spark, table_path(tables, "feature_store"))


def _model(spark: SparkSession, tables: str, model_id: int):
    return load_linear_model(read_score_models(spark, table_path(tables, "score_models")), model_id)


# ---------------------------------------------------------------- features


def window_features_5min(spark: SparkSession, tables: str) -> DataFrame:
    """Training features per user and 5-minute window, from the topic."""
    return jobs.topic_features(_topic(spark, tables), TRAINING_WINDOW)


def window_features_30s(spark: SparkSession, tables: str) -> DataFrame:
    """Serving features per user and 30-second window (average per row)."""
    return jobs.topic_features(_topic(spark, tables), SERVING_WINDOW, average="per_row")


def window_features_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily (UTC) spend features per user, from the topic."""
    return jobs.topic_features(_topic(spark, tables), "1 day")


def serving_features_aligned(spark: SparkSession, tables: str) -> DataFrame:
    """30-second serving features with the training mean (null amounts skipped)."""
    return jobs.topic_features(_topic(spark, tables), SERVING_WINDOW, average="non_null")


def backfill_features_from_raw(spark: SparkSession, tables: str) -> DataFrame:
    """5-minute training features from landed raw files, appended to a feature store."""
    store = f"{run_folder(spark, 'backfill')}/feature_store"
    jobs.backfill_job(spark, table_path(tables, "raw_txns"), store)
    return read_feature_store(spark, store)


def feature_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and mean total spend of the feature store."""
    return summarize_features(_store(spark, tables))


def compact_feature_store(spark: SparkSession, tables: str) -> DataFrame:
    """The feature store without the exact copies that retried batches appended, written for training."""
    path = f"{run_folder(spark, 'compacted')}/feature_store"
    write_table(_store(spark, tables).dropDuplicates(["window_start", "user_id"]), path)
    return read_feature_store(spark, path)


def training_rows_as_of(spark: SparkSession, tables: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Every timed transaction with its user's latest features known at that moment, and the rule label."""
    txns = cut_lineage(decode(_topic(spark, tables), fields=WINDOW_FIELDS).where(F.col("event_time").isNotNull()))
    return rows_as_of(txns, _store(spark, tables), window_features(txns, TRAINING_WINDOW), threshold)


def rule_labels(spark: SparkSession, tables: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Feature-store rows labelled 1 when their spend is above the threshold."""
    return label_by_threshold(_store(spark, tables), threshold)


def training_rows(spark: SparkSession, tables: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Usable feature-store rows with rule label and feature array."""
    return labelled_training_rows(_store(spark, tables), threshold)


# ---------------------------------------------------------------- decoding


def decode_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record decoded to a typed transaction (all null if undecodable)."""
    return decode(_topic(spark, tables))


def latest_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per event id of the topic, from its latest delivery by broker time, partition and offset."""
    known = decode(_topic(spark, tables), keep=("timestamp", *RECORD_ID)).where(F.col("event_id").isNotNull())
    row = F.struct(*[c for c in known.columns if c not in ("event_id", "timestamp")])
    latest = known.groupBy("event_id").agg(F.max_by(row, F.struct("timestamp", *RECORD_ID)).alias("row"))
    return latest.select("event_id", *[f"row.{c}" for c in TXN_FIELDS if c != "event_id"], *[f"row.{c}" for c in RECORD_ID])


def undecodable_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records without a decodable event time, with the reason, as their own table."""
    path = f"{run_folder(spark, 'quarantine')}/undecodable"
    write_table(quarantine(_topic(spark, tables)), path)
    return spark.read.parquet(path)


def parse_event_times(spark: SparkSession, tables: str) -> DataFrame:
    """Raw event-time text next to its parsed UTC timestamp."""
    raw = _raw(spark, tables)
    return raw.select("event_id", F.col("event_time").alias("event_time_text"), parse_event_time("event_time").alias("event_time"))


# ---------------------------------------------------------------- batch spend jobs


def batch_user_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Spend per user from raw files, written as Parquet and read back."""
    out = f"{run_folder(spark, 'user_spend')}/user_spend"
    jobs.spend_job(spark, table_path(tables, "raw_txns"), out)
    return spark.read.parquet(out)


def check_spend_output(spark: SparkSession, tables: str) -> DataFrame:
    """Schema of the written spend table, as read back (empty if it is missing)."""
    out = f"{run_folder(spark, 'user_spend')}/user_spend"
    found = jobs.spend_job(spark, table_path(tables, "raw_txns"), out)
    if not found.exists:
        return schema_rows(spark, jobs.USER_SPEND).limit(0)
    return schema_rows(spark, found.schema)


def spend_preview(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The first users of the spend table in user_id order, null last."""
    return jobs.spend_table(_raw(spark, tables)).orderBy(F.col("user_id").asc_nulls_last()).limit(n)


def spend_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Spend per user from landed lines, exported as sorted CSV and read back."""
    out = f"{run_folder(spark, 'spend_export')}/user_spend_csv"
    jobs.spend_export_job(spark, table_path(tables, "txn_lines"), out)
    return jobs.read_csv_export(spark, out).orderBy("user_id")


# ---------------------------------------------------------------- scoring


def score_feature_store(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """Feature-store rows scored with a fixed model."""
    return prediction_view(score(_store(spark, tables), _model(spark, tables, model_id)))


def score_summary(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """How many feature-store rows were scored and how many predicted as fraud."""
    return summarize_scores(score_feature_store(spark, tables, model_id))


def compare_score_models(spark: SparkSession, tables: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Per stored model: its predictions over the feature store against the spend rule."""
    models = read_score_models(spark, table_path(tables, "score_models"))
    loaded = load_linear_models(models)
    if not loaded:
        raise ValueError("no stored model to compare")
    found, actual = F.col("prediction") == 1.0, F.col("total_spend") > threshold
    results = {"true_positives": found & actual, "false_positives": found & ~actual, "true_negatives": ~found & ~actual, "false_negatives": ~found & actual}
    counted = score_each(_store(spark, tables), loaded).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("scored_rows"), *[F.count_if(x).alias(name) for name, x in results.items()]
    )
    # A model that no row could be scored with has counts of zero.
    counts = models.select("model_id", "model_name").join(counted, "model_id", "left").na.fill(0, ["scored_rows", *results])
    hits = F.col("true_positives")
    return counts.select(
        "model_id",
        "model_name",
        "scored_rows",
        "true_positives",
        "false_positives",
        "true_negatives",
        "false_negatives",
        F.try_divide(hits, hits + F.col("false_positives")).alias("precision"),
        F.try_divide(hits, hits + F.col("false_negatives")).alias("recall"),
    )


def score_model_quality(spark: SparkSession, tables: str, label_threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Per stored model and bin of its probability: precision, recall and calibration on data newer than its training."""
    stored = read_score_models(spark, table_path(tables, "score_models"))
    models = load_linear_models(stored)
    scored = score_each(window_features_30s(spark, tables), models)
    newer = scored.join(F.broadcast(stored.select("model_id", "trained_at")), "model_id").where("window_start >= trained_at")
    return quality_by_bin(newer, models, label_threshold)


def prediction_messages(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """Scored feature-store rows as JSON prediction messages, published offline."""
    scored = score_feature_store(spark, tables, model_id)
    topic = f"{run_folder(spark, 'predictions')}/{PREDICTION_TOPIC}"
    publish(encode_predictions(scored), PREDICTION_TOPIC, path=topic, keep=("window_start", "user_id"))
    return spark.read.parquet(topic).select("window_start", "user_id", "value")


def batch_score_transactions(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """Every 30-second topic window scored with a fixed model, written as Parquet."""
    out = f"{run_folder(spark, 'batch_scores')}/predictions"
    jobs.batch_scoring_job(spark, table_path(tables, "txn_messages"), table_path(tables, "score_models"), out, model_id)
    return spark.read.parquet(out)


def flagged_transactions(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """Every transaction of the topic in a 30-second window predicted as fraud, for investigators."""
    return alerts.flagged_transactions(decode(_topic(spark, tables)), _model(spark, tables, model_id))


def fraud_dashboard(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """Traffic, active users and predicted fraud per hour of the topic."""
    return alerts.hourly_dashboard(window_features_30s(spark, tables), _model(spark, tables, model_id))


def train_fraud_model(spark: SparkSession, tables: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Fit the classifier on the labelled feature store, save it, score its rows."""
    model_path = f"{run_folder(spark, 'model')}/fraud_model"
    jobs.training_job(spark, table_path(tables, "feature_store"), model_path, threshold)
    rows = jobs.training_frame(_store(spark, tables), threshold)
    return mllib_predictions(load_model(model_path), rows, keep=(*FEATURE_COLUMNS, "label"))


def train_and_score(spark: SparkSession, tables: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Train on 5-minute topic features, save and reload, score 30-second features."""
    # One decode of the topic: 30-second partials serve as they are and roll
    # up exactly into the 5-minute training windows.
    partials = cut_lineage(window_partials(decode(_topic(spark, tables), keep=(), fields=WINDOW_FIELDS), SERVING_WINDOW))
    training = jobs.training_frame(features_from_partials(rollup_partials(partials, TRAINING_WINDOW)), threshold)
    model_path = f"{run_folder(spark, 'model')}/fraud_model"
    save_model(train(training), model_path)
    serving = usable_features(features_from_partials(partials, average="per_row"))
    return mllib_predictions(load_model(model_path), serving, keep=FEATURE_COLUMNS)


# ---------------------------------------------------------------- streams


def _whole_topic_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The stored topic, a single file or a folder of them, as a stream."""
    # A stream cannot read the path of a single file, but it can read a pattern that matches it.
    return topic_file_stream(spark, table_path(tables, "[t]xn_messages"), base=tables)


def stream_decode_to_table(spark: SparkSession, tables: str, restart_at: str = RESTART_AT) -> DataFrame:
    """Decoded topic records appended by a stream that stops and restarts mid-topic.

    The topic arrives in two deliveries (before and after the restart cut of
    broker time); the job catches up, stops, and resumes on its checkpoint.
    The file sink commits each batch with its offsets, so every record lands
    exactly once.
    """
    folder = run_folder(spark, "decode_stream")
    table, ck = f"{folder}/transactions", f"{folder}/checkpoint"
    replay(
        spark,
        _topic(spark, tables).select("partition", "offset", "timestamp", "value"),
        _restart_deliveries(restart_at),
        f"{folder}/deliveries",
        lambda stream: start_decode_job(stream, table, ck, available_now=True),
    )
    return spark.read.parquet(table)


def _stream_results(spark: SparkSession, path: str, columns: StructType | str) -> DataFrame:
    """The table that a stream has filled; there is none if no batch had a result."""
    nothing = spark.createDataFrame([], columns)
    try:
        return spark.read.schema(nothing.schema).parquet(path).select(*nothing.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing


def _feature_stream_run(spark: SparkSession, tables: str):
    folder = run_folder(spark, "feature_stream")
    store = f"{folder}/feature_store"
    stream = _whole_topic_stream(spark, tables)
    run = start_feature_job(stream, store, f"{folder}/checkpoint", available_now=True).finish()
    write_table(run.metrics.to_frame(spark), f"{folder}/stage_metrics")
    return folder, store


def stream_window_features(spark: SparkSession, tables: str) -> DataFrame:
    """Closed 5-minute windows appended to a feature store by the feature stream."""
    _, store = _feature_stream_run(spark, tables)
    return _stream_results(spark, store, FEATURE_ROW)


def feature_stage_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per-batch stage metrics of one feature-stream run over the topic."""
    folder, _ = _feature_stream_run(spark, tables)
    return spark.read.parquet(f"{folder}/stage_metrics")


def _scoring_stream_run(spark: SparkSession, tables: str, model_id: int):
    folder = run_folder(spark, "scoring_stream")
    preds = f"{folder}/predictions"
    stream = _whole_topic_stream(spark, tables)
    run = start_scoring_job(
        stream,
        _model(spark, tables, model_id),
        f"{folder}/checkpoint",
        topic_table=f"{folder}/{PREDICTION_TOPIC}",
        predictions_table=preds,
        available_now=True,
    ).finish()
    write_table(run.metrics.to_frame(spark), f"{folder}/stage_metrics")
    return folder, preds


def stream_fraud_scoring(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """Predictions published by the scoring stream over the whole topic."""
    _, preds = _scoring_stream_run(spark, tables, model_id)
    return _stream_results(spark, preds, PREDICTION_ROW)


def _table_stream_run(spark: SparkSession, results: DataFrame, name: str) -> DataFrame:
    """The results of a stream over what there is, appended to a table and read back."""
    folder = run_folder(spark, name)
    start_table_job(results, f"{folder}/{name}", f"{folder}/checkpoint", available_now=True).finish()
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in results.schema.fields)
    return _stream_results(spark, f"{folder}/{name}", columns)


def stream_features_once(spark: SparkSession, tables: str) -> DataFrame:
    """5-minute features of the feature stream with every event counted once, however often it was sent."""
    records = decode(_whole_topic_stream(spark, tables), keep=("timestamp", *RECORD_ID), fields=("event_id", *WINDOW_FIELDS))
    return _table_stream_run(spark, features_once(records, TRAINING_WINDOW, lateness=LATENESS), "features_once")


def stream_spending_bursts(spark: SparkSession, tables: str, gap: str = "5 minutes") -> DataFrame:
    """Closed bursts of payments per user, each with its spend and count."""
    records = decode(_whole_topic_stream(spark, tables), keep=(), fields=WINDOW_FIELDS)
    return _table_stream_run(spark, spending_bursts(records, gap, lateness=LATENESS), "spending_bursts")


def stream_fraud_alerts(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """Every transaction behind a window predicted as fraud, delivered by a stream when the window closes."""
    records = decode(_whole_topic_stream(spark, tables))
    return _table_stream_run(spark, alerts.live_alerts(records, _model(spark, tables, model_id), LATENESS), "fraud_alerts")


def _score_stream_with_new_model(spark: SparkSession, tables: str, fit, threshold: float) -> DataFrame:
    """Train on the feature store, save the model, load it and score the topic as a stream."""
    folder = run_folder(spark, "trained_scoring")
    save_model(fit(jobs.training_frame(_store(spark, tables), threshold)), f"{folder}/fraud_model")
    start_scoring_job(
        _whole_topic_stream(spark, tables),
        load_model(f"{folder}/fraud_model"),
        f"{folder}/checkpoint",
        topic_table=f"{folder}/{PREDICTION_TOPIC}",
        predictions_table=f"{folder}/predictions",
        available_now=True,
    ).finish()
    return _stream_results(spark, f"{folder}/predictions", PREDICTION_ROW)


def stream_scoring_trained_model(spark: SparkSession, tables: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Predictions of the scoring stream with a classifier just trained on the feature store and saved."""
    return _score_stream_with_new_model(spark, tables, train, threshold)


def stream_scoring_boosted_trees(spark: SparkSession, tables: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Predictions of the scoring stream with boosted trees just trained on the feature store and saved."""
    return _score_stream_with_new_model(spark, tables, train_boosted, threshold)


def scoring_stage_metrics(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """Per-batch stage metrics of one scoring-stream run over the topic."""
    folder, _ = _scoring_stream_run(spark, tables, model_id)
    return spark.read.parquet(f"{folder}/stage_metrics")


def _restart_deliveries(restart_at: str):
    """Records before and after ``restart_at`` (UTC broker time), in that order."""
    cut = F.to_timestamp(F.lit(restart_at + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    return [F.col("timestamp") < cut, F.col("timestamp") >= cut]


def stream_features_restart(spark: SparkSession, tables: str, restart_at: str = RESTART_AT) -> DataFrame:
    """Feature stream stopped after the first half of the topic and restarted."""
    folder = run_folder(spark, "feature_restart")
    store, ck = f"{folder}/feature_store", f"{folder}/checkpoint"
    metrics = StageMetrics(FEATURE_FIGURE)
    replay(
        spark,
        _topic(spark, tables).select("partition", "offset", "timestamp", "value"),
        _restart_deliveries(restart_at),
        f"{folder}/deliveries",
        lambda stream: start_feature_job(stream, store, ck, metrics=metrics, available_now=True),
    )
    return read_feature_store(spark, store)


def stage_metrics_across_restart(spark: SparkSession, tables: str, restart_at: str = RESTART_AT) -> DataFrame:
    """Stage metrics of a feature stream that stops mid-topic and restarts, reported per run.

    Each run appends its batches to its own partition of one metrics table as
    they end, so earlier runs stay readable. The mean spend of a run weighs its
    batches by the feature rows they emitted.
    """
    folder = run_folder(spark, "metrics_restart")
    store, ck, stored = f"{folder}/feature_store", f"{folder}/checkpoint", f"{folder}/stage_metrics"
    numbers = count(1)

    def start(stream: DataFrame):
        metrics = StageMetrics(FEATURE_FIGURE, table=f"{stored}/run={next(numbers)}")
        return start_feature_job(stream, store, ck, metrics=metrics, available_now=True)

    topic = _topic(spark, tables).select("partition", "offset", "timestamp", "value")
    replay(spark, topic, _restart_deliveries(restart_at), f"{folder}/deliveries", start)
    batches = spark.read.parquet(stored).groupBy("run", "batch_id").pivot(
        "metric", ["input_rows", "records_ingested", FEATURE_FIGURE[1]]
    ).agg(F.first("value"))
    emitted = F.sum("records_ingested")
    return batches.groupBy("run").agg(
        F.sum("input_rows").cast("long").alias("input_rows"),
        emitted.cast("long").alias("records_ingested"),
        F.coalesce(F.try_divide(F.sum(F.col(FEATURE_FIGURE[1]) * F.col("records_ingested")), emitted), F.lit(0.0)).alias(
            FEATURE_FIGURE[1]
        ),
    )


def shared_feature_store(spark: SparkSession, tables: str, split_at: str = RESTART_AT) -> DataFrame:
    """One feature store filled by two feature streams and a backfill, read back whole.

    The streams split the topic by broker time and keep a checkpoint each.
    """
    folder = run_folder(spark, "shared_store")
    store = f"{folder}/feature_store"
    for number, part in enumerate(_restart_deliveries(split_at)):
        stream = _whole_topic_stream(spark, tables).where(part)
        start_feature_job(stream, store, f"{folder}/checkpoint-{number}", available_now=True).finish()
    jobs.backfill_job(spark, table_path(tables, "raw_txns"), store)
    return read_feature_store(spark, store)


def stream_scoring_restart(
    spark: SparkSession, tables: str, model_id: int = 1, restart_at: str = RESTART_AT
) -> DataFrame:
    """Scoring stream stopped after the first half of the topic and restarted."""
    folder = run_folder(spark, "scoring_restart")
    topic, ck = f"{folder}/{PREDICTION_TOPIC}", f"{folder}/checkpoint"
    model = _model(spark, tables, model_id)
    replay(
        spark,
        _topic(spark, tables).select("partition", "offset", "timestamp", "value"),
        _restart_deliveries(restart_at),
        f"{folder}/deliveries",
        lambda stream: start_scoring_job(stream, model, ck, topic_table=topic, available_now=True),
    )
    return published_predictions(spark, topic)


def published_predictions(spark: SparkSession, topic_table: str) -> DataFrame:
    """Distinct predictions read back from an offline prediction topic."""
    msgs = spark.read.parquet(topic_table)
    body = F.from_json(
        "value",
        "user_id string, total_spend double, transaction_count bigint, avg_amount double, "
        "prediction double, probability array<double>",
    )
    parsed = msgs.select("window_start", body.alias("m")).select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {SERVING_WINDOW}")).alias("window_end"),
        "m.*",
    )
    return parsed.dropDuplicates(["window_start", "user_id"]).select(*PREDICTION_COLUMNS)


def repair_feature_store(spark: SparkSession, tables: str, restart_at: str = RESTART_AT) -> DataFrame:
    """Windows of a restarted feature stream's store that lost late transactions, complete again.

    Writes the repaired store: lost and short windows are replaced, all others stay as they were.
    """
    store = stream_features_restart(spark, tables, restart_at)
    txns = cut_lineage(decode(_topic(spark, tables), keep=(), fields=WINDOW_FIELDS))
    latest = txns.agg(F.max(truncate_to_millis("event_time")) - F.expr(f"INTERVAL {LATENESS}")).first()[0]
    complete = window_features(txns, TRAINING_WINDOW).where(F.col("window_end") <= F.lit(latest))
    repaired, short = repaired_windows(store, complete)
    path = f"{run_folder(spark, 'repaired')}/feature_store"
    write_table(repaired, path)
    return short


def retrain_weekly(spark: SparkSession, tables: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Per week: a model trained on all history before it and saved, and its predictions for that week."""
    partials = cut_lineage(window_partials(decode(_topic(spark, tables), keep=(), fields=WINDOW_FIELDS), SERVING_WINDOW))
    recent = features_from_partials(rollup_partials(partials, TRAINING_WINDOW))
    history = cut_lineage(jobs.training_frame(_store(spark, tables).unionByName(recent), threshold))
    # Weeks start on Monday; the epoch was a Thursday.
    week = F.window("window_start", "7 days", startTime="4 days").start
    serving = cut_lineage(features_from_partials(partials, average="per_row").withColumn("week_start", week))
    folder = run_folder(spark, "weekly")
    weeks = []
    for number, (start,) in enumerate(serving.select("week_start").distinct().orderBy("week_start").collect()):
        known = history.where(F.col("window_end") <= F.lit(start))
        save_model(train(known), f"{folder}/models/version={number}")
        rows = usable_features(serving.where(F.col("week_start") == F.lit(start)))
        predictions = mllib_predictions(load_model(f"{folder}/models/version={number}"), rows)
        write_table(predictions, f"{folder}/predictions/version={number}")
        weeks.append((number, start, known.count()))
    if not weeks:
        raise ValueError("no transactions to score")
    found, actual = F.col("prediction") == 1.0, F.col("total_spend") > threshold
    counts = spark.read.parquet(f"{folder}/predictions").groupBy("version").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(actual).alias("fraud_rows"),
        F.count_if(found & actual).alias("caught_rows"),
        F.count_if(found & ~actual).alias("false_alarms"),
    )
    versions = spark.createDataFrame(weeks, "version int, week_start timestamp, training_rows long")
    return versions.join(counts, "version", "left").na.fill(0).drop("version")


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How far serving features have moved from those in the feature store."""
    return drift.feature_drift(_store(spark, tables), cut_lineage(window_features_30s(spark, tables)))


def activity_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Active users and typical spend per hour, day and month, from stored hourly summaries."""
    path = f"{run_folder(spark, 'activity')}/hourly_summaries"
    txns = decode(_topic(spark, tables), keep=(), fields=WINDOW_FIELDS).where(F.col("event_time").isNotNull())
    write_table(activity.hourly_summaries(txns), path)
    return activity.activity(spark.read.parquet(path))


def _hourly_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded topic rows with the start of their ingest hour as arrival batch."""
    return decode(_topic(spark, tables), keep=("timestamp",), fields=WINDOW_FIELDS).withColumn(
        "arrival_hour", F.window("timestamp", "1 hour").start
    )


def late_arrival_report(spark: SparkSession, tables: str, duration: str = TRAINING_WINDOW) -> DataFrame:
    """Records read, rows with a time and rows dropped as late, per ingest hour.

    For the topic fed hour by hour to the feature stream: records read, rows
    with an event time, rows dropped as late, the watermark in force during
    the hour (null for the first) and the latest event time seen in it, cut to
    milliseconds.
    """
    judged = judged_partials(_hourly_rows(spark, tables), duration, batch_col="arrival_hour", lateness=LATENESS)
    topic = read_topic_records(spark, table_path(tables, "txn_messages"))
    arrivals = topic.groupBy(F.window("timestamp", "1 hour").start.alias("batch")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return arrival_report(judged, arrivals, LATENESS).withColumnRenamed("batch", "hour_start")


def _hourly_late_cut(spark: SparkSession, tables: str, duration: str, name: str) -> DataFrame:
    """Window partials of the topic fed hour by hour of ingest time, materialized once."""
    path = f"{run_folder(spark, name)}/window_partials"
    write_table(late_cut(_hourly_rows(spark, tables), duration, batch_col="arrival_hour", lateness=LATENESS), path)
    cut = spark.read.parquet(path)
    log.warning("%s: %d rows dropped as late", name, late_row_count(cut))
    return cut


def stream_features_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    """What the feature stream emits when fed the topic hour by hour of ingest time."""
    return kept_features(_hourly_late_cut(spark, tables, TRAINING_WINDOW, "feature_late_rows"), "non_null")


def stream_scores_late_rows(spark: SparkSession, tables: str, model_id: int = 1) -> DataFrame:
    """What the scoring stream publishes when fed the topic hour by hour of ingest time."""
    features = kept_features(_hourly_late_cut(spark, tables, SERVING_WINDOW, "scoring_late_rows"), "per_row")
    return prediction_view(score(features, _model(spark, tables, model_id)))
