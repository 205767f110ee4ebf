"""Batch jobs: spend tables, CSV export, feature backfill, training, scoring."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import clean_amounts, coerce_amounts, parse_event_times, parse_json_lines
from txnrisk.operators.decode import decode, quarantine
from txnrisk.operators.labels import label_by_threshold, usable_features
from txnrisk.operators.scoring import load_linear_model, prediction_view, score
from txnrisk.operators.spend import user_spend
from txnrisk.operators.training import save_model, train
from txnrisk.operators.windows import window_features
from txnrisk.schemas import LABEL_THRESHOLD, SERVING_WINDOW, TRAINING_WINDOW, USER_SPEND, WINDOW_FIELDS
from txnrisk.sinks.files import CSV_OPTIONS, OutputCheck, check_no_overlap, check_output, write_csv, write_table
from txnrisk.sources.jsonl import read_jsonl
from txnrisk.sources.tables import (
    read_feature_store,
    read_lines_table,
    read_raw_transactions,
    read_score_models,
    read_topic_records,
)
from txnrisk.streaming.batches import write_batch

log = logging.getLogger(__name__)


def spend_table(raw: DataFrame) -> DataFrame:
    """Valid spend per user from landed rows with amount text."""
    return user_spend(clean_amounts(raw))


def spend_job(spark: SparkSession, src: str, dst: str, preview_rows: int = 10) -> OutputCheck:
    """Spend per user from landed raw transactions to a Parquet table.

    Replaces earlier output, refuses an output overlapping the input, then
    reads the table back and reports its schema and first rows.
    """
    check_no_overlap(dst, [src])
    write_table(spend_table(read_raw_transactions(spark, src)), dst, inputs=[src])
    return check_output(spark, dst, preview_rows)


def export_spend(lines: DataFrame) -> DataFrame:
    """Spend per user from JSON-lines rows; lines without a user are dropped."""
    return spend_of_text_rows(parse_json_lines(lines))


def spend_of_text_rows(txns: DataFrame) -> DataFrame:
    """Spend per user from parsed text rows with a user (amount as text)."""
    return user_spend(clean_amounts(txns.where(F.col("user_id").isNotNull())))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a spend CSV export back with its declared schema."""
    return (
        spark.read.schema(USER_SPEND)
        .options(**CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def spend_export_job(spark: SparkSession, src: str, dst: str, preview_rows: int = 5) -> list[Row]:
    """Spend per user from landed lines, exported as CSV sorted by user_id.

    Returns (and logs) the first rows of the export.
    """
    write_csv(export_spend(read_lines_table(spark, src)), dst, order_by="user_id", inputs=[src])
    head = read_csv_export(spark, dst).orderBy("user_id").limit(preview_rows).collect()
    log.info("spend export %s, first rows: %s", dst, head)
    return head


def jsonl_export_job(spark: SparkSession, src: str, dst: str, preview_rows: int = 5) -> list[Row]:
    """As :func:`spend_export_job`, reading ``.jsonl`` files directly."""
    write_csv(spend_of_text_rows(read_jsonl(spark, src)), dst, order_by="user_id", inputs=[src])
    head = read_csv_export(spark, dst).orderBy("user_id").limit(preview_rows).collect()
    log.info("spend export %s, first rows: %s", dst, head)
    return head


def raw_features(raw: DataFrame, duration: str = TRAINING_WINDOW) -> DataFrame:
    """Window features from landed rows: lenient amounts, strict event times."""
    return window_features(parse_event_times(coerce_amounts(raw)), duration)


def backfill_job(spark: SparkSession, src: str, store: str, duration: str = TRAINING_WINDOW) -> None:
    """Append training features computed from landed raw files to a feature store."""
    check_no_overlap(store, [src])
    rows = raw_features(read_raw_transactions(spark, src), duration)
    write_batch(rows, store, 0, writer=f"backfill-{uuid.uuid4().hex}")


def quarantine_job(spark: SparkSession, topic_src: str, dst: str) -> OutputCheck:
    """Write the topic records that carry no decodable event time, with the reason."""
    check_no_overlap(dst, [topic_src])
    write_table(quarantine(read_topic_records(spark, topic_src)), dst)
    return check_output(spark, dst)


def topic_features(records: DataFrame, duration: str, average: str = "non_null") -> DataFrame:
    """Window features from stored topic records, every window, no watermark."""
    return window_features(decode(records, keep=(), fields=WINDOW_FIELDS), duration, average=average)


def training_frame(features: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Usable, rule-labelled feature rows."""
    return label_by_threshold(usable_features(features), threshold)


def training_job(
    spark: SparkSession, store: str, model_path: str, threshold: float = LABEL_THRESHOLD, **params
) -> PipelineModel:
    """Label feature-store rows, fit the classifier on all of them and save it."""
    check_no_overlap(model_path, [store])
    model = train(training_frame(read_feature_store(spark, store), threshold), **params)
    save_model(model, model_path)
    return model


def batch_scores(records: DataFrame, models: DataFrame, model_id: int = 1, duration: str = SERVING_WINDOW) -> DataFrame:
    """Score every serving window of stored topic records with a fixed model."""
    model = load_linear_model(models, model_id)
    return prediction_view(score(topic_features(records, duration, average="per_row"), model))


def batch_scoring_job(
    spark: SparkSession, topic_src: str, models_src: str, dst: str, model_id: int = 1
) -> None:
    """Write the scored serving windows of a stored topic as a Parquet table."""
    check_no_overlap(dst, [topic_src, models_src])
    scored = batch_scores(read_topic_records(spark, topic_src), read_score_models(spark, models_src), model_id)
    write_table(scored, dst)
