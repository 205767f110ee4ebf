"""Readers for topic records, landed files, feature stores and models."""

from txnrisk.sources.jsonl import read_jsonl
from txnrisk.sources.kafka import read_kafka, read_kafka_batch
from txnrisk.sources.tables import (
    read_feature_store,
    read_lines_table,
    read_raw_transactions,
    read_score_models,
    read_table,
    read_topic_records,
)

__all__ = [
    "read_feature_store",
    "read_jsonl",
    "read_kafka",
    "read_kafka_batch",
    "read_lines_table",
    "read_raw_transactions",
    "read_score_models",
    "read_table",
    "read_topic_records",
]
