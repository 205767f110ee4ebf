"""Batch readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk.schemas import FEATURE_ROW, JSON_LINE, SCORE_MODEL, TEXT_TXN, TOPIC_RECORD


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet scan. With a schema, only its columns are read and none is inferred."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    """Stored topic records (the columns of a Kafka source row)."""
    return read_table(spark, path, TOPIC_RECORD)


def read_raw_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Landed transaction rows, every field as text."""
    return read_table(spark, path, TEXT_TXN)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines rows: file_name, line_no, line."""
    return read_table(spark, path, JSON_LINE)


def read_feature_store(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows; extra columns in the store (such as a batch id) are not read."""
    return read_table(spark, path, FEATURE_ROW).select(*FEATURE_ROW.fieldNames())


def read_score_models(spark: SparkSession, path: str) -> DataFrame:
    """The coefficients table of fixed fraud models."""
    return read_table(spark, path, SCORE_MODEL)
