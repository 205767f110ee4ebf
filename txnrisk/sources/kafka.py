"""Kafka topic sources.

Needs the ``spark-sql-kafka-0-10`` package on the classpath; without it Spark
reports that the ``kafka`` data source is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schemas import TRANSACTION_TOPIC


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = TRANSACTION_TOPIC,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Stream of records from one topic; a new query starts at ``starting_offsets``."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka_batch(spark: SparkSession, servers: str, topic: str = TRANSACTION_TOPIC, **options: str) -> DataFrame:
    """The topic's retained records as a batch table."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
