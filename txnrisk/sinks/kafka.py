"""Publishing JSON messages to a topic.

With broker addresses, rows go to Kafka through Spark's ``kafka`` sink (needs
the ``spark-sql-kafka-0-10`` package); each row is one unkeyed message. Without
a broker, the same messages land in a topic-shaped Parquet table (``key``,
``value``, ``topic``), which downstream jobs read like a stored topic.
Delivery is at least once: a retried batch may publish identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.schemas import PREDICTION_TOPIC


def as_messages(df: DataFrame, topic: str = PREDICTION_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kafka sink rows from a ``value`` column: no key, the topic named."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.lit(topic).alias("topic"),
        *keep,
    )


def publish(
    df: DataFrame,
    topic: str = PREDICTION_TOPIC,
    servers: str | None = None,
    path: str | None = None,
    keep: tuple[str, ...] = (),
) -> None:
    """Publish each row's ``value`` as one message.

    ``servers`` sends to a broker; otherwise ``path`` receives an appended
    topic table. ``keep`` columns are stored beside an offline message for
    reference (a broker message carries only key and value).
    """
    if servers:
        as_messages(df, topic).select("key", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", servers
        ).option("topic", topic).save()
    elif path:
        as_messages(df, topic, keep).write.mode("append").parquet(path)
    else:
        raise ValueError("publish needs broker servers or a topic table path")
