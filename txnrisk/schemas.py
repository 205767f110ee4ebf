"""Schemas and default settings shared by every job.

Each schema is declared once here; readers never infer one.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one transaction as it travels on the wire (JSON message or line).
TXN_FIELDS = ("event_id", "user_id", "amount", "device", "location", "event_time")

# Landed transactions keep every field as text, amount included.
TEXT_TXN = T.StructType([T.StructField(name, T.StringType()) for name in TXN_FIELDS])

# A record of the transaction topic, as Spark's Kafka source delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One landed JSON-lines row.
JSON_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

USER_SPEND = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("transaction_count", T.LongType()),
    ]
)

FEATURE_ROW = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("avg_amount", T.DoubleType()),
    ]
)

SCORE_MODEL = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

# Model inputs, in the order the classifier expects them.
FEATURES = ("total_spend", "transaction_count", "avg_amount")

FEATURE_COLUMNS = tuple(field.name for field in FEATURE_ROW.fields)
PREDICTION_ROW = T.StructType(
    FEATURE_ROW.fields + [T.StructField("prediction", T.DoubleType()), T.StructField("probability", T.ArrayType(T.DoubleType()))]
)
PREDICTION_COLUMNS = tuple(field.name for field in PREDICTION_ROW.fields)

# Defaults: topic names, window widths, allowed lateness and the fraud label threshold.
TRANSACTION_TOPIC = "transaction_events"
PREDICTION_TOPIC = "fraud_predictions"
TRAINING_WINDOW = "5 minutes"
SERVING_WINDOW = "30 seconds"
LATENESS = "10 minutes"
LABEL_THRESHOLD = 10000.0

# What window features need of a transaction.
WINDOW_FIELDS = ("user_id", "amount", "event_time")
