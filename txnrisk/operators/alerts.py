"""What investigators and dashboards read: transactions behind fraud alerts, and hourly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.labels import is_usable
from txnrisk.operators.scoring import LinearModel, score
from txnrisk.schemas import SERVING_WINDOW, TXN_FIELDS


def flagged_transactions(txns: DataFrame, model: LinearModel, duration: str = SERVING_WINDOW) -> DataFrame:
    """Every transaction in a window that the model predicts as fraud.

    ``txns`` are decoded topic records with their ``partition`` and ``offset``.
    Rows come back as they are, whatever their amount, with the window's start,
    spend, row count and fraud probability. Transactions without a user form
    windows of their own; those without an event time are in none. Window
    totals are computed beside the rows, so the topic is read and shuffled once.
    """
    own = Window.partitionBy("window_start", "user_id")
    timed = txns.where(F.col("event_time").isNotNull()).withColumn("window_start", F.window("event_time", duration).start)
    features = timed.select(
        "*",
        F.sum("amount").over(own).alias("total_spend"),
        F.count(F.lit(1)).over(own).alias("transaction_count"),
    ).withColumn("avg_amount", F.col("total_spend") / F.col("transaction_count"))
    return (
        score(features, model)
        .where(F.col("prediction") == 1.0)
        .select(
            "partition",
            "offset",
            *TXN_FIELDS,
            "window_start",
            "total_spend",
            "transaction_count",
            F.col("probability")[1].alias("fraud_probability"),
        )
    )


def live_alerts(txns: DataFrame, model: LinearModel, lateness: str, duration: str = SERVING_WINDOW) -> DataFrame:
    """:func:`flagged_transactions` on a stream: a window's transactions come as soon as it closes.

    Closed windows predicted as fraud are joined with the transactions of their
    window and user. Both sides forget a window once it has closed.
    """
    timed = txns.withWatermark("event_time", lateness).where(F.col("event_time").isNotNull())
    # A joined stream may have one watermarked column: the window, so the time is copied.
    time = F.timestamp_micros(F.unix_micros("event_time")).alias("event_time")
    others = [c for c in txns.columns if c != "event_time"]
    rows = timed.select(*others, time, F.window("event_time", duration).alias("window"))
    grouped = timed.groupBy(F.window("event_time", duration).alias("scored_window"), F.col("user_id").alias("scored_user"))
    totals = grouped.agg(F.sum("amount").alias("total_spend"), F.count(F.lit(1)).alias("transaction_count"))
    features = totals.withColumn("avg_amount", F.col("total_spend") / F.col("transaction_count"))
    frauds = score(features, model).where(F.col("prediction") == 1.0)
    same = (F.col("window") == F.col("scored_window")) & F.col("user_id").eqNullSafe(F.col("scored_user"))
    return rows.join(frauds, same).select(
        "partition",
        "offset",
        *TXN_FIELDS,
        F.col("window.start").alias("window_start"),
        "total_spend",
        "transaction_count",
        F.col("probability")[1].alias("fraud_probability"),
    )


def hourly_dashboard(features: DataFrame, model: LinearModel) -> DataFrame:
    """Traffic, active users and predicted fraud per UTC hour, from serving features.

    ``features`` holds every window, scored or not, of a width that divides the
    hour. Windows without a user count in all but the numbers of users. Users
    are counted without a distinct: each has one row per hour before the last step.
    """
    windows = features.withColumn("hour_start", F.window("window_start", "1 hour").start)
    scored = score(windows, model, skip_unusable=False).withColumn("usable", is_usable(model.features))
    fraud = F.col("usable") & (F.col("prediction") == 1.0)
    per_user = scored.groupBy("hour_start", "user_id").agg(
        F.sum("transaction_count").alias("transactions"),
        F.count_if("usable").alias("scored"),
        F.count_if(fraud).alias("frauds"),
        F.sum(F.when(fraud, F.col("total_spend"))).alias("spend"),
    )
    return per_user.groupBy("hour_start").agg(
        F.sum("transactions").alias("transaction_count"),
        F.count("user_id").alias("active_users"),
        F.sum("scored").alias("scored_windows"),
        F.sum("frauds").alias("fraud_windows"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("frauds") > 0)).alias("flagged_users"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("flagged_spend"),
    )
