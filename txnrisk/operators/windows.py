"""Event-time window features per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.schemas import FEATURE_COLUMNS

AVERAGES = ("non_null", "per_row")


def window_features(
    df: DataFrame,
    duration: str,
    *,
    average: str = "non_null",
    time_col: str = "event_time",
    key: str = "user_id",
    amount: str = "amount",
    lateness: str | None = None,
) -> DataFrame:
    """Spend, count and mean amount per (epoch-aligned tumbling window, user).

    ``average="non_null"`` is the mean of non-null amounts (training);
    ``"per_row"`` is total spend over the row count (serving). Rows with a null
    time are dropped. With ``lateness`` the input gets an event-time watermark,
    so a stream emits each window once, when it closes.
    """
    if average not in AVERAGES:
        raise ValueError(f"average must be one of {AVERAGES}, got {average!r}")
    source = df.withWatermark(time_col, lateness) if lateness else df
    grouped = source.groupBy(F.window(time_col, duration).alias("window"), F.col(key).alias("user_id"))
    if average == "non_null":
        agg = grouped.agg(
            F.sum(amount).alias("total_spend"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.avg(amount).alias("avg_amount"),
        )
    else:
        agg = grouped.agg(
            F.sum(amount).alias("total_spend"),
            F.count(F.lit(1)).alias("transaction_count"),
        ).withColumn("avg_amount", F.col("total_spend") / F.col("transaction_count"))
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *FEATURE_COLUMNS[2:],
    )


def window_partials(
    df: DataFrame,
    duration: str,
    *,
    time_col: str = "event_time",
    key: str = "user_id",
    amount: str = "amount",
) -> DataFrame:
    """Per (window, user): ``spend``, ``rows`` and ``amounts`` (non-null amounts).

    Partials combine by addition, so coarser windows whose width is a multiple
    of ``duration`` can be rolled up from them without reading the rows again.
    """
    return df.groupBy(F.window(time_col, duration).alias("window"), F.col(key).alias("user_id")).agg(
        F.sum(amount).alias("spend"),
        F.count(F.lit(1)).alias("rows"),
        F.count(amount).alias("amounts"),
    )


def rollup_partials(partials: DataFrame, duration: str) -> DataFrame:
    """Combine window partials into epoch-aligned windows of ``duration``."""
    coarse = F.window(F.col("window.start"), duration).alias("window")
    return partials.groupBy(coarse, "user_id").agg(
        F.sum("spend").alias("spend"),
        F.sum("rows").alias("rows"),
        F.sum("amounts").alias("amounts"),
    )


def features_from_partials(partials: DataFrame, average: str = "non_null") -> DataFrame:
    """Feature rows from window partials (see :func:`window_features` for ``average``)."""
    if average not in AVERAGES:
        raise ValueError(f"average must be one of {AVERAGES}, got {average!r}")
    divisor = F.col("amounts") if average == "non_null" else F.col("rows")
    return partials.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "user_id",
        F.col("spend").alias("total_spend"),
        F.col("rows").cast("long").alias("transaction_count"),
        F.try_divide(F.col("spend"), divisor).alias("avg_amount"),
    )


def features_once(df: DataFrame, duration: str, *, lateness: str | None = None) -> DataFrame:
    """Window features in which every event counts once, however often it was delivered.

    ``df`` are decoded records with ``timestamp``, ``partition`` and
    ``offset``. Deliveries of one event share ``event_id`` and ``event_time``; the
    earliest by broker time, partition and offset gives user and amount. Records
    without an event id all count. On a stream, events are remembered until their
    window closes, so repeats are recognised across batches and restarts.
    """
    source = df.withWatermark("event_time", lateness) if lateness else df
    record = F.struct("timestamp", "partition", "offset")
    events = source.groupBy(
        F.window("event_time", duration).alias("window"),
        "event_id",
        F.unix_micros("event_time").alias("time"),
        F.when(F.col("event_id").isNull(), F.struct("partition", "offset")).alias("alone"),
    ).agg(F.min_by(F.struct("user_id", "amount"), record).alias("first"))
    once = events.select(F.window_time("window").alias("event_time"), "first.*")
    return window_features(once, duration)


def spending_bursts(df: DataFrame, gap: str, *, lateness: str | None = None) -> DataFrame:
    """Spend, count and mean amount per user and burst of payments.

    Neighbouring payments at most ``gap`` apart belong to one burst. A burst has
    no longest length: its state is three numbers and two times. On a stream a
    late payment can still join two open bursts.
    """
    source = df.withWatermark("event_time", lateness) if lateness else df
    bursts = source.groupBy(F.session_window("event_time", gap).alias("burst"), "user_id").agg(
        F.sum("amount").alias("total_spend"), F.count(F.lit(1)).alias("transaction_count"), F.avg("amount").alias("avg_amount")
    )
    return bursts.select(
        F.col("burst.start").alias("burst_start"),
        (F.col("burst.end") - F.expr(f"INTERVAL {gap}")).alias("burst_end"),
        *FEATURE_COLUMNS[2:],
    )
