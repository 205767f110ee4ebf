"""Activity per hour, day and month from small mergeable summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketches: about 0.5 % error in rank.
SKETCH = 500
_DAY = 86_400


def hourly_summaries(txns: DataFrame) -> DataFrame:
    """One row per UTC hour: transactions, a sketch of its users and one of its positive amounts.

    Rows need ``user_id``, ``amount`` and ``event_time``; those without a time are left out.
    """
    positive = F.when((F.col("amount") > 0) & ~F.isnan("amount"), F.col("amount"))
    # By hash, as sketches leave out empty strings.
    user = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return txns.groupBy(F.window("event_time", "1 hour").start.alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.hll_sketch_agg(user, 12).alias("users"),
        F.count(positive).alias("amounts"),
        F.kll_sketch_agg_double(positive, SKETCH).alias("amount_sketch"),
    )


def _start(period: str, hour: Column) -> Column:
    """First instant of the hour's UTC day or month, whatever the session's time zone."""
    if period == "hour":
        return hour
    day = F.date_from_unix_date(F.floor(F.unix_seconds(hour) / _DAY).cast("int"))
    first = F.trunc(day, "month") if period == "month" else day
    return F.timestamp_seconds(F.unix_date(first).cast("long") * _DAY)


def activity(summaries: DataFrame) -> DataFrame:
    """Transactions, active users, median and 95th percentile of amounts per hour, day and month.

    Reads :func:`hourly_summaries` alone. A user active in several hours of a day counts once.
    """
    periods = F.inline(
        F.array(*[F.struct(F.lit(p).alias("period"), _start(p, F.col("hour")).alias("period_start")) for p in ("hour", "day", "month")])
    )
    merged = summaries.select("*", periods).groupBy("period", "period_start").agg(
        F.sum("transactions").alias("transaction_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
        F.sum("amounts").alias("amounts"),
        F.kll_merge_agg_double("amount_sketch", SKETCH).alias("sketch"),
    )
    quantile = lambda q: F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return merged.select(
        "period", "period_start", "transaction_count", "active_users", quantile(0.5).alias("median_amount"), quantile(0.95).alias("p95_amount")
    )
