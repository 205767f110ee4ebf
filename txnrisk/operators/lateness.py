"""Late-arrival outcome of a watermarked window aggregation, in one pass.

A stream fed in arrival batches (for example one per hour of broker ingest
time) drops a row when its window ended at or before the watermark of its
batch: the latest event time seen in earlier batches, cut to milliseconds,
minus the allowed lateness. It emits a window once the final watermark
reaches its end.

Replaying hundreds of batches through a streaming query costs a micro-batch
each. The same outcome is computed here with ordinary aggregates:

1. partial aggregate per (arrival batch, window, user), which also yields
   each batch's latest event time;
2. the batch watermarks, a running maximum over the (small) table of
   batches — one row per arrival batch, bounded by the time span, not by the
   data volume;
3. drop the late groups (the late test depends only on the window end and the
   batch, so it is the same for every row of a group) and merge the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.times import truncate_to_millis
from txnrisk.operators.windows import features_from_partials
from txnrisk.schemas import FEATURE_COLUMNS
from txnrisk.session import cut_lineage


def batch_watermarks(per_batch_max: DataFrame, lateness: str) -> DataFrame:
    """Watermark in force while each arrival batch is processed.

    Input: ``batch``, ``max_time`` (latest event time of the batch, already cut
    to milliseconds). Output adds ``watermark`` (null for the first batch) and
    ``final_watermark`` (after the last batch).
    """
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    delay = F.expr(f"INTERVAL {lateness}")
    return per_batch_max.select(
        "batch",
        (F.max("max_time").over(earlier) - delay).alias("watermark"),
        (F.max("max_time").over(everything) - delay).alias("final_watermark"),
    )


def judged_partials(
    rows: DataFrame,
    duration: str,
    *,
    batch_col: str,
    lateness: str = "10 minutes",
    time_col: str = "event_time",
    key: str = "user_id",
    amount: str = "amount",
) -> DataFrame:
    """Per (arrival batch, window, user) partials, each judged late or not.

    ``batch_col`` orders the arrival batches (any sortable value, such as the
    start of the ingest hour). Rows with a null event time are dropped first,
    as the stream does. Columns: ``batch``, ``window``, ``user_id``, ``spend``,
    ``rows``, ``amounts`` (non-null amounts), ``max_time``, ``watermark``,
    ``final_watermark``, ``late``.

    The partials feed both the batch watermarks and the late test; they are
    checkpointed so the input is read and decoded once, not once per consumer.
    """
    timed = rows.where(F.col(time_col).isNotNull())
    groups = timed.groupBy(
        F.col(batch_col).alias("batch"),
        F.window(time_col, duration).alias("window"),
        F.col(key).alias("user_id"),
    ).agg(
        F.sum(amount).alias("spend"),
        F.count(F.lit(1)).alias("rows"),
        F.count(amount).alias("amounts"),
        F.max(truncate_to_millis(time_col)).alias("max_time"),
    )
    groups = cut_lineage(groups)
    marks = cut_lineage(batch_watermarks(groups.groupBy("batch").agg(F.max("max_time").alias("max_time")), lateness))
    return groups.join(marks, "batch").withColumn(
        "late", F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
    )


def late_cut(rows: DataFrame, duration: str, *, batch_col: str, **kw) -> DataFrame:
    """Window partials split into the rows a batch-fed stream keeps and drops.

    One row per (window, user, late) with ``spend``, ``rows``, ``amounts`` and
    ``final_watermark``; feed it to :func:`kept_features` and
    :func:`late_row_count`. Arguments as for :func:`judged_partials`.
    """
    judged = judged_partials(rows, duration, batch_col=batch_col, **kw)
    return judged.groupBy("window", "user_id", "late").agg(
        F.sum("spend").alias("spend"),
        F.sum("rows").alias("rows"),
        F.sum("amounts").alias("amounts"),
        F.max("final_watermark").alias("final_watermark"),
    )


def arrival_report(judged: DataFrame, arrivals: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Per arrival batch: records, rows with an event time, rows dropped as
    late, the watermark in force while the batch ran, and its latest event time.

    ``arrivals`` has one row per arrival batch (``batch``, ``records``), so
    batches without any decodable event time are reported too.
    """
    stats = judged.groupBy("batch").agg(
        F.sum("rows").alias("timed_rows"),
        F.sum(F.when(F.col("late"), F.col("rows"))).alias("late_rows"),
        F.max("max_time").alias("max_time"),
    )
    per_batch = arrivals.join(stats, "batch", "left")
    marks = batch_watermarks(per_batch.select("batch", "max_time"), lateness)
    return per_batch.join(marks, "batch").select(
        "batch",
        "records",
        F.coalesce("timed_rows", F.lit(0)).cast("long").alias("timed_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        "watermark",
        F.col("max_time").alias("latest_event_time"),
    )


def kept_features(cut: DataFrame, average: str = "non_null") -> DataFrame:
    """Feature rows of the windows the stream emits, from :func:`late_cut` output."""
    kept = cut.where(~F.col("late") & (F.col("window.end") <= F.col("final_watermark")))
    return features_from_partials(kept, average).select(*FEATURE_COLUMNS)


def late_row_count(cut: DataFrame) -> int:
    """Input rows the stream drops as late, from :func:`late_cut` output."""
    row = cut.where(F.col("late")).agg(F.sum("rows").alias("n")).first()
    return int(row["n"] or 0)


def late_cut_features(rows: DataFrame, duration: str, *, batch_col: str, average: str = "non_null", **kw) -> DataFrame:
    """Window features a batch-fed watermarked stream would emit, in one plan."""
    return kept_features(late_cut(rows, duration, batch_col=batch_col, **kw), average)
