"""Replay of stored topic records through a streaming job, in deliveries.

A backfill or a rehearsal feeds archived records to the same streaming job
that serves live traffic. Each delivery is appended to a replay folder as
new files, then the job runs until it has caught up (``availableNow``) and
stops; the next delivery restarts it on the same checkpoint. Offsets, state
and the watermark carry over between deliveries exactly as they would across
a stop and restart of the live job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from txnrisk.streaming.jobs import StreamRun
from txnrisk.streaming.source import topic_file_stream


def deliver(records: DataFrame, folder: str) -> None:
    """Append one delivery of topic records to the replay folder."""
    records.write.mode("append").parquet(folder)


def replay(
    spark: SparkSession,
    records: DataFrame,
    deliveries: Sequence[Column],
    folder: str,
    start: Callable[[DataFrame], StreamRun],
) -> list[StreamRun]:
    """Deliver ``records`` in the given slices, one job run per slice.

    ``deliveries`` are predicates selecting each slice, in order.
    ``start(stream)`` starts the job on the stream with ``availableNow`` and
    the shared checkpoint. Returns the finished runs.
    """
    runs = []
    for cond in deliveries:
        deliver(records.where(cond), folder)
        runs.append(start(topic_file_stream(spark, folder)).finish())
    return runs
