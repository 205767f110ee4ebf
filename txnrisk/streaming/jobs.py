"""The streaming jobs: decode to a table, window features, fraud scoring.

Each job is the batch operator chain applied to a stream, plus a sink. The
caller owns the session and the source (a Kafka topic or stored topic
files); every path is an argument. Shuffle partitions fix the number of
state partitions at a query's first start, so set them before that.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryManager

from txnrisk.operators.decode import decode
from txnrisk.operators.scoring import prediction_messages, prediction_view, score_with
from txnrisk.operators.windows import window_features
from txnrisk.schemas import LATENESS, PREDICTION_TOPIC, SERVING_WINDOW, TRAINING_WINDOW, WINDOW_FIELDS
from txnrisk.sinks.kafka import publish
from txnrisk.streaming.batches import each_batch, write_batch
from txnrisk.streaming.metrics import FEATURE_FIGURE, SCORING_FIGURE, ProgressRecorder, StageMetrics


@dataclass
class StreamRun:
    """A started streaming query and the stage metrics it fills."""

    query: StreamingQuery
    metrics: StageMetrics | None = None
    recorder: ProgressRecorder | None = None
    streams: StreamingQueryManager | None = None

    def finish(self) -> "StreamRun":
        """Wait for the query to end (``availableNow`` runs end by themselves)."""
        try:
            self.query.awaitTermination()
        finally:
            if self.recorder is not None and self.streams is not None:
                self.streams.removeListener(self.recorder)
            if self.metrics is not None:
                self.metrics.record_progress(_progress_dicts(self.query.recentProgress))
                self.metrics.store(SparkSession.active())
        return self


def _progress_dicts(progress) -> list[dict]:
    out = []
    for p in progress or []:
        if isinstance(p, dict):
            out.append(p)
        else:
            out.append({"batchId": p.batchId, "numInputRows": p.numInputRows})
    return out


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_settings(spark, n: int | None):
    """Start a query with RocksDB state in ``n`` partitions, leaving the session's settings as they were.

    Open windows then live on disk rather than on the heap. A query copies
    the session's settings when it starts, and its first batch records them in
    the checkpoint; a restart keeps them.
    """
    wanted = {STATE_STORE: ROCKSDB} | ({} if n is None else {SHUFFLE_PARTITIONS: str(int(n))})
    old = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _start(writer, checkpoint: str, available_now: bool, query_name: str | None, path: str | None = None,
           spark=None, state_partitions: int | None = None):
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    with _state_settings(spark, state_partitions) if spark is not None else nullcontext():
        return writer.start(path) if path else writer.start()


def _start_recorded(
    df: DataFrame, writer, checkpoint, available_now, query_name, metrics, stage, state_partitions=None
) -> StreamRun:
    """Start a query whose progress reports feed ``metrics`` as batches complete."""
    name = query_name or f"{stage}-{uuid.uuid4().hex[:12]}"
    recorder = ProgressRecorder(metrics, name)
    streams = df.sparkSession.streams
    streams.addListener(recorder)
    try:
        query = _start(writer, checkpoint, available_now, name, spark=df.sparkSession, state_partitions=state_partitions)
    except Exception:
        streams.removeListener(recorder)
        raise
    return StreamRun(query, metrics, recorder, streams)


def start_decode_job(
    records: DataFrame, table: str, checkpoint: str, *, available_now: bool = False, query_name: str | None = None
) -> StreamRun:
    """Append every decoded record to a Parquet table, exactly once.

    Spark's file sink commits each batch in its metadata log together with the
    source offsets, so a restart neither skips nor repeats a record.
    """
    out = decode(records)
    return StreamRun(_start(out.writeStream.format("parquet"), checkpoint, available_now, query_name, table))


def feature_stream(
    records: DataFrame, duration: str = TRAINING_WINDOW, lateness: str = LATENESS, average: str = "non_null"
) -> DataFrame:
    """Closed window features of a topic stream (training features by default)."""
    return window_features(decode(records, keep=(), fields=WINDOW_FIELDS), duration, average=average, lateness=lateness)


def start_feature_job(
    records: DataFrame,
    store: str,
    checkpoint: str,
    *,
    duration: str = TRAINING_WINDOW,
    lateness: str = LATENESS,
    average: str = "non_null",
    metrics: StageMetrics | None = None,
    available_now: bool = False,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamRun:
    """Append each batch of closed windows to a Parquet feature store.

    Empty batches write nothing. Each batch lands in a partition of its own,
    named by query and batch, so a batch replayed after a failure replaces
    itself and nothing else.
    ``state_partitions`` sets the number of state partitions at the first
    start (default: the session's shuffle partitions).
    """
    metrics = metrics or StageMetrics(FEATURE_FIGURE)

    def summarize(df: DataFrame, batch_id: int) -> dict:
        row = df.agg(F.count(F.lit(1)).alias("rows"), F.avg("total_spend").alias("avg")).first()
        rows = int(row["rows"])
        metrics.record_batch(batch_id, rows, row["avg"] if row["avg"] is not None else 0.0)
        return {"rows": rows}

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, store, batch_id)

    out = feature_stream(records, duration, lateness, average)
    writer = out.writeStream.foreachBatch(each_batch(summarize, write, "features"))
    return _start_recorded(out, writer, checkpoint, available_now, query_name, metrics, "features", state_partitions)


def scoring_stream(records: DataFrame, model, duration: str = SERVING_WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Scored serving features of a topic stream, with window bounds.

    ``model`` is a :class:`~txnrisk.operators.scoring.LinearModel` or a fitted
    MLlib pipeline, loaded once before the stream starts.
    """
    features = window_features(decode(records, keep=(), fields=WINDOW_FIELDS), duration, average="per_row", lateness=lateness)
    return prediction_view(score_with(features, model))


def start_scoring_job(
    records: DataFrame,
    model,
    checkpoint: str,
    *,
    topic: str = PREDICTION_TOPIC,
    servers: str | None = None,
    topic_table: str | None = None,
    predictions_table: str | None = None,
    duration: str = SERVING_WINDOW,
    lateness: str = LATENESS,
    metrics: StageMetrics | None = None,
    available_now: bool = False,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamRun:
    """Score closed windows and publish one JSON message per prediction.

    Messages go to ``servers`` (Kafka) or, offline, to ``topic_table``;
    ``predictions_table`` optionally keeps the scored rows with their window.
    The model (fixed coefficients or a fitted MLlib pipeline) is fixed when
    the job starts. Nothing is published for an empty batch; publishing is at
    least once.
    """
    metrics = metrics or StageMetrics(SCORING_FIGURE)

    def summarize(df: DataFrame, batch_id: int) -> dict:
        row = df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == F.lit(1.0)).alias("frauds")
        ).first()
        rows = int(row["rows"])
        metrics.record_batch(batch_id, rows, float(row["frauds"] or 0))
        return {"rows": rows}

    def write(df: DataFrame, batch_id: int) -> None:
        if predictions_table:
            write_batch(df, predictions_table, batch_id)
        keep = ("window_start", "user_id") if not servers else ()
        publish(prediction_messages(df, keep=keep), topic, servers=servers, path=topic_table, keep=keep)

    out = scoring_stream(records, model, duration, lateness)
    writer = out.writeStream.foreachBatch(each_batch(summarize, write, "prediction"))
    return _start_recorded(out, writer, checkpoint, available_now, query_name, metrics, "prediction", state_partitions)


def start_table_job(
    rows: DataFrame,
    table: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamRun:
    """Append each batch of a stream of results to a Parquet table, as :func:`start_feature_job` does.

    For streams built by the caller, such as features counted once, spending
    bursts or alerts. Empty batches write nothing; a replayed batch replaces itself.
    """

    def count(df: DataFrame, batch_id: int) -> dict:
        return {"rows": df.count()}

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)

    writer = rows.writeStream.foreachBatch(each_batch(count, write, "table"))
    query = _start(
        writer, checkpoint, available_now, query_name, spark=rows.sparkSession, state_partitions=state_partitions
    )
    return StreamRun(query)
