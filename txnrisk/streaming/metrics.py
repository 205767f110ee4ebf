"""Per-batch stage metrics of the streaming jobs, kept as a table.

Each micro-batch, empty ones included, gets three rows
``(batch_id, stage, metric, value)``: the rows the batch emitted, the topic
records it read, and a stage figure (mean emitted spend for the feature
stream, frauds detected for the scoring stream). Emitted-row figures come
from the batch itself; records read come from the query's progress reports,
received by a listener as each batch completes (a query keeps only its most
recent reports).
"""

from __future__ import annotations

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("metric", T.StringType(), False),
        T.StructField("value", T.DoubleType(), True),
    ]
)

# (stage, metric) of the figure each job reports besides its row counts.
FEATURE_FIGURE = ("features", "avg_total_spend")
SCORING_FIGURE = ("prediction", "frauds_detected")


class StageMetrics:
    """Collects per-batch figures for one streaming job.

    With a ``table``, each batch is appended there when it ends and then
    forgotten here; a restarted job adds to the same table.
    """

    def __init__(self, figure: tuple[str, str], table: str | None = None):
        self.figure = figure
        self.table = table
        self._stored = -1
        self._emitted: dict[int, tuple[int, float]] = {}
        self._inputs: dict[int, int] = {}
        self._lock = threading.Lock()
        self._storing = threading.Lock()

    def record_batch(self, batch_id: int, rows: int, figure: float) -> None:
        """Figures computed from a batch's emitted rows."""
        with self._lock:
            self._emitted[int(batch_id)] = (int(rows), float(figure))

    def record_progress(self, progress: Iterable[dict]) -> None:
        """Records read per batch, from ``StreamingQuery.recentProgress``."""
        with self._lock:
            for p in progress:
                if p and "batchId" in p and int(p["batchId"]) > self._stored:
                    self._inputs[int(p["batchId"])] = int(p.get("numInputRows") or 0)

    def rows(self) -> list[tuple[int, str, str, float]]:
        """Three metric rows for every batch seen, missing figures as zero."""
        stage, metric = self.figure
        out = []
        with self._lock:
            for b in sorted(set(self._emitted) | set(self._inputs)):
                emitted, figure = self._emitted.get(b, (0, 0.0))
                out.append((b, "ingestion", "records_ingested", float(emitted)))
                out.append((b, "ingestion", "input_rows", float(self._inputs.get(b, 0))))
                out.append((b, stage, metric, figure))
        return out

    def store(self, spark: SparkSession) -> None:
        """Append the batches that have ended to the table, if there is one."""
        if self.table is None:
            return
        with self._storing:
            with self._lock:  # a trigger without work also reports progress, under the next batch's id
                ended = {b for b in set(self._inputs) & set(self._emitted) if b > self._stored}
            if not ended:
                return
            rows = [r for r in self.rows() if r[0] in ended]
            spark.createDataFrame(rows, METRICS_SCHEMA).coalesce(1).write.mode("append").parquet(self.table)
            with self._lock:
                self._stored = max(ended)
                self._inputs = {b: n for b, n in self._inputs.items() if b > self._stored}
                self._emitted = {b: x for b, x in self._emitted.items() if b > self._stored}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The metrics as a DataFrame (a few rows per batch)."""
        return spark.createDataFrame(self.rows(), METRICS_SCHEMA)


class ProgressRecorder(StreamingQueryListener):
    """Feeds the progress reports of one named query into :class:`StageMetrics`."""

    def __init__(self, metrics: StageMetrics, query_name: str):
        super().__init__()
        self.metrics = metrics
        self.query_name = query_name

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.name == self.query_name:
            self.metrics.record_progress([{"batchId": p.batchId, "numInputRows": p.numInputRows}])
            self.metrics.store(SparkSession.active())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
