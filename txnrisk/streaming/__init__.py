"""Structured Streaming jobs over a topic or replayed topic files."""
from txnrisk.streaming.jobs import (
    StreamRun,
    feature_stream,
    scoring_stream,
    start_decode_job,
    start_feature_job,
    start_scoring_job,
)
from txnrisk.streaming.metrics import StageMetrics
from txnrisk.streaming.replay import deliver, replay
from txnrisk.streaming.source import topic_file_stream

__all__ = [
    "StageMetrics",
    "StreamRun",
    "deliver",
    "feature_stream",
    "replay",
    "scoring_stream",
    "start_decode_job",
    "start_feature_job",
    "start_scoring_job",
    "topic_file_stream",
]
