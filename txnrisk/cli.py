"""Command-line entry points for the jobs (``python -m txnrisk`` or spark-submit).

Each subcommand builds (or reuses) the Spark session, runs one job with the
paths given, and exits; streaming jobs run until stopped, or until caught up
with ``--available-now``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from txnrisk.schemas import LABEL_THRESHOLD, PREDICTION_TOPIC, TRANSACTION_TOPIC

log = logging.getLogger("txnrisk")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="txnrisk", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("spend", help="spend per user from raw Parquet to a Parquet table")
    s.add_argument("src")
    s.add_argument("dst")

    s = sub.add_parser("export", help="spend per user from JSON-lines rows to a sorted CSV export")
    s.add_argument("src", help="Parquet table of lines (file_name, line_no, line), or .jsonl files with --jsonl")
    s.add_argument("dst")
    s.add_argument("--jsonl", action="store_true", help="read .jsonl files directly")

    s = sub.add_parser("backfill", help="append 5-minute features from raw Parquet to a feature store")
    s.add_argument("src")
    s.add_argument("store")

    s = sub.add_parser("quarantine", help="write undecodable topic records, with the reason, as a table")
    s.add_argument("topic")
    s.add_argument("dst")

    s = sub.add_parser("train", help="fit the fraud classifier on a feature store and save it")
    s.add_argument("store")
    s.add_argument("model")
    s.add_argument("--threshold", type=float, default=LABEL_THRESHOLD)

    s = sub.add_parser("score", help="score every 30-second window of a stored topic with a fixed model")
    s.add_argument("topic")
    s.add_argument("models")
    s.add_argument("dst")
    s.add_argument("--model-id", type=int, default=1)

    for name, help_text in (
        ("stream-features", "stream closed 5-minute windows into a feature store"),
        ("stream-scoring", "stream scored 30-second windows to the prediction topic"),
    ):
        s = sub.add_parser(name, help=help_text)
        src = s.add_mutually_exclusive_group(required=True)
        src.add_argument("--kafka", metavar="SERVERS", help="read the live topic from these brokers")
        src.add_argument("--files", metavar="DIR", help="read stored topic-record Parquet files")
        s.add_argument("--topic", default=TRANSACTION_TOPIC)
        s.add_argument("--starting-offsets", default="latest")
        s.add_argument(
            "--kafka-option", action="append", default=[], metavar="KEY=VALUE",
            help="extra Kafka source option, e.g. minPartitions=2000 or maxOffsetsPerTrigger=50000000",
        )
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--available-now", action="store_true", help="stop once caught up")
        s.add_argument("--metrics", help="write the per-batch stage metrics to this Parquet table at the end")
        s.add_argument("--state-partitions", type=int, help="state partitions, fixed at the query's first start")
        if name == "stream-features":
            s.add_argument("--store", required=True)
        else:
            model = s.add_mutually_exclusive_group(required=True)
            model.add_argument("--model", help="saved MLlib pipeline")
            model.add_argument("--models", help="coefficients table, with --model-id")
            s.add_argument("--model-id", type=int, default=1)
            s.add_argument("--publish-kafka", metavar="SERVERS", help="publish to these brokers")
            s.add_argument("--publish-table", help="offline topic table for the messages")
            s.add_argument("--predictions", help="also keep scored rows in this Parquet table")
            s.add_argument("--out-topic", default=PREDICTION_TOPIC)
    return p


def _source(spark: SparkSession, args):
    if args.kafka:
        from txnrisk.sources.kafka import read_kafka

        options = dict(opt.split("=", 1) for opt in args.kafka_option)
        return read_kafka(spark, args.kafka, args.topic, args.starting_offsets, **options)
    from txnrisk.streaming.source import topic_file_stream

    return topic_file_stream(spark, args.files)


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    """Run one job; returns a process exit code."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"txnrisk-{args.job}").getOrCreate()
    from txnrisk.plans import jobs

    if args.job == "spend":
        print(jobs.spend_job(spark, args.src, args.dst).message)
    elif args.job == "export":
        export = jobs.jsonl_export_job if args.jsonl else jobs.spend_export_job
        head = export(spark, args.src, args.dst)
        for row in head:
            print(row)
    elif args.job == "backfill":
        jobs.backfill_job(spark, args.src, args.store)
    elif args.job == "quarantine":
        print(jobs.quarantine_job(spark, args.topic, args.dst).message)
    elif args.job == "train":
        jobs.training_job(spark, args.store, args.model, args.threshold)
        print(f"model saved at {args.model}")
    elif args.job == "score":
        jobs.batch_scoring_job(spark, args.topic, args.models, args.dst, args.model_id)
    else:
        from txnrisk.streaming.jobs import start_feature_job, start_scoring_job

        from txnrisk.streaming.metrics import FEATURE_FIGURE, SCORING_FIGURE, StageMetrics

        if args.job == "stream-features":
            run_ = start_feature_job(
                _source(spark, args),
                args.store,
                args.checkpoint,
                metrics=StageMetrics(FEATURE_FIGURE, args.metrics),
                available_now=args.available_now,
                state_partitions=args.state_partitions,
            )
        else:
            if args.model:
                from txnrisk.operators.training import load_model

                model = load_model(args.model)
            else:
                from txnrisk.operators.scoring import load_linear_model
                from txnrisk.sources.tables import read_score_models

                model = load_linear_model(read_score_models(spark, args.models), args.model_id)
            run_ = start_scoring_job(
                _source(spark, args),
                model,
                args.checkpoint,
                topic=args.out_topic,
                servers=args.publish_kafka,
                topic_table=args.publish_table,
                predictions_table=args.predictions,
                metrics=StageMetrics(SCORING_FIGURE, args.metrics),
                available_now=args.available_now,
                state_partitions=args.state_partitions,
            )
        run_.finish()
        for row in run_.metrics.rows():
            log.info("batch %s %s %s=%s", *row)
    return 0


def main() -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    sys.exit(run(sys.argv[1:]))
