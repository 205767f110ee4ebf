"""Readers: JSON-lines files on storage and declared-schema Parquet scans."""

from __future__ import annotations

import os

import brute
from txnrisk.sources import read_jsonl, read_raw_transactions

# Made-up landed file content: a byte-order mark, junk, blank and repeated lines.
FILE_A = [
    '﻿{"event_id":"e1","user_id":"u1","amount":136.6,"device":"ios","location":"IT","event_time":"2026-01-01T00:00:01"}',
    "",
    "<html>",
    '{"event_id":"e2","user_id":" u2","amount":" 71.76 ","event_time":"2026-01-01T00:00:02.5"}\r',
    '{"event_id":"e2","user_id":" u2","amount":" 71.76 ","event_time":"2026-01-01T00:00:02.5"}\r',
]
FILE_B = ['{"event_id":"e3","amount":150}', "null", "[1, 2]"]


def test_read_jsonl_parses_every_object_line(spark, scratch):
    folder = os.path.join(scratch, "landing", "dt=2026-01-01")
    os.makedirs(folder)
    for name, lines in (("a.jsonl", FILE_A), ("b.jsonl", FILE_B)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    rows = read_jsonl(spark, os.path.join(scratch, "landing", "*", "*.jsonl")).collect()
    expected = [brute.parse_line(ln) for ln in FILE_A + FILE_B if brute.parse_line(ln) is not None]
    got = [{f: r[f] for f in brute.FIELDS} for r in rows]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    assert all(r.file_name.endswith(".jsonl") for r in rows)


def test_declared_schema_reads_only_its_columns(spark, scratch):
    path = os.path.join(scratch, "raw.parquet")
    spark.createDataFrame(
        [("e1", "u1", "5", "ios", "IT", "2026-01-01T00:00:01", "extra")],
        "event_id string, user_id string, amount string, device string, location string, event_time string, junk string",
    ).write.parquet(path)
    df = read_raw_transactions(spark, path)
    assert df.columns == ["event_id", "user_id", "amount", "device", "location", "event_time"]


def test_kafka_source_is_declared_or_reports_the_missing_connector(spark):
    from txnrisk.sources import read_kafka

    try:
        df = read_kafka(spark, "localhost:9092", "transaction_events", minPartitions="4")
    except Exception as e:  # the connector package is not on the classpath
        assert "kafka" in str(e).lower()
    else:  # declared lazily; no broker is contacted before a query starts
        assert df.isStreaming and df.columns[:2] == ["key", "value"]
