"""The command-line jobs, run in-process on the test tables."""

from __future__ import annotations

import os

import pytest

from txnrisk.cli import run


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.001")


def test_batch_jobs_from_the_command_line(spark, sf, scratch):
    assert run(["spend", f"{sf}/raw_txns.parquet", f"{scratch}/spend"], spark) == 0
    assert spark.read.parquet(f"{scratch}/spend").count() > 0
    assert run(["export", f"{sf}/txn_lines.parquet", f"{scratch}/csv"], spark) == 0
    assert any(p.startswith("part-") for p in os.listdir(f"{scratch}/csv"))
    assert run(["backfill", f"{sf}/raw_txns.parquet", f"{scratch}/store"], spark) == 0
    assert run(["quarantine", f"{sf}/txn_messages.parquet", f"{scratch}/quarantine"], spark) == 0
    reasons = {r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert reasons and reasons <= {"no_payload", "not_json_object", "no_event_time", "bad_event_time"}
    assert run(["score", f"{sf}/txn_messages.parquet", f"{sf}/score_models.parquet", f"{scratch}/scores"], spark) == 0
    assert spark.read.parquet(f"{scratch}/scores").columns[-2:] == ["prediction", "probability"]


def test_spend_refuses_output_inside_input(spark, sf, scratch):
    from txnrisk.sinks import OverlappingPathError

    with pytest.raises(OverlappingPathError):
        run(["spend", f"{sf}/raw_txns.parquet", f"{sf}/raw_txns.parquet/out"], spark)


def test_streaming_jobs_from_the_command_line(spark, sf, scratch):
    folder = f"{scratch}/topic"
    spark.read.parquet(f"{sf}/txn_messages.parquet").write.parquet(folder)
    assert run(["stream-features", "--files", folder, "--store", f"{scratch}/fs", "--checkpoint", f"{scratch}/ck1",
                "--available-now", "--metrics", f"{scratch}/metrics", "--state-partitions", "2"], spark) == 0
    assert spark.read.parquet(f"{scratch}/fs").count() > 0
    assert {r.metric for r in spark.read.parquet(f"{scratch}/metrics").collect()} == {"records_ingested", "input_rows", "avg_total_spend"}
    args = ["stream-scoring", "--files", folder, "--models", f"{sf}/score_models.parquet", "--checkpoint", f"{scratch}/ck2",
            "--publish-table", f"{scratch}/out", "--available-now"]
    assert run(args, spark) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_export_reads_jsonl_files(spark, scratch):
    # Made-up landed lines, including a junk line and a line without a user.
    lines = [
        '{"event_id":"e1","user_id":"u2","amount":" 10.5 ","event_time":"2026-01-01T00:00:01"}',
        '{"event_id":"e2","user_id":"u10","amount":4,"event_time":"2026-01-01T00:00:02"}',
        '{"event_id":"e3","user_id":"u2","amount":"NaN"}',
        "not json",
        '{"event_id":"e4","amount":7}',
    ]
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.jsonl", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    assert run(["export", "--jsonl", f"{scratch}/landing", f"{scratch}/csv"], spark) == 0
    from txnrisk.plans.jobs import read_csv_export

    rows = read_csv_export(spark, f"{scratch}/csv").orderBy("user_id").collect()
    assert [(r.user_id, r.total_spend, r.transaction_count) for r in rows] == [("u10", 4.0, 1), ("u2", 10.5, 1)]
