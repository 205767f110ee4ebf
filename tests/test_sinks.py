"""Sinks: overwrite and overlap rules, read-back checks, CSV export, topics."""

from __future__ import annotations

import os

import pytest

from txnrisk.plans import jobs
from txnrisk.sinks import OverlappingPathError, as_messages, check_output, publish, write_csv, write_table
from txnrisk.sinks.files import check_no_overlap, preview


@pytest.mark.parametrize("out,src", [("/d/in", "/d/in"), ("/d/in/out", "/d/in"), ("/d", "/d/in"), ("file:/d/in/x", "/d/in")])
def test_overlapping_output_is_refused(out, src):
    with pytest.raises(OverlappingPathError):
        check_no_overlap(out, [src])


def test_separate_paths_pass():
    check_no_overlap("/d/out", ["/d/in", "/d/input2"])


def test_check_output_reports_missing_path(spark, scratch):
    found = check_output(spark, f"{scratch}/nothing_here")
    assert not found.exists and "does not exist" in found.message


def test_write_replaces_and_check_reads_back(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([("u1", 1.0, 1)], "user_id string, total_spend double, transaction_count long"), path)
    write_table(spark.createDataFrame([("u2", 2.0, 2), ("u3", 3.0, 3)], "user_id string, total_spend double, transaction_count long"), path)
    found = check_output(spark, path, n=10)
    assert found.exists and sorted(r.user_id for r in found.rows) == ["u2", "u3"]
    assert [f.name for f in found.schema.fields] == ["user_id", "total_spend", "transaction_count"]


def test_csv_export_has_header_and_code_point_order(spark, scratch):
    users = ["u9", "u10", "U7", "", "u1 ", "u1"]
    df = spark.createDataFrame([(u, float(i), i) for i, u in enumerate(users)], "user_id string, total_spend double, transaction_count long")
    out = f"{scratch}/csv"
    write_csv(df.repartition(3), out, order_by="user_id")
    write_csv(df.repartition(3), out, order_by="user_id")  # a rerun replaces the export
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(f"{out}/{p}") as fh:
            content = fh.read().splitlines()
        assert content[0] == '"user_id","total_spend","transaction_count"'
        lines += content[1:]
    assert [ln.split(",")[0].strip('"') for ln in lines] == sorted(users, key=lambda u: u.encode())
    back = [tuple(r) for r in jobs.read_csv_export(spark, out).collect()]
    assert sorted(back) == sorted((u, float(i), i) for i, u in enumerate(users))


def test_preview_is_repeatable_with_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",), ("",)], "user_id string")
    assert [r.user_id for r in preview(df, 3, "user_id").collect()] == ["", "a", "b"]


def test_offline_publish_writes_unkeyed_messages(spark, scratch):
    df = spark.createDataFrame([('{"x":1}', "u1"), ('{"x":2}', "u2")], "value string, user_id string")
    publish(df, "fraud_predictions", path=f"{scratch}/topic", keep=("user_id",))
    publish(df, "fraud_predictions", path=f"{scratch}/topic", keep=("user_id",))  # at least once
    rows = spark.read.parquet(f"{scratch}/topic").collect()
    assert len(rows) == 4 and all(r.key is None and r.topic == "fraud_predictions" for r in rows)
    assert [f.name for f in as_messages(df).schema.fields] == ["key", "value", "topic"]
    with pytest.raises(ValueError):
        publish(df, "fraud_predictions")


def test_single_file_csv_keeps_order(spark, scratch):
    df = spark.createDataFrame([(f"u{i}", float(i), i) for i in range(50)], "user_id string, total_spend double, transaction_count long")
    write_csv(df.repartition(4), f"{scratch}/one", order_by="user_id", single_file=True)
    parts = [p for p in os.listdir(f"{scratch}/one") if p.startswith("part-")]
    assert len(parts) == 1
    with open(f"{scratch}/one/{parts[0]}") as fh:
        users = [ln.split(",")[0].strip('"') for ln in fh.read().splitlines()[1:]]
    assert users == sorted(f"u{i}" for i in range(50))
