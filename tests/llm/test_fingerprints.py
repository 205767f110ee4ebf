import hashlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from txnrisk.llm.fingerprints import compare_with_edits, fingerprints, likeness


def jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    words = a | b
    return sum((a & b).values()) / sum(words.values()) if words else 1.0


def test_shared_samples_estimate_generalised_jaccard(spark):
    # Made-up texts of few words with very different counts.
    base = "a " * 40 + "b " * 10 + "c d e f g h"
    texts = [base, "a " * 10 + "b " * 30 + "c d x y", "a " * 40 + "b " * 10 + "c d e f g h i", "q r s"]
    rows = [(n, i, t + " " + " ".join(f"{w}{n}" for w in t.split())) for n in range(60) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "n long, i int, text string")
    found = fingerprints(df, ("n", "i"), "text")
    pairs = found.filter("i = 0").select("n", F.col("fingerprint").alias("f")).join(found, "n").select("i", likeness("f", "fingerprint").alias("x"))
    means = {r.i: r.m for r in pairs.groupBy("i").agg(F.avg("x").alias("m")).collect()}
    for i in range(4):
        expected = sum(jaccard(rows[4 * n][2], rows[4 * n + i][2]) for n in range(60)) / 60
        assert abs(means[i] - expected) < 0.05, (i, means[i], expected)
    assert means[0] == 1.0


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (4, "a b"), (5, " b  a\n"), (5, " b  a\n"), (None, "a b"), (6, "w " * 200_000)]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("word", F.lit(1)).withColumn("part", F.lit(2))
    found = {r.id: r.fingerprint for r in fingerprints(df, ("id",), "text").collect()}
    assert len(found) == 7 and found[1] == found[2] == found[3] != found[4]
    assert found[4] == found[5] == found[None] != found[6]
    assert fingerprints(df.limit(0), ("id",), "text").count() == 0


def check_edits(docs, found):
    order = sorted(docs, reverse=True)
    assert len(found) == len(docs)
    for at, doc in enumerate(order):
        text, after = docs[doc], docs[order[(at + 1) % len(order)]]
        size = len(text) // 3
        edited = text[: len(text) - size] + after[:size]
        row = found[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(row.near_edited - jaccard(text, edited)) < 0.35 and abs(row.near_next - jaccard(text, after)) < 0.35


def test_edited_texts_and_likeness_match_a_plain_version(spark, tiny_tables):
    docs = {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()}
    found = {r.doc_id: r for r in compare_with_edits(spark.read.parquet(f"{tiny_tables}/documents.parquet")).collect()}
    check_edits(docs, found)
    small = {7: "é b c d", 9: ""}
    rows = spark.createDataFrame(list(small.items()), "doc_id long, text string")
    check_edits(small, {r.doc_id: r for r in compare_with_edits(rows).collect()})


def test_documents_are_read_for_one_pass_only(spark, tmp_path):
    rows = [(i, f"{i} a b c d e") for i in range(6)] + [(5, "again x y")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    found = compare_with_edits(spark.read.parquet(f"{tmp_path}/docs"))
    # What is left to do needs the stored fingerprints and digests, not the texts.
    assert found.inputFiles() and not [f for f in found.inputFiles() if f"{tmp_path}/docs" in f]
    assert {r.doc_id for r in found.collect()} == set(range(6))
