"""From raw documents to packed training sequences, one stage after another.

Stages take a session, the documents left so far and the folder of the other
tables. All but the last return documents with their columns unchanged; each
result is stored and read again before the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import select_once
from txnrisk.llm.exact_duplicates import exact_duplicates
from txnrisk.llm.mixture import token_estimate
from txnrisk.llm.near_duplicates import fingerprint_groups, simhash_column
from txnrisk.llm.packing import packed_documents
from txnrisk.llm.quality import THRESHOLD, fit_quality, quality_column, training_rows
from txnrisk.llm.queries import EPOCHS, TOKENIZER, mixed_documents, read
from txnrisk.session import cut_lineage, run_folder


def _apart(docs: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents without and with the ids of ``members``, the rows that are not alone in their group.

    A missing id counts as an id. So all rows of a group are in the second
    part, and only that part has to be grouped.
    """
    ids = cut_lineage(members.select(F.col("doc_id").alias("member")).distinct())
    same = docs["doc_id"].eqNullSafe(ids["member"])
    return docs.join(ids, same, "left_anti"), docs.join(ids, same, "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts: all, if no label is known. Null and empty texts are scored too."""
    model = fit_quality(training_rows(docs, read(spark, sf_dir, "labels")))
    return docs.filter(quality_column("text", model) >= THRESHOLD)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts, the one with the largest id.

    Rows with equal ids, or none, are told apart by their other columns; of
    wholly equal rows one stays.
    """
    alone, copies = _apart(docs, exact_duplicates(docs).filter("group_size > 1"))
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    best = F.max(F.struct("doc_id", F.struct(*docs.columns).alias("row"))).alias("best")
    return alone.union(copies.groupBy(text).agg(best).select("best.row.*"))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest id; ties as for equal texts."""
    prints = cut_lineage(docs.select("doc_id", simhash_column("text").alias("fingerprint")))
    groups = cut_lineage(fingerprint_groups(prints).select("fingerprint", "root", "group_size"))
    alone, close = _apart(docs, prints.join(groups.filter("group_size > 1"), "fingerprint"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.struct(*docs.columns).alias("row"))
    best = F.min("best").alias("best")
    # First one row per fingerprint, so that a common one does not gather in the join.
    # Evaluated after the rows are parted: Spark would otherwise take every document's fingerprint again.
    firsts = select_once(close, (), fingerprint=simhash_column("text"), best=row).groupBy("fingerprint").agg(best)
    return alone.union(firsts.join(groups, "fingerprint").groupBy("root").agg(best).select("best.row.*"))


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as there are, with sources at their target weights; scarce ones repeat in up to four epochs."""
    # Whole rows in one column, so that none of theirs meets the mixture's own.
    rows = docs.select("doc_id", "lang", "source", token_estimate().alias("tokens"), F.struct(*docs.columns).alias("row"))
    return mixed_documents(rows, share=1.0, epochs=EPOCHS, tokens=F.col("tokens")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every remaining document's tokens in training sequences, none of which repeats a document."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), copies_apart=True)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("mixture", target_mixture),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored as Parquet in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
