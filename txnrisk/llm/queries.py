"""Named queries over a folder holding the tables of a text corpus."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.archives import read_archives, write_archives
from txnrisk.llm.exact_duplicates import exact_duplicates
from txnrisk.llm.filter_audit import audit, failure_counts
from txnrisk.llm.fingerprints import compare_with_edits
from txnrisk.llm.language import identify_languages
from txnrisk.llm.lexical_search import search
from txnrisk.llm.mixture import mix
from txnrisk.llm.near_duplicates import near_duplicates
from txnrisk.llm.packing import packed_documents
from txnrisk.llm.quality import score_quality
from txnrisk.llm.vectors import neighbours_of_every_twentieth
from txnrisk.session import cut_lineage, run_folder, table_path

#: The tokenizer that documents are packed with, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: Target weights: how much a domain weighs, and languages within it.
DOMAIN_WEIGHTS = {("crawl",): 1.0, ("curated",): 3.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}
#: Sources that come from open crawls; all others are curated.
CRAWLED = ("src0",)
#: How often a document of a scarce source is used at most.
EPOCHS = 4


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back and describe each page's record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``; a revisit's payload is that of the response it refers to.
    A damaged record has neither size nor digest.
    """
    path = run_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    return described_records(read_archives(spark, path))


def described_records(records: DataFrame) -> DataFrame:
    """Page, payload and kind of each record, see :func:`archived_pages`."""
    key = lambda column: F.regexp_extract(column, r"^<urn:record:(-?[0-9]+):", 1).try_cast("long")
    size = F.octet_length("payload").cast("long")
    own = cut_lineage(
        records.select(
            "record_id", "record_type", "refers_to", F.when(F.col("intact"), size).alias("bytes"), F.when(F.col("intact"), F.col("payload_digest")).alias("digest")
        )
    )
    responses = own.filter("record_type = 'response' and bytes is not null")
    referred = responses.groupBy(F.col("record_id").alias("target")).agg(F.max(F.struct("bytes", "digest")).alias("full"))
    is_revisit = F.col("record_type") == "revisit"
    return own.join(referred, F.expr("refers_to = target"), "left").select(
        key("record_id").alias("page_id"),
        F.when(is_revisit, F.col("full.bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(is_revisit, F.col("full.digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        key("refers_to").alias("refers_to"),
    )


def mixed_documents(docs: DataFrame, share: float, epochs: int, tokens: Column | None = None) -> DataFrame:
    """Documents mixed to the domain weights, by domain, language and source."""
    domain = F.when(F.col("source").isin(*CRAWLED), "crawl").otherwise("curated")
    levels = {"domain": domain, "language": F.col("lang"), "of_source": F.col("source")}
    return mix(docs, levels, DOMAIN_WEIGHTS, share, epochs, tokens=tokens)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a mixture as large as the corpus, with up to four epochs of scarce sources."""
    return mixed_documents(read(spark, folder, "documents"), share=1.0, epochs=EPOCHS).select(
        "doc_id", "lang", "source", "epoch"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every twentieth vector."""
    return neighbours_of_every_twentieth(read(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packed_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy group of every document and the row that stays."""
    return exact_duplicates(read(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to an edited text's and the next document's."""
    return compare_with_edits(read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove per source, in every order they could run in."""
    return audit(failure_counts(read(spark, folder, "documents"), read(spark, folder, "labels")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share the terms of each benchmark item best."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
