"""Document fingerprints by consistent weighted sampling, in Spark SQL alone.

A document is a set of words, weighted by how often it has them. For every
sample, each word draws two gamma variables and an offset from its hash; they
and its weight give a value, and the smallest value in the document is the
sample. Two documents share a sample with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights of all words,
divided by the sum of the larger.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import select_once
from txnrisk.llm.tables import stored

#: Samples in a fingerprint; likeness then has a standard error of at most 0.07.
SAMPLES = 48
#: Samples drawn side by side in one row.
_TOGETHER = 4
#: Hexadecimal digits that a sample keeps: one in 65536 is equal by chance.
_DIGITS = 4
_WORD_BREAK = r"[ \t-\r]+"


def _gamma_quantiles(n: int = 4096) -> np.ndarray:
    """Gamma variables of shape 2 at the middle of ``n`` equal shares."""
    x = np.linspace(1e-4, 30, 1_000_001)
    return np.interp((np.arange(n) + 0.5) / n, 1 - np.exp(-x) * (1 + x), x)


def _table(values: np.ndarray) -> Column:
    """A constant array, as one literal."""
    return F.split(F.lit(",".join(f"{x:.6g}" for x in values)), ",").cast("array<double>")


def word_weights(rows: DataFrame, keys: tuple[str, ...], text: str) -> DataFrame:
    """``keys``, ``word`` (its hash) and ``weight`` (log of its count) for each different word.

    A null text and one without words give one row without a word.
    """
    hashes = F.transform(F.array_remove(F.split(text, _WORD_BREAK), ""), lambda word: F.xxhash64(word))
    sorted_ = select_once(rows, keys, words=F.sort_array(hashes))
    # Where a word differs from the one before it, its run starts.
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    is_start = lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1))
    runs = select_once(sorted_, (*keys, "words"), starts=F.filter(places, is_start))
    ends = F.concat(F.expr("slice(starts, 2, size(starts))"), F.array(F.size("words")))
    run = lambda start, end: F.struct(F.get("words", start).alias("word"), F.log((end - start).cast("double")).alias("weight"))
    return runs.select(*keys, F.inline_outer(F.zip_with("starts", ends, run)))


def fingerprints(rows: DataFrame, keys: tuple[str, ...], text: str) -> DataFrame:
    """``keys`` and ``fingerprint`` of each document.

    Words are parted by ASCII white space and compared exactly. Equal texts get
    equal fingerprints, and so do all texts without words, null ones included.
    Rows with equal keys, nulls included, count as one document, whose samples
    are the smallest of all its rows; repeated rows thus change nothing. Other
    columns are ignored; an empty table gives an empty result.
    """
    quantiles = _gamma_quantiles()
    gamma, log_gamma = _table(quantiles), _table(np.log(quantiles))
    groups = F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // _TOGETHER - 1))).alias("part")
    words = word_weights(rows, keys, text).select(*keys, "word", "weight", groups)
    numbers = range(_TOGETHER)
    hashed = words.select(*keys, "part", "word", "weight", *[F.xxhash64("word", "part", F.lit(i)).alias(f"h{i}") for i in numbers])
    drawn = [
        column
        for i in numbers
        for column in (
            F.get(gamma, F.col(f"h{i}").bitwiseAND(4095).cast("int")).alias(f"r{i}"),
            F.get(log_gamma, F.shiftright(f"h{i}", 12).bitwiseAND(4095).cast("int")).alias(f"c{i}"),
            (F.shiftrightunsigned(f"h{i}", 24) * F.lit(2.0**-40)).alias(f"b{i}"),
        )
    ]
    # Null without a word, so that the smallest value is null too.
    value = lambda i: F.expr(f"min(c{i} - r{i} * (floor(b{i} + weight / r{i}) - b{i} + 1D))").alias(f"s{i}")
    smallest = hashed.select(*keys, "part", "weight", *drawn).groupBy(*keys, "part").agg(*[value(i) for i in numbers])
    space = 16**_DIGITS
    digits = F.concat(*[F.substring(F.hex(F.pmod(F.xxhash64(f"s{i}"), F.lit(space)) + space), 2, _DIGITS) for i in numbers])
    parts = F.sort_array(F.collect_list(F.struct("part", digits.alias("digits"))))
    return smallest.groupBy(*keys).agg(F.lower(F.array_join(parts["digits"], "")).alias("fingerprint"))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of samples that two fingerprints have in common, from 0 to 1."""
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    sample = lambda x, i: F.substring(x, i * _DIGITS + 1, F.lit(_DIGITS))
    shared = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: sample(one, i) == sample(other, i))
    return F.size(shared) / F.lit(float(SAMPLES))


def next_ids(ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows with ``next_id``, the largest smaller ``key``; the smallest is followed by the largest.

    Keys must be unique and not null. They are sorted in ranges, so no task sees all of them.
    """
    ranges = stored(ids.repartitionByRange(key).withColumn("range", F.spark_partition_id()), "ids")
    # One row per range.
    tops = ranges.groupBy("range").agg(F.max(key).alias("top"))
    order = Window.orderBy("range")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = tops.select("range", F.coalesce(F.lag("top").over(order), F.max("top").over(everything)).alias("below"))
    inside = F.lead(key).over(Window.partitionBy("range").orderBy(F.desc(key))).alias("inside")
    return (
        ranges.select("*", inside).join(below, "range").withColumn("next_id", F.coalesce("inside", "below")).drop("range", "inside", "below")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell a document's edited text from another document.

    The edited text has its last third replaced by the start of the document
    that follows in descending ``doc_id``. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``. Ids must be unique and not null; a null text is empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = stored(next_ids(docs.select("doc_id", F.length("text").cast("long").alias("n_chars"))), "links")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    wanted = links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), third.alias("size"))
    starts = docs.join(wanted, "doc_id").select(F.col("before").alias("doc_id"), F.left("text", F.col("size")).alias("start"))
    kept = F.left("text", F.length("text") - F.floor(F.length("text") / 3).cast("int"))
    texts = docs.join(starts, "doc_id").select("doc_id", "text", F.concat(kept, "start").alias("edited"))
    both = F.inline(F.array(*[F.struct(F.lit(n).alias("version"), F.col(c).alias("text")) for n, c in enumerate(("text", "edited"))]))
    digests = texts.groupBy("doc_id").agg(F.collect_list(F.sha2("edited", 256)).alias("digests"))
    # Stored together, so that both use the same shuffle of the whole texts.
    prints = fingerprints(texts.select("doc_id", both), ("doc_id", "version"), "text").join(digests, "doc_id")
    prints = stored(prints, "fingerprints")
    own = prints.filter("version = 0").select("doc_id", "fingerprint")
    edited = prints.filter("version = 1").select(
        "doc_id", F.explode("digests").alias("edited_sha256"), F.col("fingerprint").alias("edited_fingerprint")
    )
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        links.join(own, "doc_id").join(edited, "doc_id").join(following, "next_id").select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )
