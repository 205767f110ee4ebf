"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passages that a long text is represented by.
PASSAGES = 4


def hashed_share(rows: DataFrame, key: str, per_label: float) -> DataFrame:
    """Rows with about ``per_label`` distinct values of ``key`` for each ``label``, chosen by hash.

    A value is taken if its hash lies in the lowest ``per_label / n`` of all
    hashes, ``n`` being the label's number of distinct values, counted within a
    few percent. Only one count per label moves between tasks, however many
    rows there are or repeat a value. Rows without a label are left out.
    """
    own = F.xxhash64(key)
    sizes = rows.groupBy("label").agg(F.approx_count_distinct(own).alias("n"))
    place = F.shiftrightunsigned(own, 1) / F.lit(2.0**63)
    return rows.select("label", key).join(F.broadcast(sizes), "label").filter(place * F.col("n") < per_label).drop("n")


def passages(text: str, max_chars: int) -> Column:
    """A text, or from one above ``max_chars`` characters passages spread evenly from its start to its end."""
    size = max(1, max_chars // PASSAGES - 1)
    step = (F.length(text) - size) / (PASSAGES - 1)
    parts = [F.col(text).substr((F.floor(step * i) + 1).cast("int"), F.lit(size)) for i in range(PASSAGES)]
    return F.when(F.length(text) <= max_chars, F.col(text)).otherwise(F.concat_ws(" ", *parts))


def labelled_sample(rows: DataFrame, per_label: float, max_chars: int) -> DataFrame:
    """About ``per_label`` different texts of each ``label``, as ``label`` and ``text``.

    Rows without label or text are not eligible. Texts above ``max_chars``
    characters are represented by passages of about that size together, so that
    the sample's size is bounded. The choice depends only on the texts, never on
    partitioning.
    """
    eligible = rows.select("label", "text").filter(F.col("label").isNotNull() & F.col("text").isNotNull())
    return hashed_share(eligible, "text", per_label).select("label", passages("text", max_chars).alias("text")).distinct()
