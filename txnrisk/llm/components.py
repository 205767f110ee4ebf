"""Connected components of a table of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    low = _lowest(both).select("node", F.least("node", "low").alias("low"))
    return (
        both.filter("other > node").join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _lowest(edges)
    moved = edges.join(low, "node").filter("other != low").select(F.col("other").alias("node"), "low")
    return low.union(moved).select("node", F.col("low").alias("other"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for linked nodes.

    Alternates the large-star and small-star steps until every node hangs on
    its root; the number of steps grows with the logarithm of the longest
    chain. Roots themselves, unlinked nodes, self-links and links with a null
    end have no row. Each step is stored in the checkpoint folder.
    """
    edges = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    edges = cut_lineage(edges)
    before = _digest(edges)
    while before[0]:
        edges = cut_lineage(_small_star(_large_star(edges)).distinct())
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("other").alias("root"))
