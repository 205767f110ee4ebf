"""Mixing sources to target weights by a token budget, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage

#: Leaves of a tree whose plan is broadcast, at about 100 bytes each; beyond it, documents are dealt by leaf.
BROADCAST_LEAVES = 100_000
#: Bits of a document's position in an epoch that name its slice.
SLICE_BITS = 12


def token_estimate(text: str = "text") -> Column:
    """Tokens of a text at four bytes each, one at least."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _weight(path: Sequence[Column], weights: Mapping[tuple, float]) -> Column:
    """The weight of a tree node given its path; nodes without one weigh 1."""
    named = [x for x in weights if len(x) == len(path)]
    if not named:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for k in named for x in ("\0".join(k), float(weights[k]))))
    return F.coalesce(F.element_at(table, F.concat_ws("\0", *path)), F.lit(1.0))


def _share(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, none above its ``room``.

    What a full child leaves goes to its siblings by their weights. Children
    fill up in the order of room per weight, so running sums give the level at
    which the budget is used up.
    """
    by = W.partitionBy(*parent).orderBy("fills_at", "node")
    before, after = by.rowsBetween(W.unboundedPreceding, -1), by.rowsBetween(0, W.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        children.withColumn("fills_at", F.col("room") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("full", F.col("fills_at") <= F.col("level"))
        .withColumn("open_level", F.max(F.when(~F.col("full"), F.col("level"))).over(W.partitionBy(*parent)))
        .withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * F.col("open_level")))
        .drop("fills_at", "level", "full", "open_level")
    )


def leaf_budgets(
    supply: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], share: float, epochs: int
) -> DataFrame:
    """``budget`` of each leaf from its ``tokens``, for all leaves of the tree of ``levels``.

    The root's budget is ``share`` of all tokens. It goes down the tree by
    weights; a node never gets more than ``epochs`` times what lies under it.
    So a leaf's shortage is made up by its siblings, and only what a whole
    subtree cannot give is passed to the siblings of its ancestors.
    """
    tree = supply.withColumn("room", F.col("tokens") * F.lit(float(epochs)))
    tree = tree.withColumn("budget", F.sum("tokens").over(W.partitionBy(F.lit(0))) * F.lit(float(share)))
    for depth in range(1, len(levels) + 1):
        parent, path = list(levels[: depth - 1]), list(levels[:depth])
        nodes = tree.groupBy(*path).agg(F.sum("room").alias("room"), F.first("budget").alias("budget"))
        nodes = nodes.withColumn("weight", _weight([F.col(x) for x in path], weights)).withColumn("node", F.col(path[-1]))
        given = _share(nodes, parent or [F.lit(0)])
        given = given.select(*(F.col(x).alias(f"of_{x}") for x in path), F.col("budget").alias("given"))
        tree = tree.join(given, [F.col(x) == F.col(f"of_{x}") for x in path]).select(
            *levels, "tokens", "room", F.col("given").alias("budget")
        )
    return tree.select(*levels, "tokens", "budget")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float],
    share: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
    doc_id: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """Documents chosen so that sources meet their target weights, with an ``epoch`` column.

    ``levels`` names the tree from its top, such as domain, language and
    source, by a column each; nulls are a node of their own. ``weights`` maps
    paths, such as ``("web",)`` or ``("web", "en")``, to positive weights among
    siblings; other nodes weigh 1. For budgets see :func:`leaf_budgets`.

    Every epoch has its own seeded order. A leaf gives whole epochs while its
    budget lasts and then the shortest prefix of the next that reaches it, so
    it exceeds its budget by less than one document. Rows that repeat an id
    share its place and are taken together. All columns of ``docs`` come back,
    an existing ``epoch`` column replaced; a row taken in several epochs comes
    back once for each.
    """
    if any(x <= 0 for x in weights.values()):
        raise ValueError("weights must be positive; leave a source out by filtering its documents")
    names = [f"level_{i}" for i in range(len(levels))]
    size = token_estimate() if tokens is None else tokens
    leaf = [F.coalesce(c.cast("string"), F.lit("")).alias(x) for x, c in zip(names, levels.values(), strict=True)]
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))

    rows = cut_lineage(docs.select(*leaf, key.alias("key"), size.alias("size")))
    supply = rows.groupBy(*names).agg(F.sum("size").alias("tokens"))
    budgets = leaf_budgets(cut_lineage(supply), names, weights, share, epochs).select(
        *names,
        F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
    )
    budgets = cut_lineage(budgets)
    few = F.broadcast if budgets.count() <= BROADCAST_LEAVES else lambda x: x

    # The last epoch is cut in two steps: a slice of the order from sums, then a document in it.
    last = rows.join(few(budgets), names).filter("rest > 0").withColumn("place", F.xxhash64(F.lit(seed), F.col("whole"), "key"))
    last = last.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = last.groupBy(*names, "slice").agg(F.sum("size").alias("in_slice"), F.first("rest").alias("wanted"))
    upto = F.sum("in_slice").over(W.partitionBy(*names).orderBy("slice"))
    cut = slices.withColumn("upto", upto).filter("upto >= wanted and upto - in_slice < wanted")
    cut = cut.select(*names, "slice", (F.col("upto") - F.col("in_slice")).alias("before"))
    running = F.sum("size").over(W.partitionBy(*names).orderBy("place"))
    ends = (
        last.join(cut, [*names, "slice"])
        .withColumn("reached", F.col("before") + running)
        .filter("reached >= rest")
        .groupBy(*names)
        .agg(F.min("place").alias("end"))
    )
    plan = budgets.join(ends, names, "left").select(*(F.col(x).alias(f"leaf_{x}") for x in names), "whole", "end")
    plan = few(cut_lineage(plan))

    kept = F.struct(*(F.col(x) for x in docs.columns if x != "epoch")).alias("doc")
    taken = (
        docs.select(kept, *(x.alias(f"own_{n}") for x, n in zip(leaf, names, strict=True)), key.alias("key"))
        .join(plan, [F.col(f"own_{x}") == F.col(f"leaf_{x}") for x in names])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole"))))
        .filter((F.col("epoch") < F.col("whole")) | (F.xxhash64(F.lit(seed), F.col("epoch"), "key") <= F.col("end")))
    )
    return taken.select("doc.*", "epoch")
