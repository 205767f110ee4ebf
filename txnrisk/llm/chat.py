"""Reply trees to formatted conversations, with DataFrame operations only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that common tokenizers read as control tokens; the first two are the template's own.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: What follows the first character of a control string.
_REST = "|".join(re.escape(x[1:]) for x in CONTROL)
_FIRST = "[" + "".join(sorted({re.escape(x[0]) for x in CONTROL})) + "]"


def escape(text: Column) -> Column:
    r"""Break control strings with a backslash after their first character.

    A string that is broken already gets one backslash more, so that
    :func:`unescape` always restores the text.
    """
    return F.regexp_replace(text, rf"({_FIRST}\\*)(?=(?:{_REST}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_FIRST}\\*)\\(?=(?:{_REST}))", "$1")


def _climb(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and summed score of every message, and the ancestors at distance 1, 2, 4, ...

    Each self-join doubles the distance covered, so a chain of a thousand
    replies takes ten of them. Messages that have reached their root take no
    further part but as ancestors.
    """
    limit = nodes.count()
    done, active = nodes.filter("up is null"), nodes.filter("up is not null")
    jumps = []
    while 2 ** len(jumps) <= 2 * limit and not active.isEmpty():
        jumps.append(active)
        here, above = active.alias("here"), active.union(done).alias("above")
        moved = cut_lineage(
            here.join(above, F.expr("here.tree <=> above.tree and here.up = above.node")).select(
                "here.tree",
                "here.node",
                "above.up",
                F.expr("here.depth + above.depth").alias("depth"),
                F.expr("here.total + above.total").alias("total"),
            )
        )
        done, active = done.union(moved.filter("up is null")), moved.filter("up is not null")
    return done, jumps


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``depth`` of each message on the chosen branches.

    See :func:`conversations` for the input and the ranking.
    """
    nodes = messages.groupBy("tree", "node").agg(F.min("parent").alias("up"), F.max("score").alias("total"))
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    nodes = cut_lineage(
        nodes.join(known, F.expr("tree <=> t and up = n"), "left").select(
            "tree", "node", F.col("n").alias("up"), F.lit(1).alias("depth"), F.coalesce("total", F.lit(0.0)).alias("total")
        )
    )
    climbed, jumps = _climb(nodes)
    parents = nodes.select(F.col("tree").alias("t"), F.col("up").alias("n")).filter("n is not null").distinct()
    rank = F.row_number().over(W.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "node"))
    paths = (
        climbed.join(parents, F.expr("tree <=> t and node = n"), "left_anti")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= branches)
        .select("tree", F.col("node").alias("leaf"), "node")
    )
    for jump in reversed(jumps):
        step = jump.select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        paths = paths.join(step, F.expr("tree <=> t and node = n"), "left").select(
            "tree", "leaf", F.explode(F.array_compact(F.array("node", "up"))).alias("node")
        )
    depths = climbed.select(F.col("tree").alias("t"), F.col("node").alias("n"), "depth")
    return paths.join(depths, F.expr("tree <=> t and node = n")).select("tree", "leaf", "node", "depth")


def conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """Format the best root-to-leaf paths of reply trees, one conversation each.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent``,
    ``role``, ``text`` and ``score``. The ``branches`` leaves whose paths have
    the highest mean score are chosen per tree, ties by the smaller node. A
    message whose parent is missing starts a path; messages that reply to each
    other in a circle belong to none. Null texts, roles and scores count as
    empty or zero. Rows that repeat a node come as further turns beside it,
    ordered by role and text. Other columns are ignored; an empty table gives
    an empty result.

    Returns ``tree``, ``leaf``, ``segments`` and ``formatted``, which is the
    segments' texts in a row. A segment's ``learn`` is true for the texts of
    the role to learn from: the loss mask. Control strings inside texts are
    escaped, see :func:`escape`.
    """
    t = F.col("turn")
    turns = messages.select(
        F.col("tree").alias("t"),
        F.col("node").alias("n"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    marked = F.array(
        F.struct(F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n")).alias("text"), F.lit(False).alias("learn")),
        F.struct(escape(t.text).alias("text"), (t.role == learn).alias("learn")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")),
    )
    return (
        best_paths(messages, branches)
        .join(turns, F.expr("tree <=> t and node = n"))
        .select("tree", "leaf", F.struct("depth", "role", "text").alias("turn"))
        .select("tree", "leaf", F.struct(t.depth, t.role, t.text, marked.alias("marked")).alias("turn"))
        .groupBy("tree", "leaf")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("tree", "leaf", F.flatten("turns.marked").alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (``role``, ``text``)."""
    parts = F.split(formatted, re.escape(END.rstrip("\n")) + "\n")
    role = lambda x: F.url_decode(F.substr(F.substring_index(x, "\n", 1), F.lit(len(START) + 1)))
    text = lambda x: unescape(F.substr(x, F.instr(x, "\n") + 1))
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1), lambda x: F.struct(role(x).alias("role"), text(x).alias("text"))
    )


def linear_messages(table: DataFrame) -> DataFrame:
    """Messages of conversations stored as ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row replies to the one before it. Rows that share a turn are ordered
    by role and text; rows without a turn come last.
    """
    order = W.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    node = F.row_number().over(order)
    return table.select("conv_id", "turn", "role", "text").select(
        F.col("conv_id").alias("tree"),
        node.cast("long").alias("node"),
        F.when(node > 1, node - 1).cast("long").alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(table: DataFrame) -> DataFrame:
    """Format stored conversations and report what can be read back from the output.

    Per ``conv_id``: ``n_turns`` and the SHA-256 of all roles and texts, the
    length and SHA-256 of the text under the loss mask, and the length of the
    formatted conversation.
    """
    done = conversations(linear_messages(table))
    learned = F.transform(F.filter("segments", lambda s: s.learn), lambda s: unescape(s.text))
    back = done.select(
        F.col("tree").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned, "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
