"""What each of several filters removes, in every order they could run in.

A document is described by the set of filters it fails. The documents that a
coalition of filters removes are those failing any of them, so counts per set
answer for all coalitions, and differences between coalitions for every step of
every order. A filter's Shapley value, its mean removal over all orders, comes
from the potential of this game: the potential of a coalition is its removal
plus the potentials of all coalitions with one filter less, divided by its
size; the value is what the potential loses without the filter.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import select_once

#: Filters by letter: too short, repetitive, many capitals, symbols of markup or tables, a copy.
FILTERS = "ABCDE"
MEASURES = ("documents", "good", "toxic")


def _own_failures(words: Column, text: Column) -> list[Column]:
    """Failure of each filter that looks at the text alone, in order."""
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (their source) and set of failed filters, as bits of ``failed``.

    Also counts good (``quality`` 1) and toxic documents. Of equal texts all
    but the one with the smallest ``doc_id`` fail as copies; a missing id counts
    as the smallest, and of rows with the same text and id one is no copy. A null
    text is empty, a missing source the empty string, a missing label neither
    good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    once = select_once(
        docs, ("doc_id", "source"), text=text, words=F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    )
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(_own_failures(F.col("words"), F.col("text")))]
    judged = once.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2("text", 256)).alias("sha"),
        sum(bits[1:], bits[0]).alias("failed"),
    )
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).cast("int").alias(name)
    rows = judged.join(known, "doc_id", "left").select("doc_id", "part", "sha", "failed", flag("good"), flag("toxic"))
    # Equal texts fail the same filters but for the copy's: count copies per text
    # first, then take the first document out of them. No large group meets in one task.
    kind = ("part", "failed", "good", "toxic")
    per_text = rows.groupBy("sha", *kind).agg(F.count("*").alias("n"), F.min(F.struct("doc_id")).alias("first"))
    texts = per_text.groupBy("sha").agg(
        F.min(F.struct("first", *kind)).alias("kept"), F.collect_list(F.struct("n", *kind)).alias("all")
    )
    copy = 1 << (len(FILTERS) - 1)
    firsts = texts.select(*[F.col(f"kept.{k}") for k in kind], F.lit(1).cast("long").alias("n"))
    copies = texts.select(F.inline("all")).select(*kind, "n").union(firsts.withColumn("n", F.lit(-1).cast("long")))
    counted = firsts.union(copies.withColumn("failed", F.col("failed") + copy))
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def _steps(filters: str) -> str:
    """Every step of every order as JSON: the coalition before it and the filter's bit."""
    found = []
    for order in permutations(filters):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << filters.index(letter)
            found.append({"filter_order": "".join(order), "step": step, "before": before, "bit": bit})
            before |= bit
    return json.dumps(found)


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from :func:`failure_counts`.

    ``kept``, ``removed``, ``good_lost`` and ``toxic_lost`` count this step's
    documents, ``redundant`` those failing its filter that were gone before,
    ``unique_fails`` those failing no other filter. ``shapley`` is the filter's
    removal summed over all orders.
    """
    size = 1 << len(filters)
    everyone = size - 1
    # Removal of each coalition, as arrays with the coalition's bits as place.
    removed = lambda name, s: F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(name)).otherwise(0))
    games = counts.groupBy("part").agg(
        F.sum("documents").alias("total"), *[F.array(*[removed(name, s) for s in range(size)]).alias(name) for name in MEASURES]
    )
    # Potentials times the number of orders are whole numbers. One level of coalitions after the other.
    orders = factorial(len(filters))
    games = games.withColumn("p0", F.lit(0).cast("long"))
    for members in range(1, len(filters) + 1):
        level = [s for s in range(size) if s.bit_count() == members]
        smaller = {s: [F.col(f"p{s ^ (1 << i)}") for i in range(len(filters)) if s >> i & 1] for s in level}
        potential = {s: sum(smaller[s], orders * F.get("documents", F.lit(s))) for s in level}
        games = games.withColumns({f"p{s}": F.floor(p / members).cast("long") for s, p in potential.items()})
    games = games.select("part", "total", *MEASURES, F.array(*[f"p{s}" for s in range(size)]).alias("potential"))
    steps = F.from_json(F.lit(_steps(filters)), "array<struct<filter_order: string, step: int, before: int, bit: int>>")
    rows = games.select("*", F.inline(steps)).withColumn("after", F.col("before") + F.col("bit"))
    gain = lambda name: F.get(name, F.col("after")) - F.get(name, F.col("before"))
    last = lambda name: F.get(name, F.lit(everyone)) - F.get(name, everyone - F.col("bit"))
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("documents", F.col("after"))).alias("kept"),
        gain("documents").alias("removed"),
        (F.get("documents", F.col("bit")) - gain("documents")).alias("redundant"),
        last("documents").alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        last("potential").alias("shapley"),
    )
