"""Ranked search by words: for every item the documents that share its terms best.

Each task holds a bitmap of its documents for every term. For an item, the
bitmaps of its terms group the documents by which terms they have. A group's
score is bounded by its terms' largest contributions, so groups are scored from
the highest bound down, until none left can reach the item's best documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored

#: Items that are looked up in one pass over the documents.
ITEMS_PER_PASS = 1000
#: Cells of the table of terms and documents that is scored at once.
CELLS = 1 << 22
#: Groups of documents scored between two looks at the bound.
GROUPS = 256
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters of a UTF-8 text, with A-Z in lower case."""
    return _TERM.findall((text or b"").lower())


def _postings(places: dict[bytes, int]):
    """Each document's number of terms, and how often it has those that are searched for."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                sizes.append(len(words))
                found.append(Counter(p for w in words if (p := places.get(w)) is not None))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array([list(x) for x in found], pa.list_(pa.int32())),
                 pa.array([list(x.values()) for x in found], pa.list_(pa.int64()))],
                ["doc_id", "size", "terms", "times"],
            )

    return rows


class Best:
    """The documents with the highest scores so far, equal ones by smaller id."""

    def __init__(self, n: int):
        self.n, self.scores, self.ids = n, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def bound(self) -> int:
        """A score below this can't enter; zero never does."""
        return int(self.scores[-1]) if len(self.scores) == self.n else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = scores >= self.bound
        scores, ids = np.concatenate([self.scores, scores[keep]]), np.concatenate([self.ids, ids[keep]])
        order = np.lexsort((ids, -scores))[: self.n]
        self.scores, self.ids = scores[order], ids[order]


def search_groups(parts: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add the best columns of ``parts``, which holds each term's share of each document's score."""
    masks = np.packbits(parts > 0, axis=0).T
    keys = np.ascontiguousarray(masks).view(np.dtype((np.void, masks.shape[1]))).ravel()
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    bounds = parts.max(axis=1) @ np.unpackbits(masks[first], axis=1, count=len(parts)).T.astype(np.int64)
    order = np.argsort(-bounds)
    members = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group))
    for at in range(0, len(order), GROUPS):
        some = order[at : at + GROUPS]
        some = some[bounds[some] >= best.bound]
        if not len(some):
            return
        docs = np.concatenate([members[ends[g - 1] if g else 0 : ends[g]] for g in some])
        best.add(parts[:, docs].sum(axis=0), ids[docs])


def _search(items: list[tuple[np.ndarray, np.ndarray]], n_docs: int, n_terms: int, top: int):
    """Best documents of a task for each item, given as places and weights of its terms."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(top) for _ in items]
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            places, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            doc = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
            norm = np.array([75 + 25 * int(s) * n_docs // n_terms for s in sizes], np.int64)
            share = 10**9 * times // (1000 * times + 12 * norm[doc])
            by_term = np.argsort(places, kind="stable")
            places, doc, share = places[by_term], doc[by_term], share[by_term]
            for (terms, weights), best in zip(items, found, strict=True):
                starts, ends = np.searchsorted(places, terms), np.searchsorted(places, terms, side="right")
                step = max(1, CELLS // max(1, len(terms)))
                for low in range(0, len(ids), step):
                    parts = np.zeros((len(terms), min(step, len(ids) - low)), np.int64)
                    for row, (start, end) in enumerate(zip(starts, ends, strict=True)):
                        here = slice(*(start + np.searchsorted(doc[start:end], (low, low + step))))
                        parts[row, doc[here] - low] = share[here] * weights[row]
                    search_groups(parts, ids[low : low + step], best)
        sizes = [len(x.ids) for x in found]
        if sum(sizes):
            columns = [np.repeat(np.arange(len(items), dtype=np.int32), sizes)]
            columns += [np.concatenate([getattr(x, name) for x in found]) for name in ("ids", "scores")]
            yield pa.record_batch([pa.array(x) for x in columns], ["item", "doc_id", "score"])

    return rows


def _search_pass(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    wanted = [Counter(terms_of(text.encode() if text else None)) for _, text in items]
    places = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    text = F.col("text").cast("binary")
    found = stored(
        docs.select("doc_id", text).mapInArrow(_postings(places), "doc_id long, size long, terms array<int>, times array<long>"), "postings"
    )
    n_docs, n_terms = found.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(places))], np.int64)
    queries = []
    for item in wanted:
        terms = np.array([places[t] for t in item], np.int64)
        queries.append((terms, weight[terms] * np.array(list(item.values()), np.int64) if len(terms) else terms))
    # Documents without any of the terms, or without an id, can't be found.
    some = found.filter("size(terms) > 0 and doc_id is not null")
    best = some.mapInArrow(_search(queries, n_docs, max(1, n_terms), top), "item int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")).alias("rank")
    ids = docs.sparkSession.createDataFrame([(i, key) for i, (key, _) in enumerate(items)], "item int, item_id long")
    return best.select("*", rank).filter(F.col("rank") <= top).join(ids, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``top`` documents with a score above 0.

    A term weighs more the fewer documents have it; its occurrences count less
    and less, and less in long documents. Equal scores rank by smaller id. Items
    are looked up in passes of about ``ITEMS_PER_PASS``; every pass reads all
    documents. Null and empty texts have no terms; documents without an id
    count in the statistics only. Repeated documents each take a rank, repeated
    items each get their rows.
    """
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    numbered = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).alias("pass"))
    result = None
    for number in range(passes):
        some = [(r.item_id, r.text) for r in numbered.filter(F.col("pass") == number).collect()]
        found = _search_pass(docs, some, top)
        result = found if result is None else result.union(found)
    return result
