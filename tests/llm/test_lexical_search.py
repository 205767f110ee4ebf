import math
import re
from collections import Counter

import numpy as np
import pytest

from txnrisk.llm import lexical_search
from txnrisk.llm.lexical_search import Best, search, search_groups

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top=20):
    """Every document scored for every item."""
    words = [(d, Counter(terms(t))) for d, t in docs]
    sizes = [sum(w.values()) for _, w in words]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, w in words for t in w)
    out = []
    for item, text in items:
        scored = []
        for (doc, w), size in zip(words, sizes, strict=True):
            m = 75 + 25 * size * n // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * w[t] // (1000 * w[t] + 12 * m))
                for t in terms(text) if t in w
            )
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:top], 1)]
    return Counter(out)


def test_matches_scoring_every_document(spark, tiny_tables):
    docs, items = (spark.read.parquet(f"{tiny_tables}/{t}.parquet").select(k, "text") for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    expected = plain([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert Counter(tuple(r) for r in search(docs, items).collect()) == expected


@pytest.mark.parametrize("per_pass", [1000, 2])
def test_odd_rows(spark, monkeypatch, per_pass):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", per_pass)
    # Made-up texts: missing, empty, repeated, long, with accents and separators.
    docs = [(1, None), (2, "..."), (3, "Été été A-b"), (4, "a b"), (4, "a b"), (5, "a b"), (None, "a"), (6, "a " * 50_000 + "rare"), (7, "É")]
    items = [(1, "A a b"), (2, None), (3, ""), (4, "été É rare"), (4, "été É rare"), (5, "nothing here"), (None, "b")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as size", "2 as terms")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(tuple(r) for r in search(df, wanted, 3).collect()) == plain(docs, items, 3)
    assert search(df.limit(0), wanted).count() == 0 and search(df, wanted.limit(0)).count() == 0


def test_groups_left_out_hold_no_better_document():
    rng = np.random.default_rng(1)
    parts = rng.integers(1, 50, (12, 5000)) * (rng.random((12, 5000)) < 0.3)
    ids, best = rng.permutation(5000), Best(20)
    search_groups(parts, ids, best)
    scores = parts.sum(axis=0)
    order = np.lexsort((ids, -scores))[:20]
    assert (best.scores == scores[order]).all() and (best.ids == ids[order]).all()
