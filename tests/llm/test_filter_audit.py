import re
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq

from txnrisk.llm.filter_audit import audit, failure_counts

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def plain(docs, labels):
    """Every order run filter by filter."""
    first, rows = {}, []
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        text = d["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in first,
        }
        first.setdefault(text, d["doc_id"])
        rows.append((d["source"] or "", {k for k, v in fails.items() if v}, labels.get(d["doc_id"], (0, 0))))
    out, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                failing = [r for r in rows if r[0] == part and letter in r[1]]
                shapley[part, letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(len(r[1]) == 1 for r in failing),
                    sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone),
                ]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def check(spark, docs, labels):
    found = audit(failure_counts(docs, labels)).collect()
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect()}
    expected = plain([r.asDict() for r in docs.collect()], known)
    assert len(found) == len(expected)
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in found} == expected


def test_matches_every_order_run_by_hand(spark, tiny_tables):
    check(spark, *[spark.read.parquet(f"{tiny_tables}/{t}.parquet") for t in ("documents", "labels")])


def test_odd_rows(spark):
    # Made-up texts: missing, empty, copies across sources, one very long.
    long = "Word " * 100_000
    texts = [None, "", "a #", "a #", long, long, " ".join(map(str, range(300))), "a #"]
    rows = [(i, t, "xy"[i % 2] if i < 6 else None, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, failed int")
    labels = spark.createDataFrame([(0, 1, 0), (3, None, 1), (5, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    check(spark, docs, labels)
    assert audit(failure_counts(docs.limit(0), labels)).count() == 0
