"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A tile is a block of distinct fingerprints whose four 16-bit parts have the
same numbers of set bits. Two fingerprints within the radius cannot differ by
more than the radius in those counts, so tile pairs beyond it are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.session import cut_lineage

#: Fingerprints in a tile at most.
TILE = 4096
#: Shingles hashed at a time, which bounds the memory that a long text takes.
BLOCK = 1 << 16
SEED = 42
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, lowest bit first.

    Eight bits are counted side by side in the bytes of one integer, 255
    hashes at a time so that no byte overflows.
    """
    lanes = (hashes >> _SHIFTS) & _LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    return sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64).T.ravel()


def simhash(text: bytes | None, words: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    total = max(1, len(tokens) - words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        if total == 1:
            shingles, n = [b" ".join(tokens)], 1
        else:
            n = min(BLOCK, total - at)
            shingles = map(b" ".join, zip(*(tokens[at + i : at + i + n] for i in range(words)), strict=True))
        counts += _bit_counts(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n))
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def simhash_column(text: str | Column, words: int = 3) -> Column:
    """SimHash of a text column over shingles of so many words.

    A-Z are lower-cased, words are separated by ASCII white space and repeated
    shingles count each time. A text of fewer words is one shingle; one
    without words, or null, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, words) for x in texts], dtype="int64")

    return hashed((F.col(text) if isinstance(text, str) else text).cast("binary"))


def merge_sets(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Unite the sets of ``i`` and ``j``; ``root`` holds each node's smallest member."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, higher := root[root]):
            root[:] = higher


def tile_links(left: np.ndarray, right: np.ndarray, same: bool, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles within the radius.

    Every pair is compared, but a group of close fingerprints comes back as a
    tree, so that there are fewer links than fingerprints.
    """
    values = left if same else np.concatenate([left, right])
    start = 0 if same else len(left)
    root = np.arange(len(values))
    rows = max(1, (1 << 18) // max(1, len(right)))
    for at in range(0, len(left), rows):
        near = np.bitwise_count(left[at : at + rows, None] ^ right[None, :]) <= radius
        i, j = np.divmod(np.flatnonzero(near), len(right))
        if len(i):
            merge_sets(root, i + at, j + start)
    tied = np.flatnonzero(root != np.arange(len(values)))
    return values[tied], values[root[tied]]


def _tiles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows sorted by cell into tiles of one cell each."""
    number = 0
    for part in parts:
        cells, prints = (part.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        edges = np.flatnonzero(np.diff(cells)) + 1
        out = []
        for a, b in zip([0, *edges], [*edges, len(cells)], strict=True):
            for at in range(a, b, TILE):
                out.append((int(cells[at]), number, prints[at : min(b, at + TILE)].astype("<i8").tobytes()))
                number += 1
        if out:
            yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)], ["cell", "number", "prints"])


def _links(radius: int):
    def compare(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pairs:
            found = []
            for left, right, same in zip(*(part.column(i) for i in range(3)), strict=True):
                found.append(
                    tile_links(
                        np.frombuffer(left.as_buffer(), np.int64),
                        np.frombuffer(right.as_buffer(), np.int64),
                        same.as_py(),
                        radius,
                    )
                )
            a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return compare


def close_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within the radius."""
    bits = [F.bit_count(F.shiftright("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    cell = sum((b * 32**i for i, b in enumerate(bits)), F.lit(0)).cast("long")
    tiles = (
        prints.select(cell.alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_tiles, "cell long, number long, prints binary")
    )
    tiles = cut_lineage(tiles.withColumn("number", F.xxhash64("cell", "number", F.spark_partition_id())))
    steps = [
        sum(d * 32**i for i, d in enumerate(x))
        for x in product(range(-radius, radius + 1), repeat=4)
        if sum(map(abs, x)) <= radius and x >= (0, 0, 0, 0)
    ]
    others = tiles.select(
        F.explode(F.array(*map(F.lit, steps))).alias("step"), "cell", F.col("number").alias("n"), F.col("prints").alias("right")
    ).select((F.col("cell") + F.col("step")).alias("cell"), "step", "n", "right")
    pairs = tiles.join(others, "cell").filter("step != 0 or number <= n")
    return pairs.select("prints", "right", (F.expr("step = 0 and number = n")).alias("same")).mapInArrow(
        _links(radius), "a long, b long"
    )


def fingerprint_groups(prints: DataFrame, radius: int = 3) -> DataFrame:
    """The component of every distinct ``fingerprint`` of rows with a ``doc_id``.

    Returns ``fingerprint``, ``root`` (the component's smallest fingerprint),
    ``component_id`` (its smallest id, null if no row has one) and
    ``group_size``, its number of rows. Components may share an id, never a root.
    """
    values = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    roots = connected_components(close_fingerprints(values.select("fingerprint"), radius), "a", "b")
    rooted = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", "n", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("group_size"))
    return rooted.join(named, "root").select("fingerprint", "root", "component_id", "group_size")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over such links. Null
    and empty texts have fingerprint 0 and are linked like any other. Repeated
    rows come back as often as they occur. Rows without an id keep a null id
    and join their component, whose id is null only if no member has one.
    Other columns are ignored; an empty table gives an empty result.
    """
    prints = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), simhash_column(text, words).alias("fingerprint")))
    named = fingerprint_groups(prints, radius)
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
