"""Nearest neighbours by inner product with randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage

#: Vectors that the centre of the codes is taken from.
CENTRE_SAMPLE = 4096
#: Vectors in one block of the index, and queries in one block.
BLOCK = 16384
QUERY_BLOCK = 1024
#: Queries and codes estimated at a time within a block.
_ROWS = 128
_CODES = 1024
#: The signs that each value of a byte stands for.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
#: Blocks are dealt to a grid of so many candidate rows and query columns, and
#: as many times that each way as the index has ``GRID_BLOCKS`` blocks.
GRID = (32, 4)
GRID_BLOCKS = 128
#: Bits of a code for each component of a vector.
BITS_PER_COMPONENT = 2
#: Width of the error bounds in standard deviations.
CONFIDENCE = 2.5


@dataclass(frozen=True)
class Rotation:
    """Centre and random rotation of the codes.

    Vectors are padded with zeros before the rotation, which gives codes of
    more bits than components and so tighter estimates.
    """

    centre: np.ndarray
    matrix: np.ndarray

    @classmethod
    def random(cls, centre: np.ndarray, seed: int = 0) -> Rotation:
        bits = -(-len(centre) * BITS_PER_COMPONENT // 8) * 8
        whole, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))
        return cls(centre, whole[:, : len(centre)].copy())

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, the factor that turns a sign product into an inner product, and the bound's factor.

        For a unit query the estimate is off by more than the bound only as
        often as a normal variable exceeds ``CONFIDENCE`` deviations.
        """
        turned = (vectors - self.centre) @ self.matrix.T
        bits = turned.shape[1]
        length = np.sqrt((turned**2).sum(axis=1))
        aligned = np.abs(turned).sum(axis=1) / np.sqrt(bits) / np.maximum(length, 1e-300)
        aligned = np.where(length > 0, aligned, 1.0)
        spread = np.sqrt(np.maximum(1 - aligned**2, 0) / (bits - 1)) / aligned
        codes = np.packbits(turned > 0, axis=1)
        return codes, length / aligned / np.sqrt(bits), CONFIDENCE * length * spread


class Nearest:
    """The ``k`` nearest vectors found so far for each of a block of queries."""

    def __init__(self, own: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries, self.k = own, queries, k
        self.ids = [np.zeros(0, "<i8")] * len(own)
        self.scores = [np.zeros(0)] * len(own)

    def level(self, i: int) -> float:
        """The score that a vector must reach to be among the nearest of query ``i``."""
        return self.scores[i][-1] if len(self.ids[i]) == self.k else -np.inf

    def add(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.level(i)) & (ids != self.own[i])
        if good.any():
            ids, scores = np.append(self.ids[i], ids[good]), np.append(self.scores[i], scores[good])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids[i], self.scores[i] = ids[order], scores[order]

    def rows(self) -> pa.RecordBatch:
        own = np.repeat(self.own, [len(x) for x in self.ids])
        columns = own, np.concatenate(self.ids), np.concatenate(self.scores)
        return pa.record_batch([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])


def sign_products(codes: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Products of rotated queries with the signs in packed codes, in whole steps, and each query's step.

    A table holds each query's sum for all 256 values of a byte, so a code
    costs one lookup a byte. Sums are rounded to steps that keep the total
    within 16 bits, which puts a product off by half a step a byte at most.
    """
    width = codes.shape[1]
    tables = np.stack([_SIGNS @ turned[:, 8 * b : 8 * b + 8].T for b in range(width)])
    step = np.maximum(np.abs(tables).max(axis=(0, 1)) / (32767 // width), 1e-300)
    tables = np.rint(tables / step).astype(np.int16)
    columns = codes.T.astype(np.intp)
    total = np.empty((len(codes), len(turned)), np.int16)
    held = np.empty((_CODES, len(turned)), np.int16)
    for at in range(0, len(codes), _CODES):
        part = total[at : at + _CODES]
        part[:] = 0
        for table, column in zip(tables, columns, strict=True):
            part += np.take(table, column[at : at + _CODES], axis=0, out=held[: len(part)], mode="clip")
    return np.ascontiguousarray(total.T), step


@dataclass(frozen=True)
class Block:
    """Vectors of the index with their codes."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    bound: np.ndarray

    def search(self, best: Nearest, rotation: Rotation) -> None:
        """Add this block's vectors to the nearest of each query.

        Inner products are estimated from the packed codes. Only vectors whose
        estimate plus its bound reaches the query's k-th best score so far are
        read and compared exactly. A query without k neighbours yet takes its
        first level from the vectors with the highest estimates.
        """
        first, rounding = 4 * best.k, self.codes.shape[1] / 2
        for at in range(0, len(best.own), _ROWS):
            queries = best.queries[at : at + _ROWS]
            products, steps = sign_products(self.codes, queries @ rotation.matrix.T)
            for i, (q, product, step) in enumerate(zip(queries, products, steps, strict=True), at):
                highest = (product + rounding) * (step * self.scale)
                level, centre = best.level(i), q @ rotation.centre
                if level == -np.inf and len(self.ids) > first:
                    near = np.argpartition(highest, -first)[-first:]
                    near = near[self.ids[near] != best.own[i]]
                    level = np.sort(np.einsum("ij,j->i", self.vectors[near], q))[-best.k]
                highest += np.linalg.norm(q) * self.bound
                near = np.flatnonzero(highest >= level - centre)
                best.add(i, self.ids[near], np.einsum("ij,j->i", self.vectors[near], q))


def _blocks(size: int, rotation: Rotation | None):
    """Pack rows of id and vector into blocks, with codes where a rotation is given."""

    def full(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for part in parts:
            held.append(part)
            if sum(x.num_rows for x in held) >= size:
                yield pa.Table.from_batches(held)
                held = []
        if held:
            yield pa.Table.from_batches(held)

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in full(parts):
            for at in range(0, table.num_rows, size):
                piece = table.slice(at, size).combine_chunks()
                ids = piece.column(0).to_numpy().astype("<i8")
                vectors = piece.column(1).combine_chunks().flatten().to_numpy().astype("<f8").reshape(len(ids), -1)
                out = [ids, vectors, *(rotation.encode(vectors) if rotation else ())]
                names = ("ids", "vectors", "codes", "scale", "bound")[: len(out)]
                yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in out], names)

    return packed


def _search(rotation: Rotation, k: int):
    size, width = len(rotation.centre), len(rotation.matrix) // 8

    def searched(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block of queries meets the blocks of its cell one after another.
        best = None
        for part in pairs:
            for i in range(part.num_rows):
                raw = [x[i].as_buffer() for x in part.columns]
                own, queries, ids, vectors = (np.frombuffer(x, t) for x, t in zip(raw, ("<i8", "<f8") * 2, strict=False))
                codes, scale, bound = (np.frombuffer(x, t) for x, t in zip(raw[4:], ("u1", "<f8", "<f8"), strict=True))
                if best is None or not np.array_equal(best.own, own):
                    if best:
                        yield best.rows()
                    best = Nearest(own.copy(), queries.reshape(-1, size).copy(), k)
                Block(ids, vectors.reshape(-1, size), codes.reshape(-1, width), scale, bound).search(best, rotation)
        if best:
            yield best.rows()

    return searched


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can take part in a search.

    Left out are null and zero vectors, those with null or non-finite
    components, those of another length than most, and rows without an id.
    Of rows that repeat an id, the largest vector counts.
    """
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.filter(F.size("vector") == (length.n if length else 0))
    return rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, grid: tuple[int, int] | None = None
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself left out.

    Both tables have ``vec_id`` and ``vector`` as :func:`usable_vectors` gives
    them. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    computed in double precision; ties go to the smaller id. Queries and
    vectors meet in blocks: each block of one with each block of the other.
    The cells of ``grid`` are searched in parallel; queries are copied to each
    of its rows, vectors to each column. Unless given, it grows with the index,
    so that the work in one cell does not.
    """
    spark = vectors.sparkSession
    vectors = cut_lineage(vectors.select("vec_id", "vector"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_SAMPLE).select("vector").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rotation = Rotation.random(np.mean([x.vector for x in sample], axis=0))

    blocks = -(-vectors.count() // BLOCK)
    rows, columns = grid or (n * -(-blocks // GRID_BLOCKS) for n in GRID)
    # Full blocks, as lookup tables are built once for each block and query.
    index = vectors.repartition(blocks).mapInArrow(
        _blocks(BLOCK, rotation), "ids binary, vectors binary, codes binary, scale binary, bound binary"
    )
    asked = queries.select("vec_id", "vector").mapInArrow(_blocks(QUERY_BLOCK, None), "ids binary, vectors binary")
    asked = asked.toDF("own", "queries")

    def dealt(n: int, name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(n)).cast("int")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = asked.select("*", dealt(columns, "own").alias("column"), every(rows).alias("row")).join(
        index.select("*", dealt(rows, "ids").alias("row"), every(columns).alias("column")), ["row", "column"]
    )
    found = pairs.drop("row", "column").mapInArrow(_search(rotation, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(table: DataFrame) -> DataFrame:
    """The 20 nearest neighbours of each row of ``table`` whose ``vec_id`` is divisible by 20."""
    vectors = usable_vectors(table)
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
