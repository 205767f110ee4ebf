"""Exact duplicates by an exchange of compressed fingerprints.

Each partition sends its sorted fingerprints, Golomb-coded, to the owners of
their ranges. Owners answer with one bit per fingerprint: seen elsewhere or
not. Only the texts behind marked fingerprints are then compared as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage

#: Bits of a fingerprint, the first ones of the text's SHA-256.
BITS = 48
#: Words of 64 bits in the table that keeps unsuspected texts where they are: about 4 MB.
FILTER_WORDS = 1 << 18
#: Fingerprints that one owner compares at a time, about.
OWNED = 1 << 22

_MESSAGE = "sender int, owner int, n int, width int, quotients binary, remainders binary"


def encode_sorted(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of increasing integers: remainder width, unary quotients, remainders.

    A gap is coded as its quotient by 2**width in unary and a remainder of
    ``width`` bits; the width follows the mean gap.
    """
    gaps = np.diff(values, prepend=0)
    width = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
    ends = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    bits = (gaps[:, None] >> np.arange(width)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(bits.astype(np.uint8)).tobytes()


def decode_sorted(n: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The integers that :func:`encode_sorted` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * width).reshape(n, width)
    return np.cumsum((high << width) + bits @ (1 << np.arange(width, dtype=np.int64)))


def _send(owners: int):
    def messages(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in parts]
        if not columns:
            return
        senders, prints = (np.concatenate(x) for x in zip(*columns, strict=True))
        out = []
        for sender in np.unique(senders):
            own = np.unique(prints[senders == sender])
            ranges = (own * owners) >> BITS
            for owner, part in zip(*_runs(ranges, own), strict=True):
                out.append((int(sender), int(owner), len(part), *encode_sorted(part)))
        names = [x.split()[0] for x in _MESSAGE.split(", ")]
        types = [pa.int32()] * 4 + [pa.binary()] * 2
        if out:
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return messages


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted keys and the values of each."""
    found, starts = np.unique(keys, return_index=True)
    return found, np.split(values, starts[1:])


def _answer(messages: pa.Table) -> pa.Table:
    """One bit for each fingerprint of each message: whether another sender has it too."""
    rows = messages.to_pylist()
    sent = [decode_sorted(x["n"], x["width"], x["quotients"], x["remainders"]) for x in rows]
    _, place, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split(counts[place] > 1, np.cumsum([len(x) for x in sent])[:-1])
    return pa.table(
        {
            "sender": pa.array([x["sender"] for x in rows], pa.int32()),
            "owner": pa.array([x["owner"] for x in rows], pa.int32()),
            "shared": pa.array([np.packbits(x).tobytes() for x in shared], pa.binary()),
        }
    )


def _suspects(owners: int):
    def marked(prints: pa.Table, answers: pa.Table) -> pa.Table:
        """Fingerprints of one sender that it holds twice or that another holds too."""
        own, counts = np.unique(prints.column("print").to_numpy(), return_counts=True)
        replies = {x["owner"]: x["shared"] for x in answers.to_pylist()}
        twice = counts > 1
        for owner, where in zip(*_runs((own * owners) >> BITS, np.arange(len(own))), strict=True):
            twice[where] |= np.unpackbits(np.frombuffer(replies[int(owner)], np.uint8), count=len(where)).astype(bool)
        return pa.table({"print": own[twice]})

    return marked


def _likely(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """Texts whose ``print`` may be a suspect's, found without moving them.

    Suspects set one bit each in a table of fixed size, which is broadcast.
    Texts that share a bit by chance pass too; the more suspects there are,
    the more do.
    """
    marked = suspects.selectExpr(f"print % {FILTER_WORDS} as word", f"shiftleft(1L, cast(print div {FILTER_WORDS} % 64 as int)) as bit")
    words = marked.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = F.expr(f"word = print % {FILTER_WORDS} and getbit(bits, cast(print div {FILTER_WORDS} % 64 as int)) = 1")
    return texts.join(F.broadcast(words), found, "left_semi")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when all their bytes are; null counts as empty. Of equal
    texts the row with the largest id stays. Rows that repeat this id all
    count as kept; a row without an id is kept only if its whole group has
    none, and ``keep_id`` is then null. Other columns are ignored; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sha = F.unhex(F.sha2("text", 256))
    as_number = F.conv(F.hex(F.substring("sha", 1, BITS // 8)), 16, 10).cast("long")

    prints = cut_lineage(texts.select("doc_id", sha.alias("sha"), F.spark_partition_id().alias("sender")))
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-prints.count() // OWNED))
    numbers = prints.select("sender", as_number.alias("print"))
    answers = numbers.mapInArrow(_send(owners), _MESSAGE).groupBy("owner").applyInArrow(
        _answer, "sender int, owner int, shared binary"
    )
    suspects = cut_lineage(
        numbers.groupBy("sender")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(_suspects(owners), "print long")
        .distinct()
    )
    verified = (
        _likely(texts.withColumn("sha", sha).withColumn("print", as_number), suspects)
        .join(suspects, "print", "left_semi")
        .groupBy("text")
        .agg(F.first("sha").alias("sha"), F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .drop("text")
    )
    return prints.join(verified, "sha", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
