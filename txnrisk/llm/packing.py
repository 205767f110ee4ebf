"""Tokenized documents packed into sequences by the sum-of-squares rule."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage

#: Pieces packed together by one task.
GROUP = 1 << 16
#: Words kept with their ids by one Python worker.
CACHED_WORDS = 1_000_000

_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&]*)")


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of texts without spaces.

    A BPE tokenizer that drops white space treats every word on its own, so
    words are encoded once. Plain Latin words with closing punctuation go
    straight to the model; anything else takes the tokenizer's whole way.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        parts = _PLAIN.fullmatch(word)
        if not parts:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif parts[2]:
            ids = self[parts[1]] + self._from_model(parts[2])
        else:
            lower = word.lower()
            ids = self._from_model(lower) if lower == word else self[lower]
        self[word] = ids
        return ids

    def _from_model(self, word: str) -> bytes:
        """Ids of lower-case letters, or of punctuation, given to the model as its byte symbols."""
        if not word.isascii():
            word = word.translate(self.symbols)
        return array("I", [x.id for x in self.tokenizer.model.tokenize(word)]).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The tokenizer at ``path``, kept by the Python worker for its next tasks."""
    return WordIds(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every document, cut only where it has more than ``max_tokens``.

    ``tokenizer`` is the file of a BPE tokenizer that drops white space, at
    the same path on every machine. Each document ends with ``end_id``; null
    texts are empty. Returns ``doc_id``, ``piece`` from 0, ``start`` (ids of
    the document before it), ``length`` and ``ids``, little-endian 32-bit.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        words = word_ids(tokenizer)
        return pd.Series([words.encode(x or "") + end for x in texts], dtype=object)

    size = 4 * max_tokens
    last = F.floor((F.octet_length("ids") - 1) / size).cast("int")
    cut = lambda i: F.struct(i.alias("piece"), F.substring(F.col("ids"), i * size + 1, F.lit(size)).alias("ids"))
    return (
        docs.select(F.col(doc_id).alias("doc_id"), encoded(text).alias("ids"))
        .select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), last), cut)).alias("cut"))
        .select(
            "doc_id",
            "cut.piece",
            (F.col("cut.piece").cast("long") * max_tokens).alias("start"),
            F.floor(F.octet_length("cut.ids") / 4).cast("long").alias("length"),
            "cut.ids",
        )
    )


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, placed one after another, longest first.

    A length goes where the sum over all gaps of the squared number of open
    bins with that gap becomes smallest; ties go to the smaller gap. Full bins
    do not count. A new bin is opened only if no open one fits: it can lower the
    sum too, but with long pieces costs up to 4 % more bins.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = size + np.flatnonzero(count[size:capacity])
        gap = capacity
        if len(gaps):
            # A bin leaves its gap and joins a smaller one, or closes.
            change = 2 * (count[gaps - size] - count[gaps]) + 2
            change[gaps == size] = 1 - 2 * count[size]
            gap = int(gaps[change.argmin()])
        if gap == capacity:
            own, used = used, used + 1
        else:
            own = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = own, capacity - gap
        if gap > size:
            open_bins[gap - size].append(own)
            count[gap - size] += 1
    return bins, offsets


def _copy_numbers(table: pa.Table, names: tuple[str, ...]) -> np.ndarray:
    """0 for the first row with its values in these columns, 1 for the second, and so on; all 0 without columns."""
    if not names:
        return np.zeros(table.num_rows, np.int64)
    return table.select(names).to_pandas().groupby(list(names), dropna=False).cumcount().to_numpy()


def pack(pieces: DataFrame, capacity: int = 4096, group: int = GROUP, apart: tuple[str, ...] = ()) -> DataFrame:
    """Place rows with a ``length`` of 1 to ``capacity`` into sequences.

    Adds ``sequence_id`` and ``offset``, replacing columns of these names;
    other columns are carried along, so leave out wide ones. Rows are dealt
    evenly to tasks of about ``group`` rows, each with sequences of its own.
    Rows that are equal in all columns of ``apart`` never share a sequence.
    """
    names = [x for x in pieces.columns if x not in ("sequence_id", "offset")]
    pieces = cut_lineage(pieces.select(*names))
    tasks = -(-pieces.count() // group) or 1

    def placed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batches = [x for x in parts if x.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        lengths, copies = table.column("length").to_numpy().astype(np.int64), _copy_numbers(table, apart)
        bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        first = TaskContext.get().partitionId() << 40
        for copy in range(copies.max() + 1):
            own = copies == copy
            placed_bins, offsets[own] = sum_of_squares(lengths[own], capacity)
            bins[own] = placed_bins + first
            first += int(placed_bins.max()) + 1
        yield from table.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets)).to_batches()

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(tasks).mapInArrow(placed, schema)


def packed_documents(docs: DataFrame, tokenizer: str, copies_apart: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens and say where each piece lies.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the
    piece's ids), ``sequence_id`` and ``offset``. An empty text is one piece
    with the end mark alone; repeated rows are each packed, with
    ``copies_apart`` never into one sequence; other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))
    pieces = pieces.select("doc_id", "piece", "start", "length", "ids_crc32")
    return pack(pieces, apart=("doc_id", "piece", "ids_crc32") if copies_apart else ())
