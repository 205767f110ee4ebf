"""Text quality by supervised subword embeddings, trained by stochastic gradient descent."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.samples import hashed_share, labelled_sample
from txnrisk.session import cut_lineage

BUCKETS = 1 << 17
DIMENSIONS = 8
#: Size of the sample that the model is trained on.
SAMPLE_PER_LABEL = 2000
SAMPLE_MAX_CHARS = 20_000
#: Scores from here on count as good quality.
THRESHOLD = 0.3
#: Bucket of every word that repeats the one before it.
_REPEAT = 0
#: Words and bytes hashed at a time, which bounds the memory that a long text takes.
_BLOCK = 1 << 20


def _feature_blocks(text: bytes):
    """Buckets of words, word pairs and byte trigrams of a text, block by block."""
    words = text.split()
    for at in range(0, len(words), _BLOCK):
        part = words[max(0, at - 1) : at + _BLOCK]
        x = np.fromiter(map(crc32, part), np.uint32, len(part))
        yield (x[min(at, 1) :] * np.uint32(2654435761)) % BUCKETS
        pairs = (x[:-1] * np.uint32(40503) ^ x[1:]) % BUCKETS
        yield np.where(x[:-1] == x[1:], _REPEAT, pairs)
    data = np.frombuffer(b" %b " % text, np.uint8)
    for at in range(0, len(data) - 2, _BLOCK):
        x = data[at : at + _BLOCK + 2].astype(np.uint32)
        yield (((x[:-2] << 16) | (x[1:-1] << 8) | x[2:]) * np.uint32(2654435761)) >> np.uint32(15)


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log-odds of good quality, and the bias.

    The mean vector of a text only meets the output layer as a product, so
    the vectors are stored multiplied by it.
    """

    effect: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        total, n = 0.0, 0
        for features in _feature_blocks(text or b""):
            total += float(self.effect[features].sum(dtype=np.float64))
            n += len(features)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(n, 1), -30, 30))))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 8, rate: float = 0.5, seed: int = 0) -> QualityModel:
    """Learn bucket vectors and a softmax layer over two classes, one text at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    features = []
    for text in texts:
        ids, counts = np.unique(np.concatenate([*_feature_blocks(text)]), return_counts=True)
        features.append((ids.astype(np.int32), (counts / counts.sum()).astype(np.float32)))
    target = np.eye(2, dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(len(features)):
            ids, share = features[i]
            mean = share @ vectors[ids]
            error = _softmax(mean @ output + bias) - target[i]
            vectors[ids] -= step * len(ids) ** 0.5 * share[:, None] * (output @ error)
            output -= step * np.outer(mean, error)
            bias -= step * np.float32(0.1) * error
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit_quality(rows: DataFrame) -> QualityModel:
    """Train on rows of ``text`` and ``label`` (0 or 1).

    About ``SAMPLE_PER_LABEL`` texts of each label are brought together, those
    above ``SAMPLE_MAX_CHARS`` characters by passages. Without any, every text scores
    one half.
    """
    sample = labelled_sample(rows, SAMPLE_PER_LABEL, SAMPLE_MAX_CHARS).toPandas().sort_values(["label", "text"])
    return train([x.encode() for x in sample["text"]], sample["label"].to_numpy(int))


def quality_column(text: str, model: QualityModel) -> Column:
    """Probability that a text is of good quality; null and empty texts get the model's prior."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(x) for x in texts], dtype="float64")

    return scored(F.col(text).cast("binary"))


def fold_of(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """``text`` and ``label`` of documents whose quality is known, without the held-out fold.

    About ``SAMPLE_PER_LABEL`` documents of each label are looked up, chosen
    by a hash of their id, so that the table of ids is small enough to
    broadcast and texts stay where they are.
    """
    known = labels.filter(fold_of("doc_id", folds) != held_out).filter("quality in (0, 1)")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = hashed_share(known, "doc_id", SAMPLE_PER_LABEL)
    return cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every document, learning from ``labels.quality`` outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1
    for scores of at least ``THRESHOLD``. Repeated rows are each scored; a row
    without an id counts as not held out; labels other than 0 and 1 are ignored.
    Without labels every score is one half.
    """
    model = fit_quality(training_rows(docs, labels, folds, held_out))
    held = F.coalesce(fold_of("doc_id", folds) == held_out, F.lit(False))
    scored = docs.select("doc_id", held.alias("held_out"), quality_column("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
