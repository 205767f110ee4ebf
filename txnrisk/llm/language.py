"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.samples import labelled_sample

#: Hashed byte trigrams.
FEATURES = 8192
#: Size of the sample that centroids are fitted on: texts of each language, and of all together.
SAMPLE_PER_LANGUAGE = 600
SAMPLE_TEXTS = 12_000
SAMPLE_MAX_CHARS = 20_000
#: Texts with a cosine distance above this to every centroid are marked as rejected.
MAX_DISTANCE = 0.8
UNDETERMINED = "und"

_TO_SPACE = bytes(x if x > 127 or chr(x).isalpha() else 32 for x in range(256))
#: Bytes counted at a time, which bounds the memory that a long text takes.
_BLOCK = 1 << 20


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed trigrams of letters, with single spaces at word ends."""
    data = np.frombuffer(b" %b " % text.lower().encode("utf-8", "replace").translate(_TO_SPACE), np.uint8)
    counts = np.zeros(FEATURES, np.float32)
    for at in range(0, len(data) - 2, _BLOCK):
        x = data[at : at + _BLOCK + 2].astype(np.uint32)
        grams = ((x[:-2] << 16) | (x[1:-1] << 8) | x[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams[x[1:-1] != 32] >> np.uint32(19), minlength=FEATURES)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids of TF-IDF vectors, several per language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray

    def nearest(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The centroid nearest to each text and its cosine, 0 for a text without trigrams."""
        found, cosines = [], []
        for text in texts:
            x = np.log1p(trigram_counts(text or "")) * self.idf
            similar = self.centroids @ x
            best = int(similar.argmax())
            found.append(best)
            cosines.append(similar[best] / max(float(np.sqrt(x @ x)), 1e-9))
        return np.array(found, int), np.clip(np.array(cosines, float), 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _cluster(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Spherical k-means of unit vectors."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]]
    for _ in range(10):
        own = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([x[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit_languages(rows: DataFrame, clusters: int = 4, seed: int = 0) -> LanguageModel:
    """Fit centroids on rows of ``text`` and ``label``, the language.

    About ``SAMPLE_PER_LANGUAGE`` texts of each language are brought together,
    fewer if all would be more than ``SAMPLE_TEXTS``; those above
    ``SAMPLE_MAX_CHARS`` characters by passages. Without any, the language of
    every text is undetermined.
    """
    languages = rows.select("label").distinct().count()
    each = min(SAMPLE_PER_LANGUAGE, SAMPLE_TEXTS / max(languages, 1))
    sample = labelled_sample(rows, each, SAMPLE_MAX_CHARS).toPandas().sort_values(["label", "text"])
    if sample.empty:
        return LanguageModel(np.zeros(FEATURES), np.zeros((1, FEATURES)), np.array([UNDETERMINED], object))
    seen = sum(((trigram_counts(x) > 0).astype(np.float32) for x in sample["text"]), np.zeros(FEATURES, np.float32))
    idf = np.log((1 + len(sample)) / (1 + seen)).astype(np.float32) + 1
    centroids, languages = [], []
    for language, own in sample.groupby("label"):
        x = _unit(np.stack([np.log1p(trigram_counts(t)) * idf for t in own["text"]]))
        centroids.append(_cluster(x, clusters, seed))
        languages += [language] * len(centroids[-1])
    return LanguageModel(idf, np.concatenate(centroids), np.array(languages, object))


def language_column(text: str, model: LanguageModel, max_distance: float = MAX_DISTANCE) -> Column:
    """A struct of ``lang``, ``score`` (cosine to its nearest centroid) and ``rejected``.

    A null text or one without a letter is ``und`` with score 0. A text too
    far from every centroid keeps its nearest language and is marked rejected.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        best, cosine = model.nearest(texts)
        return pd.DataFrame({"lang": model.languages[best], "score": cosine, "rejected": 1 - cosine > max_distance})

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(F.col(text).rlike(r"\p{L}"), predicted(text)).otherwise(nothing)


def identify_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Predict the language of every document, learning from ``lang`` outside the held-out fold.

    A document's fold is the CRC-32 of its id modulo ``folds``. Returns
    ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``rejected``; see
    :func:`language_column`. Repeated rows are each predicted; a row without an
    id is never learned from and counts as not held out. If no language is
    known, all are ``und``.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    learned = docs.filter(fold != held_out).select(F.col("lang").alias("label"), "text")
    found = language_column("text", fit_languages(learned))
    return docs.select("doc_id", F.coalesce(fold == held_out, F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )
