"""Licences of files: notices matched to templates, then inherited from directories."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib.resources import files as package_files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names by SPDX identifier, as short notices have them. Whole texts lie in ``licence_texts``.
NAMES = {
    "0BSD": ("BSD Zero Clause License", "0BSD License"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache-2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "BSL-1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0 Universal Public Domain Dedication"),
    "EPL-1.0": ("Eclipse Public License, version 1.0", "EPL-1.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "EPL-2.0"),
    "GPL-1.0": ("GNU General Public License, version 1", "GPL-1.0", "GPLv1"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2", "LGPL-2.0", "LGPLv2"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL-2.0"),
    "Unlicense": ("The Unlicense",),
}
#: How short notices go on before a name.
GRANTS = ("Licensed under the", "Released under the", "Distributed under the terms of the", "This work is licensed under the")
_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_ECLIPSE = (
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v{0} "
    "which accompanies this distribution, and is available at {1}"
)
#: Standard headers of source files, and titles of licences whose whole text is not at hand.
HEADERS = {
    "AGPL-3.0": (_GNU.format("program", "Affero General Public", "3"), "GNU Affero General Public License Version 3, 19 November 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International Public License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International Public License",),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)",
    ),
    "EPL-1.0": (_ECLIPSE.format("1.0", "http://www.eclipse.org/legal/epl-v10.html"),),
    "EPL-2.0": (_ECLIPSE.format("2.0", "https://www.eclipse.org/legal/epl-2.0/"), "Eclipse Public License - v 2.0"),
    "GPL-1.0": (_GNU.format("program", "General Public", "1"),),
    "GPL-2.0": (_GNU.format("program", "General Public", "2"),),
    "GPL-3.0": (_GNU.format("program", "General Public", "3"),),
    "LGPL-2.0": (_GNU.format("library", "Library General Public", "2"),),
    "LGPL-2.1": (_GNU.format("library", "Lesser General Public", "2.1"),),
    "LGPL-3.0": (_GNU.format("library", "Lesser General Public", "3"),),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
#: Least cosine of a notice to a template.
MIN_COSINE = 0.8
#: Names, without extension, of files that hold the licence of their directory.
LICENCE_FILES = ("license", "licence", "copying", "notice")
#: Characters searched at a time, and how far one part reaches into the next: more than any licence has.
BLOCK, OVERLAP = 1 << 20, 1 << 16

_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_UNIT = re.compile(r"\n|(?<=[.!?])\s+")
_PARAGRAPH = re.compile(r"\n[ \t]*(?:\n|$)")
#: Words that say nothing about a licence.
_COMMON = frozenset(
    "a all an and any are as at be but by can for from has have if in is it its may no not of on one only or other such "
    "that the their then these this to under was which will with work you your".split()
)


def _words(text: str) -> list[str]:
    return [w for w in _WORD.findall(text.lower()) if w not in _COMMON]


@dataclass(frozen=True)
class _Templates:
    """Templates as unit TF-IDF vectors, one row each, the longest first.

    ``weights`` and the columns of ``vectors`` follow ``places``; the last is
    for words of no template. ``parts`` has each word's squared share in every
    template. ``least`` is the cosine that counts as a match: no single word
    reaches it, as "mit" is also German for "with".
    """

    licences: list[str]
    lengths: np.ndarray
    places: dict[str, int]
    weights: np.ndarray
    vectors: np.ndarray
    parts: np.ndarray
    least: np.ndarray

    def within_reach(self, words: list[str]) -> np.ndarray:
        """Templates that some of these words may match; the words in common must make up enough of a template."""
        own = [self.places[w] for w in self.places.keys() & words]
        return np.flatnonzero(self.parts[own].sum(axis=0) >= self.least**2 - 1e-9)


@lru_cache(maxsize=1)
def _templates() -> _Templates:
    texts = [(name, f"{grant} {x}") for name, own in NAMES.items() for x in own for grant in GRANTS]
    texts += [(name, x) for name, own in HEADERS.items() for x in own]
    whole = package_files(__package__).joinpath("licence_texts").iterdir()
    texts += [(x.name.removesuffix(".txt"), x.read_text(encoding="utf-8")) for x in whole if x.name.endswith(".txt")]
    found = sorted({(name, tuple(_words(x))) for name, x in texts}, key=lambda x: (-len(x[1]), x))
    places = {w: i for i, w in enumerate(sorted({w for _, words in found for w in words}))}
    counts = np.zeros((len(found), len(places) + 1))
    for row, (_, words) in zip(counts, found, strict=True):
        np.add.at(row, [places[w] for w in words], 1)
    # Half the usual logarithm, so that a name does not outweigh all else in a short notice.
    weights = np.log((1 + len(found)) / (1 + (counts > 0).sum(axis=0))) / 2 + 1
    vectors = counts * weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    least = np.maximum(MIN_COSINE, vectors.max(axis=1) + 1e-6)
    lengths = np.array([len(words) for _, words in found])
    return _Templates([x for x, _ in found], lengths, places, weights, vectors, np.ascontiguousarray(vectors.T**2), least)


def _best(cosines: np.ndarray) -> tuple[float, int]:
    """The highest cosine that counts and its template, as a negative number; ties go to the longest."""
    rounded = np.where(cosines < _templates().least, 0.0, np.minimum(cosines, 1.0).round(9))
    at = int(rounded.argmax())
    return float(rounded[at]), -at


def _whole(words: list[str]) -> tuple[float, int]:
    """The template most similar to all words together."""
    t = _templates()
    if t.places.keys().isdisjoint(words):
        return 0.0, 0
    own, counts = np.unique(np.array(words, object), return_counts=True)
    at = np.array([t.places.get(w, len(t.places)) for w in own])
    values = counts * t.weights[at]
    return _best(t.vectors[:, at] @ values / np.sqrt(values @ values))


def _norms(ids: np.ndarray, squares: np.ndarray, length: int) -> np.ndarray:
    """Squared length of the TF-IDF vector of every window of so many words."""
    counts: dict[int, int] = {}
    norm, out = 0.0, []
    ids, squares = ids.tolist(), squares.tolist()
    for i, (word, square) in enumerate(zip(ids, squares, strict=True)):
        n = counts.get(word, 0)
        norm += (2 * n + 1) * square
        counts[word] = n + 1
        if i >= length:
            gone = ids[i - length]
            counts[gone] = n = counts[gone] - 1
            norm -= (2 * n + 1) * squares[i - length]
        if i >= length - 1:
            out.append(norm)
    return np.array(out)


def _windows(words: list[str], templates: np.ndarray) -> tuple[float, int]:
    """The one of some templates most similar to a window of its own length, over all windows."""
    t = _templates()
    names: dict[str, int] = {}
    ids = np.array([names.setdefault(w, len(names)) for w in words])
    at = np.array([t.places.get(w, len(t.places)) for w in names])[ids]
    squares = t.weights[at] ** 2
    plain = np.concatenate([[0.0], np.cumsum(squares)])
    cosines = np.zeros(len(t.lengths))
    for i in templates[t.lengths[templates] <= len(words)]:
        n = int(t.lengths[i])
        sums = np.concatenate([[0.0], np.cumsum(t.vectors[i, at] * t.weights[at])])
        products = sums[n:] - sums[:-n]
        # Repeated words only make a window's vector longer, so most windows are ruled out by plain sums.
        near = np.flatnonzero(products >= (MIN_COSINE - 1e-9) * np.sqrt(plain[n:] - plain[:-n]))
        if len(near):
            a, b = near[0], near[-1] + 1
            norms = _norms(ids[a : b + n - 1], squares[a : b + n - 1], n)
            cosines[i] = (products[a:b] / np.sqrt(norms)).max()
    return _best(cosines)


def text_licence(text: str) -> tuple[str | None, float]:
    """The licence of the template most similar to any notice in a text, and the TF-IDF cosine.

    Lines, sentences, paragraphs and all windows of a template's length are
    notices. Ties go to the longest template.
    """
    t = _templates()
    best = (0.0, 0)
    for start in range(0, max(1, len(text) - OVERLAP), BLOCK):
        part = text[start : start + BLOCK + OVERLAP]
        words = _words(part)
        templates = t.within_reach(words)
        if not len(templates):
            continue
        units = dict.fromkeys(x for y in (_UNIT.split(part), part.split("\n"), _PARAGRAPH.split(part), [part]) for x in y)
        best = max(best, _windows(words, templates), *(_whole(_words(x)) for x in units))
    return (t.licences[-best[1]], best[0]) if best[0] else (None, 0.0)


def _found(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in parts:
        yield pd.DataFrame([text_licence(x or "") for x in texts], columns=["licence", "cosine"])


def file_licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``path``, ``licence``, ``cosine``, ``licence_from`` and ``how`` of every file.

    A file with a notice of its own has that licence (``how`` is ``header``,
    or ``file`` for licence files). Others inherit it from the licence file in
    the nearest directory at or above their own (``inherited``), or have none
    (``none``). If a directory has several licence files, the best match
    counts, ties by path. Null texts are empty; a null path is a file outside
    all directories. Repeated rows come back as often as they occur; other
    columns are ignored.
    """
    scan = F.pandas_udf(_found, "licence string, cosine double")
    own = files.select(F.col(path).alias("path"), scan(text).alias("own")).select("path", "own.*")
    own = own.withColumn("folder", F.regexp_extract(F.coalesce("path", F.lit("")), r"^(.*/)?[^/]*$", 1))
    name = F.lower(F.regexp_extract(F.coalesce("path", F.lit("")), r"([^/.]+)[^/]*$", 1))
    own = own.withColumn("is_licence_file", name.isin(*LICENCE_FILES))

    holders = (
        own.filter("is_licence_file and licence is not null")
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min_by(F.struct("licence", "cosine", "path"), F.struct(-F.col("cosine"), F.col("path"))).alias("held"))
    )
    # Directories are few beside files: climb from each once, then join the files.
    steps = F.split(F.regexp_replace("folder", "/$", ""), "/")
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(steps)),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.lit("/"))),
    )
    inherited = (
        own.select("folder")
        .distinct()
        .select("folder", F.explode(F.array_distinct(ancestors)).alias("above"))
        .join(holders, "above")
        .groupBy("folder")
        .agg(F.max_by("held", F.length("above")).alias("held"))
    )
    mine = F.col("licence").isNotNull()
    return own.join(inherited, "folder", "left").select(
        "path",
        F.coalesce("licence", "held.licence").alias("licence"),
        F.when(mine, F.col("cosine")).otherwise(F.col("held.cosine")).alias("cosine"),
        F.when(mine, F.col("path")).otherwise(F.col("held.path")).alias("licence_from"),
        F.when(mine & F.col("is_licence_file"), "file")
        .when(mine, "header")
        .when(F.col("held").isNotNull(), "inherited")
        .otherwise("none")
        .alias("how"),
    )
