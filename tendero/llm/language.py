"""Language identification by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its letter n-grams.  Each language
has a few centroids, found by clustering its training vectors, so that styles
of one language don't blur into one mean.  The language of the centroid with
the highest cosine wins.  Short texts are far from every centroid, long ones in
a learned language are near, so a text is rejected if it is farther than nearly
all texts of that language and of its length that the centroids were not made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.sampling import bounded_sample
from tendero.llm.workers import release_memory

BUCKETS = 1 << 13
UNKNOWN = "und"
# Odd multipliers that spread the letters of an n-gram over the buckets.
SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
CHUNK = 1 << 20
# Text lengths for which the usual distance of a language's texts is measured.
LENGTHS = 2 ** np.arange(1, 13)
# A sample shows the rare distances only roughly, so the least cosine is set a fifth lower.
SLACK = 0.8
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter; built once per process."""
    if not _letters:
        _letters.append(np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000))
    return _letters[0]


def gram_counts(text: str) -> np.ndarray | None:
    """Counts of hashed letter 1-, 2- and 3-grams within words; None without a letter."""
    counts, found = np.zeros(BUCKETS), False
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(f" {text[at:at + CHUNK].lower()} ".encode("utf-32-le", "replace"), "<u4")
        letter = _is_letter()[codes]
        if not letter.any():
            continue
        found = True
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[0] = True
        codes = np.where(letter, codes, 32)[keep].astype(np.uint32)
        one, two = codes * SPREAD[0], codes * SPREAD[1]
        pairs = one[:-1] + two[1:]
        triples = pairs[:-1] + codes[2:] * SPREAD[2]
        for grams in (one, pairs, triples):
            counts += np.bincount(grams >> np.uint32(19), minlength=BUCKETS)
    return counts if found else None


@dataclass
class LanguageModel:
    """Centroids (rows of unit length), the language of each and its least cosine per length."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts) * self.weights)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its nearest centroid, and whether the text is rejected."""
        counts = gram_counts(text or "")
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ self.vectors(counts[None])[0]
        best = int(cosines.argmax())
        length = max(0, int(np.searchsorted(LENGTHS, counts.sum() / 3, "right")) - 1)
        return (self.languages[best], float(np.clip(cosines[best], 0, 1)),
                bool(cosines[best] < self.least[best, length]))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means from ``k`` centres spread evenly over the likeness to the mean."""
    order = np.argsort(vectors @ vectors.mean(0), kind="stable")
    k = min(k, len(vectors))
    centroids = unit_rows(np.array([vectors[part].mean(0) for part in np.array_split(order, k)]))
    for _ in range(rounds):
        near = (vectors @ centroids.T).argmax(1)
        centroids = unit_rows(np.array([vectors[near == c].mean(0) if (near == c).any()
                                        else centroids[c] for c in range(len(centroids))]))
    return centroids


def least_cosines(texts: list[str], vectors: np.ndarray, weights: np.ndarray, centroids: int,
                  rare: float) -> np.ndarray:
    """For each of ``LENGTHS``, the cosine that all but a share ``rare`` of one language's texts exceed.

    Each half of the texts, cut to the length, is held against centroids of the
    other half.  A length that fewer than half of the texts reach takes the
    value of the length before.
    """
    halves = [cluster(vectors[1 - half::2] if len(vectors) > 1 else vectors, centroids)
              for half in (0, 1)]
    least = np.zeros(len(LENGTHS))
    for i, length in enumerate(LENGTHS):
        cosines = []
        for at, text in enumerate(texts):
            counts = gram_counts(text[:length]) if len(text) >= length else None
            if counts is not None:
                cosines.append((halves[at % 2] @ unit_rows((np.log1p(counts) * weights)[None])[0]).max())
        enough = 2 * len(cosines) >= len(texts)
        least[i] = SLACK * np.quantile(cosines, rare) if enough else least[max(i - 1, 0)]
    return least


def fit_language_model(docs: DataFrame, per_language: int = 300, centroids: int = 4,
                       rare: float = 0.01) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows with a null in text or lang are left out.

    At most about ``per_language`` documents of each language are used; workers
    turn them into vectors of fixed size, which the driver clusters.  A text is
    rejected if at most a share ``rare`` of its language's texts are as far away.
    """
    sample = bounded_sample(docs.where("text is not null and lang is not null")
                            .select("doc_id", "text", "lang"), "lang", per_language)

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        found = (gram_counts(t) for t in texts)
        return pd.Series([None if c is None else np.log1p(c).astype("<f4").tobytes()
                          for c in found], dtype=object)

    start = F.substring("text", 1, int(LENGTHS[-1])).alias("start")
    rows = sample.select("doc_id", "lang", start, counted("text").alias("grams")).where(
        "grams is not null").orderBy("lang", "doc_id").toPandas()
    if rows.empty:
        return LanguageModel(np.ones(BUCKETS), np.zeros((0, BUCKETS)), [],
                             np.zeros((0, len(LENGTHS))))
    logs = np.stack([np.frombuffer(b, "<f4") for b in rows["grams"]])
    weights = (np.log((1 + len(logs)) / (1 + np.count_nonzero(logs, axis=0))) + 0.1).astype("f4")
    vectors = unit_rows(logs * weights)
    found, languages, least = [], [], []
    for language in sorted(rows["lang"].unique()):
        chosen = (rows["lang"] == language).to_numpy()
        own = vectors[chosen]
        centres = cluster(own, centroids)
        found.extend(centres)
        languages.extend([language] * len(centres))
        least.extend([least_cosines(rows["start"][chosen].tolist(), own, weights, centroids, rare)]
                     * len(centres))
    return LanguageModel(weights, np.array(found), languages, np.array(least))


def language_of(docs: DataFrame, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for the whole ``text`` of ``docs``.

    Nothing but ``text`` is used.  A null text or one without a letter is
    ``und`` with score 0 and rejected.  Repeated rows get equal results; a tie
    goes to the language first in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.DataFrame([shared.value.predict(t) for t in texts],
                               columns=["lang", "score", "rejected"])
        release_memory()

    return predict("text")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, see ``language_of``, to ``docs``; a column of that name is replaced."""
    return docs.withColumn("language", language_of(docs, model))
