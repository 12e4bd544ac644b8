"""Document quality from a factorisation machine.

Three kinds of features meet in one model: the hashed words of a text,
statistics of its structure (letters, symbols, repetition, lines) and its
length.  Every feature has a weight and a short factor vector; a pair of
features counts as much as the product of their factors.  The sum over all
pairs equals half of (square of the sum - sum of the squares) per factor, so a
text is scored in time linear in its distinct words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.hashed_words import HashedWords
from tendero.llm.sampling import labelled_sample

BUCKETS = 1 << 14
FACTORS = 8
# Each statistic is cut into this many steps; a step is one feature.
STEPS = 16
STATISTICS = ("upper", "digits", "symbols", "space", "word_length", "distinct_words",
              "top_word", "repeated_lines", "length")


def structure(text: str, words: Counter[str]) -> np.ndarray:
    """The statistics of a text, each from 0 to 1."""
    total, characters = sum(words.values()), max(1, len(text))
    upper = lower = digits = space = 0
    for start in range(0, len(text), 1 << 20):
        codes = np.frombuffer(text[start:start + (1 << 20)].encode("utf-32-le", "replace"), "<u4")
        upper += int(((codes >= 65) & (codes <= 90)).sum() + ((codes >= 0xC0) & (codes <= 0xDE)).sum())
        lower += int(((codes >= 97) & (codes <= 122)).sum() + (codes >= 0xDF).sum())
        digits += int(((codes >= 48) & (codes <= 57)).sum())
        space += int((codes <= 32).sum())
    lines = [line for line in text.split("\n") if line]
    return np.clip([
        upper / max(1, upper + lower), digits / characters,
        (characters - upper - lower - digits - space) / characters * 3, space / characters * 2,
        (upper + lower + digits) / max(1, total) / 16, len(words) / max(1, total),
        max(words.values(), default=0) / max(1, total), 1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(len(text)) / 16], 0, 1)


@dataclass
class FactorisationMachine:
    """Weights and factors of ``BUCKETS`` words and ``STEPS`` steps of each statistic."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, ids: np.ndarray, values: np.ndarray) -> float:
        """Bias, weights and all pairwise interactions in one linear pass."""
        scaled = self.factors[ids] * values[:, None]
        total = scaled.sum(0)
        return float(self.bias + self.weights[ids] @ values
                     + 0.5 * (total @ total - (scaled * scaled).sum()))

    def score(self, ids: np.ndarray, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(ids, values), -30, 30))))


def features(text: str, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: words share a length of 1, each statistic has value 1."""
    counts = words.counts(text)
    ids = words.ids(counts)
    steps = np.minimum((structure(text, counts) * STEPS).astype(np.int32), STEPS - 1)
    steps += BUCKETS + STEPS * np.arange(len(steps), dtype=np.int32)
    return (np.concatenate([ids, steps]),
            np.concatenate([np.full(len(ids), max(1, len(ids)) ** -0.5), np.ones(len(steps))]))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6,
                rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Logistic loss, one row at a time, with step sizes adapted to each feature."""
    rng = np.random.default_rng(seed)
    size = BUCKETS + STEPS * len(STATISTICS)
    model = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)))
    seen, seen_factors = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)
    for _ in range(epochs):
        for row in rng.permutation(len(rows)):
            ids, values = rows[row]
            error = model.score(ids, values) - labels[row]
            model.bias -= 0.01 * error
            slope = error * values + decay * model.weights[ids]
            seen[ids] += slope * slope
            own = model.factors[ids]
            scaled = own * values[:, None]
            slopes = error * values[:, None] * (scaled.sum(0) - scaled) + decay * own
            seen_factors[ids] += slopes * slopes
            model.weights[ids] -= rate * slope / np.sqrt(seen[ids])
            model.factors[ids] -= 0.2 * rate * slopes / np.sqrt(seen_factors[ids])
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      per_label: int = 2500) -> FactorisationMachine:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) names.

    At most about ``per_label`` documents of each label are used; workers turn
    them into features before they reach the driver.  Rows without a text or
    label are left out; without any row, every text scores one half.
    """
    sample = labelled_sample(docs, labels, "quality", per_label)

    @F.pandas_udf("struct<ids:array<int>,value:array<double>>")
    def extract(texts: pd.Series) -> pd.DataFrame:
        words = HashedWords(BUCKETS)
        return pd.DataFrame([features(t, words) for t in texts], columns=["ids", "value"])

    rows = sample.select("doc_id", "quality", extract("text").alias("x")).select(
        "quality", "x.*", "doc_id").orderBy("doc_id", "quality").toPandas()
    return fit_machine(list(zip(rows["ids"].map(np.asarray), rows["value"].map(np.asarray),
                                strict=True)), rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score``, 0 to 1 and higher for better text, to ``docs``; it replaces a column of that name.

    Whole texts are read and no other column.  A null text scores as an empty
    one; equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = HashedWords(BUCKETS)
        for texts in parts:
            yield pd.Series([shared.value.score(*features(t, words)) for t in texts], dtype=float)

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))
