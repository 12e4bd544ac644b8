"""Toxicity categories predicted by a chain of linear classifiers.

Categories often imply each other, so they are predicted one after the other:
each model sees the words of a text and the probabilities of all categories
before its own.  While training, those probabilities come from models that
did not see the row (out-of-fold), so later models learn how far earlier ones
can be trusted on new text.

The features are words and word stems: abuse is inflected like any other word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.hashed_words import REMEMBERED, WORDS
from tendero.llm.sampling import labelled_sample
from tendero.llm.workers import by_size, release_memory
from tendero.session import materialise

CATEGORIES = ("dense", "repeated", "toxic")
STEM_LENGTHS = (3, 4, 5, 6, 8)
# Every word this long has exactly one stem of this length, so counting these counts words.
COUNTED = 4


def stems(word: str) -> list[int]:
    """A word and its stems as hashes; the last three bits are the stem's length, 0 for the word."""
    parts = [(0, word), *((n, word[:n]) for n in STEM_LENGTHS if len(word) >= n)]
    return [zlib.crc32(part.encode("utf-8", "replace")) << 3 | n for n, part in parts]


def stem_counts(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """The distinct stems of ``text``, how often each is used, and the number of words."""
    words = Counter(WORDS.findall(text.lower()))
    uses = np.fromiter(words.values(), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    found = np.fromiter((stem for word in words for stem in stems(word)), np.int64)
    each = 1 + np.searchsorted(STEM_LENGTHS, lengths, "right")
    distinct, place = np.unique(found, return_inverse=True)
    counts = np.bincount(place, np.repeat(uses, each), len(distinct))
    return distinct, counts.astype(np.int64), int(uses.sum())


@dataclass
class ToxicityChain:
    """The stems that matter, by hash, and one row of weights per category.

    A row holds a weight for each stem, one for each earlier category, a bias.
    """

    stems: np.ndarray
    weights: list[np.ndarray]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of the categories in order, for rows of log(1 + uses of each stem)."""
        for weights in self.weights:
            rows = np.column_stack([rows, probability(rows, weights)])
        return rows[:, len(self.stems):]


def probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the bias."""
    design = np.column_stack([rows, np.ones(len(rows))])
    penalty = np.full(design.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(12):
        p = probability(rows, weights)
        slope = design.T @ (p - labels) + penalty * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def telling_stems(counted: DataFrame, toxic: int, other: int, most: int) -> pd.DataFrame:
    """Up to ``most`` stems whose presence tells toxic from other texts best.

    ``share`` and ``elsewhere`` are the shares of toxic and other texts that have the stem.
    """
    share, elsewhere = F.col("share"), F.col("elsewhere")
    spread = F.sqrt((share * (1 - share) + 1e-3) / toxic
                    + (elsewhere * (1 - elsewhere) + 1e-3) / other)
    return (counted.select("toxic", F.explode("stems").alias("stem")).groupBy("stem")
            .agg((F.sum("toxic") / toxic).alias("share"),
                 (F.sum(1 - F.col("toxic")) / other).alias("elsewhere"))
            .withColumn("strength", F.abs(share - elsewhere) / spread).where("strength > 4")
            .orderBy(F.col("strength").desc(), "stem").limit(most).toPandas())


def severity(toxic: np.ndarray, abuse: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Labels of ``CATEGORIES``, graded by how often a toxic text uses abusive words.

    ``dense``: more than one word in 100 is abusive; ``repeated``: three or
    more are; ``toxic``: the label itself.
    """
    return np.column_stack([toxic & (abuse > words / 100), toxic & (abuse >= 3), toxic])


def fit_chain(rows: np.ndarray, labels: np.ndarray, telling: np.ndarray,
              folds: int = 4) -> ToxicityChain:
    """Fit the categories (columns of ``labels``) in order on out-of-fold inputs."""
    fold, weights = np.arange(len(rows)) % folds, []
    for category in labels.T.astype(float):
        unseen = np.empty(len(rows))
        for k in range(folds):
            held = fold == k
            unseen[held] = probability(rows[held], fit_logistic(rows[~held], category[~held]))
        weights.append(fit_logistic(rows, category))
        rows = np.column_stack([rows, unseen])
    return ToxicityChain(telling, weights)


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, per_label: int = 2500,
                       most_stems: int = 256) -> ToxicityChain:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) names.

    At most about ``per_label`` documents of each label are used.  Their stems
    are counted by workers; the driver sees the counts of at most
    ``most_stems`` telling stems in each.  A stem is abusive if it is in at
    least 2 % of toxic texts and ten times rarer elsewhere.  Rows without a
    text or label are left out; without both labels, no text is toxic.
    """
    @F.pandas_udf("struct<stems:array<long>,uses:array<long>,words:long>")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            for few in by_size(texts):
                yield pd.DataFrame([stem_counts(t) for t in few], columns=["stems", "uses", "words"])
        release_memory()

    sample = labelled_sample(docs, labels, "toxic", per_label)
    counted = materialise(sample.select(F.monotonically_increasing_id().alias("row"), "toxic",
                                        count("text").alias("c")).select("row", "toxic", "c.*"), "stems")
    rows = counted.select("row", "toxic", "words").orderBy("row").toPandas()
    toxic = rows["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return ToxicityChain(np.zeros(0, np.int64), [np.array([*[0.0] * k, -30.0])
                                                     for k in range(len(CATEGORIES))])
    telling = telling_stems(counted, int(toxic.sum()), int((~toxic).sum()), most_stems)
    chosen = docs.sparkSession.createDataFrame(
        list(enumerate(telling["stem"].tolist())), "column int, stem long")
    found = (counted.select("row", F.explode(F.arrays_zip("stems", "uses")).alias("s"))
             .select("row", F.col("s.stems").alias("stem"), "s.uses")
             .join(F.broadcast(chosen), "stem").select("row", "column", "uses").toPandas())
    uses = np.zeros((len(rows), len(telling)))
    uses[np.searchsorted(rows["row"], found["row"]), found["column"]] = found["uses"]
    abusive = ((telling["share"] >= 0.02) & (telling["share"] >= 10 * telling["elsewhere"])
               & (telling["stem"] % 8 == COUNTED)).to_numpy()
    return fit_chain(np.log1p(uses), severity(toxic, uses[:, abusive].sum(1),
                                              rows["words"].to_numpy()),
                     telling["stem"].to_numpy(np.int64))


def toxicity_of(docs: DataFrame, model: ToxicityChain) -> Column:
    """A struct with a probability for each category, for the whole ``text`` of ``docs``.

    No other column is read.  A null text scores as an empty one; equal texts
    score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"struct<{','.join(f'{name}:double' for name in CATEGORIES)}>")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        column = {stem: i for i, stem in enumerate(model.stems.tolist())}
        known: dict[str, tuple[int, ...]] = {}  # the columns of each word, mostly none

        def probabilities(texts: pd.Series) -> np.ndarray:
            rows = np.zeros((len(texts), len(column)))
            for row, text in zip(rows, texts, strict=True):
                words = Counter(WORDS.findall(text.lower()))
                if len(known) > REMEMBERED:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = tuple([column[s] for s in stems(word) if s in column])
                for word, uses in words.items():
                    for stem in known[word]:
                        row[stem] += uses
            return model.predict(np.log1p(rows))

        for texts in parts:
            for few in by_size(texts):
                yield pd.DataFrame(probabilities(few), columns=list(CATEGORIES))
        known.clear()
        release_memory()

    return score(F.coalesce("text", F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityChain) -> DataFrame:
    """Add ``toxicity``, see ``toxicity_of``, to ``docs``; a column of that name is replaced."""
    return docs.withColumn("toxicity", toxicity_of(docs, model))
