"""Choose documents that resemble a target collection, by importance resampling.

Texts are bags of hashed word runs.  A bucket that the target uses more often
than the corpus has a positive gain; a document's weight is the mean gain of its
features.  Weights plus Gumbel noise, drawn from each document's id, make the
highest scores a sample without replacement in proportion to the weights, so
the draw favours the target without repeating only its most typical texts.

The checksum of a run of words goes on from that of the run without its last word.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.ordering import numbered
from tendero.llm.plain_words import word_lists
from tendero.llm.workers import release_memory
from tendero.session import materialise

def feature_counts(text: str | None, longest: int, buckets: int) -> tuple[Counter[int], int]:
    """How often each bucket holds a run of 1 to ``longest`` words of ``text``; the number of words."""
    counts: Counter[int] = Counter()
    total, before = 0, [[] for _ in range(longest)]  # checksums of the runs that end at the last word
    for words in word_lists(text):
        total += len(words)
        if longest == 1:
            for word, uses in Counter(words).items():
                counts[zlib.crc32(word) % buckets] += uses
        elif words:
            spaced = [b" " + word for word in words]
            runs = [list(map(zlib.crc32, words))]
            for shorter in before[:-1]:
                seeds = (shorter + runs[-1])[:-1]
                runs.append(list(map(zlib.crc32, spaced[len(spaced) - len(seeds):], seeds)))
            before = [run[-1:] for run in runs]
            for run in runs:
                counts.update([checksum % buckets for checksum in run])
    return counts, total


def bucket_totals(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features per bucket over all ``texts`` (text), summed by each task before they are sent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts, _ = feature_counts(text.as_py(), longest, buckets)
                totals[list(counts)] += np.fromiter(counts.values(), np.int64, len(counts))
        release_memory()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = (texts.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # one row per bucket at most
    totals = np.zeros(buckets, np.int64)
    totals[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return totals


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    size, t_all, s_all = len(target), int(target.sum()), int(corpus.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for t, s in zip(target.tolist(), corpus.tolist(), strict=True)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variable that depends on ``seed`` and the id alone."""
    name = "" if doc_id is None else doc_id
    h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
                    seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of all ``docs``.

    Both tables need ``text``.  A null text has no features and weight 0; equal
    texts have equal weights, and rows without a doc_id share one noise.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        gains(bucket_totals(target, longest, buckets), bucket_totals(docs, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts, words = feature_counts(text.as_py(), longest, buckets)
                features = counts.total()
                all_gains = sum(int(gain[bucket]) * uses for bucket, uses in counts.items())
                weight = all_gains // features if features else 0
                rows.append((doc_id, words, features, weight, weight + noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
                if rows else [pa.array([], pa.int64())] * 5,
                ["doc_id", "n_words", "n_features", "weight", "score"])
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long, score long")


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 10, fewest_words: int = 20,
                     longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) that read most like ``target`` (text).

    Adds ``rank`` (1 for the highest score, null if not drawn) to the columns
    of ``weigh_documents``.  Only documents of at least ``fewest_words`` words
    can be drawn; ties go to the smaller doc_id, repeated rows are ranked each.
    An empty table gives no rows, an empty target weighs every feature by its
    rarity alone.  Other columns are ignored.
    """
    weighed = materialise(weigh_documents(docs, target, longest, buckets, seed), "weighed")
    able = weighed.where(F.col("n_words") >= fewest_words)
    drawn = able.count() * percent // 100
    ranked = (numbered(able, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
              .withColumn("rank", F.when(F.col("position") < drawn, F.col("position") + 1)))
    return ranked.drop("position").unionByName(
        weighed.where(F.col("n_words") < fewest_words).withColumn("rank", F.lit(None).cast("long")))
