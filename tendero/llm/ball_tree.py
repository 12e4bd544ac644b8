"""Exact lexical search: the best documents for each item, by ball trees over sparse vectors.

A document is a vector of saturated term frequencies, an item one of term
counts times term weights, and the score is their inner product.  Documents
that lie close together form balls inside larger balls.  No document in a ball
can score more than the ball's centre does, plus its radius times the item's
length.  Each task visits its balls in the order of that bound and stops when no
ball left can beat the k-th best document found so far.  Bounds are floating
point and rounded up; the documents of the balls that remain are scored in
integers, so the result is exact.

Only terms that some item uses have a coordinate.  All others score nothing.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.ordering import with_positions
from tendero.llm.plain_words import word_lists
from tendero.llm.workers import release_memory
from tendero.session import materialise

# Text of the items that are searched for at a time, in bytes; a longer item is searched alone.
ITEM_BYTES = 1 << 18
# Cells of the matrix that one tree is built over, and documents in its smallest balls.
CELLS, LEAF = 1 << 21, 8
# Share by which a bound is raised to make up for rounding.
SAFETY = 1e-9


@dataclass
class Terms:
    """The terms of a block of items, their weights, and the mean document length as L / N."""

    columns: dict[bytes, int]
    weights: np.ndarray
    documents: int
    length: int

    def vectors(self, words: np.ndarray, at: np.ndarray, column: np.ndarray, uses: np.ndarray
                ) -> np.ndarray:
        """Saturated frequencies as a matrix, for the ``uses`` of terms at (``at``, ``column``)."""
        relative = 25 + 75 * words * self.documents // max(1, self.length)
        rows = np.zeros((len(words), len(self.columns)), np.int64)
        rows[at, column] = 1_000_000_000 * uses // (1000 * uses + 8 * relative[at])
        return rows


@dataclass
class Balls:
    """Nested balls over ``order``; a ball holds order[start:end] and has up to two inner ones."""

    order: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    spans: list[tuple[int, int]]
    inner: list[tuple[int, ...]]

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """For each ball and item, what no document in the ball can exceed."""
        lengths = np.sqrt((items ** 2).sum(1))
        return (self.centres @ items.T + np.outer(self.radii, lengths)) * (1 + SAFETY)


def build_balls(rows: np.ndarray) -> Balls:
    """Halve the rows again and again along the line between two that are far apart."""
    order = np.arange(len(rows))
    centres, radii, spans, inner = [], [], [], []

    def add(start: int, end: int) -> int:
        own = rows[order[start:end]]
        centre = own.mean(0)
        gaps = np.sqrt(((own - centre) ** 2).sum(1))
        ball = len(spans)
        centres.append(centre)
        radii.append(gaps.max() * (1 + SAFETY))
        spans.append((start, end))
        inner.append(())
        if end - start > LEAF and gaps.max() > 0:
            one = own[gaps.argmax()]
            other = own[((own - one) ** 2).sum(1).argmax()]
            order[start:end] = order[start:end][np.argsort(own @ (one - other), kind="stable")]
            middle = (start + end) // 2
            inner[ball] = (add(start, middle), add(middle, end))
        return ball

    if len(rows):
        add(0, len(rows))
    return Balls(order, np.array(centres), np.array(radii), spans, inner)


class Search:
    """The best ``k`` documents so far for each of ``items``, counts of their terms by column."""

    def __init__(self, items: list[dict[int, int]], terms: Terms, k: int) -> None:
        self.terms, self.k = terms, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]  # heaps of (score, -doc_id)
        self.columns = [np.fromiter(item, np.int64, len(item)) for item in items]
        self.factors = [np.fromiter(item.values(), np.int64, len(item)) * terms.weights[columns]
                        for item, columns in zip(items, self.columns, strict=True)]
        # both sides carry the root of a term's weight, so that frequent terms hardly widen a ball
        self.roots = np.sqrt(terms.weights)
        self.directions = np.zeros((len(items), len(terms.columns)))
        for row, item, columns in zip(self.directions, items, self.columns, strict=True):
            row[columns] = np.fromiter(item.values(), float, len(item)) * self.roots[columns]
        self.scored = 0

    def visit(self, doc_ids: np.ndarray, rows: np.ndarray) -> None:
        balls = build_balls(rows * self.roots)
        bounds = balls.bounds(self.directions)
        for item, best in enumerate(self.best):
            own, columns, factors = bounds[:, item], self.columns[item], self.factors[item]
            waiting = [(-own[0], 0)]
            while waiting:
                bound, ball = heapq.heappop(waiting)
                # a score of 0 doesn't count; a tie with the k-th may still win by its doc_id
                if -bound < (best[0][0] if len(best) == self.k else 1):
                    break
                if balls.inner[ball]:
                    for half in balls.inner[ball]:
                        heapq.heappush(waiting, (-own[half], half))
                    continue
                start, end = balls.spans[ball]
                members = balls.order[start:end]
                self.scored += len(members)
                scores = rows[members[:, None], columns] @ factors
                for doc_id, score in zip(doc_ids[members].tolist(), scores.tolist(), strict=True):
                    found = (score, -doc_id)
                    if score > 0 and len(best) < self.k:
                        heapq.heappush(best, found)
                    elif score > 0 and found > best[0]:
                        heapq.heapreplace(best, found)


def term_uses(docs: DataFrame, columns: dict[bytes, int]) -> DataFrame:
    """For each document its number of words and which of ``columns`` it uses how often."""
    shared = docs.sparkSession.sparkContext.broadcast(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            totals, used, uses = [], [], []
            for text in batch.column(1):
                counts: Counter[bytes] = Counter()
                total = 0
                for words in word_lists(text.as_py()):
                    counts.update(filter(known.__contains__, words))
                    total += len(words)
                totals.append(total)
                used.append(np.fromiter(map(known.__getitem__, counts), "<i4", len(counts)).tobytes())
                uses.append(np.fromiter(counts.values(), "<i4", len(counts)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(used, pa.binary()),
                 pa.array(uses, pa.binary())], ["doc_id", "words", "columns", "uses"])
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, words long, columns binary, uses binary")


def weigh_terms(used: DataFrame, columns: dict[bytes, int]) -> Terms:
    """Weights from the number of documents that hold each term, counted over all of ``used``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(columns), np.int64)
        for batch in batches:
            for row in batch.column(0):
                holders[np.frombuffer(row.as_py(), "<i4")] += 1
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(holders[found])], ["at", "n"])

    n, length = used.where("words > 0").agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    rows = (used.select("columns").mapInArrow(count, "at long, n long")
            .groupBy("at").agg(F.sum("n").alias("n")).toPandas())  # at most one row per term of the items
    holders = np.zeros(len(columns), np.int64)
    holders[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return Terms(columns, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                                    for df in holders.tolist()], np.int64), n, length)


def best_of_block(docs: DataFrame, items: list[tuple[int, str | None]], k: int) -> DataFrame:
    """``place``, ``doc_id`` and ``score`` of the ``k`` best in each task, for (place, text) items."""
    counts = [Counter(word for words in word_lists(text) for word in words) for _, text in items]
    columns = {word: at for at, word in enumerate(sorted(set().union(*counts)))}
    used = materialise(term_uses(docs, columns), "term-uses")
    shared = docs.sparkSession.sparkContext.broadcast((weigh_terms(used, columns), [
        {columns[word]: uses for word, uses in count.items()} for count in counts]))
    places = [place for place, _ in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, wanted = shared.value
        found = Search(wanted, terms, k)
        each = max(LEAF, CELLS // max(1, len(terms.columns)))
        for batch in batches:
            for start in range(0, batch.num_rows, each):
                part = batch.slice(start, each)
                ids, words = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                held = [np.frombuffer(row.as_py(), "<i4") for row in part.column(2)]
                uses = np.concatenate([np.frombuffer(row.as_py(), "<i4") for row in part.column(3)])
                at = np.repeat(np.arange(len(held)), list(map(len, held)))
                found.visit(ids, terms.vectors(words, at, np.concatenate(held), uses.astype(np.int64)))
        rows = [(place, -doc, score) for place, best in zip(places, found.best, strict=True)
                for score, doc in best]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                         ["place", "doc_id", "score"])
        release_memory()

    return (used.where("doc_id is not null and octet_length(columns) > 0")
            .mapInArrow(search, "place long, doc_id long, score long"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of all ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Equal
    scores go by ascending doc_id; documents that score 0 are left out.  A null
    text has no terms.  Repeated items are each answered, repeated documents each
    ranked.  Documents without a doc_id count in the statistics alone.  Other
    columns are ignored.  Items are taken in blocks of bounded size, each against
    all documents.
    """
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1
    placed = materialise(with_positions(items.select("item_id", "text", size.alias("size")),
                                        [F.col("item_id")], "size")
                         .withColumn("block", F.floor(F.col("before") / ITEM_BYTES)), "items")
    found = docs.sparkSession.createDataFrame([], "place long, doc_id long, score long")
    for block in [r["block"] for r in placed.select("block").distinct().orderBy("block").collect()]:
        rows = placed.where(F.col("block") == block).select("position", "text").collect()
        found = found.union(best_of_block(docs, [tuple(r) for r in rows], k))
    best = Window.partitionBy("place").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(placed.select("item_id", F.col("position").alias("place")), "place")
            .select("item_id", "rank", "doc_id", "score"))
