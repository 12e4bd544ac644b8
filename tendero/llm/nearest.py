"""Exact top-k search by inner product with a pivot table.

With one more coordinate that makes all candidates equally long, the best
inner product is the smallest distance.  The distances of every vector to a
few pivots are computed once; by the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower
bound of their distance.  Candidates are evaluated in the order of their
bounds until the next bound exceeds the k-th best distance found: the rest
can't be better, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block of candidates or queries, and of the sample that pivots come from.
CANDIDATES, QUERIES, PIVOT_SAMPLE = 4096, 1024, 512
# One task compares a block of queries with at most about so many blocks of candidates.
BLOCKS_A_TASK = 8
# Distances are rounded; a bound must exceed the k-th distance by this much to count.
SLACK = 1e-2
BLOCK = "vec_ids binary, values binary, distances binary"


def choose_pivots(vectors: DataFrame, number: int) -> np.ndarray:
    """``number`` vectors far from each other, from a small sample chosen by hash."""
    rows = (vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE)
            .select("vector").collect())
    width = max((len(r[0]) for r in rows), default=0)
    sample = padded([r[0] for r in rows], width)
    chosen: list[int] = [0] if len(sample) else []
    while 0 < len(chosen) < min(number, len(sample)):
        gaps = np.min([((sample - sample[c]) ** 2).sum(1) for c in chosen], axis=0)
        chosen.append(int(gaps.argmax()))
    return sample[chosen]


def padded(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows of equal width; what a shorter one lacks is 0."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


def pivot_distances(rows: np.ndarray, pivots: np.ndarray, longest: float,
                    candidates: bool) -> np.ndarray:
    """Distances to the pivots in the space with the added coordinate.

    ``longest`` is the squared length of the longest vector.  The added
    coordinate of a candidate or pivot completes it to that length; that of a
    query is 0.
    """
    norms = (rows ** 2).sum(1)
    extra = np.sqrt(np.maximum(longest - norms, 0)) if candidates else np.zeros(len(rows))
    width = min(rows.shape[1], pivots.shape[1])
    own = (pivots ** 2).sum(1)
    squares = (norms[:, None] + own - 2 * rows[:, :width] @ pivots[:, :width].T
               + (extra[:, None] - np.sqrt(np.maximum(longest - own, 0))) ** 2)
    return np.sqrt(np.maximum(squares, 0))


def best_of_block(queries: dict, candidates: dict, k: int, longest: float) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query of another."""
    ids, others = (np.frombuffer(b["vec_ids"], np.int64) for b in (queries, candidates))
    rows, pool = (np.frombuffer(b["values"], np.float64).reshape(len(i), -1)
                  for b, i in ((queries, ids), (candidates, others)))
    width = min(rows.shape[1], pool.shape[1])
    rows, pool = rows[:, :width], pool[:, :width]
    table, pool_table = (np.frombuffer(b["distances"], np.float64).reshape(len(i), -1)
                         for b, i in ((queries, ids), (candidates, others)))
    pool_table = np.ascontiguousarray(pool_table.T, np.float32)
    norms = (np.frombuffer(queries["values"], np.float64).reshape(len(ids), -1) ** 2).sum(1)
    found = []
    for query, row, norm, distances in zip(ids, rows, norms, table, strict=True):
        bounds = np.abs(pool_table - distances[:, None].astype(np.float32)).max(0)
        order = np.argsort(bounds, kind="stable")
        order = order[others[order] != query]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 16 * k
        while at < len(order):
            if len(best) == k:
                farthest = math.sqrt(max(norm + longest - 2 * best[-1], 0))
                if bounds[order[at]] > farthest + SLACK:
                    break
            part = order[at:at + step]
            scores = np.concatenate([best, pool[part] @ row])
            names = np.concatenate([best_ids, others[part]])
            top = np.lexsort((names, -scores))[:k]
            best, best_ids = scores[top], names[top]
            at, step = at + step, 2 * step
        found.append(pd.DataFrame({"query_id": query, "vec_id": best_ids,
                                   "score": best.astype(np.int64)}))
    return pd.concat(found)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 16) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the best inner product.

    Both have ``vec_id`` (long) and ``vector`` (array of whole numbers as
    double; sums must stay below 2**53).  A query doesn't meet the row with its
    own vec_id; equal scores go to the smaller vec_id.  Rows with a null in
    either column take no part; what a shorter vector lacks counts as 0.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    vectors, queries = (d.select("vec_id", "vector").where("vec_id is not null and vector is not null")
                        for d in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = vectors.select(F.max(square).alias("longest"), F.max(F.size("vector")).alias("w"),
                          F.count("*").alias("rows")).first()
    longest, width = size["longest"] or 0.0, size["w"] or 0
    chosen = choose_pivots(vectors, pivots)

    def block(ids: np.ndarray, rows: np.ndarray, candidates: bool) -> dict:
        return {"vec_ids": ids.astype(np.int64).tobytes(), "values": rows.tobytes(),
                "distances": pivot_distances(rows, chosen, longest, candidates).tobytes()}

    def candidate_blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), CANDIDATES):
                own = part.iloc[at:at + CANDIDATES]
                yield pd.DataFrame([block(own["vec_id"].to_numpy(), padded(list(own["vector"]), width),
                                          True)])

    def query_block(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        rows = padded(list(part["vector"]), max(map(len, part["vector"])))
        return pd.DataFrame([block(part["vec_id"].to_numpy(), rows, False) | {"queries": key[0]}])

    # every pair of a query block and a slice of the candidates is a key of its own
    blocks = max(1, math.ceil(queries.count() / QUERIES))
    slices = max(1, math.ceil(size["rows"] / (CANDIDATES * BLOCKS_A_TASK)))
    every = {name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
             for name, n in (("queries", blocks), ("slice", slices))}
    asked = (queries.withColumn("queries", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .groupBy("queries").applyInPandas(query_block, f"{BLOCK}, queries int")
             .select("queries", F.struct("vec_ids", "values", "distances").alias("asked"),
                     every["slice"]))
    pool = (vectors.mapInPandas(candidate_blocks, BLOCK)
            .select(F.struct("*").alias("pool"), every["queries"],
                    F.pmod(F.xxhash64("vec_ids"), F.lit(slices)).cast("int").alias("slice")))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for asking, candidates in zip(part["asked"], part["pool"], strict=True):
                yield best_of_block(asking, candidates, k, longest)

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (pool.join(asked, ["queries", "slice"]).select("asked", "pool")
            .mapInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
