"""Near-duplicates by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint has 64 bits.  If two fingerprints differ in at most r bits and
the bits are dealt into parts with thresholds t1, t2, ... where the sum of all
(t + 1) is r + 1, then in some part they differ in at most t bits.  Bits that
agree together are put into the same part, and the thresholds may differ:
they are chosen so that the estimated number of probes and candidates is
smallest.  Every part is then probed by equality joins and every candidate
verified, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.components import connected_components
from tendero.llm.workers import release_memory
from tendero.session import materialise

BITS = 64
SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# More fingerprints than this with one key are compared block by block.
CROWD = 2048


def fingerprint(text: str, words_each: int) -> int:
    """Signed 64-bit SimHash of ``text``: a bit is set if over half the shingle hashes have it."""
    import xxhash

    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(words_each)), strict=False))
                if len(words) >= words_each else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 20):
        bits = np.unpackbits(hashes[at:at + (1 << 20)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id`` and ``print`` of every row of ``docs`` (doc_id, text)."""
    @F.pandas_udf("long")
    def simhash(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(t, words_each) for t in texts], dtype="int64")
        release_memory()

    return docs.select("doc_id", simhash(F.coalesce("text", F.lit(""))).alias("print"))


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, both = 0, np.zeros((BITS, BITS))
        for part in parts:
            bits = np.unpackbits(part["print"].to_numpy("<i8").view(np.uint8), bitorder="little")
            rows = bits.reshape(-1, BITS).astype(np.float32)
            both += rows.T @ rows
            total += len(rows)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1),
                            "n": np.append(both.ravel(), total).astype(np.int64)})

    cells = (prints.select("print").mapInPandas(count, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas().sort_values("cell"))
    if cells.empty:
        return 0, np.zeros((BITS, BITS))
    counts = cells["n"].to_numpy(float)
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


@dataclass
class Part:
    """Bits that are probed together, allowing for ``threshold`` different ones."""

    bits: list[int]
    threshold: int

    def mask(self) -> int:
        return signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """What to change in a fingerprint's part to reach all others within the threshold."""
        return [signed(sum(1 << b for b in chosen)) for n in range(self.threshold + 1)
                for chosen in combinations(self.bits, n)]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def correlated_groups(both: np.ndarray, total: int, groups: int) -> list[list[int]]:
    """Deal the bits into equal groups, each grown by the bit most correlated with it."""
    share = both / max(1, total)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    tie = np.abs((share - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(tie, 0)
    free, dealt = set(range(BITS)), []
    for left in range(groups, 0, -1):
        size = math.ceil(len(free) / left)
        group = [max(free, key=lambda b: tie[b, sorted(free)].sum())]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: tie[b, group].sum()))
            free.discard(group[-1])
        dealt.append(sorted(group))
    return dealt


def estimated_costs(bits: list[int], mean: np.ndarray, total: int, most: int) -> list[float]:
    """Probes plus expected candidate pairs of a part, for each threshold from 0 to ``most``."""
    chance = np.array([1.0])  # of 0, 1, ... different bits between two fingerprints
    for b in bits:
        differ = 2 * mean[b] * (1 - mean[b])
        chance = np.convolve(chance, [1 - differ, differ])
    probes = np.cumsum([math.comb(len(bits), n) for n in range(most + 1)])
    pairs = np.cumsum(chance)[:most + 1]
    pairs = np.append(pairs, [1.0] * (most + 1 - len(pairs)))
    return [total * probes[t] + total * total / 2 * pairs[t] for t in range(most + 1)]


def plan_parts(total: int, both: np.ndarray, most_bits: int) -> list[Part]:
    """The cheapest parts and thresholds for ``most_bits`` different bits.

    For each number of parts, dynamic programming gives every part a threshold
    of -1 (not probed) or more so that all (threshold + 1) add up to
    ``most_bits`` + 1 at the lowest estimated cost.
    """
    mean, best = np.diag(both) / max(1, total), None
    for number in range(1, most_bits + 2):
        groups = correlated_groups(both, total, number)
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            costs = [0.0, *estimated_costs(bits, mean, max(total, 1), most_bits)]
            longer: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in plans.items():
                for more in range(most_bits + 2 - spent):
                    option = (cost + costs[more], [*chosen, more - 1])
                    if spent + more not in longer or option < longer[spent + more]:
                        longer[spent + more] = option
            plans = longer
        cost, thresholds = plans[most_bits + 1]
        if best is None or cost < best[0]:
            best = (cost, [Part(b, t) for b, t in zip(groups, thresholds, strict=True) if t >= 0])
    return best[1]


def spanning_links(a: np.ndarray, b: np.ndarray, most_bits: int) -> pd.DataFrame:
    """Links that connect whatever close pairs between ``a`` and ``b`` connect, one per merge.

    Pairs are compared in full, but a group of n fingerprints gives n - 1 links.
    """
    names, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[:len(a)], place[len(a):]
    parent, links = np.arange(len(names)), []
    for value, own in zip(a, left, strict=True):
        close = right[np.bitwise_count((b ^ value).view(np.uint64)) <= most_bits]
        new = close[parent[close] != parent[own]]
        for other in new:
            if parent[other] != parent[own]:
                parent[parent == parent[other]] = parent[own]
                links.append((names[own], names[other]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def keys(prints: DataFrame, name: str, parts: list[Part], flips: bool) -> DataFrame:
    """Each of ``prints`` as ``name`` with its ``key`` in every part, or all keys within reach."""
    options = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(part.mask()).alias("mask"),
                                 F.lit(flip).alias("flip"))
                        for i, part in enumerate(parts) for flip in (part.flips() if flips else [0])])
    return (prints.select(F.col("print").alias(name), F.explode(options).alias("o"))
            .select(name, "o.part", F.col(name).bitwiseAND(F.col("o.mask"))
                    .bitwiseXOR(F.col("o.flip")).alias("key")))


def close_links(prints: DataFrame, parts: list[Part], most_bits: int,
                crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints`` within ``most_bits`` of each other.

    Probes meet indexed fingerprints on equal keys and are verified in the join.
    A key that more than ``crowd`` indexed fingerprints share is left out there:
    its rows are dealt into blocks, every pair of blocks is compared by itself,
    and only links that connect something new come out.
    """
    probes, indexed = keys(prints, "a", parts, True), keys(prints, "b", parts, False)
    crowded = materialise(indexed.groupBy("part", "key").count().where(F.col("count") > crowd)
                          .select("part", "key"), "crowded")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    if crowded.isEmpty():
        return probes.join(indexed, ["part", "key"]).where((F.col("a") < F.col("b")) & close).select(
            "a", "b")
    links = (probes.join(indexed.join(crowded, ["part", "key"], "left_anti"), ["part", "key"])
             .where((F.col("a") < F.col("b")) & close).select("a", "b"))
    met = materialise(probes.join(crowded, ["part", "key"], "left_semi"), "met")
    blocks = met.groupBy("part", "key").agg(F.ceil(F.count("*") / crowd).cast("int").alias("blocks"))

    def dealt(rows: DataFrame, name: str, own: str, other: str) -> DataFrame:
        return (rows.join(blocks, ["part", "key"])
                .select("part", "key", F.col(name).alias("print"), F.lit(name).alias("side"),
                        F.pmod(F.xxhash64(name), "blocks").cast("int").alias(own),
                        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(other)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values, first = rows["print"].to_numpy(np.int64), (rows["side"] == "a").to_numpy()
        return spanning_links(values[first], values[~first], most_bits)

    return links.union(dealt(met, "a", "i", "j").unionByName(dealt(indexed, "b", "j", "i"))
                       .groupBy("part", "key", "i", "j").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words_each: int, most_bits: int) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked, directly or over others.

    Words are runs without ASCII white space, with A-Z in lower case; shingles
    are ``words_each`` of them, or the whole text if it has fewer.  Two
    fingerprints are linked if at most ``most_bits`` bits differ.  Returns
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id of the group.  A text without words, or null, has
    fingerprint 0 and is linked like any other.  Repeated rows are all
    returned; a group in which no row has a doc_id has a null component_id.
    """
    prints = materialise(fingerprints(docs, words_each), "prints")
    distinct = materialise(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct")
    total, both = bit_counts(distinct)
    links = close_links(distinct.select("print"), plan_parts(total, both, most_bits), most_bits)
    roots = connected_components(links).withColumnsRenamed({"node": "print"})
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(grouped.join(named, "root").select("print", "component_id"), "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    "component_id"))


def one_per_group(docs: DataFrame, words_each: int, most_bits: int) -> DataFrame:
    """``docs`` without those that are near-duplicates of a document with a smaller doc_id.

    Rows without a doc_id stay, as nothing can name them; rows that share the
    doc_id that stays all stay.  All columns are kept.
    """
    copies = near_duplicates(docs.select("doc_id", "text"), words_each, most_bits).where(
        F.col("doc_id") != F.col("component_id"))
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
