"""Connected components of a large graph as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.hot_keys import look_up
from tendero.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (a, b); root is the smallest node.

    Nodes may be of any type that has an order.  Large-star and small-star steps
    alternate: each node tells its larger, then its smaller neighbours about the
    smallest node it knows.  The links of a node with very many neighbours
    stay where they are and look it up there, so no neighbourhood meets in one
    task.  The number of rounds grows with the logarithm of the longest chain.
    Each round is written, so a lost executor costs one round.
    """
    edges = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("least", "a").alias("least"))
        large = materialise(look_up(both.where("b > a"), least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        small = (look_up(large, large.groupBy("a").agg(F.min("b").alias("least")), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                         .alias("e")).select("e.*").where("a <> b").distinct())
        edges = materialise(small, "links")
        # an unordered checksum: the same edges twice in a row mean that nothing moves any more
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(edges.select("b", "b")).distinct())
