"""Exact order statistics of large columns without gathering them in one task.

``percentile`` keeps every value of a group in memory.  Here each distinct
value is counted first, so that frequent values collapse to one row.  Every
wanted position then has a span of values that holds it, at first the whole
column.  A pass over the counts cuts each span into equal buckets and keeps the
one with the position in it.  Once a span has few distinct values, they are put
in order.  No task ever orders more than ``ORDERED`` values, whatever the size of
the column and however its values lie.

The result is exact, with linear interpolation between order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.session import materialise

BUCKETS = 1024
ORDERED = 10_000


def _within(counts: DataFrame, spans: DataFrame, keys: list[str]) -> DataFrame:
    """The counted values (v, c) of every span; there are a few spans for each group."""
    return counts.join(F.broadcast(spans), keys).where(F.col("v").between(F.col("lo"), F.col("hi")))


def _narrowed(counts: DataFrame, spans: DataFrame, keys: list[str]) -> DataFrame:
    """Each span cut down to the bucket that holds its position."""
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    # the ends go to different buckets even where their distance is too large to compute
    share = F.nanvl((v - lo) / (hi - lo), F.lit(0.5))
    bucket = (F.when(v == lo, 0).when(v == hi, BUCKETS - 1)
              .otherwise(F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1))).cast("int"))
    place = [*keys, "idx"]
    parts = (_within(counts, spans, keys).groupBy(*place, "below", bucket.alias("bucket"))
             .agg(F.sum("c").alias("c"), F.count("*").alias("values"), F.min("v").alias("lo"),
                  F.max("v").alias("hi")))
    earlier = Window.partitionBy(*place).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("below", F.col("below") + F.coalesce(F.sum("c").over(earlier), F.lit(0)))
    return parts.where((F.col("idx") >= F.col("below")) & (F.col("idx") < F.col("below") + F.col("c"))
                       ).select(*place, "lo", "hi", "below", "values")


def order_statistics(counts: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """``v``, the value at the 0-based position ``idx`` of its group, for every row of ``places``.

    ``counts`` has the distinct values ``v`` of each group and how often they
    occur, ``c``; it is read once for each pass and should be stored.
    """
    whole = counts.groupBy(*keys).agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                      F.lit(0).cast("long").alias("below"), F.count("*").alias("values"))
    spans = materialise(places.select(*keys, "idx").distinct().join(whole, keys), "spans")
    wide = F.col("values") > ORDERED
    while not spans.where(wide).isEmpty():
        spans = materialise(spans.where(~wide).unionByName(_narrowed(counts, spans.where(wide), keys)),
                            "spans")
    so_far = Window.partitionBy(*keys, "idx").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = _within(counts, spans, keys).withColumn("end", F.col("below") + F.sum("c").over(so_far))
    return ranked.where((F.col("idx") < F.col("end")) & (F.col("idx") >= F.col("end") - F.col("c"))
                        ).select(*keys, "idx", "v")


def quantiles_of_counts(counts: DataFrame, keys: list[str], probs: dict[str, float]) -> DataFrame:
    """One row per group with a column per named probability.

    ``counts`` is as for :func:`order_statistics`.
    """
    # wanted 0-based positions: floor and ceil of p * (n - 1)
    wanted = counts.groupBy(*keys).agg(F.sum("c").alias("n")).select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), (F.lit(p) * (F.col("n") - 1)).alias("pos"))
        for name, p in probs.items()])).alias("t")).select(*keys, "t.*")
    places = wanted.select(*keys, "name", "pos",
                           F.explode(F.array(F.floor("pos"), F.ceil("pos"))).alias("idx"))
    ends = places.join(order_statistics(counts, places, keys), [*keys, "idx"]).groupBy(
        *keys, "name", "pos").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    part = F.col("pos") - F.floor("pos")
    return ends.groupBy(*keys).pivot("name", list(probs)).agg(
        F.first(F.when(part == 0, F.col("lo")).otherwise(F.col("lo") + part * (F.col("hi") - F.col("lo")))))


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """One row per group with a column per named probability (null without values)."""
    counts = materialise(df.where(F.col(value).isNotNull() & ~F.isnan(value))
                         .groupBy(*keys, F.col(value).cast("double").alias("v"))
                         .agg(F.count("*").alias("c")), "counts")
    return df.select(*keys).distinct().join(quantiles_of_counts(counts, keys, probs), keys, "left")
