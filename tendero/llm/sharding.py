"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.ordering import with_positions
from tendero.session import materialise


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into ``shards`` contiguous runs of doc_id.

    A document's size is its UTF-8 length plus 1 for the separator, so a null
    text counts 1.  The running size over the whole table is cut at equal
    targets and a document belongs to the shard that holds its middle byte:
    shard sizes differ by at most one document's size.

    Returns ``doc_id``, ``size``, ``text_crc32`` (null text: that of an empty
    one), ``shard`` and ``slot``, the document's place in its shard from 0.
    Rows without a doc_id come first; repeated rows are all kept; an empty
    table gives an empty result.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = materialise(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32")), "sizes")
    placed = with_positions(sizes, [F.col("doc_id")], "size")
    middle = 2 * F.col("before") + F.col("size")
    placed = placed.withColumn("shard", F.floor(middle / (2 * F.col("total")) * shards).cast("int"))
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))
