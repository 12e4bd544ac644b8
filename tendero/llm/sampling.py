"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document falls into, by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def bounded_sample(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all if there are fewer.

    A row is chosen by a hash of its doc_id, so the choice needs no shuffle of
    texts and repeats exactly.  There is one count per label on the driver.
    """
    sizes = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col(label) == value, min(1.0, per_label / size)).otherwise(share)
    return labelled.where(draw < share)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of a bounded sample of the labelled documents.

    The sample is drawn from ``labels`` (doc_id, label) alone; its few rows go
    to where the texts are.  Rows without a text, label or id are left out.
    """
    chosen = bounded_sample(labels.select("doc_id", label).where(F.col(label).isNotNull()),
                            label, per_label)
    return docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen), "doc_id")  # at most about per_label rows for each label
