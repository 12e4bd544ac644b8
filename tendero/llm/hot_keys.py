"""Joins and look-ups that hold when one key has a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it has more than this part of all rows, so there are fewer than PARTS hot keys.
PARTS = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row for each ``key``.

    Hot keys are looked up where their rows are, in a broadcast of fewer than
    ``PARTS`` rows; all others by an ordinary join.  ``how`` is inner or left; a
    null key finds nothing.  Both inputs are read twice and should be stored.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    limit = rows.count() / PARTS
    hot = [r[0] for r in counts.where(F.col("count") > limit).select(key).collect()] if limit > 1 else []
    if not hot and how == "inner":
        return rows.join(table, key)
    is_hot = F.col(key).isNull() | F.col(key).isin(hot)  # null keys need no shuffle either
    return (rows.where(is_hot).join(F.broadcast(table.where(F.col(key).isin(hot))), key, how)
            .unionByName(rows.where(~is_hot).join(table, key, how)))
