"""Sell-in / sell-out commercial analytics on Spark.

The package turns raw supplier sales files (several layouts), client and
product masters, an opening stock count, a budget and a market panel into a
clean layer, and answers the reporting questions of a commercial team on top
of it: running inventory never below zero, days on hand and supply risk,
budget compliance, portfolio mix, rankings, market share and an
autoregressive market forecast.

Every operator is a function from DataFrames to a DataFrame built from
Spark SQL expressions, joins, aggregates and windows; nothing passes through
the Spark driver.  The user-facing entry points live in :mod:`tendero.api`.
"""

__all__ = ["api"]
