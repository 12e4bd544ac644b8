"""How much each client will sell of each product, proved on the latest months.

Most pairs of client and product sell little and irregularly, so a pair's own
average is a poor forecast by itself.  It is corrected by the pair's latest months and by
the level of its client and of its product.  How much each of these counts is
learned by least squares from how well earlier months foretold later ones.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.measures import zero_if_null
from tendero.functions.text import month_start
from tendero.operators.inventory import after_opening

PAIR = ["cliente_id", "sku"]
SIGNALS = ["promedio", "reciente", "nivel_cliente", "nivel_producto", "uno"]
# Before anything is learned, the forecast is the pair's average.
PRIOR = np.array([1.0, 0.0, 0.0, 0.0, 0.0])
# Pairs that the prior weighs as much as, so that few pairs don't overturn it.
PRIOR_PAIRS = 20
TEST_MONTHS, HORIZON = 3, 6


def monthly_sellout(reporting: DataFrame) -> DataFrame:
    """Units sold per client, product and month."""
    rows = reporting.where((F.col("flujo") == "Sell-Out") & after_opening())
    return rows.groupBy(*PAIR, month_start(F.col("fecha_factura")).alias("mes")).agg(
        zero_if_null(F.sum("unidades_vendidas")).alias("u"))


def shifted(month: dt.date, by: int) -> dt.date:
    """The first day of the month ``by`` months later."""
    years, index = divmod(month.year * 12 + month.month - 1 + by, 12)
    return dt.date(years, index + 1, 1)


def signals(monthly: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """What the months ``first`` to ``end`` say about each pair that has rows in them."""
    months = (end.year - first.year) * 12 + end.month - first.month + 1
    recent = F.col("mes") > F.lit(shifted(end, -TEST_MONTHS))
    pairs = monthly.where(F.col("mes") <= F.lit(end)).groupBy(*PAIR).agg(
        (F.sum("u") / months).alias("promedio"),
        (F.sum(F.when(recent, F.col("u")).otherwise(0.0)) / TEST_MONTHS).alias("reciente"))
    for key, level in (("cliente_id", "nivel_cliente"), ("sku", "nivel_producto")):
        pairs = pairs.join(pairs.groupBy(key).agg(F.avg("reciente").alias(level)), key)
    return pairs.withColumn("uno", F.lit(1.0))


def learned_weights(monthly: DataFrame, first: dt.date, end: dt.date) -> np.ndarray:
    """Weights with which the signals of earlier months best foretell the last three up to ``end``.

    Spark sums the products of the signals; only those few sums are fetched.
    """
    before = shifted(end, -TEST_MONTHS)
    if before < first:
        return PRIOR
    later = monthly.where((F.col("mes") > F.lit(before)) & (F.col("mes") <= F.lit(end))).groupBy(*PAIR).agg(
        (F.sum("u") / TEST_MONTHS).alias("vendido"))
    known = signals(monthly, first, before).join(later, PAIR, "left").withColumn(
        "vendido", zero_if_null(F.col("vendido")))
    names = [*SIGNALS, "vendido"]
    sums = known.agg(*[zero_if_null(F.sum(F.col(a) * F.col(b))) for a in SIGNALS for b in names]).first()
    table = np.array(sums).reshape(len(SIGNALS), len(names))
    moments, target = table[:, :-1], table[:, -1]
    pairs = max(moments[-1, -1], 1.0)
    pull = np.diag(PRIOR_PAIRS * np.maximum(moments.diagonal() / pairs, 1e-9))
    return PRIOR + np.linalg.solve(moments + pull, target - moments @ PRIOR)


def sellout_forecast(monthly: DataFrame) -> DataFrame:
    """Six months' forecast for every pair (``pronostico``), and one for the latest three (``prueba``).

    ``monthly`` is :func:`monthly_sellout`, stored.  The test forecast is made only
    from the months before the test and stands beside what was sold (``real``).
    A pair's forecast is the same for every month of a horizon: one year of
    sales says nothing about seasons.
    """
    nothing_sold = dt.date(1970, 1, 1)
    start, last = (month or nothing_sold for month in monthly.agg(F.min("mes"), F.max("mes")).first())

    def ahead(end: dt.date, months: int, kind: str) -> DataFrame:
        weights = learned_weights(monthly, start, end)
        level: Column = sum((F.col(s) * float(w) for s, w in zip(SIGNALS, weights, strict=True)), F.lit(0.0))
        dates = F.array(*[F.lit(shifted(end, k)) for k in range(1, months + 1)])
        return signals(monthly, start, end).select(
            *PAIR, F.explode(dates).alias("mes"), F.lit(kind).alias("tipo"),
            F.greatest(level, F.lit(0.0)).alias("pronostico"))

    tested = ahead(shifted(last, -TEST_MONTHS), TEST_MONTHS, "prueba").join(
        monthly.withColumnRenamed("u", "real"), [*PAIR, "mes"], "left").withColumn(
        "real", zero_if_null(F.col("real")))
    coming = ahead(last, HORIZON, "pronostico").withColumn("real", F.lit(None).cast("double"))
    return tested.unionByName(coming).select(*PAIR, "mes", "tipo", "pronostico", "real")
