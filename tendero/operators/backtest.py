"""The market forecast held against what happened.

Every month of every segment has its own forecast: the one that would have
been issued when the panel ended there.  Refitting the model for each would read
every earlier month again.  The model is least squares, though, which needs only
sums of products of volumes and lags; running sums over the months give the
fit of every month in one pass over the segment.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.operators.market import (FORECAST_OFFSET_DAYS, HORIZON, LAGS, market_forecast,
                                      segment_history)

SEGMENT = ["canal", "categoria"]
# Below this share of the largest possible determinant the lags hardly differ from each other;
# sums of squares then lose too many digits, and the month is fitted from its own rows.
LEAST_SPREAD = 1e-6


def _determinant(m: list[list[Column]]) -> Column:
    return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
            - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
            + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))


def running_fits(history: DataFrame) -> DataFrame:
    """For each month of a segment, the three-lag model of all months up to it.

    ``history`` is a :func:`segment_history`.  Returns the segment, ``mes``, ``n_meses`` (its
    number), ``n`` (rows fitted), ``base`` (the segment's first volume, from
    which all others are counted), ``lag_1`` to ``lag_3``, the coefficients
    ``b1`` to ``b3``, ``intercepto`` and ``spread``: how far the lags are from
    being collinear, 0 to 1 or null.
    """
    months = Window.partitionBy(*SEGMENT).orderBy("mes")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lags = [f"lag_{k}" for k in range(1, LAGS + 1)]
    terms = [*lags, "y"]
    rows = history.select(*SEGMENT, "mes", F.row_number().over(months).alias("n_meses"),
                          F.first("volumen").over(so_far).alias("base"), F.col("volumen").alias("v"),
                          *[F.lag("volumen", k).over(months).alias(f"lag_{k}")
                            for k in range(1, LAGS + 1)])
    whole = F.col(lags[-1]).isNotNull()
    rows = rows.select(*SEGMENT, "mes", "n_meses", "base",
                       *[F.when(whole, F.col(c) - F.col("base")).alias(n)
                         for c, n in zip([*lags, "v"], terms, strict=True)])
    pairs = list(combinations_with_replacement(terms, 2))
    rows = rows.select("*", F.count("y").over(so_far).alias("n"),
                       *[F.sum(t).over(so_far).alias(f"s_{t}") for t in terms],
                       *[F.sum(F.col(a) * F.col(b)).over(so_far).alias(f"s_{a}_{b}") for a, b in pairs])
    centred = {(a, b): F.col(f"s_{a}_{b}") - F.col(f"s_{a}") * F.col(f"s_{b}") / F.col("n")
               for a, b in pairs}
    rows = rows.where(F.col("n") > LAGS).select(
        *SEGMENT, "mes", "n_meses", "n", "base", *lags, *[f"s_{t}" for t in terms],
        *[c.alias(f"c_{a}_{b}") for (a, b), c in centred.items()])

    def matrix(replaced: int | None = None) -> list[list[Column]]:
        return [[F.col(f"c_{lags[i]}_y") if j == replaced else F.col("c_{}_{}".format(
            *sorted((lags[i], lags[j])))) for j in range(LAGS)] for i in range(LAGS)]

    largest = F.col("c_lag_1_lag_1") * F.col("c_lag_2_lag_2") * F.col("c_lag_3_lag_3")
    whole = _determinant(matrix())
    rows = rows.select("*", F.when(largest > 0, whole / largest).alias("spread"),
                       *[F.when(whole != 0, _determinant(matrix(k)) / whole).alias(f"b{k + 1}")
                         for k in range(LAGS)])
    slope = sum((F.col(f"b{k}") * F.col(f"s_lag_{k}") for k in range(1, LAGS + 1)), F.lit(0.0))
    return rows.select(*SEGMENT, "mes", "n_meses", "n", "base", *lags, "b1", "b2", "b3", "spread",
                       ((F.col("s_y") - slope) / F.col("n")).alias("intercepto"))


def forecasts_of_every_month(history: DataFrame, min_months: int) -> DataFrame:
    """The market forecast as issued at each month from the ``min_months``-th on, by segment."""
    fits = running_fits(history).where(F.col("n_meses") >= min_months)
    usable = F.coalesce(F.col("spread") > LEAST_SPREAD, F.lit(False))
    lags, steps = [F.col(f"lag_{k}") for k in range(1, LAGS + 1)], []
    rows = fits.where(usable)
    for step in range(1, HORIZON + 1):
        name = f"p{step}"
        rows = rows.withColumn(name, F.col("intercepto") + F.col("b1") * lags[0]
                               + F.col("b2") * lags[1] + F.col("b3") * lags[2])
        lags = [F.col(name), *lags[:-1]]
        first = F.last_day(F.date_add("mes", FORECAST_OFFSET_DAYS))
        steps.append(F.struct(F.lit(step).alias("paso"),
                              F.last_day(F.add_months(first, step - 1)).alias("fecha"),
                              F.greatest(F.lit(0.0), F.col("base") + F.col(name)).alias("pronostico")))
    issued = (rows.select(*SEGMENT, F.col("mes").alias("mes_origen"), F.explode(F.array(*steps)).alias("p"))
              .select(*SEGMENT, "mes_origen", "p.*"))
    collinear = fits.where(~usable).select(*SEGMENT, F.col("mes").cast("string").alias("mes_origen"))
    known = history.join(collinear, SEGMENT).where(F.col("mes") <= F.col("mes_origen").cast("date"))
    return issued.unionByName(market_forecast(known, [*SEGMENT, "mes_origen"]).select(
        *SEGMENT, F.col("mes_origen").cast("date").alias("mes_origen"), "paso", "fecha",
        F.col("mercado").alias("pronostico")))


def forecast_backtest(panel: DataFrame, min_months: int = 24) -> DataFrame:
    """Each past forecast of a segment beside the volume of the month that it was for.

    Forecasts for months that the panel doesn't hold are left out.
    ``error_pct`` is null where nothing was sold.
    """
    real = panel.groupBy(*SEGMENT, F.last_day("mes").alias("fecha")).agg(
        F.coalesce(F.sum("ventas_mercado_volumen"), F.lit(0.0)).alias("real"))
    error = (F.col("pronostico") - F.col("real")) / F.col("real") * 100
    return (forecasts_of_every_month(segment_history(panel), min_months)
            .join(real, [*SEGMENT, "fecha"])
            .select(*SEGMENT, "mes_origen", "paso", "fecha", "pronostico", "real",
                    F.when(F.col("real") != 0, F.bround(error, 2)).alias("error_pct")))
