"""The general view for every choice of channel, region and category at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.measures import DAYS_PER_MONTH, ratio_doh, report_status, zero_if_null
from tendero.operators.budget import actual_rows, budget_rows
from tendero.operators.clean import MISSING_LABELS

DIMENSIONS = ["canal", "regional", "categoria"]
# Budget compliance in percent from which the light is green or amber.
GREEN, AMBER = 100, 80
# What a pair of client and product adds up to, in the columns of ``pair_stock``.
PAIR_SUMS = ["iu", "iv", "su", "sv", "u"]


def budget_light(pct: Column) -> Column:
    return (F.when(pct >= GREEN, "Verde").when(pct >= AMBER, "Amarillo")
            .when(pct.isNotNull(), "Rojo"))


def overview_cube(pairs: DataFrame, reporting: DataFrame, budget: DataFrame, clients: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Sales, stock, days on hand and budget by channel, region and category, and all roll-ups.

    A null dimension stands for all its values.  Stock is floored at zero per
    client and product (``pairs``) before anything is summed.  Sums are taken
    once for each combination that occurs; roll-ups add those few rows up, and
    prices, days on hand and percentages are worked out from the sums.
    """
    where = F.broadcast(products.select("sku", F.upper(F.trim("categoria")).alias("categoria")))
    stock = pairs.select("cliente_id", "sku", *PAIR_SUMS).join(where, "sku", "left").select(
        "cliente_id", "categoria", *PAIR_SUMS, F.lit(0.0).alias("presupuesto"), F.lit(0).alias("lineas"))
    plan = budget_rows(budget, actual_rows(reporting)).select(
        "cliente_id", F.upper(F.trim("categoria")).alias("categoria"),
        *[F.lit(0.0).alias(c) for c in PAIR_SUMS],
        zero_if_null(F.col("valor_presupuesto")).alias("presupuesto"), F.lit(1).alias("lineas"))
    sums = [*PAIR_SUMS, "presupuesto", "lineas"]
    by_client = stock.unionByName(plan).groupBy("cliente_id", "categoria").agg(
        *[F.sum(c).alias(c) for c in sums])
    cells = (by_client.join(clients.select("cliente_id", "canal", "regional"), "cliente_id", "left")
             .groupBy(*[F.coalesce(d, F.lit(MISSING_LABELS[d])).alias(d) for d in DIMENSIONS])
             .agg(*[F.sum(c).alias(c) for c in sums]))
    total = cells.cube(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in sums])
    price = F.when(F.col("iu") > 0, F.col("iv") / F.col("iu")).otherwise(0.0)
    doh = ratio_doh(F.col("u"), F.col("su") / DAYS_PER_MONTH)
    pct = F.when(F.col("lineas") > 0, F.when(F.col("presupuesto") > 0, F.bround(
        F.col("iv") / F.col("presupuesto") * 100, 1)).otherwise(0.0))
    return total.select(
        *DIMENSIONS, F.col("iu").alias("unidades_si"), F.col("iv").alias("valor_si"),
        F.col("su").alias("unidades_so"), F.col("sv").alias("valor_so"), F.col("u").alias("stock_unidades"),
        (F.col("u") * price).alias("stock_valor"), doh.alias("doh"), report_status(doh).alias("salud"),
        F.col("presupuesto").alias("presupuesto_valor"), pct.alias("pct_presupuesto"),
        budget_light(pct).alias("semaforo"))
