"""Clients reached and typical line size of a product over any range of months.

Distinct clients and medians don't add up over months, so neither can be read
off monthly figures.  Sketches can be merged: each month keeps one for its
clients and one for its line sizes, of a few kilobytes however many sales it
had, and a range of months is answered from those alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.operators.inventory import after_opening

# Logarithm of the clients a sketch holds: counts are exact up to 8,192, then within 1.1 % (one deviation).
CLIENTS_LOG2 = 13
# Accuracy of the line sizes: ranks are within 0.7 % of all lines at 99 % confidence.
SIZES_K = 400


def monthly_summaries(sellout: DataFrame) -> DataFrame:
    """One row per product and month: number of lines, sketch of clients, sketch of units a line."""
    rows = sellout.where(F.col("cliente_id").isNotNull() & after_opening())
    return rows.groupBy("sku", "mes").agg(
        F.count("*").alias("lineas"),
        F.theta_sketch_agg("cliente_id", CLIENTS_LOG2).alias("clientes"),
        F.kll_sketch_agg_double("unidades_vendidas", SIZES_K).alias("unidades"))


def reach_any_period(summaries: DataFrame) -> DataFrame:
    """Lines, clients and median units a line per product, for every range of months with sales.

    Ranges that hold the same months of a product share one merge: it is made
    for the months in which the product sold, then given to every range around them.
    """
    months = summaries.agg(F.collect_set("mes")).scalar()
    by_month = Window.partitionBy("sku").orderBy("mes")
    sold = summaries.select(
        "*", F.lag("mes").over(by_month).alias("anterior"), F.lead("mes").over(by_month).alias("siguiente"),
        F.collect_list("mes").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("inicios"))
    growing = (Window.partitionBy("sku", "inicio").orderBy("mes")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    units = F.kll_merge_agg_double("unidades").over(growing)
    merged = sold.select("*", F.explode("inicios").alias("inicio")).select(
        "sku", "inicio", "mes", "siguiente", F.sum("lineas").over(growing).alias("lineas"),
        F.theta_sketch_estimate(F.theta_union_agg("clientes", CLIENTS_LOG2).over(growing)).alias("clientes"),
        F.when(F.kll_sketch_get_n_double(units) > 0,
               F.kll_sketch_get_quantile_double(units, F.lit(0.5))).alias("mediana"),
        F.first("anterior").over(growing).alias("anterior"))
    after, before = F.col("anterior"), F.col("siguiente")
    return (merged.select("*", F.explode(months).alias("desde"))
            .where((F.col("desde") <= F.col("inicio")) & (after.isNull() | (F.col("desde") > after)))
            .select("*", F.explode(months).alias("hasta"))
            .where((F.col("hasta") >= F.col("mes")) & (before.isNull() | (F.col("hasta") < before)))
            .select("sku", "desde", "hasta", "lineas", "clientes", "mediana"))
