"""The next supply round: move over-stock to clients that run short, deliver the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.measures import DAYS_PER_MONTH, zero_if_null
from tendero.operators.clean import MISSING_LABELS

PAIR = ["cliente_id", "sku"]
# Days of sales that a client should hold.
TARGET_DAYS = 7


def needs_and_surplus(summary: DataFrame, held: DataFrame) -> DataFrame:
    """Units that each client and product lacks (``falta``) or can give away (``sobra``).

    Who holds less than one day's sales of the latest month is filled up to
    the target.  Clients that never reported sell-out give nothing away: their
    books only show what they bought.
    """
    latest = summary.agg(F.max("mes")).scalar()
    sold = summary.where(F.col("mes") == latest).select(*PAIR, F.col("unidades_sell_out").alias("v"))
    reporting = summary.where("unidades_sell_out != 0").select("cliente_id", F.lit(True).alias("reporta")).distinct()
    stock, monthly = zero_if_null(F.col("unidades_inventario")), F.greatest(zero_if_null(F.col("v")), F.lit(0.0))
    target = monthly * TARGET_DAYS / DAYS_PER_MONTH
    return (held.select(*PAIR, "unidades_inventario").join(sold, PAIR, "full")
            .join(reporting, "cliente_id", "left")
            .select(*PAIR,
                    F.when(stock < monthly / DAYS_PER_MONTH, F.ceil(target - stock)).alias("falta"),
                    F.when(F.col("reporta") & (stock > target), F.floor(stock - target)).alias("sobra")))


def supply_plan(summary: DataFrame, held: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Who sends how many units of a product to whom; ``origen`` null is a new delivery.

    ``held`` is what each client holds at the end of the latest month.  Per
    product and region, all surplus units are laid end to end, the largest
    surplus first, and so are all needed units; units at the same place go
    together.  Every end of a surplus or need cuts that line, and each piece
    between two cuts has one giver and one taker, so no pairs are tried out.
    """
    group = ["sku", "regional"]
    regional = F.coalesce("regional", F.lit(MISSING_LABELS["regional"])).alias("regional")
    sides = (needs_and_surplus(summary, held).join(clients.select("cliente_id", "regional"), "cliente_id", "left")
             .select("sku", regional, "cliente_id", F.col("falta").isNotNull().alias("pide"),
                     F.coalesce("falta", "sobra").alias("unidades"))
             .where(F.col("unidades") > 0))
    in_line = (Window.partitionBy(*group, "pide").orderBy(F.desc("unidades"), "cliente_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cuts = (sides.withColumn("hasta", F.sum("unidades").over(in_line)).groupBy(*group, "hasta")
            .agg(F.max(F.when(~F.col("pide"), F.col("cliente_id"))).alias("origen"),
                 F.max(F.when(F.col("pide"), F.col("cliente_id"))).alias("destino")))
    # from the far end back, the last client seen is the one whose units reach up to here
    back = Window.partitionBy(*group).orderBy(F.desc("hasta"))
    pieces = cuts.select(*group, *[F.last(side, ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(side)
        for side in ("origen", "destino")],
        (F.col("hasta") - F.coalesce(F.lead("hasta").over(back), F.lit(0))).alias("unidades"))
    return (pieces.where(F.col("destino").isNotNull())
            .join(F.broadcast(products.select("sku", "peso_kg")), "sku", "left")
            .select(*group, "origen", "destino", "unidades",
                    (F.col("unidades") * F.col("peso_kg")).alias("kilos")))
