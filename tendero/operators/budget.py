"""Budget reports: compliance, contribution to target, monthly comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.measures import zero_if_null
from tendero.operators.inventory import after_opening

MISSING_CHANNEL = "Sin Canal"


def actual_rows(reporting: DataFrame) -> DataFrame:
    """Sell-in reporting rows from the first month of the year on."""
    return reporting.where((F.col("flujo") == "Sell-In") & after_opening())


def budget_rows(budget: DataFrame, actual: DataFrame) -> DataFrame:
    """Budget rows of the months that have actual sell-in."""
    months = actual.select(F.trunc("fecha_factura", "MM").alias("mes")).distinct()
    return budget.join(months, "mes", "left_semi")


def _pct(num: Column, den: Column, scale: int) -> Column:
    return F.when(den > 0, F.bround(num / den * 100, scale))


def budget_compliance(reporting: DataFrame, budget: DataFrame,
                      months_of: DataFrame | None = None) -> DataFrame:
    """Sell-in value and kilos as a percentage of the budget (one row).

    The budget counts in months with sell-in among ``months_of``, by default ``reporting``.
    """
    actual = actual_rows(reporting)
    real = actual.agg(zero_if_null(F.sum("valor_venta")).alias("real_valor"),
                      zero_if_null(F.sum("kilos_vendidos_calculados")).alias("real_kilos"))
    months = actual if months_of is None else actual_rows(months_of)
    plan = budget_rows(budget, months).agg(
        F.sum("valor_presupuesto").alias("presupuesto_valor"),
        F.sum("kilos_presupuesto").alias("presupuesto_kilos"),
        F.count("*").alias("n"))
    pv, pk = plan.select("presupuesto_valor").scalar(), plan.select("presupuesto_kilos").scalar()
    n = plan.select("n").scalar()

    def pct(num: Column, den: Column) -> Column:
        return F.when(n == 0, F.lit(None)).when(zero_if_null(den) > 0,
                                                F.bround(num / den * 100, 1)).otherwise(0.0)

    return real.select("real_valor", pv.alias("presupuesto_valor"),
                       pct(F.col("real_valor"), pv).alias("pct_valor"),
                       "real_kilos", pk.alias("presupuesto_kilos"),
                       pct(F.col("real_kilos"), pk).alias("pct_kilos"))


def budget_contribution(reporting: DataFrame, budget: DataFrame,
                        months_of: DataFrame | None = None) -> DataFrame:
    """Actual and budget per category as percentages of the total budget.

    ``months_of`` is as in :func:`budget_compliance`.
    """
    actual = actual_rows(reporting)
    plan = budget_rows(budget, actual if months_of is None else actual_rows(months_of))
    total_v = plan.agg(F.sum("valor_presupuesto")).scalar()
    total_k = plan.agg(F.sum("kilos_presupuesto")).scalar()
    real = actual.groupBy("categoria").agg(
        zero_if_null(F.sum("valor_venta")).alias("real_valor"),
        zero_if_null(F.sum("kilos_vendidos_calculados")).alias("real_kilos"))
    per_cat = plan.groupBy(F.upper("categoria").alias("cat_key")).agg(
        F.sum("valor_presupuesto").alias("ppto_valor"),
        F.sum("kilos_presupuesto").alias("ppto_kilos"))
    return (real.join(per_cat, F.upper(real.categoria) == per_cat.cat_key, "left")
            .select("categoria", "real_valor",
                    _pct(F.col("real_valor"), total_v, 2).alias("pct_meta"),
                    zero_if_null(F.col("ppto_valor")).alias("ppto_valor"),
                    _pct(zero_if_null(F.col("ppto_valor")), total_v, 2).alias("ppto_pct"),
                    "real_kilos",
                    _pct(F.col("real_kilos"), total_k, 2).alias("pct_meta_kilos"),
                    zero_if_null(F.col("ppto_kilos")).alias("ppto_kilos"),
                    _pct(zero_if_null(F.col("ppto_kilos")), total_k, 2).alias("ppto_pct_kilos")))


def budget_compliance_by_channel(reporting: DataFrame, budget: DataFrame,
                                 clients: DataFrame) -> DataFrame:
    """Sell-in value against budgeted value per channel of the client."""
    actual = actual_rows(reporting)
    plan = budget_rows(budget, actual)
    channel = clients.select("cliente_id", "canal")
    canal = F.coalesce(F.col("canal"), F.lit(MISSING_CHANNEL))
    a = (actual.select("cliente_id", "valor_venta").join(channel, "cliente_id", "left")
         .select(canal.alias("canal"), F.col("valor_venta").alias("r"),
                 F.lit(None).cast("double").alias("b")))
    b = (plan.select("cliente_id", "valor_presupuesto").join(channel, "cliente_id", "left")
         .select(canal.alias("canal"), F.lit(None).cast("double").alias("r"),
                 F.col("valor_presupuesto").alias("b")))
    t = a.unionByName(b).groupBy("canal").agg(
        zero_if_null(F.sum("r")).alias("real_valor"),
        zero_if_null(F.sum("b")).alias("presupuesto_valor"))
    return t.withColumn("pct_valor", _pct(F.col("real_valor"), F.col("presupuesto_valor"), 1))


def budget_vs_actual_monthly(reporting: DataFrame, budget: DataFrame) -> DataFrame:
    """Budget against actual per (month, client, category), unrounded."""
    actual = actual_rows(reporting).select(
        F.trunc("fecha_factura", "MM").alias("mes"), "cliente_id", "categoria",
        F.col("valor_venta").alias("rv"), F.col("kilos_vendidos_calculados").alias("rk"),
        F.lit(None).cast("double").alias("bv"), F.lit(None).cast("double").alias("bk"))
    plan = budget.where(F.col("cliente_id").isNotNull()).select(
        "mes", "cliente_id", "categoria", F.lit(None).cast("double").alias("rv"),
        F.lit(None).cast("double").alias("rk"), F.col("valor_presupuesto").alias("bv"),
        F.col("kilos_presupuesto").alias("bk"))
    t = actual.unionByName(plan).groupBy("mes", "cliente_id", "categoria").agg(
        *[zero_if_null(F.sum(c)).alias(c) for c in ("rv", "bv", "rk", "bk")])
    return t.select("mes", "cliente_id", "categoria", F.col("rv").alias("real_valor"),
                    F.col("bv").alias("ppto_valor"),
                    F.when(F.col("bv") > 0, F.col("rv") / F.col("bv") * 100).alias("pct_valor"),
                    F.col("rk").alias("real_kilos"), F.col("bk").alias("ppto_kilos"),
                    F.when(F.col("bk") > 0, F.col("rk") / F.col("bk") * 100).alias("pct_kilos"))


def budget_contribution_by_product(reporting: DataFrame, budget: DataFrame,
                                   products: DataFrame,
                                   categorias: tuple[str, ...] | None = None) -> DataFrame:
    """Products of chosen categories, each against its whole category budget."""
    actual = actual_rows(reporting)
    cats = (products.select("categoria").distinct() if categorias is None else
            products.sparkSession.createDataFrame([(c,) for c in categorias], "categoria string"))
    actual = actual.join(F.broadcast(cats), "categoria", "left_semi")
    plan = budget_rows(budget, actual).join(F.broadcast(cats), "categoria", "left_semi")
    total = plan.agg(F.sum("valor_presupuesto")).scalar()
    per_cat = plan.groupBy("categoria").agg(F.sum("valor_presupuesto").alias("ppto_valor"))
    real = actual.groupBy("sku").agg(zero_if_null(F.sum("valor_venta")).alias("real_valor"))
    return (real.join(F.broadcast(products.select("sku", "descripcion_producto", "categoria")),
                      "sku", "left")
            .join(per_cat, "categoria", "left")
            .select("sku", "descripcion_producto", "categoria", "real_valor",
                    _pct(F.col("real_valor"), total, 2).alias("pct_meta"),
                    zero_if_null(F.col("ppto_valor")).alias("ppto_valor"),
                    _pct(zero_if_null(F.col("ppto_valor")), total, 2).alias("ppto_pct")))
