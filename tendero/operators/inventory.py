"""Stock operators: zero-floored running inventory, days on hand, supply risk.

The running stock of a client and product obeys inv_t = max(0, inv_{t-1} +
in_t - out_t).  With S_t = opening + the running sum of net flows, that
recursion equals S_t - min(0, min_{s<=t} S_s), so the carry is two window
aggregates over one (client, product) partition sorted by period: no Python
loop and no per-row state.  Flows are aggregated to the period first, so a
window partition holds at most one row per month (or day) of a pair, however
hot the client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.measures import (DAYS_PER_MONTH, batch_status, daily_doh,
                                        monthly_doh, ratio_doh, report_status, zero_if_null)

# The opening stock is counted at the end of this day; flows count after it.
OPENING_CUTOFF = "2024-12-31"

SUMMARY_COLUMNS = ["mes", "cliente_id", "sku", "unidades_sell_in", "unidades_sell_out",
                   "unidades_inicial", "kilos_inicial", "inventario_anterior",
                   "variacion_inventario", "unidades_inventario_final",
                   "kilos_inventario_final", "doh", "estado_abastecimiento"]


def after_opening(date_col: str = "fecha_factura") -> Column:
    return F.col(date_col) > F.lit(OPENING_CUTOFF).cast("date")


def with_floored_balance(df: DataFrame, keys: list[str], order: str, opening: str,
                         change: str, closing: str, previous: str | None = None) -> DataFrame:
    """Add the zero-floored running balance ``closing`` (and its ``previous``).

    ``opening`` is the balance before the first row of each partition and
    ``change`` the net flow of each row.
    """
    running = Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    s = f"__{closing}_s"
    out = (df.withColumn(s, F.col(opening) + F.sum(change).over(running))
           .withColumn(closing, F.col(s) - F.least(F.lit(0.0), F.min(s).over(running)))
           .drop(s))
    if previous:
        out = out.withColumn(previous, F.coalesce(
            F.lag(closing).over(Window.partitionBy(*keys).orderBy(order)), F.col(opening)))
    return out


def monthly_flows(sellin: DataFrame, sellout: DataFrame, dated_after_opening: bool) -> DataFrame:
    """Sell-in and sell-out units per (mes, cliente_id, sku), 0 when absent."""
    keys = ["mes", "cliente_id", "sku"]
    cond = F.col("mes").isNotNull() & F.col("cliente_id").isNotNull() & F.col("sku").isNotNull()
    if dated_after_opening:
        cond = cond & F.col("fecha_factura").isNotNull() & after_opening()
    flows = (sellin.where(cond).select(*keys, F.col("unidades_vendidas").alias("u_in"),
                                       F.lit(None).cast("double").alias("u_out"))
             .unionByName(sellout.where(cond).select(
                 *keys, F.lit(None).cast("double").alias("u_in"),
                 F.col("unidades_vendidas").alias("u_out"))))
    return (flows.groupBy(*keys)
            .agg(zero_if_null(F.sum("u_in")).alias("unidades_sell_in"),
                 zero_if_null(F.sum("u_out")).alias("unidades_sell_out")))


def monthly_flows_pivot(sellin: DataFrame, sellout: DataFrame) -> DataFrame:
    """Monthly flows side by side with net variation and flow-based days on hand."""
    f = monthly_flows(sellin, sellout, dated_after_opening=False)
    var = F.col("unidades_sell_in") - F.col("unidades_sell_out")
    return f.select("mes", "cliente_id", "sku", "unidades_sell_in", "unidades_sell_out",
                    var.alias("variacion_inventario"),
                    monthly_doh(var, F.col("unidades_sell_out")).alias("doh_flujo"))


def opening_by_pair(opening_clean: DataFrame) -> DataFrame:
    """Opening units and derived kilos per (cliente_id, sku)."""
    return (opening_clean.groupBy("cliente_id", "sku")
            .agg(F.sum("unidades_inventario").cast("double").alias("open_units"),
                 F.sum("kilos_calculados").alias("open_kilos")))


def monthly_inventory_summary(sellin: DataFrame, sellout: DataFrame, opening_clean: DataFrame,
                              products: DataFrame) -> DataFrame:
    """Monthly closing stock per client and product, floored at zero.

    Units and kilos carry separately; kilos move by variation x unit weight.
    """
    flows = monthly_flows(sellin, sellout, dated_after_opening=True)
    opening = opening_by_pair(opening_clean).select("cliente_id", "sku", "open_units")
    weights = F.broadcast(products.select("sku", "peso_kg"))
    base = (flows.join(opening, ["cliente_id", "sku"], "left").join(weights, "sku", "left")
            .withColumn("unidades_inicial", zero_if_null(F.col("open_units")))
            .withColumn("kilos_inicial", F.col("unidades_inicial") * F.col("peso_kg"))
            .withColumn("variacion_inventario",
                        F.col("unidades_sell_in") - F.col("unidades_sell_out"))
            .withColumn("__dk", F.col("variacion_inventario") * F.col("peso_kg")))
    keys = ["cliente_id", "sku"]
    out = with_floored_balance(base, keys, "mes", "unidades_inicial", "variacion_inventario",
                               "unidades_inventario_final", "inventario_anterior")
    out = with_floored_balance(out, keys, "mes", "kilos_inicial", "__dk", "kilos_inventario_final")
    doh = monthly_doh(F.col("unidades_inventario_final"), F.col("unidades_sell_out"))
    return (out.withColumn("doh", doh)
            .withColumn("estado_abastecimiento", batch_status(F.col("doh")))
            .select(*SUMMARY_COLUMNS))


def daily_inventory(reporting: DataFrame, opening_clean: DataFrame,
                    opening_by: str = "product") -> DataFrame:
    """Daily stock per (sku, cliente_id), carried by date and floored at zero.

    With ``opening_by="product"`` each pair starts from the product's total
    opening units over all clients, as the dashboard does;
    ``opening_by="client_product"`` starts each pair from its own count.
    """
    rows = reporting.where(F.col("sku").isNotNull() & after_opening())
    is_in = F.col("flujo") == "Sell-In"

    def part(c: str, flow_in: bool) -> Column:
        return F.sum(F.when(is_in if flow_in else ~is_in, F.col(c)))

    daily = (rows.groupBy(F.col("fecha_factura").alias("fecha"), "sku", "cliente_id")
             .agg(zero_if_null(part("unidades_vendidas", True)).alias("sell_in"),
                  zero_if_null(part("unidades_vendidas", False)).alias("sell_out"),
                  zero_if_null(part("kilos_vendidos_calculados", True)).alias("kilos_in"),
                  zero_if_null(part("kilos_vendidos_calculados", False)).alias("kilos_out"),
                  zero_if_null(part("valor_venta", True)).alias("valor_in"),
                  zero_if_null(part("valor_venta", False)).alias("valor_out")))
    keys = ["sku"] if opening_by == "product" else ["sku", "cliente_id"]
    per_sku = (opening_clean.groupBy(*keys)
               .agg(F.sum("unidades_inventario").cast("double").alias("sku_open")))
    if opening_by == "product":  # one row per product of the fixed-size master
        per_sku = F.broadcast(per_sku)
    base = (daily.join(per_sku, keys, "left")
            .withColumn("sku_open", zero_if_null(F.col("sku_open")))
            .withColumn("variacion", F.col("sell_in") - F.col("sell_out")))
    out = with_floored_balance(base, ["sku", "cliente_id"], "fecha", "sku_open", "variacion",
                               "inv_final", "inv_anterior")
    doh = daily_doh(F.col("inv_final"), F.col("sell_out"))
    return out.select("fecha", "sku", "cliente_id", "sell_in", "sell_out", "kilos_in",
                      "kilos_out", "valor_in", "valor_out", "inv_anterior", "variacion",
                      "inv_final", doh.alias("doh"), report_status(doh).alias("estado"))


def pair_stock(reporting: DataFrame, opening_clean: DataFrame,
               sellout_divisor: Column | None = None) -> DataFrame:
    """Per (cliente_id, sku): floored stock in units and kilos, with flow sums.

    One shuffle: opening, sell-in and sell-out are unioned as signed rows
    and grouped once by pair (every pair of either flow or the opening).
    ``sellout_divisor`` scales sell-out units and kilos (monthly average).
    """
    rows = reporting.where(F.col("sku").isNotNull() & after_opening())
    is_in = F.col("flujo") == "Sell-In"
    div = sellout_divisor if sellout_divisor is not None else F.lit(1.0)
    zero = F.lit(0.0)
    flows = rows.select(
        "cliente_id", "sku",
        zero.alias("ou"), zero.alias("ok"),
        F.when(is_in, zero_if_null(F.col("unidades_vendidas"))).otherwise(0.0).alias("iu"),
        F.when(is_in, zero_if_null(F.col("kilos_vendidos_calculados"))).otherwise(0.0).alias("ik"),
        F.when(is_in, zero_if_null(F.col("valor_venta"))).otherwise(0.0).alias("iv"),
        F.when(~is_in, zero_if_null(F.col("unidades_vendidas")) / div).otherwise(0.0).alias("su"),
        F.when(~is_in, zero_if_null(F.col("kilos_vendidos_calculados")) / div)
        .otherwise(0.0).alias("sk"),
        F.when(~is_in, zero_if_null(F.col("valor_venta"))).otherwise(0.0).alias("sv"))
    opening = opening_clean.select(
        "cliente_id", "sku", zero_if_null(F.col("unidades_inventario").cast("double")).alias("ou"),
        zero_if_null(F.col("kilos_calculados")).alias("ok"),
        *[zero.alias(c) for c in ("iu", "ik", "iv", "su", "sk", "sv")])
    sums = [F.sum(c).alias(c) for c in ("ou", "ok", "iu", "ik", "iv", "su", "sk", "sv")]
    return (flows.unionByName(opening).groupBy("cliente_id", "sku").agg(*sums)
            .withColumn("u", F.greatest(zero, F.col("ou") + F.col("iu") - F.col("su")))
            .withColumn("kg", F.greatest(zero, F.col("ok") + F.col("ik") - F.col("sk"))))


def current_stock(pairs: DataFrame) -> DataFrame:
    """Total floored stock in units and kilos, valued at the mean sell-in price."""
    t = pairs.agg(F.sum("u").alias("unidades"), F.sum("kg").alias("kilos"),
                  F.sum("iv").alias("iv"), F.sum("iu").alias("iu"))
    price = F.when(F.col("iu") > 0, F.col("iv") / F.col("iu")).otherwise(0.0)
    return t.select(zero_if_null(F.col("unidades")).alias("unidades"),
                    zero_if_null(F.col("kilos")).alias("kilos"),
                    zero_if_null(price).alias("precio_promedio"),
                    (zero_if_null(F.col("unidades")) * zero_if_null(price)).alias("valor"))


def doh_columns(stock: Column, out_units: Column, out_value: Column | None,
                 out_kilos: Column | None) -> list[Column]:
    d = out_units / DAYS_PER_MONTH
    doh = ratio_doh(stock, d)
    short = F.greatest(d - stock, F.lit(0.0))
    cols = [stock.alias("stock_unidades"), out_units.alias("sell_out_unidades"), doh.alias("doh"),
            short.alias("faltante_unidades")]
    if out_value is not None:
        cols.append(F.when(out_units > 0, short * (out_value / out_units)).otherwise(0.0)
                    .alias("faltante_valor"))
        cols.append(F.when(out_units > 0, short * (out_kilos / out_units)).otherwise(0.0)
                    .alias("faltante_kilos"))
    cols.append(report_status(doh).alias("salud"))
    return cols


def global_doh(pairs: DataFrame) -> DataFrame:
    """Days on hand of the total stock against the average daily sell-out."""
    t = pairs.agg(*[zero_if_null(F.sum(c)).alias(c) for c in ("u", "su", "sv", "sk")])
    return t.select(*doh_columns(F.col("u"), F.col("su"), F.col("sv"), F.col("sk")))


def doh_by_channel(pairs: DataFrame, clients: DataFrame) -> DataFrame:
    """Global days on hand computed per sales channel of the pair's client."""
    canal = F.coalesce(F.col("canal"), F.lit("Sin Canal"))
    t = (pairs.join(clients.select("cliente_id", "canal"), "cliente_id", "left")
         .groupBy(canal.alias("canal"))
         .agg(zero_if_null(F.sum("u")).alias("u"), zero_if_null(F.sum("su")).alias("su")))
    return t.select("canal", *doh_columns(F.col("u"), F.col("su"), None, None))


def supply_risk(summary: DataFrame) -> DataFrame:
    """Products, sell-in units and rows in months below 1 or above 7 days on hand."""
    risk = (F.when(F.col("doh") < 1, "desabastecimiento")
            .when(F.col("doh") > 7, "sobrestock"))
    t = (summary.withColumn("riesgo", risk).where(F.col("riesgo").isNotNull())
         .groupBy("riesgo")
         .agg(F.countDistinct("sku").alias("productos"),
              zero_if_null(F.sum("unidades_sell_in")).alias("unidades_sell_in"),
              F.count("*").alias("filas")))
    kinds = summary.sparkSession.createDataFrame(
        [("desabastecimiento",), ("sobrestock",)], "riesgo string")
    return (kinds.join(t, "riesgo", "left")
            .select("riesgo", F.coalesce("productos", F.lit(0)).cast("bigint").alias("productos"),
                    zero_if_null(F.col("unidades_sell_in")).alias("unidades_sell_in"),
                    F.coalesce("filas", F.lit(0)).cast("bigint").alias("filas")))


def supply_risk_detail(summary: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Client-product-months at stock-out or over-stock risk."""
    risk = (F.when(F.col("doh") < 1, "desabastecimiento")
            .when(F.col("doh") > 7, "sobrestock"))
    return (summary.withColumn("riesgo", risk).where(F.col("riesgo").isNotNull())
            .join(clients.select("cliente_id", "cliente"), "cliente_id", "left")
            .join(F.broadcast(products.select("sku", "descripcion_producto")), "sku", "left")
            .select("riesgo", "mes", "cliente_id", "sku", "cliente", "descripcion_producto",
                    "doh", "unidades_sell_in", "unidades_sell_out",
                    "unidades_inventario_final"))


def monthly_product_table(summary: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Summary rows with names for reporting and the dashboard status rule."""
    return (summary
            .join(clients.select("cliente_id", "cliente"), "cliente_id", "left")
            .join(F.broadcast(products.select("sku", "descripcion_producto", "categoria")),
                  "sku", "left")
            .select(F.date_format("mes", "yyyy-MM").alias("mes_txt"), "cliente_id", "sku",
                    "cliente", "descripcion_producto",
                    F.coalesce("categoria", F.lit("Sin Categoria")).alias("categoria"),
                    "unidades_sell_in", "unidades_sell_out", "unidades_inventario_final",
                    "kilos_inventario_final", "doh", report_status(F.col("doh")).alias("estado")))


def supply_status_counts(summary: DataFrame) -> DataFrame:
    """Pairs, closing units and kilos, and mean days on hand per month and status."""
    return (summary.groupBy("mes", "estado_abastecimiento")
            .agg(F.count("*").alias("pares"),
                 F.sum("unidades_inventario_final").alias("unidades_inventario_final"),
                 F.sum("kilos_inventario_final").alias("kilos_inventario_final"),
                 F.avg("doh").alias("doh_promedio")))


def stock_card(summary: DataFrame, reporting: DataFrame, opening_clean: DataFrame,
               mes: str | None = None) -> DataFrame:
    """Previous available month's closing stock in units, kilos and value.

    Without an earlier month the card falls back to the current stock of
    the chosen month's flows.
    """
    chosen = (F.lit(mes).cast("date") if mes else summary.agg(F.max("mes")).scalar())
    months = summary.select("mes").distinct()
    previous = months.where(F.col("mes") < chosen).agg(F.max("mes")).scalar()
    month_rows = reporting.where(F.trunc("fecha_factura", "MM") == chosen)
    sellin_m = month_rows.where(F.col("flujo") == "Sell-In").agg(
        F.sum("valor_venta").alias("v"), F.sum("unidades_vendidas").alias("u"))
    price = sellin_m.select(F.when(F.col("u") > 0, F.col("v") / F.col("u"))
                            .otherwise(0.0).alias("p")).scalar()
    prev_rows = summary.where(F.col("mes") == previous).agg(
        zero_if_null(F.sum("unidades_inventario_final")).alias("unidades"),
        zero_if_null(F.sum("kilos_inventario_final")).alias("kilos"))
    fallback = current_stock(pair_stock(month_rows, opening_clean))
    with_prev = prev_rows.select(
        chosen.alias("mes"), previous.alias("mes_anterior"), "unidades", "kilos",
        (F.col("unidades") * zero_if_null(price)).alias("valor")).where(previous.isNotNull())
    without_prev = fallback.select(
        chosen.alias("mes"), F.lit(None).cast("date").alias("mes_anterior"), "unidades", "kilos",
        "valor").where(previous.isNull())
    return with_prev.unionByName(without_prev)
