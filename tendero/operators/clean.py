"""Clean layer: standardised sales, cleaned masters, opening stock and budget."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.measures import derived_kilos
from tendero.functions.text import (month_start, null_if_token, parse_date,
                                    parse_plain_decimal, parse_sku)
from tendero.sources.raw import SalesLayout

# Zone rule of the client master: the western region has a single zone.
WEST_REGION = "Occidente"
WEST_ZONE = "Valle del Cauca"

SELLIN_COLUMNS = ["fecha_factura", "trimestre", "cliente_id", "sku", "unidades_vendidas",
                  "kilos_vendidos", "kilos_vendidos_calculados", "valor_venta",
                  "responsable_comercial", "comentario", "archivo_origen", "mes"]
SELLOUT_COLUMNS = ["fecha_factura", "semestre", "cliente_id", "sku", "unidades_vendidas",
                   "kilos_vendidos", "kilos_vendidos_calculados", "valor_venta",
                   "archivo_origen", "mes"]
CLIENT_COLUMNS = ["cliente_id", "cliente", "canal", "regional", "zona", "ciudad",
                  "formato_cliente"]
PRODUCT_ATTRIBUTES = ["descripcion_producto", "peso_kg", "unidad", "variedad", "subcategoria",
                      "categoria", "tipo_producto", "marca", "origen"]


def _col_or_null(df: DataFrame, name: str | None, dtype: str) -> Column:
    if name is None or name not in df.columns:
        return F.lit(None).cast(dtype)
    return F.col(name).cast(dtype)


def standardise_layout(raw: DataFrame, layout: SalesLayout) -> DataFrame:
    """One raw sales layout in canonical columns, raw texts kept beside.

    Output: layout, file_tag, fecha_texto, cliente_texto, sku_texto,
    fecha_factura, sku, unidades_vendidas, kilos_vendidos, valor_venta,
    responsable_comercial, comentario, archivo_origen.
    """
    if layout.kilos is None:
        kilos = F.lit(None).cast("double")
    elif layout.kilos_text:
        kilos = parse_plain_decimal(F.col(layout.kilos))
    else:
        kilos = F.col(layout.kilos).cast("double")
    return raw.select(
        F.lit(layout.table).alias("layout"),
        F.lit(layout.tag).alias("file_tag"),
        F.col(layout.date).alias("fecha_texto"),
        F.col(layout.client).alias("cliente_texto"),
        F.col(layout.sku).alias("sku_texto"),
        parse_date(F.col(layout.date), layout.date_format).alias("fecha_factura"),
        parse_sku(F.col(layout.sku)).alias("sku"),
        F.col(layout.units).cast("double").alias("unidades_vendidas"),
        kilos.alias("kilos_vendidos"),
        F.col(layout.value).cast("double").alias("valor_venta"),
        null_if_token(_col_or_null(raw, layout.salesperson, "string")).alias("responsable_comercial"),
        null_if_token(_col_or_null(raw, layout.comment, "string")).alias("comentario"),
        null_if_token(_col_or_null(raw, layout.source_file, "string")).alias("archivo_origen"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per sku (a repeated sku keeps its largest attribute row)."""
    return (products.where(F.col("sku").isNotNull())
            .groupBy("sku").agg(F.max(F.struct(*PRODUCT_ATTRIBUTES)).alias("p"))
            .select("sku", "p.*"))


def clean_client_master(clients: DataFrame) -> DataFrame:
    """Distinct client rows; the western region gets its only zone."""
    zona = F.when(F.col("regional") == WEST_REGION, F.lit(WEST_ZONE)).otherwise(F.col("zona"))
    return clients.distinct().withColumn("zona", zona).select(*CLIENT_COLUMNS)


def client_dimension(clean_clients: DataFrame) -> DataFrame:
    """One row per cliente_id (a repeated id keeps its largest attribute row)."""
    attrs = [c for c in CLIENT_COLUMNS if c != "cliente_id"]
    return (clean_clients.where(F.col("cliente_id").isNotNull())
            .groupBy("cliente_id").agg(F.max(F.struct(*attrs)).alias("c"))
            .select("cliente_id", "c.*"))


def resolve_and_weigh(std: DataFrame, mapping: DataFrame, products: DataFrame,
                      few_texts: bool = False) -> DataFrame:
    """Attach the resolved cliente_id and the product weight; keep known SKUs.

    ``products`` is the product dimension (one row per sku, fixed size), so
    it is broadcast, and so is a name mapping of ``few_texts``, which leaves the
    sales rows where they are.  A larger one is hashed part by part, which spares
    sorting the sales rows, and adaptive execution splits hot client texts.
    """
    names = mapping.select(F.col("raw_value").alias("cliente_texto"), "cliente_id")
    weights = F.broadcast(products.select("sku", "peso_kg"))
    return (std.join(names.hint("broadcast" if few_texts else "shuffle_hash"), "cliente_texto", "left")
            .join(weights, "sku", "inner")
            .withColumn("kilos_vendidos_calculados",
                        derived_kilos(F.col("unidades_vendidas"), F.col("peso_kg")))
            .withColumn("mes", month_start(F.col("fecha_factura"))))


def consolidate_sellin(std: DataFrame, mapping: DataFrame, products: DataFrame,
                       few_texts: bool = False) -> DataFrame:
    """Clean sell-in: resolved, known SKUs only, exact repeats kept once."""
    rows = resolve_and_weigh(std, mapping, products, few_texts).withColumnRenamed("file_tag", "trimestre")
    return rows.select(*SELLIN_COLUMNS).dropDuplicates()


def consolidate_sellout(std: DataFrame, mapping: DataFrame, products: DataFrame,
                        few_texts: bool = False) -> DataFrame:
    """Clean sell-out: resolved, known SKUs only, exact repeats kept once."""
    rows = resolve_and_weigh(std, mapping, products, few_texts).withColumnRenamed("file_tag", "semestre")
    return rows.select(*SELLOUT_COLUMNS).dropDuplicates()


def unknown_sku_quarantine(std: DataFrame, products: DataFrame) -> DataFrame:
    """Raw rows whose SKU is unreadable or not in the product master."""
    known = F.broadcast(products.select("sku"))
    return (std.join(known, "sku", "left_anti")
            .select("layout", "sku_texto", "sku", "cliente_texto", "fecha_texto",
                    F.col("unidades_vendidas").alias("unidades"),
                    F.col("valor_venta").alias("valor")))


def opening_stock_clean(opening: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (fecha_corte, cliente_id, sku) over distinct stock rows.

    Units and reported kilos are summed; derived kilos are the sum of
    units x weight rounded half-even per row (null without a weight).
    """
    weights = F.broadcast(products.select("sku", "peso_kg"))
    return (opening.distinct()
            .join(weights, "sku", "left")
            .groupBy("fecha_corte", "cliente_id", "sku")
            .agg(F.sum("unidades_inventario").cast("bigint").alias("unidades_inventario"),
                 F.sum("kilos_inventario").alias("kilos_inventario"),
                 F.sum(derived_kilos(F.col("unidades_inventario"), F.col("peso_kg")))
                 .alias("kilos_calculados")))


def standardize_budget(budget: DataFrame, clients: DataFrame) -> DataFrame:
    """Budget with month as date, client id by exact name, normalised category."""
    by_name = (clients.where(F.col("cliente").isNotNull())
               .groupBy("cliente").agg(F.max("cliente_id").alias("cliente_id")))
    return (budget.join(by_name, "cliente", "left")
            .select(F.try_to_date(F.substring("mes", 1, 7), "yyyy-MM").alias("mes"),
                    "cliente_id",
                    F.upper(F.trim("categoria")).alias("categoria"),
                    "valor_presupuesto", "kilos_presupuesto"))


def enriched_transactions(sellin: DataFrame, sellout: DataFrame, clients: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Clean sell-in and sell-out tagged by type, with client and product attributes."""
    common = ["fecha_factura", "mes", "cliente_id", "sku",
              F.col("unidades_vendidas").alias("unidades"), "kilos_vendidos",
              "kilos_vendidos_calculados", "valor_venta"]
    tx = (sellin.select(F.lit("Sell-In").alias("tipo_transaccion"),
                        F.col("trimestre").alias("file_tag"), *common)
          .unionByName(sellout.select(F.lit("Sell-Out").alias("tipo_transaccion"),
                                      F.col("semestre").alias("file_tag"), *common)))
    prod = F.broadcast(products.select("sku", "descripcion_producto", "categoria",
                                       "subcategoria", "marca", "peso_kg"))
    return (tx.join(clients, "cliente_id", "left").join(prod, "sku", "left")
            .select("tipo_transaccion", "file_tag", "fecha_factura", "mes", "cliente_id", "sku",
                    "unidades", "kilos_vendidos", "kilos_vendidos_calculados", "valor_venta",
                    "cliente", "canal", "regional", "zona", "ciudad", "formato_cliente",
                    "descripcion_producto", "categoria", "subcategoria", "marca", "peso_kg"))


# Labels for missing dimension values in the reports.
MISSING_LABELS = {
    "canal": "Sin Canal",
    "categoria": "Sin Categoria",
    "subcategoria": "Sin Subcategoria",
    "regional": "Sin Regional",
    "tipo_producto": "Sin Tipo_producto",
    "marca": "Sin Marca",
    "origen": "Sin Origen",
}

REPORTING_COLUMNS = ["flujo", "fecha_factura", "mes_txt", "cliente_id", "sku",
                     "unidades_vendidas", "kilos_vendidos_calculados", "valor_venta", "cliente",
                     "canal", "regional", "zona", "descripcion_producto", "categoria",
                     "subcategoria", "tipo_producto", "marca", "origen"]


def with_dimensions(rows: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Add client and product attributes by ``cliente_id`` and ``sku``, missing ones labelled."""
    prod = F.broadcast(products.select("sku", "descripcion_producto", "categoria", "subcategoria",
                                       "tipo_producto", "marca", "origen"))
    out = (rows.join(clients.select("cliente_id", "cliente", "canal", "regional", "zona"),
                     "cliente_id", "left")
           .join(prod, "sku", "left"))
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(label))
                            for c, label in MISSING_LABELS.items()})


def reporting_rows(sellin: DataFrame, sellout: DataFrame, clients: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Dated, client-bearing clean rows of both flows with labelled dimensions."""
    measures = ["fecha_factura", "mes", "cliente_id", "sku", "unidades_vendidas",
                "kilos_vendidos_calculados", "valor_venta"]
    rows = (sellin.select(F.lit("Sell-In").alias("flujo"), *measures)
            .unionByName(sellout.select(F.lit("Sell-Out").alias("flujo"), *measures))
            .where(F.col("fecha_factura").isNotNull() & F.col("cliente_id").isNotNull()))
    return (with_dimensions(rows, clients, products)
            .withColumn("mes_txt", F.date_format("mes", "yyyy-MM"))
            .select(*REPORTING_COLUMNS))


# SQL stating the expected result (DuckDB, raw tables as views) for the cleaned masters and budget.
CLEAN_CLIENT_MASTER_SQL = """
SELECT DISTINCT cliente_id, cliente, canal, regional,
       CASE WHEN regional = 'Occidente' THEN 'Valle del Cauca' ELSE zona END AS zona,
       ciudad, formato_cliente
FROM (SELECT DISTINCT * FROM client_master)
"""

OPENING_STOCK_CLEAN_SQL = """
SELECT o.fecha_corte, o.cliente_id, o.sku,
       CAST(sum(o.unidades_inventario) AS BIGINT) AS unidades_inventario,
       sum(o.kilos_inventario) AS kilos_inventario,
       sum(CAST(round_even(CAST(o.unidades_inventario AS DECIMAL(24,8))
                           * CAST(p.peso_kg AS DECIMAL(24,8)), 2) AS DOUBLE)) AS kilos_calculados
FROM (SELECT DISTINCT * FROM opening_stock) o
LEFT JOIN (SELECT sku, max(peso_kg) AS peso_kg FROM product_master GROUP BY sku) p
  ON o.sku = p.sku
GROUP BY o.fecha_corte, o.cliente_id, o.sku
"""

STANDARDIZE_BUDGET_SQL = """
SELECT CAST(try_strptime(substr(b.mes, 1, 7), '%Y-%m') AS DATE) AS mes, c.cliente_id,
       upper(trim(b.categoria)) AS categoria, b.valor_presupuesto, b.kilos_presupuesto
FROM sales_budget b
LEFT JOIN (SELECT cliente, max(cliente_id) AS cliente_id FROM client_master
           WHERE cliente IS NOT NULL GROUP BY cliente) c ON b.cliente = c.cliente
"""
