"""Batch jobs: build and export the clean layer, close inventory month by month,
load delivery files incrementally, refresh every dashboard report.

Jobs write under a folder given by the caller, or, when none is given, a new
folder under the session's shared checkpoint location.  Each job returns a
small DataFrame describing what it wrote, read back from the written files.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.measures import batch_status, monthly_doh, zero_if_null
from tendero.operators import budget as budget_ops
from tendero.operators import clean, inventory, market, reports, resolve, stock_reports
from tendero.plans import filters
from tendero.plans.layer import CleanLayer, layer_for
from tendero.session import materialise, read_if_stored, scratch_path
from tendero.sources import sinks
from tendero.sources.raw import SELLIN_LAYOUTS, SELLOUT_LAYOUTS, read_csv

# Clean tables of the layer: output name, how to get it, month partition.
CLEAN_TABLES = (
    ("clientes", lambda l: l.clients_clean, None),
    ("productos", lambda l: l.raw("product_master"), None),
    ("inventario_inicial", lambda l: l.opening, None),
    ("presupuesto", lambda l: l.budget, None),
    ("sell_in", lambda l: l.sellin, "mes"),
    ("sell_out", lambda l: l.sellout, "mes"),
    ("transacciones", lambda l: l.transactions, "mes"),
    ("resumen_mensual", lambda l: l.summary, "mes"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_rows(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    return _union([df.agg(F.count("*").alias("filas")).select(F.lit(n).alias("tabla"), "filas")
                   for n, df in tables])


# Work tables written beside the clean layer for data stewards.
WORK_TABLES = (
    ("cuarentena", lambda l: l.quarantine, None),
    ("nombres_clientes", lambda l: l.client_mapping, None),
)


def build_clean_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean layer (Parquet, sales partitioned by month) and its work tables.

    Besides the eight clean tables, the quarantine of rows with unreadable or
    unknown SKUs and the client-name mapping are written for review.
    """
    layer = layer_for(spark, root)
    out = out or scratch_path(spark, "clean-layer")
    written = []
    for name, get, part in CLEAN_TABLES + WORK_TABLES:
        df = get(layer)
        sinks.write_parquet(df, f"{out}/{name}", part)
        written.append((name, spark.read.parquet(f"{out}/{name}")))
    return _count_rows(spark, written).withColumn("ruta", F.concat(F.lit(out + "/"), "tabla"))


def export_text_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean layer as eight headed CSV folders for spreadsheet users."""
    layer = layer_for(spark, root)
    out = out or scratch_path(spark, "text-layer")
    written = []
    for name, get, _ in CLEAN_TABLES:
        sinks.write_csv(get(layer), f"{out}/{name}")
        written.append((name, spark.read.option("header", True).csv(f"{out}/{name}")))
    return _count_rows(spark, written)


# -- month-by-month inventory close -----------------------------------------
def _month_rows(layer: CleanLayer, month: str) -> DataFrame:
    """One month's flows per pair, closed from the previous closing state."""
    m = F.lit(month).cast("date")
    sellin = layer.sellin.where(F.col("mes") == m)
    sellout = layer.sellout.where(F.col("mes") == m)
    return inventory.monthly_flows(sellin, sellout, dated_after_opening=True)


def inventory_month_close(spark: SparkSession, root: str, store: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Close the inventory one month at a time into ``store``; resumable.

    For each month not yet recorded in the store's ledger, the month's flows
    are joined with the closing state of the previous month (or the opening
    stock), the month's summary rows are written into the month's partition
    (replacing any partial earlier attempt), the new closing state is written,
    and only then the month is recorded.  Running again after a stop resumes
    at the first unrecorded month.  ``stop_after`` ends the run after that
    many months (to pause a long backfill).
    """
    layer = layer_for(spark, root)
    store = store or scratch_path(spark, "month-close")
    summary_path, state_path, ledger_path = (f"{store}/resumen", f"{store}/estado",
                                             f"{store}/meses")
    # both tables are stored by month, so no column needs reading for this
    months = [r[0] for r in layer.sellin.select("mes").union(layer.sellout.select("mes"))
              .where(inventory.after_opening("mes")).select(F.date_format("mes", "yyyy-MM-dd"))
              .distinct().orderBy(1).collect()]
    ledger = read_if_stored(spark, ledger_path)
    done = set() if ledger is None else {r[0] for r in ledger.collect()}
    opening = materialise(inventory.opening_by_pair(layer.opening), "opening-by-pair")
    weights = F.broadcast(layer.products.select("sku", "peso_kg"))
    processed = 0
    previous = None
    for month in months:
        if month in done:
            previous = month
            continue
        if stop_after is not None and processed >= stop_after:
            break
        flows = _month_rows(layer, month)
        base = (flows.join(opening, ["cliente_id", "sku"], "left").join(weights, "sku", "left")
                .withColumn("unidades_inicial", zero_if_null(F.col("open_units")))
                .withColumn("kilos_inicial", F.col("unidades_inicial") * F.col("peso_kg")))
        if previous is not None:
            state = spark.read.parquet(f"{state_path}/mes={previous}")
            base = base.join(state, ["cliente_id", "sku"], "left")
        else:
            base = (base.withColumn("prev_units", F.lit(None).cast("double"))
                    .withColumn("prev_kilos", F.lit(None).cast("double")))
        var = F.col("unidades_sell_in") - F.col("unidades_sell_out")
        rows = (base.withColumn("inventario_anterior",
                                F.coalesce("prev_units", "unidades_inicial"))
                .withColumn("variacion_inventario", var)
                .withColumn("unidades_inventario_final", F.greatest(
                    F.lit(0.0), F.col("inventario_anterior") + F.col("variacion_inventario")))
                .withColumn("kilos_inventario_final", F.greatest(
                    F.lit(0.0), F.coalesce("prev_kilos", "kilos_inicial") + var * F.col("peso_kg")))
                .withColumn("doh", monthly_doh(F.col("unidades_inventario_final"),
                                               F.col("unidades_sell_out")))
                .withColumn("estado_abastecimiento", batch_status(F.col("doh"))))
        out = rows.select(*inventory.SUMMARY_COLUMNS)
        (out.drop("mes").write.mode("overwrite")
         .parquet(f"{summary_path}/mes={month}"))
        # carried on as stored, so that each month is worked out once
        closed = spark.read.schema(out.drop("mes").schema).parquet(f"{summary_path}/mes={month}")
        moved = closed.select("cliente_id", "sku",
                              F.col("unidades_inventario_final").alias("prev_units"),
                              F.col("kilos_inventario_final").alias("prev_kilos"))
        if previous is not None:
            carried = spark.read.parquet(f"{state_path}/mes={previous}").join(
                moved.select("cliente_id", "sku"), ["cliente_id", "sku"], "left_anti")
            moved = moved.unionByName(carried)
        moved.write.mode("overwrite").parquet(f"{state_path}/mes={month}")
        spark.createDataFrame([(month,)], "mes string").write.mode("append").parquet(ledger_path)
        processed += 1
        previous = month
    summary = read_if_stored(spark, summary_path)
    if summary is not None:
        return summary.select(*inventory.SUMMARY_COLUMNS)
    return spark.createDataFrame([], layer.summary.schema)


# -- incremental file load --------------------------------------------------
INCREMENTAL_LAYOUTS = {"sellin_a": SELLIN_LAYOUTS[0], "sellout_a": SELLOUT_LAYOUTS[0],
                       "sellout_b": SELLOUT_LAYOUTS[1]}


def _mapping_with_new_texts(layer: CleanLayer, rows: DataFrame) -> DataFrame:
    """The layer's name mapping and that of client texts which it doesn't hold yet."""
    known = layer.client_mapping
    new = (rows.select(F.col("cliente_texto").alias("raw_value")).distinct()
           .where(F.col("raw_value").isNotNull())
           .join(known.select("raw_value"), "raw_value", "left_anti"))
    if new.isEmpty():
        return known
    return known.unionByName(resolve.resolve_client_texts(new, layer.raw("client_master")))


FILE_KEY = ["layout", "archivo"]
# Small files keep a cluster busy only if several are loaded side by side.
BATCHES_AT_ONCE = 4
FILE_COLUMNS = "layout string, archivo string, carga string"
LEDGER_COLUMNS = f"{FILE_COLUMNS}, contenido string, orden long"
LOADED_COLUMNS = {
    "limpio": "fecha_factura date, file_tag int, cliente_id string, sku long, unidades_vendidas double, "
              "kilos_vendidos double, kilos_vendidos_calculados double, valor_venta double, "
              "responsable_comercial string, comentario string, archivo_origen string, mes date",
    "cuarentena": "sku_texto string, sku long, cliente_texto string, fecha_texto string, "
                  "unidades double, valor double"}


def current_loads(spark: SparkSession, store: str) -> DataFrame | None:
    """The load that counts for each file, and what the file held then; None before the first."""
    ledger = read_if_stored(spark, f"{store}/archivos", LEDGER_COLUMNS)
    return None if ledger is None else ledger.groupBy(*FILE_KEY).agg(
        F.max_by("carga", "orden").alias("carga"), F.max_by("contenido", "orden").alias("contenido"))


def loaded_rows(spark: SparkSession, store: str, table: str = "limpio") -> DataFrame:
    """The clean (``limpio``) or quarantined (``cuarentena``) rows of every file's last whole load."""
    columns = f"{LOADED_COLUMNS[table]}, {FILE_COLUMNS}"
    rows = read_if_stored(spark, f"{store}/{table}", columns)
    if rows is None:
        return spark.createDataFrame([], columns)
    # one row per delivery file
    return rows.join(F.broadcast(current_loads(spark, store).select(*FILE_KEY, "carga")),
                     [*FILE_KEY, "carga"], "left_semi")


def incremental_file_load(spark: SparkSession, root: str, store: str | None = None,
                          files_per_batch: int = 1, stop_after: int | None = None) -> DataFrame:
    """Load delivery files into clean tables keyed by file; re-loads replace.

    New and changed files are standardised once, split by file, and then loaded
    in name order in batches of ``files_per_batch``, a few of them at once.
    Every load of a file has a mark of its own.  Its clean and quarantined rows
    are written first, and an entry in the ledger then makes it the load that
    counts (:func:`loaded_rows`), so a stop leaves earlier loads in force and
    costs only the batches under way.  Nothing of an earlier load remains visible, even if
    the new one has no clean or no quarantined rows.  Client texts that no earlier
    file had are resolved on the way.
    """
    layer = layer_for(spark, root)
    store = store or scratch_path(spark, "file-load")
    std = clean.union_all([clean.standardise_layout(layer.raw(t), l)
                           .withColumn("archivo", F.col("archivo_origen"))
                           for t, l in INCREMENTAL_LAYOUTS.items()])
    content = F.sum(F.xxhash64(*std.columns).cast("decimal(38,0)")).cast("string")
    files = std.where(F.col("archivo").isNotNull()).groupBy(*FILE_KEY).agg(content.alias("contenido"))
    loads = current_loads(spark, store)
    if loads is not None:
        files = files.join(loads.select(*FILE_KEY, "contenido"), [*FILE_KEY, "contenido"], "left_anti")
    pending = [tuple(r) for r in files.select(*FILE_KEY, "contenido").orderBy("archivo", "layout").collect()]
    batches = [pending[i:i + files_per_batch] for i in range(0, len(pending), files_per_batch)][:stop_after]
    if batches:
        _load_batches(layer, std, batches, store)
    loads = current_loads(spark, store)
    if loads is None:
        return spark.createDataFrame([], "layout string, archivo string, filas_limpias long, "
                                         "filas_cuarentena long")

    def per_file(table: str, name: str) -> DataFrame:
        return loaded_rows(spark, store, table).groupBy(*FILE_KEY).agg(F.count("*").alias(name))

    return (loads.join(per_file("limpio", "filas_limpias"), FILE_KEY, "left")
            .join(per_file("cuarentena", "filas_cuarentena"), FILE_KEY, "left")
            .select(*FILE_KEY, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("filas_limpias", "filas_cuarentena")]))


def _load_batches(layer: CleanLayer, std: DataFrame, batches: list[list[tuple[str, str, str]]],
                  store: str) -> None:
    """Load each batch of (layout, file, content) from the standardised rows ``std``."""
    spark = layer.spark
    chosen = spark.createDataFrame([f for batch in batches for f in batch],
                                   "layout string, archivo string, contenido string")
    rows = materialise(std.join(F.broadcast(chosen), FILE_KEY, "left_semi"), "deliveries", FILE_KEY)
    mapping = materialise(_mapping_with_new_texts(layer, rows), "client-names")
    ledger = read_if_stored(spark, f"{store}/archivos", LEDGER_COLUMNS)
    done = 0 if ledger is None else ledger.agg(F.max("orden")).first()[0]

    def load_batch(number: int, batch: list[tuple[str, str, str]]) -> None:
        load = uuid.uuid4().hex
        of_batch = reduce(or_, [(F.col("layout") == layout) & (F.col("archivo") == name)
                                for layout, name, _ in batch])
        delivered = rows.where(of_batch)
        cleaned = clean.resolve_and_weigh(delivered, mapping, layer.products).select(
            *FILE_KEY, "fecha_factura", "file_tag", "cliente_id", "sku", "unidades_vendidas", "kilos_vendidos",
            "kilos_vendidos_calculados", "valor_venta", "responsable_comercial",
            "comentario", "archivo_origen", "mes").dropDuplicates()
        quarantined = delivered.join(F.broadcast(layer.products.select("sku")), "sku", "left_anti").select(
            *FILE_KEY, "sku_texto", "sku", "cliente_texto", "fecha_texto",
            F.col("unidades_vendidas").alias("unidades"), F.col("valor_venta").alias("valor"))
        for table, part in (("limpio", cleaned), ("cuarentena", quarantined)):
            part.write.partitionBy(*FILE_KEY).parquet(f"{store}/{table}/carga={load}")
        spark.createDataFrame([(*file, number) for file in batch],
                              "layout string, archivo string, contenido string, orden long"
                              ).coalesce(1).write.parquet(f"{store}/archivos/carga={load}")

    with ThreadPoolExecutor(BATCHES_AT_ONCE) as pool:
        list(pool.map(load_batch, range(done + 1, done + 1 + len(batches)), batches))


# -- dashboard refresh ------------------------------------------------------
def dashboard_refresh(spark: SparkSession, root: str,
                      spec: filters.FilterSpec | None = None,
                      out: str | None = None) -> DataFrame:
    """Recompute every dashboard report for one filter setting.

    Every report is written as a Parquet table of its own under ``out``
    (default: a new folder).  Returns one row per report with its row count.
    """
    out = out or scratch_path(spark, "dashboard")
    counts = []
    for name, report in dashboard_reports(spark, root, spec).items():
        report.write.parquet(f"{out}/{name}")
        counts.append((name, spark.read.schema(report.schema).parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "reporte string, filas long")


def dashboard_reports(spark: SparkSession, root: str,
                      spec: filters.FilterSpec | None = None) -> dict[str, DataFrame]:
    """Every dashboard report, with ``spec`` applied to sales, stock, budget and market alike.

    The market panel has no other dimensions than channel and category and is
    shown for all months.
    """
    layer = layer_for(spark, root)
    loaded = layer.loaded
    spec = spec or filters.FilterSpec()
    in_range = filters.filtered_sales(loaded, filters.FilterSpec(spec.mes_desde, spec.mes_hasta))
    rows = filters.filtered_sales(loaded, spec)
    opening = filters.of_chosen_pairs(layer.opening, spec, layer.clients, layer.products)
    every_month = filters.of_chosen_pairs(layer.summary, spec, layer.clients, layer.products)
    first, last = filters.month_bounds(loaded, spec)
    summary = every_month.where(F.date_format("mes", "yyyy-MM").between(first, last))
    budget = filters.filtered_budget(layer.budget, spec, layer.clients)
    pairs = inventory.pair_stock(rows, opening)
    chosen = spec.active()
    panel = market.of_segments(layer.raw("market_panel"), chosen.get("canal", ()),
                               chosen.get("categoria", ()))
    return {
        "header_totals": reports.header_totals(rows),
        "current_stock": inventory.current_stock(pairs),
        "global_doh": inventory.global_doh(pairs),
        "range_doh": stock_reports.range_doh(rows, opening),
        "stock_card_range": stock_reports.stock_card_range(
            in_range, rows, opening, layer.summary, every_month),
        "sales_trend_month": reports.sales_trend_month(rows),
        "budget_compliance": budget_ops.budget_compliance(rows, budget, in_range),
        "budget_contribution": budget_ops.budget_contribution(rows, budget, in_range),
        "portfolio_mix": reports.portfolio_mix(rows, chosen.get("categoria", ())),
        "channel_region_performance": reports.channel_region_performance(rows),
        "supply_risk": inventory.supply_risk(summary),
        "supply_risk_detail": inventory.supply_risk_detail(summary, layer.clients, layer.products),
        "top_products_in_out": reports.top_products_in_out(rows, layer.products),
        "client_scorecard": reports.client_scorecard(rows, summary, layer.clients),
        "client_product_scorecard": reports.client_product_scorecard(
            rows, summary, layer.clients, layer.products),
        "monthly_product_table": inventory.monthly_product_table(
            summary, layer.clients, layer.products),
        "daily_inventory": inventory.daily_inventory(rows, opening),
        "facet_options": filters.facet_options(layer.choices, spec),
        "market_section": market.market_section(panel),
    }


def load_csv_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Masters and sales layouts from headed CSV folders as one clean transaction table.

    ``root`` holds ``<name>.csv`` for each table.  The table is written and read back.
    """
    layer = CleanLayer(spark, root, reader=read_csv)
    sellin, sellout = (rows.withColumn("flujo", F.lit(flow)).withColumnRenamed(tag, "periodo")
                       for rows, flow, tag in ((layer.sellin, "Sell-In", "trimestre"),
                                               (layer.sellout, "Sell-Out", "semestre")))
    return materialise(sellin.unionByName(sellout, allowMissingColumns=True).select(
        "flujo", "periodo", "fecha_factura", "cliente_id", "sku", "unidades_vendidas",
        "kilos_vendidos", "kilos_vendidos_calculados", "valor_venta", "responsable_comercial",
        "comentario", "archivo_origen", "mes"), "deliveries")


def write_forecast_report(spark: SparkSession, forecast: DataFrame, out: str | None = None) -> str:
    """Write a six-month forecast as a headed CSV with yyyy-MM months; return its folder."""
    out = out or scratch_path(spark, "forecast-report")
    (market.forecast_report(forecast).orderBy("paso").coalesce(1)
     .write.mode("overwrite").option("header", True).csv(out))
    return out
