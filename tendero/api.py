"""Query entry points: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the raw tables as ``<name>.parquet``.  All
queries of one session share the clean layer of that folder
(:func:`tendero.plans.layer.layer_for`), so the raw files are read,
standardised and resolved once and every report reuses the result.
Optional keyword parameters select a month, a client, categories or a
market segment; their defaults reproduce the standard reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import alerts, assortment, backtest
from tendero.operators import budget as budget_ops
from tendero.operators import (clean, inventory, market, period_reach, quality, reports, resolve,
                               stock_history, stock_reports, supply)
from tendero.operators import sellout_forecast as sellout_model
from tendero.plans import filters, jobs
from tendero.plans.layer import layer_for
from tendero.session import materialise
from tendero.sources.raw import SALES_LAYOUTS
from tendero.streaming import ingest


# -- clean layer ------------------------------------------------------------
def consolidate_sellin(spark: SparkSession, root: str) -> DataFrame:
    """The three sell-in layouts as one clean table (resolved, known SKUs, deduplicated)."""
    return layer_for(spark, root).sellin


def consolidate_sellout(spark: SparkSession, root: str) -> DataFrame:
    """The two sell-out layouts as one clean table (resolved, known SKUs, deduplicated)."""
    return layer_for(spark, root).sellout


def resolve_client_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw client texts with the resolved client id and the rule used."""
    return layer_for(spark, root).client_mapping


def clean_client_master(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client rows, the western region's zone filled in."""
    return layer_for(spark, root).clients_clean


def opening_stock_clean(spark: SparkSession, root: str) -> DataFrame:
    """Opening stock, one row per count date, client and product, with derived kilos."""
    return layer_for(spark, root).opening


def standardize_budget(spark: SparkSession, root: str) -> DataFrame:
    """Budget with month dates, client ids and normalised categories."""
    return layer_for(spark, root).budget


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean sell-in and sell-out with type, file tag and master attributes."""
    return layer_for(spark, root).transactions


def load_clean_layer(spark: SparkSession, root: str) -> DataFrame:
    """Reporting rows: dated, client-bearing clean rows with labelled dimensions (cached)."""
    return layer_for(spark, root).loaded


def unknown_sku_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales rows set aside because their SKU is unreadable or unknown."""
    return layer_for(spark, root).quarantine


# -- inventory --------------------------------------------------------------
def monthly_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly closing stock per client and product (never below zero), DOH and status."""
    return layer_for(spark, root).summary


def monthly_flows_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sell-in and sell-out side by side with net variation and flow DOH."""
    layer = layer_for(spark, root)
    return inventory.monthly_flows_pivot(layer.sellin, layer.sellout)


def daily_inventory(spark: SparkSession, root: str, opening_by: str = "product") -> DataFrame:
    """Daily stock per product and client, carried by date and floored at zero."""
    layer = layer_for(spark, root)
    return inventory.daily_inventory(layer.reporting, layer.opening, opening_by)


def current_stock(spark: SparkSession, root: str) -> DataFrame:
    """Total stock (units, kilos, value) over all client-product pairs."""
    return inventory.current_stock(layer_for(spark, root).pairs)


def global_doh(spark: SparkSession, root: str) -> DataFrame:
    """Global days on hand and the shortage that would cover one day."""
    return inventory.global_doh(layer_for(spark, root).pairs)


def multi_month_doh(spark: SparkSession, root: str, stock_basis: str = "averaged") -> DataFrame:
    """Global days on hand with sell-out averaged over the months of the range.

    ``stock_basis="averaged"`` subtracts the averaged sell-out from each
    pair's stock, as the dashboard does; ``"total"`` keeps the stock of the
    whole range and only averages the daily sell-out rate.
    """
    from pyspark.sql import functions as F
    layer = layer_for(spark, root)
    rows = layer.reporting.where(inventory.after_opening())
    n = rows.agg(F.countDistinct("mes_txt")).scalar()
    pairs = inventory.pair_stock(layer.reporting, layer.opening, sellout_divisor=n)
    if stock_basis == "total":
        whole = layer.pairs.agg(F.sum("u").alias("u")).select("u")
        pairs = pairs.withColumn("sv", F.col("sv") / n).drop("u").withColumn(
            "u", F.lit(0.0)).unionByName(
            whole.select(*[F.lit(None).cast(t).alias(c) for c, t in pairs.dtypes if c != "u"],
                         "u"))
    return inventory.global_doh(pairs).select(n.cast("int").alias("n_meses"), "*")


def stock_card(spark: SparkSession, root: str, mes: str | None = None) -> DataFrame:
    """Previous available month's closing stock for a chosen month (default latest)."""
    layer = layer_for(spark, root)
    return inventory.stock_card(layer.summary, layer.reporting, layer.opening, mes)


def range_doh(spark: SparkSession, root: str, mes_hasta: str | None = None) -> DataFrame:
    """Days on hand of a range: the stock left against the average monthly sell-out."""
    layer = layer_for(spark, root)
    return stock_reports.range_doh(layer.reporting, layer.opening, mes_hasta)


def client_product_daily_card(spark: SparkSession, root: str, cliente_id: str = "C0000001",
                              sku: int | None = None) -> DataFrame:
    """Daily stock card of one client and product with its days on hand."""
    layer = layer_for(spark, root)
    return stock_reports.client_product_daily_card(layer.reporting, layer.opening, cliente_id, sku)


def stock_card_range(spark: SparkSession, root: str,
                     values: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Stock at every end month that can be chosen, for the chosen dimension ``values``."""
    layer = layer_for(spark, root)
    spec = filters.FilterSpec(values=values or {})
    opening, summary = (filters.of_chosen_pairs(t, spec, layer.clients, layer.products)
                        for t in (layer.opening, layer.summary))
    chosen = layer.reporting.where(filters.dimension_predicate(spec))
    return stock_reports.stock_card_range(layer.reporting, chosen, opening, layer.summary, summary)


def next_opening_stock(spark: SparkSession, root: str, mes_corte: str | None = None) -> DataFrame:
    """The opening stock count that follows from the books at a month's end, as a written table."""
    layer = layer_for(spark, root)
    return materialise(stock_reports.next_opening_stock(
        layer.summary, layer.opening, layer.products, mes_corte), "next-opening-stock")


def opening_stock_depletion(spark: SparkSession, root: str) -> DataFrame:
    """When each pair's opening count was sold, and what remains of it."""
    layer = layer_for(spark, root)
    return stock_reports.opening_stock_depletion(layer.reporting, layer.opening, layer.products)


def stock_age(spark: SparkSession, root: str, fecha: str | None = None) -> DataFrame:
    """Units on hand at the end of ``fecha`` by the day they were delivered."""
    layer = layer_for(spark, root)
    return stock_history.stock_age(layer.reporting, layer.opening, layer.products, fecha)


def stockout_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every run of days on which a client had none of a product, and the sales lost."""
    layer = layer_for(spark, root)
    return stock_history.stockout_spells(layer.reporting, layer.opening)


def closed_month_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock of closed months that late rows changed."""
    layer = layer_for(spark, root)
    return stock_history.closed_month_restatement(layer.sellin, layer.sellout, layer.opening)


def supply_plan(spark: SparkSession, root: str) -> DataFrame:
    """The next supply round: transfers within a region and new deliveries, as a written table."""
    layer = layer_for(spark, root)
    held = stock_reports.next_opening_stock(layer.summary, layer.opening, layer.products)
    return materialise(supply.supply_plan(layer.summary, held, layer.clients, layer.products), "supply-plan")


def supply_risk(spark: SparkSession, root: str) -> DataFrame:
    """Products, sell-in units and rows at stock-out or over-stock risk."""
    return inventory.supply_risk(layer_for(spark, root).summary)


def supply_risk_detail(spark: SparkSession, root: str) -> DataFrame:
    """Client-product-months at stock-out or over-stock risk, with names."""
    layer = layer_for(spark, root)
    return inventory.supply_risk_detail(layer.summary, layer.clients, layer.products)


def monthly_product_table(spark: SparkSession, root: str) -> DataFrame:
    """Monthly summary rows with names and the reporting status rule."""
    layer = layer_for(spark, root)
    return inventory.monthly_product_table(layer.summary, layer.clients, layer.products)


def supply_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and closing stock per month and supply status."""
    return inventory.supply_status_counts(layer_for(spark, root).summary)


def doh_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Global days on hand and one-day shortage per sales channel."""
    layer = layer_for(spark, root)
    return inventory.doh_by_channel(layer.pairs, layer.clients)


def client_product_history(spark: SparkSession, root: str, cliente_id: str = "C0000001",
                           sku: int | None = None) -> DataFrame:
    """Monthly inventory history of one client and product."""
    return reports.client_product_history(layer_for(spark, root).summary, cliente_id, sku)


def overview_cube(spark: SparkSession, root: str) -> DataFrame:
    """The general view for every choice of channel, region and category, as a stored table."""
    return layer_for(spark, root).overview


# -- sales reports ----------------------------------------------------------
def header_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline units, value, kilos and lines for sell-in and sell-out."""
    return reports.header_totals(layer_for(spark, root).reporting)


def sales_trend_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sell-in and sell-out units, kilos and value."""
    return reports.sales_trend_month(layer_for(spark, root).reporting)


def sales_trend_day(spark: SparkSession, root: str, mes_txt: str | None = None) -> DataFrame:
    """Daily sell-in and sell-out of one month (default: latest sell-in month)."""
    return reports.sales_trend_day(layer_for(spark, root).reporting, mes_txt)


def filtered_sales(spark: SparkSession, root: str,
                   spec: filters.FilterSpec | None = None) -> DataFrame:
    """Reporting rows within a month range and dimension filters."""
    return filters.filtered_sales(layer_for(spark, root).loaded, spec or filters.FilterSpec())


def facet_options(spark: SparkSession, root: str,
                  spec: filters.FilterSpec | None = None) -> DataFrame:
    """Values of each dimension still available under the other filters."""
    return filters.facet_options(layer_for(spark, root).choices, spec or filters.FilterSpec())


def month_options(spark: SparkSession, root: str) -> DataFrame:
    """Sell-in months available for selection, with their line counts."""
    return reports.month_options(layer_for(spark, root).reporting)


def portfolio_mix(spark: SparkSession, root: str, categorias: tuple[str, ...] = ()) -> DataFrame:
    """Sell-in kilos by category (or subcategory of chosen categories) with shares."""
    return reports.portfolio_mix(layer_for(spark, root).reporting, tuple(categorias))


def channel_region_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sell-in value, units and kilos by channel and region, ranked by value."""
    return reports.channel_region_performance(layer_for(spark, root).reporting)


def top_products_in_out(spark: SparkSession, root: str) -> DataFrame:
    """The best sell-in products with both flows and their client lists."""
    layer = layer_for(spark, root)
    return reports.top_products_in_out(layer.reporting, layer.products)


def product_client_list(spark: SparkSession, root: str) -> DataFrame:
    """Per product: sell-in totals and the sorted list of its clients."""
    layer = layer_for(spark, root)
    return reports.product_client_list(layer.reporting, layer.products)


def client_scorecard(spark: SparkSession, root: str, exclude_sentinel: bool = False) -> DataFrame:
    """Per client: flows, sell-through, mean days on hand, net variation, rank."""
    layer = layer_for(spark, root)
    return reports.client_scorecard(layer.reporting, layer.summary, layer.clients,
                                    exclude_sentinel)


def client_product_scorecard(spark: SparkSession, root: str,
                             exclude_sentinel: bool = False) -> DataFrame:
    """Per client and product: flows, sell-through, mean days on hand, status."""
    layer = layer_for(spark, root)
    return reports.client_product_scorecard(layer.reporting, layer.summary, layer.clients,
                                            layer.products, exclude_sentinel)


def reach_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Clients that sold a product and its median line, for every range of months."""
    return period_reach.reach_any_period(layer_for(spark, root).sellout_summaries)


def assortment_gaps(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per client, the products that most similar clients buy and it doesn't."""
    layer = layer_for(spark, root)
    return assortment.assortment_gaps(layer.reporting, layer.clients, n)


def sellout_drop_alerts(spark: SparkSession, root: str, umbral: float = 50.0) -> DataFrame:
    """Sharp falls of sell-out by channel, category of a channel and client."""
    return alerts.sellout_drop_alerts(layer_for(spark, root).reporting, umbral)


def sellout_reporting_gaps(spark: SparkSession, root: str, dias_min: int = 14) -> DataFrame:
    """Stretches in which a client kept buying but reported no sell-out."""
    return alerts.sellout_reporting_gaps(layer_for(spark, root).reporting, dias_min)


def sellout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Six months of expected sell-out per client and product, with a test on the latest three."""
    monthly = sellout_model.monthly_sellout(layer_for(spark, root).reporting)
    return sellout_model.sellout_forecast(materialise(monthly, "monthly-sellout"))


def sell_through_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    """Sell-out units as a percentage of sell-in units per month and channel."""
    return reports.sell_through_by_channel_month(layer_for(spark, root).reporting)


# -- budget -----------------------------------------------------------------
def budget_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Sell-in value and kilos as a percentage of the budget."""
    layer = layer_for(spark, root)
    return budget_ops.budget_compliance(layer.reporting, layer.budget)


def budget_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Actual and budget per category as percentages of the total budget."""
    layer = layer_for(spark, root)
    return budget_ops.budget_contribution(layer.reporting, layer.budget)


def budget_compliance_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Sell-in value against budget per sales channel."""
    layer = layer_for(spark, root)
    return budget_ops.budget_compliance_by_channel(layer.reporting, layer.budget, layer.clients)


def budget_vs_actual_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Budget against actual sell-in per month, client and category."""
    layer = layer_for(spark, root)
    return budget_ops.budget_vs_actual_monthly(layer.reporting, layer.budget)


def budget_contribution_by_product(spark: SparkSession, root: str,
                                   categorias: tuple[str, ...] | None = None) -> DataFrame:
    """Products of chosen categories against their whole category budget."""
    layer = layer_for(spark, root)
    return budget_ops.budget_contribution_by_product(layer.reporting, layer.budget,
                                                     layer.products, categorias)


# -- market -----------------------------------------------------------------
def _panel(spark: SparkSession, root: str) -> DataFrame:
    return layer_for(spark, root).raw("market_panel")


def share_rank_segment(spark: SparkSession, root: str) -> DataFrame:
    """Top and bottom three channel-category segments by mean company share."""
    return market.share_rank_segment(_panel(spark, root))


def share_rank_month(spark: SparkSession, root: str) -> DataFrame:
    """Top and bottom three month-channel-category cells by rounded share."""
    return market.share_rank_month(_panel(spark, root))


def market_share_long(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean shares of the company, competitors and the rest (long form)."""
    return market.market_share_long(_panel(spark, root))


def market_history(spark: SparkSession, root: str, canal: str | None = None,
                   categoria: str | None = None) -> DataFrame:
    """Monthly market volume and value, and volume per player."""
    return market.market_history(_panel(spark, root), canal, categoria)


def market_lags(spark: SparkSession, root: str, canal: str | None = None,
                categoria: str | None = None) -> DataFrame:
    """Monthly market volume with its three previous months."""
    return market.market_lags(market_history(spark, root, canal, categoria))


def ar3_fit(spark: SparkSession, root: str, canal: str | None = None,
            categoria: str | None = None) -> DataFrame:
    """Least-squares AR(3) fit of monthly market volume."""
    return market.ar3_fit(market_lags(spark, root, canal, categoria))


def market_forecast(spark: SparkSession, root: str, canal: str | None = None,
                    categoria: str | None = None, seed: str = "fitted_row",
                    report: str | None = None) -> DataFrame:
    """Six-month market forecast split into company and competitor volumes.

    Its report, with months as yyyy-MM, is written as CSV to the folder
    ``report`` (default: a new one).
    """
    forecast = materialise(market.market_forecast(
        market_history(spark, root, canal, categoria), seed=seed), "forecast")
    jobs.write_forecast_report(spark, forecast, report)
    return forecast


def forecast_backtest(spark: SparkSession, root: str, min_meses: int = 24) -> DataFrame:
    """Every past forecast of each segment beside the volume that was sold."""
    return backtest.forecast_backtest(_panel(spark, root), min_meses)


def segment_market_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The six-month forecast for every channel-category segment at once."""
    return market.market_forecast(market.segment_history(_panel(spark, root)),
                                  keys=["canal", "categoria"])


def market_history_and_forecast(spark: SparkSession, root: str, canal: str | None = None,
                                categoria: str | None = None) -> DataFrame:
    """History and forecast of market and player volumes as one series."""
    history = market_history(spark, root, canal, categoria)
    return market.market_history_and_forecast(history, market.market_forecast(history))


def forecast_report_text(spark: SparkSession, root: str, canal: str | None = None,
                         categoria: str | None = None) -> DataFrame:
    """The six-month forecast as a report to read, one line a month."""
    return market.forecast_report_text(market.market_forecast(
        market_history(spark, root, canal, categoria)))


def market_section(spark: SparkSession, root: str, canales: tuple[str, ...] = (),
                   categorias: tuple[str, ...] = ()) -> DataFrame:
    """Share ranking, monthly shares, history and forecast of chosen channels and categories."""
    return market.market_section(market.of_segments(_panel(spark, root), canales, categorias))


# -- quality ----------------------------------------------------------------
RAW_TABLES = ("client_master", "product_master", "opening_stock", "sales_budget", "market_panel",
              "sellin_a", "sellin_b", "sellin_c", "sellout_a", "sellout_b")
SALES_MEASURES = ["unidades_vendidas", "kilos_vendidos", "kilos_vendidos_calculados", "valor_venta"]


def null_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column and repeated rows per table over the raw inputs."""
    layer = layer_for(spark, root)
    return quality.null_duplicate_report({t: layer.raw(t) for t in RAW_TABLES})


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distinct values, mode and exact numeric summary of the clean tables."""
    layer = layer_for(spark, root)
    return quality.column_profile({"sell_in": layer.sellin, "sell_out": layer.sellout,
                                   "clientes": layer.clients_clean,
                                   "productos": layer.raw("product_master"),
                                   "inventario_inicial": layer.opening})


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts and quartiles of the sales measures."""
    layer = layer_for(spark, root)
    return quality.approx_column_profile({"sell_in": layer.sellin, "sell_out": layer.sellout},
                                         SALES_MEASURES)


def units_boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of units per line for each flow."""
    layer = layer_for(spark, root)
    return quality.units_boxplot_stats(
        quality.flow_values(layer.sellin, layer.sellout, "unidades_vendidas"))


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Line value in 40 equal-width bins per flow."""
    layer = layer_for(spark, root)
    return quality.value_histogram(quality.flow_values(layer.sellin, layer.sellout, "valor_venta"))


def value_kde(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of line value on a 200-point grid per flow."""
    layer = layer_for(spark, root)
    return quality.value_kde(quality.flow_values(layer.sellin, layer.sellout, "valor_venta"))


def kilos_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported against derived kilos per flow and file tag."""
    layer = layer_for(spark, root)
    return quality.kilos_reconciliation(layer.sellin, layer.sellout)


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows dated outside their file's period, by layout and month."""
    layer = layer_for(spark, root)
    return quality.late_rows_report({l.table: layer.raw(l.table) for l in SALES_LAYOUTS},
                                    SALES_LAYOUTS)


def unresolved_client_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw client texts no rule resolved, with the rows that carry them."""
    layer = layer_for(spark, root)
    return quality.unresolved_client_names(layer.sales_std, layer.client_mapping)


def confusable_clients(spark: SparkSession, root: str, umbral: float = 0.9) -> DataFrame:
    """Pairs of clients whose names are so alike that sales can be booked to the wrong one."""
    return resolve.confusable_clients(layer_for(spark, root).clients, umbral,
                                      lambda df: materialise(df, "names"))


def sales_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sales layout: rows, repeats and defect counts."""
    layer = layer_for(spark, root)
    return quality.sales_validation_summary(
        {l.table: layer.raw(l.table) for l in SALES_LAYOUTS}, SALES_LAYOUTS,
        layer.client_mapping, layer.products)


def approx_active_clients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients and lines per month and product in sell-out."""
    return quality.approx_active_clients(layer_for(spark, root).sellout)


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of sell-out line value per category."""
    layer = layer_for(spark, root)
    return quality.approx_value_quantiles(layer.sellout, layer.products)


# -- jobs -------------------------------------------------------------------
def build_clean_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the whole clean layer and the monthly summary; one row per table written."""
    return jobs.build_clean_layer(spark, root, out)


def export_text_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean layer as eight headed CSV folders; one row per folder."""
    return jobs.export_text_layer(spark, root, out)


def inventory_month_close(spark: SparkSession, root: str, store: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Close the inventory month by month into a restartable store."""
    return jobs.inventory_month_close(spark, root, store, stop_after)


def incremental_file_load(spark: SparkSession, root: str, store: str | None = None,
                          files_per_batch: int = 1,
                          stop_after: int | None = None) -> DataFrame:
    """Load delivery files by name into file-keyed clean tables; re-loads replace."""
    return jobs.incremental_file_load(spark, root, store, files_per_batch, stop_after)


def dashboard_refresh(spark: SparkSession, root: str,
                      spec: filters.FilterSpec | None = None) -> DataFrame:
    """Recompute every dashboard report for one filter setting; rows per report."""
    return jobs.dashboard_refresh(spark, root, spec)


# -- streams ----------------------------------------------------------------
def sellout_stream_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stream the sell-out files into the clean sell-out table (exactly once)."""
    return ingest.sellout_stream_ingest(spark, root, store)


def stream_running_stock(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-pair stock kept current as sell-in and sell-out files stream in."""
    return ingest.stream_running_stock(spark, root, store)


def stream_daily_sellin(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily sell-in per client kept current as invoice files stream in."""
    return ingest.stream_daily_sellin(spark, root, store)
