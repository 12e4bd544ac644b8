"""Every query runs on the small copy with nulls, repeats and repeated keys."""

import pytest

from tendero import api

QUERIES = ["consolidate_sellin", "consolidate_sellout", "resolve_client_names",
           "clean_client_master", "opening_stock_clean", "standardize_budget",
           "enriched_transactions", "load_clean_layer", "unknown_sku_quarantine",
           "monthly_inventory_summary", "monthly_flows_pivot", "daily_inventory",
           "current_stock", "global_doh", "multi_month_doh", "stock_card", "supply_risk",
           "supply_risk_detail", "monthly_product_table", "supply_status_counts",
           "doh_by_channel", "client_product_history", "header_totals", "sales_trend_month",
           "sales_trend_day", "filtered_sales", "facet_options", "month_options",
           "portfolio_mix", "channel_region_performance", "top_products_in_out",
           "product_client_list", "client_scorecard", "client_product_scorecard",
           "sell_through_by_channel_month", "budget_compliance", "budget_contribution",
           "budget_compliance_by_channel", "budget_vs_actual_monthly",
           "budget_contribution_by_product", "share_rank_segment", "share_rank_month",
           "market_share_long", "market_history", "market_lags", "ar3_fit", "market_forecast",
           "segment_market_forecast", "market_history_and_forecast", "null_duplicate_report",
           "column_profile", "approx_column_profile", "units_boxplot_stats", "value_histogram",
           "value_kde", "kilos_reconciliation", "late_rows_report", "unresolved_client_names",
           "sales_validation_summary", "approx_active_clients", "approx_value_quantiles"]


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_odd_rows(spark, odd, name):
    df = getattr(api, name)(spark, odd)
    df.collect()
    assert len(df.columns) > 0


def test_enriched_rows_are_not_multiplied(spark, odd):
    tx = api.enriched_transactions(spark, odd).count()
    assert tx == api.consolidate_sellin(spark, odd).count() + \
        api.consolidate_sellout(spark, odd).count()
