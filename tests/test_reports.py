"""Report invariants and hand-checked rules on the sample tables."""

import numpy as np
import pytest

from tendero import api
from tendero.plans.filters import FilterSpec


def test_header_totals_match_the_trend(spark, small):
    head = {r.flujo: r for r in api.header_totals(spark, small).collect()}
    trend = api.sales_trend_month(spark, small).toPandas()
    for flow, row in head.items():
        assert np.isclose(trend[trend.flujo == flow].unidades.sum(), row.unidades)


def test_mix_sums_to_one_hundred(spark, small):
    pct = api.portfolio_mix(spark, small).toPandas().pct.sum()
    assert np.isclose(pct, 100.0)


def test_facets_without_filters_are_all_values(spark, small):
    facets = api.facet_options(spark, small).toPandas()
    rows = api.filtered_sales(spark, small).where("flujo = 'Sell-In'").toPandas()
    for dim in ("canal", "marca", "cliente"):
        assert set(facets[facets.dimension == dim].valor) == set(rows[dim].dropna())


def test_a_dimension_filter_does_not_narrow_its_own_options(spark, small):
    spec = FilterSpec(values={"canal": ("Hiper y Super",)})
    facets = api.facet_options(spark, small, spec).toPandas()
    all_channels = set(api.facet_options(spark, small).toPandas().query(
        "dimension == 'canal'").valor)
    assert set(facets[facets.dimension == "canal"].valor) == all_channels
    rows = api.filtered_sales(spark, small, spec).toPandas()
    assert set(rows.canal) == {"Hiper y Super"}


def test_scorecard_rank_is_a_permutation(spark, small):
    card = api.client_scorecard(spark, small).toPandas()
    assert sorted(card["rank"]) == list(range(1, len(card) + 1))
    top = card.sort_values("rank").iloc[0]
    assert top.valor_si == card.valor_si.max()


@pytest.mark.parametrize("name", ["budget_compliance", "budget_contribution",
                                  "budget_compliance_by_channel", "budget_vs_actual_monthly",
                                  "budget_contribution_by_product"])
def test_budget_reports_run(spark, small, name):
    assert getattr(api, name)(spark, small).count() >= 1


def test_channel_budget_adds_up(spark, small):
    total = api.budget_compliance(spark, small).first().real_valor
    per = api.budget_compliance_by_channel(spark, small).toPandas().real_valor.sum()
    assert np.isclose(total, per)


def test_scorecard_without_the_no_sales_marker(spark, small):
    summary = api.monthly_inventory_summary(spark, small).toPandas()
    card = api.client_product_scorecard(spark, small, exclude_sentinel=True).toPandas()
    real = summary[summary.doh != 999].groupby(["cliente_id", "sku"]).doh.mean()
    merged = card.merge(real.rename("m").reset_index(), on=["cliente_id", "sku"])
    assert np.allclose(merged.doh_promedio, merged.m)


def test_multi_month_total_basis_keeps_the_whole_stock(spark, small):
    total = api.multi_month_doh(spark, small, stock_basis="total").first()
    stock = api.current_stock(spark, small).first()
    assert np.isclose(total.stock_unidades, stock.unidades)


def test_dashboard_refresh_with_filters(spark, small):
    spec = FilterSpec(mes_desde="2025-03", mes_hasta="2025-06",
                      values={"categoria": ("QUESOS FRESCOS", "FIAMBRES")})
    counts = {r.reporte: r.filas for r in api.dashboard_refresh(spark, small, spec).collect()}
    assert counts["header_totals"] == 2 and counts["global_doh"] == 1
    mix = api.portfolio_mix(spark, small, ("QUESOS FRESCOS",)).toPandas()
    assert np.isclose(mix.pct.sum(), 100.0)
