"""The general view against the reports of the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendero import api
from tendero.operators import inventory, overview
from tendero.plans.layer import layer_for


def close(a, b):
    assert a == pytest.approx(b, rel=1e-9, abs=1e-6)


def test_grand_total_equals_the_single_reports(spark, small):
    total = api.overview_cube(spark, small).where("canal is null and regional is null and categoria is null")
    assert total.count() == 1
    row, stock = total.first(), api.current_stock(spark, small).first()
    doh, budget = api.global_doh(spark, small).first(), api.budget_compliance(spark, small).first()
    close(row.stock_unidades, stock.unidades)
    close(row.stock_valor, stock.valor)
    close(row.doh, doh.doh)
    close(row.presupuesto_valor, budget.presupuesto_valor)
    assert (row.salud, row.pct_presupuesto) == (doh.salud, budget.pct_valor)


def test_roll_ups_equal_their_own_rows(spark, small):
    cube, layer = api.overview_cube(spark, small).toPandas(), layer_for(spark, small)
    assert not cube.duplicated(overview.DIMENSIONS).any()
    clients = layer.clients.toPandas().set_index("cliente_id")
    for canal, regional in [(clients.canal.iloc[0], None), (clients.canal.iloc[1], clients.regional.iloc[1])]:
        own = clients[(clients.canal == canal) & ((clients.regional == regional) | (regional is None))].index
        chosen = F.col("cliente_id").isin(*own)
        pairs = inventory.pair_stock(layer.reporting.where(chosen), layer.opening.where(chosen))
        row = cube[(cube.canal == canal) & cube.categoria.isna()
                   & (cube.regional.isna() if regional is None else cube.regional == regional)]
        assert len(row) == 1
        close(row.stock_valor.iloc[0], inventory.current_stock(pairs).first().valor)
        close(row.doh.iloc[0], inventory.global_doh(pairs).first().doh)
    cells = cube.dropna(subset=overview.DIMENSIONS)
    by_category = cube[cube.canal.isna() & cube.regional.isna() & cube.categoria.notna()]
    for c in ("valor_si", "unidades_so", "presupuesto_valor"):
        np.testing.assert_allclose(cells.groupby("categoria")[c].sum().to_numpy(),
                                   by_category.sort_values("categoria")[c].to_numpy(), rtol=1e-9)


def test_budget_light_at_its_limits(spark):
    rows = spark.createDataFrame([(100.0,), (99.9,), (80.0,), (79.9,), (0.0,), (None,)], "p double")
    got = [r[0] for r in rows.select(overview.budget_light(F.col("p"))).collect()]
    assert got == ["Verde", "Amarillo", "Amarillo", "Rojo", "Rojo", None]
