"""Clean layer against SQL stating the expected result and its own invariants."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from conftest import assert_same_rows
from tendero import api
from tendero.operators import budget, clean
from tendero.plans.layer import CleanLayer
from tendero.sources.raw import RAW_SCHEMAS, SELLIN_LAYOUTS

RAW = ["client_master", "product_master", "opening_stock", "sales_budget", "sellin_a",
       "sellin_b", "sellin_c", "sellout_a", "sellout_b"]


def duck(root, sql):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("name,sql", [
    ("clean_client_master", clean.CLEAN_CLIENT_MASTER_SQL),
    ("opening_stock_clean", clean.OPENING_STOCK_CLEAN_SQL),
    ("standardize_budget", clean.STANDARDIZE_BUDGET_SQL),
])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_against_expected_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(api, name)(spark, root).toPandas(), duck(root, sql))


def test_every_raw_sales_row_is_clean_or_quarantined(spark, small):
    std = api.load_clean_layer  # the reporting rows are a subset of the clean rows
    assert std is not None
    q = api.unknown_sku_quarantine(spark, small).count()
    raw = sum(pd.read_parquet(f"{small}/{t}.parquet").shape[0] for t in RAW[4:])
    from tendero.plans.layer import layer_for
    known = layer_for(spark, small).sales_std.where("sku is not null").join(
        layer_for(spark, small).products.select("sku"), "sku", "left_semi").count()
    assert known + q == raw


def test_clean_sales_have_known_skus_and_no_repeats(spark, small):
    for name in ("consolidate_sellin", "consolidate_sellout"):
        df = getattr(api, name)(spark, small)
        assert df.count() == df.distinct().count()
        assert df.where("sku is null").count() == 0
        pdf = df.toPandas()
        products = pd.read_parquet(f"{small}/product_master.parquet")
        assert set(pdf.sku) <= set(products.sku)
        w = pdf.merge(products[["sku", "peso_kg"]], on="sku")
        mask = w.unidades_vendidas.notna()
        np.testing.assert_allclose(w.kilos_vendidos_calculados[mask],
                                   (w.unidades_vendidas * w.peso_kg)[mask], atol=0.0051)


def test_reporting_rows_label_missing_dimensions(spark, odd):
    pdf = api.load_clean_layer(spark, odd).toPandas()
    assert pdf.fecha_factura.notna().all() and pdf.cliente_id.notna().all()
    for c in ("canal", "categoria", "subcategoria", "regional", "tipo_producto", "marca",
              "origen"):
        assert pdf[c].notna().all()


def test_missing_input_fails_clearly(spark, tmp_path):
    from tendero.sources.raw import MissingInputError
    with pytest.raises(MissingInputError, match="sellin_a"):
        api.load_clean_layer(spark, str(tmp_path / "nothing-here"))


def test_build_writes_clean_and_work_tables(spark, small, tmp_path):
    written = {r.tabla: r.filas for r in api.build_clean_layer(spark, small,
                                                                str(tmp_path / "layer")).collect()}
    assert written["sell_in"] == api.consolidate_sellin(spark, small).count()
    assert written["cuarentena"] == api.unknown_sku_quarantine(spark, small).count()
    assert len(written) == 10


def test_cleaning_stores_what_it_leaves_out(spark, small):
    layer = CleanLayer(spark, small)
    kept = layer.sellout.count()
    stored = spark.read.parquet(f"{layer.folder}/quarantine")
    assert kept > 0 and stored.where("layout = 'sellout_a'").count() > 0
    assert stored.count() == api.unknown_sku_quarantine(spark, small).count()


def test_sales_rows_are_not_sorted_to_find_their_client(spark):
    rows = spark.createDataFrame([("a", 1, 2.0, None)],
                                 "cliente_texto string, sku long, unidades_vendidas double, fecha_factura date")
    mapping = spark.createDataFrame([("a", "C0000001")], "raw_value string, cliente_id string")
    products = spark.createDataFrame([(1, 0.5)], "sku long, peso_kg double")
    plan = clean.resolve_and_weigh(rows, mapping, products)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def sales_folder():
    """A reader of made-up masters, stock, budget and sales, the same for every folder."""
    rows = {"client_master": [("C0000001", "Uno", "Norte", "Sur", None, None, None)],
            "product_master": [(7, "Queso", 0.5, "UND", None, "Q", "QUESOS", None, "M", None)],
            "sellin_a": [("1/2/2025", "uno", "SKU-7", 3.0, None, 30.0, None, "a.csv"),
                         ("1/2/2025", "UNO", "7.0", 3.0, None, 30.0, None, "a.csv"),
                         ("2/3/2025", "Uno", "sku 8", 1.0, None, 9.0, None, "a.csv"),
                         ("31/2/2025", "Uno", "7", 1.0, None, 5.0, None, "a.csv"),
                         ("3/3/2025", "Uno", None, 1.0, None, 9.0, None, "a.csv")],
            "sales_budget": [("2025-02-01", "Uno", "Norte", "QUESOS", 60.0, 3.0)]}
    return lambda spark, root, name: spark.createDataFrame(rows.get(name, []), RAW_SCHEMAS[name])


def test_each_sku_text_is_read_once_for_all_sales_rows(spark):
    layer = CleanLayer(spark, "unused", reader=sales_folder())
    assert [(r.sku, r.valor_venta) for r in layer.sellin.orderBy("valor_venta").collect()] == [(7, 5.0), (7, 30.0)]
    assert {(r.sku_texto, r.sku) for r in layer.quarantine.collect()} == {("sku 8", 8), (None, None)}
    assert layer.with_skus(SELLIN_LAYOUTS)._jdf.queryExecution().optimizedPlan().toString().count("regexp") == 0


def test_a_short_name_mapping_leaves_the_sales_rows_where_they_are(spark):
    rows = spark.createDataFrame([("a", 1, 2.0, None)],
                                 "cliente_texto string, sku long, unidades_vendidas double, fecha_factura date")
    mapping = spark.createDataFrame([("a", "C0000001")], "raw_value string, cliente_id string")
    products = spark.createDataFrame([(1, 0.5)], "sku long, peso_kg double")
    weighed = clean.resolve_and_weigh(rows, mapping, products, few_texts=True)
    assert "hashpartitioning" not in weighed._jdf.queryExecution().executedPlan().toString()
    assert [r.cliente_id for r in weighed.collect()] == ["C0000001"]


def test_a_report_does_not_store_all_reporting_rows_first(spark):
    layer = CleanLayer(spark, "unused", reader=sales_folder())
    report = budget.budget_contribution(layer.reporting, layer.budget).collect()
    direct = layer.reporting.collect()
    assert not any("/reporting/" in f for f in layer.reporting.inputFiles())
    assert len(direct) == 1 and direct == layer.loaded.collect()
    assert all("/reporting/" in f for f in layer.reporting.inputFiles())
    assert report == budget.budget_contribution(layer.reporting, layer.budget).collect()
