"""Zero-floored running inventory against a stepwise loop."""

import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tendero import api
from tendero.operators.inventory import with_floored_balance
from tendero.plans import jobs


def stepwise(opening, changes):
    out, inv = [], opening
    for c in changes:
        inv = max(0.0, inv + c)
        out.append(inv)
    return out


def test_example_from_the_floor_rule(spark):
    df = spark.createDataFrame([("p", 1, 5.0, -8.0), ("p", 2, 5.0, 2.0), ("p", 3, 5.0, -1.0)],
                               "k string, t int, o double, d double")
    got = with_floored_balance(df, ["k"], "t", "o", "d", "c", "prev").orderBy("t").collect()
    assert [r.c for r in got] == [0.0, 2.0, 1.0]
    assert [r.prev for r in got] == [5.0, 0.0, 2.0]


def test_random_series_match_the_loop(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for k in range(40):
        opening = float(rng.randint(0, 20))
        changes = [float(rng.randint(-15, 12)) for _ in range(24)]
        expected[k] = stepwise(opening, changes)
        rows += [(k, t, opening, c) for t, c in enumerate(changes)]
    df = spark.createDataFrame(rows, "k int, t int, o double, d double")
    got = with_floored_balance(df, ["k"], "t", "o", "d", "c").toPandas()
    for k, series in expected.items():
        assert got[got.k == k].sort_values("t").c.tolist() == series


def test_monthly_summary_against_loop(spark, small):
    summary = api.monthly_inventory_summary(spark, small).toPandas()
    weights = pd.read_parquet(f"{small}/product_master.parquet").set_index("sku").peso_kg
    assert not summary.duplicated(["mes", "cliente_id", "sku"]).any()
    for (_, _), g in summary.sort_values("mes").groupby(["cliente_id", "sku"]):
        opening = g.unidades_inicial.iloc[0]
        assert g.inventario_anterior.iloc[0] == opening
        assert g.unidades_inventario_final.tolist() == stepwise(opening,
                                                                g.variacion_inventario.tolist())
        weight = weights[g.sku.iloc[0]]
        np.testing.assert_allclose(g.kilos_inventario_final, stepwise(
            opening * weight, (g.variacion_inventario * weight).tolist()), rtol=1e-9, atol=1e-6)
    assert summary[summary.unidades_inicial == 0].kilos_inventario_final.max() > 0
    assert (summary.unidades_inventario_final >= 0).all()
    assert (summary.kilos_inventario_final >= 0).all()


def test_month_close_resumes_to_the_same_table(spark, small, tmp_path):
    store = str(tmp_path / "close")
    first = api.inventory_month_close(spark, small, store, stop_after=3)
    assert first.select("mes").distinct().count() == 3
    full = api.inventory_month_close(spark, small, store)
    summary = api.monthly_inventory_summary(spark, small)
    a = full.toPandas().sort_values(["mes", "cliente_id", "sku"]).reset_index(drop=True)
    b = summary.toPandas().sort_values(["mes", "cliente_id", "sku"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9)


def test_month_close_works_each_month_out_once(spark, small, tmp_path, monkeypatch):
    drawn = F.udf(lambda: float(int.from_bytes(os.urandom(3), "big")), "double").asNondeterministic()
    month_rows = jobs._month_rows
    # made-up units that differ whenever they are worked out anew
    monkeypatch.setattr(jobs, "_month_rows", lambda layer, month: month_rows(layer, month).withColumn(
        "unidades_sell_in", drawn()))
    store = str(tmp_path / "close")
    api.inventory_month_close(spark, small, store, stop_after=1)
    stored, carried = (spark.read.parquet(f"{store}/{table}").toPandas().sort_values(["cliente_id", "sku"])
                       for table in ("resumen", "estado"))
    assert len(stored) > 0
    assert stored.unidades_inventario_final.tolist() == carried.prev_units.tolist()


def test_current_stock_equals_sum_of_streamed_pairs(spark, small):
    stock = api.current_stock(spark, small).first()
    pairs = api.stream_running_stock(spark, small)
    total = pairs.agg(F.sum("stock_unidades")).first()[0]
    assert abs(stock.unidades - total) < 1e-6


def test_global_doh_examples(spark):
    from tendero.operators.inventory import global_doh
    pairs = spark.createDataFrame([(10.0, 60.0, 600.0, 6.0)], "u double, su double, sv double, "
                                  "sk double")
    r = global_doh(pairs).first()
    assert (r.doh, r.faltante_unidades, r.salud) == (5.0, 0.0, "Bien")
    pairs = spark.createDataFrame([(0.0, 60.0, 600.0, 6.0)], "u double, su double, sv double, "
                                  "sk double")
    r = global_doh(pairs).first()
    assert (r.faltante_unidades, r.faltante_valor, r.faltante_kilos) == (2.0, 20.0, 0.2)


def test_daily_carry_options(spark, small):
    shared = api.daily_inventory(spark, small).toPandas()
    own = api.daily_inventory(spark, small, opening_by="client_product").toPandas()
    assert len(shared) == len(own)
    for frame in (shared, own):
        assert (frame.inv_final >= 0).all()
        first = frame.sort_values("fecha").groupby(["sku", "cliente_id"]).head(1)
        assert (first.inv_anterior >= 0).all()
    opening = api.opening_stock_clean(spark, small).toPandas()
    per_pair = opening.groupby(["cliente_id", "sku"]).unidades_inventario.sum()
    first = own.sort_values("fecha").groupby(["sku", "cliente_id"]).head(1)
    for _, r in first.iterrows():
        assert r.inv_anterior == per_pair.get((r.cliente_id, r.sku), 0)
