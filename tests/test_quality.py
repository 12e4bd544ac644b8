"""Distribution reports against exact NumPy computations."""

from collections import Counter

import numpy as np
import pandas as pd

from tendero import api
from tendero.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.integers(0, 50, 3000)]
    rows += [("b", float(v)) for v in rng.lognormal(3, 2, 2001)] + [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for _, r in got.iterrows():
        vals = pdf[pdf.g == r.g].v.to_numpy()
        np.testing.assert_allclose([r.p25, r.p50, r.p75],
                                   np.quantile(vals, [0.25, 0.5, 0.75]), rtol=1e-12)


def test_boxplot_and_histogram(spark, small):
    box = api.units_boxplot_stats(spark, small).toPandas()
    units = api.consolidate_sellin(spark, small).toPandas().unidades_vendidas.dropna().to_numpy()
    row = box[box.flujo == "Sell-In"].iloc[0]
    q1, q3 = np.quantile(units, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert row.n == len(units)
    assert row.bigote_superior == units[units <= hi].max()
    assert row.atipicos == ((units < lo) | (units > hi)).sum()
    hist = api.value_histogram(spark, small).toPandas()
    assert len(hist) == 80
    values = api.consolidate_sellin(spark, small).toPandas().valor_venta.dropna()
    assert hist[hist.flujo == "Sell-In"].filas.sum() == len(values)


def test_kde_within_one_percent_of_exact(spark, small):
    kde = api.value_kde(spark, small).toPandas()
    x = api.consolidate_sellout(spark, small).toPandas().valor_venta.dropna().to_numpy()
    n, h = len(x), x.std(ddof=1) * len(x) ** -0.2
    got = kde[kde.flujo == "Sell-Out"].sort_values("punto")
    z = (got.x.to_numpy()[:, None] - x[None, :]) / h
    exact = np.exp(-0.5 * z * z).sum(axis=1) / np.sqrt(2 * np.pi) / (n * h)
    assert np.abs(got.densidad.to_numpy() - exact).max() <= 0.01 * exact.max()


def test_null_report_counts_true_nulls(spark, small):
    rep = api.null_duplicate_report(spark, small).toPandas()
    raw = pd.read_parquet(f"{small}/sellin_a.parquet")
    mine = rep[rep.tabla == "sellin_a"].set_index("columna")
    for c in raw.columns:
        assert mine.loc[c, "nulos"] == raw[c].isna().sum()
    assert mine.filas_repetidas.iloc[0] == len(raw) - len(raw.drop_duplicates())


def test_approximate_reports_within_bounds(spark, small):
    approx = api.approx_active_clients(spark, small).toPandas()
    out = api.consolidate_sellout(spark, small).toPandas().dropna(subset=["mes", "cliente_id"])
    exact = out.groupby(["mes", "sku"]).cliente_id.nunique().rename("e").reset_index()
    m = approx.merge(exact, on=["mes", "sku"])
    assert len(m) == len(exact) and (m.clientes == m.e).all()


def test_profile_of_every_column(spark, odd):
    tables = {"sell_in": api.consolidate_sellin, "sell_out": api.consolidate_sellout,
              "clientes": api.clean_client_master, "inventario_inicial": api.opening_stock_clean}
    got = {(r.tabla, r.columna): r for r in api.column_profile(spark, odd).collect()}
    for name, table in tables.items():
        df = table(spark, odd)
        rows = df.collect()
        for column, kind in df.dtypes:
            values = [r[column] for r in rows if r[column] is not None]
            r = got[name, column]
            assert (r.conteo, r.unicos) == (len(values), len(set(values)))
            if kind in ("string", "date"):
                texts = Counter(str(v) for v in values)
                top = min(texts, key=lambda t: (-texts[t], t), default=None)
                assert (r.top, r.frecuencia) == (top, texts[top] if texts else None)
                assert r.media is None and r.desviacion is None and r.p50 is None
            elif values:
                x = np.array(values, float)
                want = [x.mean(), x.min(), *np.quantile(x, [0.25, 0.5, 0.75]), x.max()]
                np.testing.assert_allclose([r.media, r.minimo, r.p25, r.p50, r.p75, r.maximo], want, rtol=1e-9)
                if len(x) > 1:
                    np.testing.assert_allclose(r.desviacion, x.std(ddof=1), rtol=1e-9, atol=1e-12)
                assert r.top is None and r.frecuencia is None
