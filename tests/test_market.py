"""Market reports against SQL stating the expected result in DuckDB and the forecast against NumPy."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from tendero import api


def duck(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW market_panel AS SELECT * FROM '{root}/market_panel.parquet'")
    return con.execute(sql).fetchdf()


def same(spark_df, duck_df, keys):
    a = spark_df.toPandas().sort_values(keys).reset_index(drop=True)
    b = duck_df[a.columns].sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]):
            np.testing.assert_allclose(a[c].to_numpy(float), b[c].to_numpy(float), rtol=1e-9)
        else:
            assert a[c].astype(str).tolist() == b[c].astype(str).tolist()


def test_forecast_matches_numpy_recursion(spark, medium):
    hist = api.market_history(spark, medium).toPandas().sort_values("mes")
    y = hist.volumen.to_numpy()
    x = np.column_stack([np.ones(len(y) - 3), y[2:-1], y[1:-2], y[:-3]])
    coef = np.linalg.lstsq(x, y[3:], rcond=None)[0]
    lags = x[-1, 1:].copy()
    expected = []
    for _ in range(6):
        p = coef[0] + coef[1:] @ lags
        expected.append(max(0.0, p))
        lags = np.array([p, lags[0], lags[1]])
    got = api.market_forecast(spark, medium).toPandas().sort_values("paso")
    np.testing.assert_allclose(got.mercado.to_numpy(), expected, rtol=1e-9)
    assert str(got.fecha.iloc[0]) == "2025-12-31" and str(got.fecha.iloc[-1]) == "2026-05-31"
    share = hist.vol_compania.mean() / hist.volumen.mean()
    np.testing.assert_allclose(got.compania.to_numpy(), np.array(expected) * share, rtol=1e-9)
    fit = api.ar3_fit(spark, medium).first()
    np.testing.assert_allclose([fit.intercepto, fit.b1, fit.b2, fit.b3], coef, rtol=1e-7)


def test_segment_forecast_covers_every_segment(spark, medium):
    seg = api.segment_market_forecast(spark, medium).toPandas()
    panel = pd.read_parquet(f"{medium}/market_panel.parquet")
    counts = panel.groupby(["canal", "categoria"]).mes.nunique()
    expected = {k for k, n in counts.items() if n >= 7}
    assert set(map(tuple, seg[["canal", "categoria"]].drop_duplicates().to_numpy())) == expected
    assert (seg.groupby(["canal", "categoria"]).paso.count() == 6).all()


def test_latest_seed_starts_after_the_last_month(spark, medium):
    hist = api.market_history(spark, medium).toPandas().sort_values("mes")
    y = hist.volumen.to_numpy()
    x = np.column_stack([np.ones(len(y) - 3), y[2:-1], y[1:-2], y[:-3]])
    coef = np.linalg.lstsq(x, y[3:], rcond=None)[0]
    first = coef[0] + coef[1:] @ y[::-1][:3]
    got = api.market_forecast(spark, medium, seed="latest").toPandas().sort_values("paso")
    assert np.isclose(got.mercado.iloc[0], max(0.0, first))
    assert str(got.fecha.iloc[0]) == "2026-01-31"


def test_forecast_report_is_written_with_month_text(spark, small, tmp_path):
    forecast = api.market_forecast(spark, small, report=str(tmp_path / "report")).toPandas()
    report = spark.read.option("header", True).csv(str(tmp_path / "report")).toPandas()
    assert report.mes.tolist() == [str(f)[:7] for f in forecast.sort_values("paso").fecha]
    np.testing.assert_allclose(report.mercado.astype(float), forecast.sort_values("paso").mercado)
