"""Past forecasts against the forecast of the panel cut at their month."""

import datetime as dt
import random

import numpy as np

from tendero import api
from tendero.operators import backtest

PANEL = ("canal string, categoria string, mes date, ventas_mercado_volumen double, "
         "ventas_mercado_valor double, share_compania double, share_competidor_1 double, "
         "share_competidor_2 double")


def made_up_panel(spark):
    """Segments with noise, growth in a straight line, no sales, and few months."""
    rng = random.Random(5)
    series = {"noisy": [rng.uniform(5e5, 9e5) for _ in range(20)],
              "straight": [1000.0 + 10 * i for i in range(20)],
              "flat": [300.0] * 20, "none": [0.0] * 20, "short": [float(i * i) for i in range(8)],
              "then noisy": [50.0] * 10 + [rng.uniform(10, 90) for _ in range(10)]}
    rows = [(name, "k", dt.date(2023 + i // 12, i % 12 + 1, 1), v, 1.0, 0.5, 0.25, 0.1)
            for name, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame([*rows, rows[3]], PANEL)


def test_later_months_change_no_earlier_forecast(spark, small):
    panel = spark.read.parquet(f"{small}/market_panel.parquet")
    keys = ["canal", "categoria", "mes_origen", "paso"]
    whole = api.forecast_backtest(spark, small).toPandas().set_index(keys)
    before = backtest.forecast_backtest(panel.where("mes < '2025-01-01'")).toPandas().set_index(keys)
    assert 0 < len(before) < len(whole) and not whole.index.duplicated().any()
    same = whole.loc[before.index]
    np.testing.assert_allclose(same.pronostico, before.pronostico, rtol=1e-9)
    assert (same.real == before.real).all()
