"""The sell-out forecast: its quality on months it hasn't seen, and its shape."""

import datetime as dt
from collections import defaultdict

import pytest

from tendero import api
from tendero.operators.sellout_forecast import monthly_sellout, sellout_forecast


@pytest.mark.parametrize("size", ["small", "medium"])
def test_better_than_last_month_and_mean(spark, request, size):
    folder = request.getfixturevalue(size)
    sold = defaultdict(dict)
    for r in monthly_sellout(api.load_clean_layer(spark, folder)).collect():
        sold[r.cliente_id, r.sku][r.mes.month] = r.u
    last = max(m for months in sold.values() for m in months)
    errors = [0.0, 0.0, 0.0]
    tests, coming = 0, 0
    for r in api.sellout_forecast(spark, folder).collect():
        assert r.pronostico >= 0
        units = sold[r.cliente_id, r.sku]
        if r.tipo == "pronostico":
            coming += 1
            assert r.real is None
            continue
        tests += 1
        assert r.real == units.get(r.mes.month, 0.0) and last - 3 < r.mes.month <= last
        before = [units.get(m, 0.0) for m in range(1, last - 2)]
        for i, guess in enumerate((r.pronostico, before[-1], sum(before) / len(before))):
            errors[i] += (guess - r.real) ** 2
    assert tests == 3 * sum(min(months) <= last - 3 for months in sold.values())
    assert coming == 6 * len(sold)
    assert errors[0] < min(errors[1:])


def test_test_months_dont_reach_their_own_forecast(spark):
    def table(late):  # made-up sales of two clients
        rows = [(c, 1, dt.date(2025, m, 1), float(m * u if m < 8 else late))
                for c, u in (("A", 3), ("B", 1)) for m in range(1, 11)]
        return spark.createDataFrame(rows, "cliente_id string, sku long, mes date, u double")

    def forecasts(late):
        return {(r.cliente_id, r.mes): r.pronostico
                for r in sellout_forecast(table(late)).where("tipo = 'prueba'").collect()}

    assert forecasts(0) == forecasts(500) and len(forecasts(0)) == 6
    assert sellout_forecast(table(0).limit(0)).isEmpty()
    assert sellout_forecast(table(0).where("mes < '2025-02-01'")).count() == 12
