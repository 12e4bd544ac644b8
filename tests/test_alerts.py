"""Sell-out alerts and reporting gaps against plain loops over the reporting rows."""

import datetime as dt
from collections import defaultdict

import pytest

from tendero import api

DAY = dt.timedelta(days=1)
SALES = ("flujo string, fecha_factura date, canal string, categoria string, cliente_id string, sku long, "
         "unidades_vendidas double")


@pytest.fixture(scope="module")
def rows(spark, small):
    return api.load_clean_layer(spark, small).where("fecha_factura > '2024-12-31'").collect()


def test_all_reporting_gaps(spark, small, rows):
    last = max(r.fecha_factura for r in rows)
    bought, reports, first = defaultdict(float), set(), {}
    for r in rows:
        first[r.cliente_id] = min(first.get(r.cliente_id, last), r.fecha_factura)
        if r.flujo == "Sell-Out":
            reports.add((r.cliente_id, r.fecha_factura))
        else:
            bought[r.cliente_id, r.fecha_factura] += r.unidades_vendidas or 0
    want = {}
    for client, day in first.items():
        begun, units = None, 0.0
        ever = any(c == client for c, _ in reports)
        while day <= last + DAY:
            silent = day <= last and (client, day) not in reports
            if silent:
                begun, units = begun or day, units + bought.get((client, day), 0.0)
            elif begun:
                length = (day - begun).days
                if length >= 5 and units > 0:
                    want[client, begun] = (day - DAY, length, day > last, not ever, units)
                begun, units = None, 0.0
            day += DAY
    got = api.sellout_reporting_gaps(spark, small, 5).collect()
    assert {(r.cliente_id, r.inicio): tuple(r)[2:] for r in got} == want
    assert len(got) == len(want) > 0
