"""Ranges of months answered from stored sketches, against the sales rows themselves."""

import datetime as dt
from collections import defaultdict

from tendero import api
from tendero.operators import period_reach

ROWS = "sku long, mes date, fecha_factura date, cliente_id string, unidades_vendidas double"


def month(number):
    return dt.date(2025, number, 1)


def compare(sellout, got):
    """Every range has exact lines, clients within 5 % and a median close to the middle rank."""
    lines = defaultdict(list)
    for r in sellout.where("cliente_id is not null and fecha_factura > '2024-12-31'").collect():
        lines[r.sku].append((r.mes, r.cliente_id, r.unidades_vendidas))
    months = sorted({m for rows in lines.values() for m, _, _ in rows})
    found = {(r.sku, r.desde, r.hasta): r for r in got.collect()}
    expected = 0
    for sku, rows in lines.items():
        for i, first in enumerate(months):
            for last in months[i:]:
                inside = [r for r in rows if first <= r[0] <= last]
                if not inside:
                    assert (sku, first, last) not in found
                    continue
                expected += 1
                row = found[sku, first, last]
                clients = len({c for _, c, _ in inside})
                units = sorted(u for _, _, u in inside if u is not None)
                assert row.lineas == len(inside)
                assert abs(row.clientes - clients) <= (0 if clients < 100 else 0.05 * clients)
                if not units:
                    assert row.mediana is None
                    continue
                places = [i for i, u in enumerate(units) if u == row.mediana]
                middle, slack = (len(units) - 1) / 2, 0.02 * len(units) + 1
                assert places and places[0] - slack <= middle <= places[-1] + slack
    assert expected == got.count() == len(found) > 0


def test_every_range_of_the_sample(spark, small):
    compare(api.consolidate_sellout(spark, small), api.reach_any_period(spark, small))


def test_gaps_missing_units_and_many_clients(spark):
    rows = [(1, month(2), month(2), "A", 3.0), (1, month(5), month(5), "A", None), (2, month(3), month(3), "B", None),
            (2, month(3), month(3), None, 5.0), (3, month(1), dt.date(2024, 12, 31), "A", 1.0)]
    rows += [(4, month(m), month(m), f"C{i * m}", float(i % 977)) for m in (1, 2, 6) for i in range(9000)]
    sellout = spark.createDataFrame(rows, ROWS)
    compare(sellout, period_reach.reach_any_period(period_reach.monthly_summaries(sellout)))
    assert period_reach.reach_any_period(period_reach.monthly_summaries(sellout.limit(0))).isEmpty()
