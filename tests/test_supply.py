"""The supply plan against a unit-by-unit loop."""

import datetime as dt
import math
from collections import defaultdict

from tendero import api
from tendero.operators import supply

JUNE = dt.date(2025, 6, 1)


def tables(spark, stock, sold):
    """Made-up books of product 1: units held and units sold in June, by client."""
    summary = spark.createDataFrame([(JUNE, c, 1, v) for c, v in sold.items()],
                                    "mes date, cliente_id string, sku long, unidades_sell_out double")
    held = spark.createDataFrame([(c, 1, s) for c, s in stock.items()],
                                 "cliente_id string, sku long, unidades_inventario double")
    return summary, held


def test_largest_surplus_meets_largest_need(spark):
    # 30 a month are 7 units in seven days; 17 are 4, rounded up
    summary, held = tables(spark, {"A": 12.0, "B": 9.0}, {"A": 30.0, "B": 30.0, "C": 17.0, "D": 17.0, "E": 0.0})
    clients = spark.createDataFrame([(c, None) for c in "ABCD"], "cliente_id string, regional string")
    products = spark.createDataFrame([(1, 0.5)], "sku long, peso_kg double")
    got = {(r.origen, r.destino, r.unidades, r.kilos, r.regional)
           for r in supply.supply_plan(summary, held, clients, products).collect()}
    assert got == {("A", "C", 4, 2.0, "Sin Regional"), ("A", "D", 1, 0.5, "Sin Regional"),
                   ("B", "D", 2, 1.0, "Sin Regional"), (None, "D", 1, 0.5, "Sin Regional")}


def test_silent_clients_give_nothing_away(spark):
    summary, held = tables(spark, {"A": 50.0, "F": 50.0}, {"A": 0.0, "B": 30.0})
    rows = {r.cliente_id: (r.falta, r.sobra) for r in supply.needs_and_surplus(summary, held).collect()}
    assert rows == {"A": (None, None), "F": (None, None), "B": (7, None)}


def test_whole_plan(spark, small):
    summary = api.monthly_inventory_summary(spark, small).collect()
    latest = max(r.mes for r in summary)
    stock = {(r.cliente_id, r.sku): r.unidades_inventario
             for r in api.next_opening_stock(spark, small).collect()}
    sold = {(r.cliente_id, r.sku): max(0.0, r.unidades_sell_out) for r in summary if r.mes == latest}
    active = {r.cliente_id for r in summary if r.unidades_sell_out != 0}
    region = {r.cliente_id: r.regional for r in api.clean_client_master(spark, small).collect()}
    sides = defaultdict(lambda: ([], []))
    for pair in set(stock) | set(sold):
        s, v = stock.get(pair, 0.0), sold.get(pair, 0.0)
        group = sides[pair[1], region.get(pair[0]) or "Sin Regional"]
        if s < v / 30:
            group[1].append([-math.ceil(7 * v / 30 - s), pair[0]])
        elif s > 7 * v / 30 and pair[0] in active and math.floor(s - 7 * v / 30) > 0:
            group[0].append([-math.floor(s - 7 * v / 30), pair[0]])
    want = defaultdict(int)
    for (sku, where), (givers, takers) in sides.items():
        units = [c for n, c in sorted(givers) for _ in range(-n)]
        wanted = [c for n, c in sorted(takers) for _ in range(-n)]
        for i, taker in enumerate(wanted):
            want[sku, where, units[i] if i < len(units) else None, taker] += 1
    got = api.supply_plan(spark, small).collect()
    assert {(r.sku, r.regional, r.origen, r.destino): r.unidades for r in got} == want
    assert len(got) == len(want) > 0
