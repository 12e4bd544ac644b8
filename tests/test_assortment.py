"""Assortment gaps against a loop over every client, peer and product."""

from collections import defaultdict

import pytest

from tendero import api


@pytest.mark.parametrize("n", [5, 40])
def test_gaps_of_every_client(spark, small, n):
    group = {r.cliente_id: (r.canal, r.formato_cliente) for r in api.clean_client_master(spark, small).collect()}
    units, value = defaultdict(float), defaultdict(float)
    for r in api.load_clean_layer(spark, small).where(
            "flujo = 'Sell-In' and fecha_factura > '2024-12-31'").collect():
        units[r.cliente_id, r.sku] += r.unidades_vendidas or 0
        value[r.cliente_id, r.sku] += r.valor_venta or 0
    carries = defaultdict(set)
    for (client, sku), u in units.items():
        if u > 0:
            carries[client].add(sku)
    want = {}
    for client, own in carries.items():
        peers = [p for p in carries if p != client and client in group and group.get(p) == group[client]]
        found = []
        for sku in {s for p in peers for s in carries[p]} - own:
            having = [p for p in peers if sku in carries[p]]
            found.append((-len(having), -sum(value[p, sku] for p in having) / len(having), sku))
        for place, (count, average, sku) in enumerate(sorted(found)[:n], 1):
            want[client, place] = (sku, pytest.approx(-count / len(peers) * 100), pytest.approx(-average))
    got = api.assortment_gaps(spark, small, n).collect()
    assert {(r.cliente_id, r.posicion): tuple(r)[2:] for r in got} == want
    assert len(got) == len(want) > 0
