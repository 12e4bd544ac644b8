"""Age of stock, days without stock and late corrections against plain day-by-day loops."""

import calendar
import datetime as dt
from collections import defaultdict

import pytest

from tendero import api
from tendero.operators import stock_history
from tendero.sources.raw import LAYOUTS_BY_TABLE

COUNTED = dt.date(2024, 12, 31)
DAY = dt.timedelta(days=1)
SALES = ("flujo string, fecha_factura date, cliente_id string, sku long, unidades_vendidas double, "
         "kilos_vendidos_calculados double, valor_venta double")


def sales(spark, rows):
    """Made-up rows of (flow, day, units) for client A and product 1; a unit costs 10."""
    return spark.createDataFrame([(flow, day, "A", 1, u, None, None if u is None else 10 * u)
                                  for flow, day, u in rows], SALES)


def opening(spark, units):
    return spark.createDataFrame([(COUNTED, "A", 1, units, None)],
                                 "fecha_corte date, cliente_id string, sku long, "
                                 "unidades_inventario long, kilos_calculados double")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(1, 2.0)], "sku long, peso_kg double")


@pytest.fixture(scope="module")
def books(spark, small):
    """Opening units and daily [bought, sold, value sold] of every pair, from the clean rows."""
    opened = defaultdict(float)
    for r in api.opening_stock_clean(spark, small).collect():
        opened[r.cliente_id, r.sku] += r.unidades_inventario
    days = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0, 0.0]))
    for r in api.load_clean_layer(spark, small).where("fecha_factura > '2024-12-31'").collect():
        day = days[r.cliente_id, r.sku][r.fecha_factura]
        if r.flujo == "Sell-In":
            day[0] += r.unidades_vendidas or 0
        else:
            day[1] += r.unidades_vendidas or 0
            day[2] += r.valor_venta or 0
    return opened, days


def test_oldest_units_sell_first(spark, products):
    rows = sales(spark, [("Sell-In", dt.date(2025, 3, 3), 6.0), ("Sell-Out", dt.date(2025, 3, 5), 9.0)])
    got = stock_history.stock_age(rows, opening(spark, 10), products).collect()
    assert {(r.fecha_entrega, r.unidades, r.edad_dias, r.kilos) for r in got} == {
        (dt.date(2025, 3, 3), 6.0, 2, 12.0), (COUNTED, 1.0, 64, 2.0)}
    earlier = stock_history.stock_age(rows, opening(spark, 10), products, "2025-02-01").collect()
    assert [(r.fecha_entrega, r.unidades) for r in earlier] == [(COUNTED, 10.0)]


def test_age_of_all_stock(spark, small, books):
    opened, days = books
    latest = max(day for pair in days.values() for day in pair)
    for end in (latest, dt.date(2025, 6, 30)):
        want = {}
        for pair in set(opened) | set(days):
            stock = opened.get(pair, 0.0)
            for day in sorted(d for d in days.get(pair, {}) if d <= end):
                stock = max(0.0, stock + days[pair][day][0] - days[pair][day][1])
            for day in sorted((d for d in days.get(pair, {}) if d <= end), reverse=True):
                part = min(stock, max(0.0, days[pair][day][0]))
                if part > 0:
                    want[(*pair, day)] = part
                stock -= part
            if stock > 0:
                want[(*pair, COUNTED)] = stock
        got = api.stock_age(spark, small, None if end == latest else str(end)).collect()
        assert {(r.cliente_id, r.sku, r.fecha_entrega): r.unidades for r in got} == want
        assert len(got) == len(want)


def test_spell_without_stock(spark):
    rows = sales(spark, [("Sell-Out", dt.date(2025, 1, 3), 5.0), ("Sell-Out", dt.date(2025, 1, 4), None),
                         ("Sell-In", dt.date(2025, 1, 7), 4.0)])
    spell = stock_history.stockout_spells(rows, opening(spark, 5)).collect()
    assert [(r.inicio, r.fin, r.dias, r.abierto) for r in spell] == [
        (dt.date(2025, 1, 3), dt.date(2025, 1, 6), 4, False)]
    # 5 units in 5 watched days would have been 4 in the spell, in which 5 were sold
    assert spell[0].unidades_perdidas == 0.0
    assert stock_history.stockout_spells(rows.limit(0), opening(spark, 5)).isEmpty()


def test_all_spells(spark, small, books):
    opened, days = books
    last = max(day for pair in days.values() for day in pair)
    want = {}
    for pair, rows in days.items():
        sold, value = sum(r[1] for r in rows.values()), sum(r[2] for r in rows.values())
        day, stock, begun = min(rows), opened.get(pair, 0.0), None
        average = sold / ((last - day).days + 1)
        while day <= last + DAY:
            bought, out, _ = rows.get(day, (0.0, 0.0, 0.0))
            stock = max(0.0, stock + bought - out)
            if begun and (stock > 0 or day > last):
                length = (day - begun).days
                inside = sum(r[1] for d, r in rows.items() if begun <= d < day)
                lost = max(0.0, length * average - inside)
                want[(*pair, begun)] = (day - DAY, length, day > last, lost,
                                        lost * value / sold if sold else 0.0)
                begun = None
            elif not begun and stock == 0 and day <= last:
                begun = day
            day += DAY
    got = api.stockout_spells(spark, small).collect()
    assert len(got) == len(want) > 0
    for r in got:
        fin, length, still, lost, value = want[r.cliente_id, r.sku, r.inicio]
        assert (r.fin, r.dias, r.abierto) == (fin, length, still)
        assert (r.unidades_perdidas, r.valor_perdido) == pytest.approx((lost, value), abs=1e-6)


def test_late_rows_restate_closed_months(spark, small):
    opened = defaultdict(float)
    for r in api.opening_stock_clean(spark, small).collect():
        opened[r.cliente_id, r.sku] += r.unidades_inventario
    moves = defaultdict(list)
    for table, tag, names, sign in (
            (api.consolidate_sellin, "trimestre", ("sellin_a", "sellin_b", "sellin_c"), 1),
            (api.consolidate_sellout, "semestre", ("sellout_a", "sellout_b"), -1)):
        for r in table(spark, small).where(
                "cliente_id is not null and fecha_factura > '2024-12-31'").collect():
            begins = dt.date.fromisoformat(LAYOUTS_BY_TABLE[names[r[tag] - 1]].period[0])
            moves[r.cliente_id, r.sku].append((r.mes, begins, sign * (r.unidades_vendidas or 0)))
    months = sorted({month for rows in moves.values() for month, _, _ in rows})

    def closing(pair, end, known_by):
        stock = opened.get(pair, 0.0)
        for month in (m for m in months if m <= end):
            stock = max(0.0, stock + sum(u for m, begins, u in moves[pair]
                                         if m == month and begins <= known_by))
        return stock

    want = {}
    for month in months:
        end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        for pair in list(moves):
            first, now = closing(pair, month, end), closing(pair, month, dt.date.max)
            if first != now:
                want[(month, *pair)] = (first, now, now - first)
    got = api.closed_month_restatement(spark, small).collect()
    assert {(r.mes, r.cliente_id, r.sku): (r.cierre_original, r.cierre_actual, r.diferencia)
            for r in got} == want
    assert len(got) == len(want) > 0
