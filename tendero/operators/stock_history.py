"""What the books tell about past stock: its age, the days without it, and later corrections.

All three follow one client's product over time.  A pair has at most one row
per day (or month) by then, so a window over a pair is bounded by the calendar,
however many sales rows the pair has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.measures import zero_if_null
from tendero.operators.inventory import (OPENING_CUTOFF, after_opening, daily_inventory,
                                         opening_by_pair, with_floored_balance)
from tendero.sources.raw import SELLIN_LAYOUTS, SELLOUT_LAYOUTS

PAIR = ["sku", "cliente_id"]


def stock_age(reporting: DataFrame, opening_clean: DataFrame, products: DataFrame,
              fecha: str | None = None) -> DataFrame:
    """Units on hand at the end of ``fecha`` (default: the latest date) by day of delivery.

    The oldest units sell first, so what is left are the latest deliveries.
    Stock that no delivery covers was there when the opening stock was counted.
    """
    day = F.lit(fecha).cast("date") if fecha else reporting.agg(F.max("fecha_factura")).scalar()
    daily = daily_inventory(reporting.where(F.col("fecha_factura") <= day), opening_clean,
                            opening_by="client_product")
    counted = F.lit(OPENING_CUTOFF).cast("date")
    rows = (daily.select(*PAIR, "fecha", F.greatest("sell_in", F.lit(0.0)).alias("entregado"),
                         F.col("inv_final").alias("stock"))
            .unionByName(opening_by_pair(opening_clean).select(
                *PAIR, counted.alias("fecha"), F.lit(0.0).alias("entregado"),
                F.col("open_units").alias("stock"))))
    back = Window.partitionBy(*PAIR).orderBy(F.desc("fecha"))
    later = back.rowsBetween(Window.unboundedPreceding, -1)
    # what the later deliveries leave of the stock, and whether any day comes before
    rows = (rows.withColumn("resto", F.first("stock").over(back)
                            - F.coalesce(F.sum("entregado").over(later), F.lit(0.0)))
            .withColumn("primera", F.lead("fecha").over(back).isNull()))
    layers = F.array(
        F.struct(F.col("fecha").alias("fecha_entrega"),
                 F.least("entregado", "resto").alias("unidades")),
        F.struct(counted.alias("fecha_entrega"),
                 F.when(F.col("primera"), F.col("resto") - F.col("entregado")).alias("unidades")))
    return (rows.select(*PAIR, F.explode(layers).alias("capa")).select(*PAIR, "capa.*")
            .where(F.col("unidades") > 0)
            .join(F.broadcast(products.select("sku", "peso_kg")), "sku", "left")
            .select("cliente_id", "sku", "fecha_entrega", "unidades",
                    F.datediff(day, "fecha_entrega").alias("edad_dias"),
                    (F.col("unidades") * F.col("peso_kg")).alias("kilos")))


def stockout_spells(reporting: DataFrame, opening_clean: DataFrame) -> DataFrame:
    """Every unbroken run of days on which a client had none of a product, with the sales lost.

    A pair is watched from its first day with rows to the latest date of any
    pair.  Lost sales are what the pair sells on an average day, for every day
    of the spell, less what it sold in the spell.
    """
    last_day = reporting.where(after_opening()).agg(F.max("fecha_factura")).scalar()
    daily = daily_inventory(reporting, opening_clean, opening_by="client_product")
    pair = Window.partitionBy(*PAIR)
    by_day = pair.orderBy("fecha")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    watched = F.datediff(last_day, F.min("fecha").over(pair)) + 1
    rows = daily.select(
        *PAIR, "fecha", "sell_out", "inv_final",
        F.coalesce(F.date_sub(F.lead("fecha").over(by_day), 1), last_day).alias("hasta"),
        # days without stock that follow the same day with stock belong together
        F.sum((F.col("inv_final") > 0).cast("int")).over(so_far).alias("racha"),
        F.sum("sell_out").over(pair).alias("vendidas"), F.sum("valor_out").over(pair).alias("valor"),
        watched.alias("vigilados"))
    spells = (rows.where(F.col("inv_final") == 0)
              .groupBy(*PAIR, "racha", "vendidas", "valor", "vigilados")
              .agg(F.min("fecha").alias("inicio"), F.max("hasta").alias("fin"),
                   F.sum("sell_out").alias("en_racha"))
              .withColumn("dias", F.datediff("fin", "inicio") + 1))
    lost = F.greatest(F.lit(0.0), F.col("dias") * F.col("vendidas") / F.col("vigilados")
                      - F.col("en_racha"))
    price = F.when(F.col("vendidas") != 0, F.col("valor") / F.col("vendidas")).otherwise(0.0)
    return spells.select("cliente_id", "sku", "inicio", "fin", "dias",
                         (F.col("fin") == last_day).alias("abierto"),
                         lost.alias("unidades_perdidas"), (lost * price).alias("valor_perdido"))


def _monthly_changes(rows: DataFrame, tag: str, layouts, sign: int) -> DataFrame:
    """Signed units per pair and month, with the first day of the period their layout covers."""
    starts = F.create_map(*[F.lit(v) for layout in layouts for v in (layout.tag, layout.period[0])])
    known = F.col("mes").isNotNull() & F.col("cliente_id").isNotNull() & F.col("sku").isNotNull()
    return rows.where(known & after_opening()).select(
        *PAIR, "mes", starts[F.col(tag)].cast("date").alias("periodo"),
        (zero_if_null(F.col("unidades_vendidas")) * sign).alias("cambio"))


def closed_month_restatement(sellin: DataFrame, sellout: DataFrame,
                             opening_clean: DataFrame) -> DataFrame:
    """Closing stock of closed months that changed when rows for them arrived late.

    A month is first closed from the layouts whose period has begun by its end.
    The stock is carried once for every such state of knowledge, but only for
    pairs that have a late row; all others close the same either way.
    """
    changes = (_monthly_changes(sellin, "trimestre", SELLIN_LAYOUTS, 1)
               .unionByName(_monthly_changes(sellout, "semestre", SELLOUT_LAYOUTS, -1))
               .groupBy(*PAIR, "mes", "periodo").agg(F.sum("cambio").alias("cambio")))
    periods = sorted({layout.period[0] for layout in SELLIN_LAYOUTS + SELLOUT_LAYOUTS})
    states = F.array(*[F.lit(p).cast("date") for p in periods])
    complete = F.lit(periods[-1]).cast("date")

    def known_at(month: Column) -> Column:
        return F.array_max(F.filter(states, lambda s: s <= F.last_day(month)))

    late = F.max(F.col("periodo") > F.last_day("mes")).over(Window.partitionBy(*PAIR))
    followed = changes.withColumn("tardia", late).where("tardia").drop("tardia")
    seen = followed.select(*PAIR, "mes", "cambio", F.explode(
        F.filter(states, lambda s: s >= F.col("periodo"))).alias("estado"))
    # every pair and state starts at the count, rows or not
    start = F.lit(OPENING_CUTOFF).cast("date")
    starts = followed.select(*PAIR, start.alias("mes"), F.lit(0.0).alias("cambio")).distinct().select(
        "*", F.explode(states).alias("estado"))
    carried = (seen.unionByName(starts).groupBy(*PAIR, "estado", "mes").agg(F.sum("cambio").alias("cambio"))
               .join(opening_by_pair(opening_clean).select(*PAIR, "open_units"), PAIR, "left")
               .withColumn("open_units", zero_if_null(F.col("open_units"))))
    carried = with_floored_balance(carried, [*PAIR, "estado"], "mes", "open_units", "cambio", "cierre")
    # a closing holds until the pair's next month with rows
    months = changes.agg(F.collect_set("mes")).scalar()
    until = F.lead("desde").over(Window.partitionBy(*PAIR, "estado").orderBy("desde"))
    closings = (carried.withColumnRenamed("mes", "desde").withColumn("hasta", until)
                .select("*", F.explode(months).alias("mes"))
                .where((F.col("mes") >= F.col("desde"))
                       & (F.col("hasta").isNull() | (F.col("mes") < F.col("hasta")))))

    def closing_in(state: Column) -> Column:
        return F.max(F.when(F.col("estado") == state, F.col("cierre")))

    before, now = F.col("cierre_original"), F.col("cierre_actual")
    return (closings.groupBy("mes", "cliente_id", "sku")
            .agg(closing_in(known_at(F.col("mes"))).alias("cierre_original"),
                 closing_in(complete).alias("cierre_actual"))
            .where(before != now).withColumn("diferencia", now - before))
