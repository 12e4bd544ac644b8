"""Report filters: a month range and allowed values for nine dimensions.

Every dashboard report starts from the reporting rows restricted by one
:class:`FilterSpec`.  Month bounds compare ``yyyy-MM`` text, so on a clean
layer partitioned by month the range prunes whole partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.operators.clean import MISSING_LABELS, with_dimensions

# The dimensions a report can be filtered by, in display order.
DIMENSIONS = ("canal", "regional", "categoria", "subcategoria", "cliente",
              "descripcion_producto", "tipo_producto", "marca", "origen")

# First month of the reporting year.
DEFAULT_FIRST_MONTH = "2025-01"


@dataclass(frozen=True)
class FilterSpec:
    """Month range (inclusive, yyyy-MM) and allowed values per dimension.

    An empty value set means no restriction; a null value never matches a
    non-empty set.
    """

    mes_desde: str | None = None
    mes_hasta: str | None = None
    values: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.values) - set(DIMENSIONS))
        if unknown:
            raise ValueError(f"no such filter dimension: {', '.join(unknown)}; "
                             f"there are {', '.join(DIMENSIONS)}")

    def active(self) -> dict[str, tuple[str, ...]]:
        return {d: tuple(v) for d, v in self.values.items() if v}


def month_bounds(reporting: DataFrame, spec: FilterSpec) -> tuple[Column, Column]:
    """Month range as columns; defaults come from the sell-in months."""
    months = reporting.where(F.col("flujo") == "Sell-In").select("mes_txt")
    if spec.mes_desde:
        lo = F.lit(spec.mes_desde)
    else:
        has_default = months.where(F.col("mes_txt") == DEFAULT_FIRST_MONTH).exists()
        lo = F.when(has_default, F.lit(DEFAULT_FIRST_MONTH)).otherwise(
            months.agg(F.min("mes_txt")).scalar())
    hi = F.lit(spec.mes_hasta) if spec.mes_hasta else months.agg(F.max("mes_txt")).scalar()
    return lo, hi


def dimension_predicate(spec: FilterSpec, skip: str | None = None) -> Column:
    preds = [F.col(d).isin(*v) for d, v in spec.active().items() if d != skip]
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def filtered_sales(reporting: DataFrame, spec: FilterSpec) -> DataFrame:
    """Reporting rows within the month range and the dimension filters."""
    lo, hi = month_bounds(reporting, spec)
    return reporting.where(F.col("mes_txt").between(lo, hi) & dimension_predicate(spec))


def of_chosen_pairs(table: DataFrame, spec: FilterSpec, clients: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Rows of a stock table (cliente_id, sku, ...) whose client and product pass the filters."""
    if not spec.active():
        return table
    return (with_dimensions(table, clients, products).where(dimension_predicate(spec))
            .select(table.columns))


def filtered_budget(budget: DataFrame, spec: FilterSpec, clients: DataFrame) -> DataFrame:
    """Budget rows of the chosen clients, channels, regions and categories.

    A budget has no finer product dimension, so filters on those leave it as it is.
    """
    chosen = spec.active()
    client = {d: chosen[d] for d in ("cliente", "canal", "regional") if d in chosen}
    rows = budget
    if client:
        named = clients.select("cliente_id", *client)
        rows = rows.join(named, "cliente_id", "left")
        for dimension, values in client.items():
            label = F.lit(MISSING_LABELS.get(dimension))
            rows = rows.where(F.coalesce(F.col(dimension), label).isin(*values))
    if "categoria" in chosen:
        rows = rows.where(F.col("categoria").isin(*[v.strip().upper() for v in chosen["categoria"]]))
    return rows.select(budget.columns)


def sold_combinations(reporting: DataFrame) -> DataFrame:
    """Each combination of dimension values that sell-in rows of a month have, once."""
    return (reporting.where(F.col("flujo") == "Sell-In")
            .select("flujo", "mes_txt", *DIMENSIONS).distinct())


def facet_options(combinations: DataFrame, spec: FilterSpec) -> DataFrame:
    """For each dimension, its values still available under the other filters.

    ``combinations`` comes from :func:`sold_combinations`: repeated sales of a
    product to a client in a month say nothing new here.  Each combination emits
    (dimension, value) for the dimensions whose other filters it passes.
    """
    lo, hi = month_bounds(combinations, spec)
    rows = combinations.where(F.col("mes_txt").between(lo, hi))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               F.when(dimension_predicate(spec, skip=d), F.col(d)).alias("valor"))
                      for d in DIMENSIONS])
    return (rows.select(F.explode(pairs).alias("p")).select("p.*")
            .where(F.col("valor").isNotNull()).distinct())
