"""The clean layer of one input folder, built lazily and kept for reports.

A :class:`CleanLayer` reads the raw tables of a folder and exposes the clean
tables as DataFrames.  The expensive shared ones (client-name mapping,
clean sell-in and sell-out, reporting rows, monthly summary) are written
once as Parquet tables under the session's checkpoint folder (the shared
location named by ``spark.checkpoint.dir``) and read back, so every report
of a session reuses them: the raw files are standardised and resolved once,
the reports plan against short lineages with Parquet statistics, pushdown
and month-partition pruning, and a lost executor costs a re-read, not a
recomputation of the whole chain.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.text import parse_sku
from tendero.operators import clean, inventory, overview, period_reach, resolve
from tendero.plans import filters
from tendero.session import scratch_path
from tendero.sources.raw import SELLIN_LAYOUTS, SELLOUT_LAYOUTS, read_raw


class CleanLayer:
    """Clean tables derived from the raw tables under ``root``."""

    # Tables written partitioned by month (reports filter on month ranges).
    MONTH_PARTITIONED = {"sellin": "mes", "sellout": "mes", "summary": "mes",
                         "reporting": "mes_txt", "transactions": "mes"}
    # Client texts up to which every task gets the whole name mapping.
    FEW_TEXTS = 1_000_000

    def __init__(self, spark: SparkSession, root: str, materialise: bool = True,
                 reader: Callable[[SparkSession, str, str], DataFrame] = read_raw,
                 stored: dict[str, DataFrame] | None = None, known_names: DataFrame | None = None):
        """``stored`` gives shared tables that need no build, by name; ``known_names`` holds
        client texts resolved before against the same client master."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.materialise = materialise
        self.reader = reader
        self.known_names = known_names
        self._frames: dict[str, DataFrame] = dict(stored or {})
        self._lock = threading.RLock()
        self._folder: str | None = None
        self._pins = 0
        self._written: list[str] = []

    # -- helpers -----------------------------------------------------------
    def _keep(self, name: str, build) -> DataFrame:
        """Build a shared table once: write it as Parquet and read it back."""
        with self._lock:
            if name not in self._frames:
                df = build()
                if self.materialise:
                    if self._folder is None:
                        self._folder = scratch_path(self.spark, "layer")
                    path = self.path_of(name)
                    self._written.append(name)
                    writer = df.write.mode("errorifexists")
                    part = self.MONTH_PARTITIONED.get(name)
                    if part:
                        writer = writer.partitionBy(part)
                    writer.parquet(path)
                    df = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
                self._frames[name] = df
            return self._frames[name]

    def _pin(self, df: DataFrame) -> DataFrame:
        """Write a small intermediate result once and read it back (short lineage)."""
        if not self.materialise:
            return df
        with self._lock:
            self._pins += 1
            name = f"step{self._pins}"
        return self._keep(name, lambda: df)

    def raw(self, name: str) -> DataFrame:
        return self.reader(self.spark, self.root, name)

    @property
    def folder(self) -> str | None:
        """Where this layer's shared tables were written (None before the first)."""
        return self._folder

    def path_of(self, name: str) -> str:
        """Where this layer stores the shared table ``name``."""
        return f"{self._folder}/{name}"

    def scratch_tables(self, wanted: set[str]) -> list[str]:
        """Folders that this layer wrote on the way to the ``wanted`` tables."""
        return [self.path_of(name) for name in self._written if name not in wanted]

    # -- masters -----------------------------------------------------------
    @property
    def products(self) -> DataFrame:
        """Product master, one row per sku (fixed-size dimension)."""
        return clean.product_dimension(self.raw("product_master"))

    @property
    def product_rows(self) -> DataFrame:
        """The product master as it came, stored with the clean tables."""
        return self._keep("product_rows", lambda: self.raw("product_master"))

    @property
    def clients_clean(self) -> DataFrame:
        return self._keep("clients_clean", lambda: clean.clean_client_master(
            self.raw("client_master")))

    @property
    def clients(self) -> DataFrame:
        """Clean client master, one row per cliente_id."""
        return clean.client_dimension(self.clients_clean)

    # -- sales -------------------------------------------------------------
    def standardised(self, layouts) -> DataFrame:
        return clean.union_all([clean.standardise_layout(self.raw(l.table), l) for l in layouts])

    @property
    def sales_std(self) -> DataFrame:
        """All five sales layouts in canonical columns, raw texts kept."""
        return self.standardised(SELLIN_LAYOUTS + SELLOUT_LAYOUTS)

    @property
    def sku_texts(self) -> DataFrame:
        """SKU text -> sku over every sales layout, each distinct text read once."""
        return self._keep("sku_texts", lambda: self.sales_std.select("sku_texto").distinct().select(
            "sku_texto", parse_sku(F.col("sku_texto")).alias("sku")))

    def with_skus(self, layouts) -> DataFrame:
        """The layouts in canonical columns, their SKUs looked up by text instead of read row by row."""
        rows = self.standardised(layouts)
        return rows.drop("sku").join(self.sku_texts, "sku_texto", "left") if self.materialise else rows

    @property
    def client_mapping(self) -> DataFrame:
        """raw_value -> (cliente_id, rule) over every sales layout's client text."""
        def build():
            texts = self._keep("client_texts", lambda: self.sales_std.select(
                F.col("cliente_texto").alias("raw_value")).distinct())
            known = self.known_names
            if known is not None:
                texts = self._pin(texts.where(F.col("raw_value").isNotNull()).join(
                    known, "raw_value", "left_anti"))
                if texts.isEmpty():
                    return known
            found = resolve.resolve_client_texts(texts, self.raw("client_master"), self._pin)
            return found if known is None else known.unionByName(found)
        return self._keep("client_mapping", build)

    def _with_quarantine(self, rows: DataFrame) -> DataFrame:
        """``rows``, once the rows that cleaning leaves out are stored."""
        if self.materialise:
            self.quarantine
        return rows

    @property
    def _few_texts(self) -> bool:
        """Whether the stored name mapping is small enough to be sent to every task."""
        return self.materialise and self.client_mapping.count() <= self.FEW_TEXTS

    @property
    def sellin(self) -> DataFrame:
        return self._keep("sellin", lambda: self._with_quarantine(clean.consolidate_sellin(
            self.with_skus(SELLIN_LAYOUTS), self.client_mapping, self.products, self._few_texts)))

    @property
    def sellout(self) -> DataFrame:
        return self._keep("sellout", lambda: self._with_quarantine(clean.consolidate_sellout(
            self.with_skus(SELLOUT_LAYOUTS), self.client_mapping, self.products, self._few_texts)))

    @property
    def quarantine(self) -> DataFrame:
        return self._keep("quarantine", lambda: clean.unknown_sku_quarantine(
            self.with_skus(SELLIN_LAYOUTS + SELLOUT_LAYOUTS), self.products))

    @property
    def opening(self) -> DataFrame:
        return self._keep("opening", lambda: clean.opening_stock_clean(
            self.raw("opening_stock"), self.products))

    @property
    def budget(self) -> DataFrame:
        return self._keep("budget", lambda: clean.standardize_budget(
            self.raw("sales_budget"), self.raw("client_master")))

    @property
    def transactions(self) -> DataFrame:
        return self._keep("transactions", lambda: clean.enriched_transactions(
            self.sellin, self.sellout, self.clients, self.products))

    def _reporting_rows(self) -> DataFrame:
        return clean.reporting_rows(self.sellin, self.sellout, self.clients, self.products)

    @property
    def loaded(self) -> DataFrame:
        """The reporting rows, stored for all later reports."""
        return self._keep("reporting", self._reporting_rows)

    @property
    def reporting(self) -> DataFrame:
        """The reporting rows: the stored ones once they were loaded.

        Before that, a report takes the columns it needs from the clean sales tables,
        which is less work than storing all rows with all their labels first.
        """
        stored = self._frames.get("reporting")
        return self._reporting_rows() if stored is None else stored

    @property
    def choices(self) -> DataFrame:
        """The combinations of dimension values that were sold in each month."""
        return self._keep("choices", lambda: filters.sold_combinations(self.reporting))

    @property
    def sellout_summaries(self) -> DataFrame:
        return self._keep("sellout_summaries", lambda: period_reach.monthly_summaries(self.sellout))

    # -- inventory ---------------------------------------------------------
    @property
    def summary(self) -> DataFrame:
        return self._keep("summary", lambda: inventory.monthly_inventory_summary(
            self.sellin, self.sellout, self.opening, self.products))

    @property
    def pairs(self) -> DataFrame:
        return self._keep("pairs", lambda: inventory.pair_stock(self.reporting, self.opening))

    @property
    def overview(self) -> DataFrame:
        return self._keep("overview", lambda: overview.overview_cube(
            self.pairs, self.reporting, self.budget, self.clients, self.products))


_LAYERS: dict[tuple[int, str], CleanLayer] = {}
_LAYERS_LOCK = threading.Lock()


def layer_for(spark: SparkSession, root: str) -> CleanLayer:
    """The session's shared clean layer of ``root`` (created on first use)."""
    key = (id(spark), root.rstrip("/"))
    with _LAYERS_LOCK:
        layer = _LAYERS.get(key)
        if layer is None or layer.spark is not spark:
            layer = CleanLayer(spark, root)
            _LAYERS[key] = layer
        return layer
