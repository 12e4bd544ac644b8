"""Raw input tables: explicit schemas, sales layouts and a checked reader.

Every table is read with its declared schema, so a missing optional column
reads as null instead of changing the plan, and nothing is inferred at read
time.  Files are Parquet; a folder per table is accepted as well as a single
``<name>.parquet`` file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, LongType, DoubleType, StringType,
                               StructField, StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


S, D, L, DT = StringType, DoubleType, LongType, DateType

RAW_SCHEMAS: dict[str, StructType] = {
    "client_master": _schema(("cliente_id", S), ("cliente", S), ("canal", S), ("regional", S),
                             ("zona", S), ("ciudad", S), ("formato_cliente", S)),
    "product_master": _schema(("sku", L), ("descripcion_producto", S), ("peso_kg", D),
                              ("unidad", S), ("variedad", S), ("subcategoria", S),
                              ("categoria", S), ("tipo_producto", S), ("marca", S),
                              ("origen", S)),
    "opening_stock": _schema(("fecha_corte", DT), ("cliente_id", S), ("sku", L),
                             ("unidades_inventario", L), ("kilos_inventario", D)),
    "sales_budget": _schema(("mes", S), ("cliente", S), ("canal", S), ("categoria", S),
                            ("valor_presupuesto", D), ("kilos_presupuesto", D)),
    "market_panel": _schema(("mes", DT), ("canal", S), ("categoria", S),
                            ("ventas_mercado_volumen", D), ("ventas_mercado_valor", D),
                            ("share_compania", D), ("share_competidor_1", D),
                            ("share_competidor_2", D)),
    "sellin_a": _schema(("fecha_factura", S), ("cliente", S), ("sku", S), ("unidades", D),
                        ("kilos", S), ("valor_venta", D), ("responsable_comercial", S),
                        ("archivo_origen", S)),
    "sellin_b": _schema(("fecha_mov", S), ("cliente_id", S), ("SKU", S), ("unidades_vta", D),
                        ("kg_vta", D), ("venta_neta", D), ("ejecutivo", S), ("comentario", S)),
    "sellin_c": _schema(("Fecha", S), ("Cod_Cliente", S), ("sku_producto", S), ("unidades", D),
                        ("vr_venta", D), ("asesor", S), ("estado_registro", S)),
    "sellout_a": _schema(("fecha_pv", S), ("cliente", S), ("sku", S), ("und_vendidas", D),
                         ("kg_vendidos", D), ("valor_sellout", D), ("fuente", S)),
    "sellout_b": _schema(("fecha", S), ("cliente_id", S), ("producto_sku", S),
                         ("unidades_sell_out", D), ("kilos_sell_out", D), ("valor_sell_out", D),
                         ("archivo_origen", S)),
}


@dataclass(frozen=True)
class SalesLayout:
    """Where each canonical field sits in one raw sales layout.

    ``kilos_text`` marks a layout whose reported kilos arrive as text.
    Fields set to None are absent from the layout and read as null.
    """

    table: str
    flow: str            # "Sell-In" or "Sell-Out"
    tag: int             # trimestre (sell-in) or semestre (sell-out)
    date: str
    date_format: str
    client: str
    sku: str
    units: str
    value: str
    kilos: str | None = None
    kilos_text: bool = False
    salesperson: str | None = None
    comment: str | None = None
    source_file: str | None = None
    period: tuple[str, str] = ("", "")   # first and last day the file covers


SELLIN_LAYOUTS = (
    SalesLayout("sellin_a", "Sell-In", 1, "fecha_factura", "d/M/yyyy", "cliente", "sku",
                "unidades", "valor_venta", kilos="kilos", kilos_text=True,
                salesperson="responsable_comercial", source_file="archivo_origen",
                period=("2025-01-01", "2025-04-30")),
    SalesLayout("sellin_b", "Sell-In", 2, "fecha_mov", "M-d-yyyy", "cliente_id", "SKU",
                "unidades_vta", "venta_neta", kilos="kg_vta", salesperson="ejecutivo",
                comment="comentario", period=("2025-05-01", "2025-08-31")),
    SalesLayout("sellin_c", "Sell-In", 3, "Fecha", "yyyy/M/d", "Cod_Cliente", "sku_producto",
                "unidades", "vr_venta", salesperson="asesor", comment="estado_registro",
                period=("2025-09-01", "2025-12-31")),
)

SELLOUT_LAYOUTS = (
    SalesLayout("sellout_a", "Sell-Out", 1, "fecha_pv", "d-M-yyyy", "cliente", "sku",
                "und_vendidas", "valor_sellout", kilos="kg_vendidos", source_file="fuente",
                period=("2025-01-01", "2025-06-30")),
    SalesLayout("sellout_b", "Sell-Out", 2, "fecha", "yyyy-M-d", "cliente_id", "producto_sku",
                "unidades_sell_out", "valor_sell_out", kilos="kilos_sell_out",
                source_file="archivo_origen", period=("2025-07-01", "2025-12-31")),
)

SALES_LAYOUTS = SELLIN_LAYOUTS + SELLOUT_LAYOUTS
LAYOUTS_BY_TABLE = {layout.table: layout for layout in SALES_LAYOUTS}


class MissingInputError(FileNotFoundError):
    """A required input table is absent."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _missing(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema; fail clearly when absent."""
    try:
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))
    except AnalysisException as exc:
        if _missing(exc):
            raise MissingInputError(
                f"required input '{name}' not found at {table_path(root, name)}") from exc
        raise


# How CSV deliveries are written: quotes are doubled, a missing value is \N, so that
# empty text, line breaks and outer spaces survive.
CSV_FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "\\N",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from headed CSV files, its columns found by name in any order."""
    path = f"{root.rstrip('/')}/{name}.csv"
    try:
        text = spark.read.options(**CSV_FORMAT).csv(path)
    except AnalysisException as exc:
        if _missing(exc):
            raise MissingInputError(f"required input '{name}' not found at {path}") from exc
        raise
    return text.select(*[(F.col(f"`{f.name}`") if f.name in text.columns else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields])
