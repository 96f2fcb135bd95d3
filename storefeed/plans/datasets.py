"""Definitions of the sales and inventory extracts: fact tables, grain, labels and measures."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from storefeed.functions.measures import (
    AMOUNT_SCALE,
    CASE_SCALE,
    EXPORT_DECIMAL,
    amount,
    units_to_cases,
    units_to_full_cases,
    multiply_exact,
)
from storefeed.functions.text import fingerprint
from storefeed.operators.ordering import ROW_NUMBER
from storefeed.plans.dimensions import BarcodeJoinMode
from storefeed.sources.schemas import FACT_KEYS

# Placeholder exported to the partner for products without a barcode.
NO_BARCODE = "0"

ROW_ID = ("row_id_high", "row_id_low")


@dataclass(frozen=True)
class SumMeasure:
    """A measure that sums ``term(fact_column)`` at decimal ``scale``, then rounds to ``places``."""

    name: str
    fact_column: str
    term: Callable[[str], Column] = F.col
    scale: int = 4
    places: int = 2

    def over_facts(self) -> Column:
        """Return the unrounded sum used to pre-aggregate fact rows."""
        return F.sum(self.term(self.fact_column)).alias(self.name)

    def over_parts(self) -> Column:
        """Merge partial sums without rounding, using a fixed type that repeated merges don't widen."""
        return F.sum(self.name).cast(DecimalType(38, self.scale)).alias(self.name)

    def over_cells(self) -> Column:
        """Return the final sum over labelled pre-aggregates, weighted by ``copies``."""
        total = F.sum(multiply_exact(F.col(self.name), F.col("copies"), self.scale))
        return total.cast(DecimalType(28, self.places)).alias(self.name)


@dataclass(frozen=True)
class MaxMeasure:
    """A measure that takes the maximum of a fact column."""

    name: str
    fact_column: str

    def over_facts(self) -> Column:
        """Return the maximum used to pre-aggregate fact rows."""
        return F.max(self.fact_column).alias(self.name)

    def over_cells(self) -> Column:
        """Return the final maximum over labelled pre-aggregates."""
        return F.max(self.name).alias(self.name)

    over_parts = over_cells


@dataclass(frozen=True)
class Dataset:
    """The definition of an extract.

    ``grain`` lists the label columns to group by, in the sort order used for row numbering. Different
    ids with identical labels merge into one row. ``labels`` maps partner column names to internal ones.
    """

    tipo: str
    file_prefix: str
    fact_table: str
    barcodes: BarcodeJoinMode
    grain: tuple[str, ...]
    labels: Mapping[str, str]
    measures: tuple[SumMeasure | MaxMeasure, ...]

    @property
    def fact_keys(self) -> tuple[str, ...]:
        """The foreign keys that join the fact table to its dimensions."""
        return FACT_KEYS[self.fact_table]

    @property
    def needs_world(self) -> bool:
        """Whether facts are dropped when their product's category has no match in the world lookup."""
        return "world_name" in self.grain

    def tipo_column(self) -> Column:
        """Return the literal ``tipo`` column that identifies this dataset in combined reports."""
        return F.lit(self.tipo).alias("tipo")

    def row_id(self) -> list[Column]:
        """Return a 128-bit hash of the grain as two columns, for use as a compact shuffle key."""
        return [
            fingerprint(self.grain, seed).alias(name)
            for seed, name in enumerate(ROW_ID)
        ]

    def partner_columns(self) -> list[Column]:
        """Return the label and measure columns, named and ordered as the partner expects."""
        overrides = {"barcode": F.coalesce("barcode", F.lit(NO_BARCODE))}
        labels = [
            overrides.get(source_col, F.col(source_col)).alias(name)
            for name, source_col in self.labels.items()
        ]
        return [*labels, *(F.col(measure.name) for measure in self.measures)]

    def file_schema(self) -> StructType:
        """Return the schema of the dataset's export files."""
        non_string_types = {"calendar_date": DateType(), "group_id": LongType()}
        schema = StructType()
        for name, source_col in self.labels.items():
            schema.add(name, non_string_types.get(source_col, StringType()))
        for measure in self.measures:
            schema.add(
                measure.name,
                EXPORT_DECIMAL if isinstance(measure, SumMeasure) else IntegerType(),
            )
        return schema.add(ROW_NUMBER, LongType())


def _sold_cases(units: str) -> Column:
    return units_to_cases(F.col(units))


def _stocked_cases(units: str) -> Column:
    """Round stock to whole units, then convert it to cases."""
    return units_to_cases(F.round(units, 0))


SALES = Dataset(
    tipo="ventas",
    file_prefix="venta",
    fact_table="sales_fact",
    barcodes=BarcodeJoinMode.PER_VARIANT,
    grain=(
        "day_key",
        "date_text",
        "calendar_date",
        "month_name",
        "year_name",
        "category_name",
        "product_code",
        "product_name",
        "group_id",
        "group_name",
        "brand_name",
        "line_name",
        "branch_name",
        "format_name",
        "branch_code",
        "barcode",
    ),
    # The column names of the partner's sales files.
    labels={
        "Periodo": "period",
        "FECHA": "calendar_date",
        "MES": "month_name",
        "ANIO": "year_name",
        "CATEGORIA": "category_name",
        "CodProducto": "product_code",
        "PRODUCTO": "product_name",
        "ID_PROVEEDOR": "group_id",
        "DESC_PROVEEDOR": "group_name",
        "DESC_MARCA": "brand_name",
        "DESC_LINEA": "line_name",
        "Sucursal": "branch_name",
        "Formato": "format_name",
        "COD_SUCURSAL": "branch_code",
        "CODIGOBARRAS": "barcode",
    },
    measures=(
        SumMeasure("Cantidad", "quantity", amount, AMOUNT_SCALE, places=AMOUNT_SCALE),
        SumMeasure("Cajas", "case_units", _sold_cases, CASE_SCALE),
        SumMeasure(
            "ValorVenta", "sale_value", amount, AMOUNT_SCALE, places=AMOUNT_SCALE
        ),
    ),
)

INVENTORY = Dataset(
    tipo="inventario",
    file_prefix="inventario",
    fact_table="inventory_fact",
    barcodes=BarcodeJoinMode.PER_MASTER_ROW,
    grain=(
        "day_key",
        "date_text",
        "group_id",
        "group_name",
        "brand_name",
        "line_name",
        "warehouse_name",
        "branch_name",
        "category_name",
        "product_code",
        "product_name",
        "month_name",
        "year_name",
        "world_name",
        "format_name",
        "branch_code",
        "barcode",
    ),
    # The column names of the partner's inventory files.
    labels={
        "Periodo": "period",
        "FECHA": "date_text",
        "ID_PROVEEDOR": "group_id",
        "DESC_PROVEEDOR": "group_name",
        "Marca": "brand_name",
        "Linea": "line_name",
        "Almacen": "warehouse_name",
        "Sucursal": "branch_name",
        "Categoria": "category_name",
        "CodProducto": "product_code",
        "Producto": "product_name",
        "Mes": "month_name",
        "Anio": "year_name",
        "Mundo": "world_name",
        "Formato": "format_name",
        "COD_SUCURSAL": "branch_code",
        "CODIGOBARRAS": "barcode",
    },
    measures=(
        MaxMeasure("FactorMax", "pack_factor"),
        SumMeasure("StockFisico", "physical_stock"),
        SumMeasure("TCP", "tcp"),
        SumMeasure("CUC", "cuc"),
        SumMeasure("CPC", "cpc"),
        SumMeasure("TUC", "tuc"),
        SumMeasure("Cantidad", "quantity"),
        SumMeasure("Cajas", "quantity", _stocked_cases, CASE_SCALE),
    ),
)

DATASETS = (SALES, INVENTORY)

# Sales variant for partners that count only the full cases in each fact row.
SALES_IN_FULL_CASES = replace(
    SALES,
    measures=tuple(
        (
            replace(measure, term=lambda units: units_to_full_cases(F.col(units)))
            if measure.name == "Cajas"
            else measure
        )
        for measure in SALES.measures
    ),
)
