"""Denormalize the lookup tables into the dimensions that provide fact labels.

The source enforces no key constraints. Joins drop rows with null or unmatched ids and fan out on
duplicate ids. The extracts preserve both behaviours.
"""

from __future__ import annotations

from collections.abc import Collection
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefeed.functions.conversions import day_first_date
from storefeed.functions.measures import or_zero
from storefeed.functions.periods import period_of
from storefeed.functions.text import fingerprint, normalize_name, remove_chars
from storefeed.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    prepare_for_skew_join,
)
from storefeed.sources.schemas import LOOKUP_TABLES
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import resolve_output_folder
from storefeed.storage.tables import VersionedTable

# The default for null supplier names, and the characters removed during name cleaning.
DEFAULT_SUPPLIER_NAME = "Sin categoria"
NAME_CHARS_TO_REMOVE = "'\n"

# Product master columns that distinguish variants of the same product code.
VARIANT_COLUMNS = ("description", "active", "status_code", "max_factor")

PARENT_KINDS = {"month": "year", "line": "category", "category": "world"}
PRODUCT_HIERARCHY = ("brand", "line", "category")

# Product label columns common to both extracts.
PRODUCT_LABELS = (
    "product_code",
    "product_name",
    *(f"{kind}_name" for kind in PRODUCT_HIERARCHY),
    "group_id",
    "group_name",
    "barcode",
)


class BarcodeJoinMode(Enum):
    """The grain at which products join the product master. Facts are counted once per matching row."""

    PER_MASTER_ROW = "per_master_row"
    PER_VARIANT = "per_variant"
    PER_PRODUCT = "per_product"


def get_lookup(warehouse: Warehouse, kind: str) -> DataFrame:
    """Return one lookup from ``dim_lookup`` as ``<kind>_id``, ``<kind>_name`` and its parent id, if any."""
    columns = [f"lookup_id AS {kind}_id", f"lookup_name AS {kind}_name"]
    if kind in PARENT_KINDS:
        columns.append(f"parent_id AS {PARENT_KINDS[kind]}_id")
    return warehouse["dim_lookup"].filter(F.col("kind") == kind).selectExpr(*columns)


def with_lookups(df: DataFrame, warehouse: Warehouse, *kinds: str) -> DataFrame:
    """Join the given lookups in order to add their names, dropping unmatched rows."""
    for kind in kinds:
        df = df.join(broadcast_if_small(get_lookup(warehouse, kind)), f"{kind}_id")
    return df


def _read_day_dimension(warehouse: Warehouse) -> DataFrame:
    return warehouse["dim_day"].withColumns(
        {"period": period_of(), "calendar_date": day_first_date(F.col("date_text"))}
    )


def calendar_labels(warehouse: Warehouse) -> DataFrame:
    """Return each ``day_key`` with its period, parsed date, and day, month and year labels."""
    return with_lookups(_read_day_dimension(warehouse), warehouse, "month", "year")


def branch_labels(warehouse: Warehouse) -> DataFrame:
    """Return each ``branch_id`` with its code, name and store format."""
    return with_lookups(warehouse["dim_branch"], warehouse, "format")


def with_calendar(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join the ``calendar_labels`` columns on ``day_key``."""
    return with_lookups(
        df.join(broadcast_if_small(_read_day_dimension(warehouse)), "day_key"),
        warehouse,
        "month",
        "year",
    )


def with_branch(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join the ``branch_labels`` columns on ``branch_id``."""
    branches = broadcast_if_small(warehouse["dim_branch"])
    return with_lookups(df.join(branches, "branch_id"), warehouse, "format")


def suppliers_with_join_key(warehouse: Warehouse) -> DataFrame:
    """Return suppliers with ``name_key``, the normalized name used to join to supplier groups."""
    return warehouse["dim_supplier"].withColumn(
        "name_key", normalize_name("supplier_name")
    )


def groups_with_join_key(warehouse: Warehouse) -> DataFrame:
    """Return supplier groups with ``name_key``, the normalized name used to join to suppliers."""
    return warehouse["supplier_group"].withColumn(
        "name_key", normalize_name("group_name")
    )


def product_groups(warehouse: Warehouse) -> DataFrame:
    """Return the distinct (``product_id``, ``group_id``) pairs linking products to supplier groups."""
    supplier_keys = (
        suppliers_with_join_key(warehouse).select("supplier_id", "name_key").distinct()
    )
    groups = supplier_keys.join(groups_with_join_key(warehouse), "name_key")
    return (
        warehouse["dim_product"]
        .join(groups, "supplier_id")
        .select("product_id", "group_id")
        .distinct()
    )


def product_categories(warehouse: Warehouse) -> DataFrame:
    """Return one row per ``product_id`` with the minimum ``category_id`` of its lines, or null if none match."""
    line_categories = with_lookups(
        get_lookup(warehouse, "line"), warehouse, "category"
    ).select("line_id", "category_id")
    return (
        warehouse["dim_product"]
        .filter(F.col("product_id").isNotNull())
        .join(broadcast_if_small(line_categories), "line_id", "left")
        .groupBy("product_id")
        .agg(F.min("category_id").alias("category_id"))
    )


def _master_variants(master: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("barcode", "sku", "avg_cost"))
    return master.groupBy("product_code", *VARIANT_COLUMNS).agg(*max_exprs)


def _barcode_counts(master: DataFrame, barcode_mode: BarcodeJoinMode) -> DataFrame:
    """Count the master rows that ``barcode_mode`` joins for each product code and barcode."""
    if barcode_mode is BarcodeJoinMode.PER_PRODUCT:
        max_barcodes = master.groupBy("product_code").agg(
            F.max("barcode").alias("barcode")
        )
        return prepare_for_skew_join(max_barcodes).withColumn("master_rows", F.lit(1))
    df = (
        _master_variants(master)
        if barcode_mode is BarcodeJoinMode.PER_VARIANT
        else master
    )
    return df.groupBy("product_code", "barcode").agg(F.count("*").alias("master_rows"))


def with_product(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Join materialized product labels, broadcasting them if small. Assumes no skew on ``product_id``."""
    return df.join(
        F.broadcast(labels) if is_broadcastable(labels) else labels, "product_id"
    )


def product_labels(
    warehouse: Warehouse,
    barcode_mode: BarcodeJoinMode,
    needs_world: bool,
    supplier_groups: Collection[int] | None = None,
) -> DataFrame:
    """Return the label sets for each ``product_id``, with their join multiplicity in ``copies``."""
    settings = (
        barcode_mode,
        needs_world,
        None if supplier_groups is None else frozenset(supplier_groups),
    )
    return warehouse.prepared(
        ("product_labels", *settings),
        lambda: _build_product_labels(warehouse, *settings),
    )


def split_unique_and_shared_labels(
    warehouse: Warehouse, barcode_mode: BarcodeJoinMode, needs_world: bool
) -> tuple[DataFrame, DataFrame]:
    """Split ``product_labels`` into label sets unique to one ``product_id`` and those shared by several."""

    def flag_shared_labels() -> DataFrame:
        labels = product_labels(warehouse, barcode_mode, needs_world).withColumn(
            "alike", fingerprint(PRODUCT_LABELS)
        )
        shared_flags = labels.groupBy("alike").agg(
            (F.min("product_id") != F.max("product_id")).alias("shared")
        )
        return labels.join(
            prepare_for_skew_join(shared_flags.filter("shared")), "alike", "left"
        ).drop("alike")

    labels = warehouse.prepared(
        ("shared_labels", barcode_mode, needs_world), flag_shared_labels
    )
    return labels.filter("shared IS NULL").drop("shared"), labels.filter("shared").drop(
        "shared"
    )


def _build_product_labels(
    warehouse: Warehouse,
    barcode_mode: BarcodeJoinMode,
    needs_world: bool,
    supplier_groups: Collection[int] | None,
) -> DataFrame:
    """Join the products to their hierarchy, supplier groups and barcodes.

    The product, supplier and master tables grow with the business, so duplicates are collapsed into
    counts before joining to avoid fan-out. A thousand duplicates in each yield one row, not a billion.
    """
    warehouse.check(LOOKUP_TABLES)
    kinds = (*PRODUCT_HIERARCHY, "world") if needs_world else PRODUCT_HIERARCHY
    products = warehouse["dim_product"]
    products = products.groupBy(*products.columns).agg(
        F.count("*").alias("product_rows")
    )
    products = with_lookups(products, warehouse, *kinds)

    groups = groups_with_join_key(warehouse)
    if supplier_groups is not None:
        groups = groups.filter(F.col("group_id").isin(list(supplier_groups)))
    suppliers = (
        suppliers_with_join_key(warehouse)
        .groupBy("supplier_id", "name_key")
        .agg(F.count("*").alias("supplier_rows"))
        .join(groups, "name_key")
    )
    return (
        products.join(suppliers, "supplier_id")
        .join(
            _barcode_counts(warehouse["product_master"], barcode_mode),
            "product_code",
            "left",
        )
        .selectExpr(
            "product_id",
            "product_code",
            "product_name",
            *(f"{kind}_name" for kind in kinds),
            "group_id",
            "group_name",
            "barcode",
            "product_rows * supplier_rows * coalesce(master_rows, 1) AS copies",
        )
    )


def _cleaned_supplier() -> dict[str, Column]:
    name = F.coalesce(
        remove_chars("supplier_name", NAME_CHARS_TO_REMOVE),
        F.lit(DEFAULT_SUPPLIER_NAME),
    )
    return {
        "supplier_pk": or_zero("supplier_pk"),
        "supplier_name": name,
        "supplier_code": or_zero("supplier_code"),
    }


def supplier_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Join suppliers to all groups with a matching name, then fill defaults and clean the name.

    The join key is derived from the name before cleaning. Suppliers with no matching group are dropped.
    """
    warehouse = Warehouse.open(spark, source)
    cleaned = _cleaned_supplier()
    return (
        suppliers_with_join_key(warehouse)
        .join(groups_with_join_key(warehouse), "name_key")
        .withColumns(cleaned)
        .select("supplier_id", *cleaned, "group_id", "group_name")
    )


def supplier_name_cleanup(spark: SparkSession, source: Source) -> DataFrame:
    """Return every supplier row with defaults filled, a cleaned name and a ``changed`` flag."""
    cleaned = _cleaned_supplier()
    columns = [expr.alias(name) for name, expr in cleaned.items()]
    changed = ~F.struct(*columns).eqNullSafe(F.struct(*cleaned))
    suppliers = Warehouse.open(spark, source)["dim_supplier"]
    return suppliers.select("supplier_id", *columns, changed.alias("changed"))


def product_master_collapse(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the product master by variant, taking the maximum barcode, SKU and cost independently."""
    return _master_variants(Warehouse.open(spark, source)["product_master"]).select(
        "product_code",
        "description",
        "active",
        "barcode",
        "status_code",
        "sku",
        "max_factor",
        "avg_cost",
    )


def product_dimension(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Write the denormalized product dimension under ``root``, replacing the previous version.

    Inventory joins the rows flagged ``has_world``. Sales does not use the world lookup, so when
    duplicate world ids fan out a row, only the one with the lowest ``world_name`` is flagged ``for_sales``.
    """
    warehouse = Warehouse.open(spark, source)
    is_first = (
        F.row_number().over(Window.partitionBy("world_id").orderBy("world_name")) == 1
    )
    worlds = get_lookup(warehouse, "world").withColumn("is_least", is_first)
    catalogue = (
        with_lookups(warehouse["dim_product"], warehouse, *PRODUCT_HIERARCHY)
        .join(broadcast_if_small(worlds), "world_id", "left")
        .join(supplier_dimension(spark, warehouse), "supplier_id")
        .select(
            "product_id",
            "product_code",
            "product_name",
            "brand_name",
            "line_name",
            "category_name",
            "world_name",
            F.col("is_least").isNotNull().alias("has_world"),
            "group_id",
            "group_name",
            F.coalesce("is_least", F.lit(True)).alias("for_sales"),
        )
    )
    return VersionedTable(
        spark, f"{resolve_output_folder(spark, root)}/product_dimension"
    ).replace(catalogue)
