"""Audits that explain differences between extract values and their source facts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from storefeed.functions.measures import (
    AMOUNT_SCALE,
    EXPORT_DECIMAL,
    or_zero,
    sum_or_zero,
    multiply_exact,
)
from storefeed.functions.periods import period_label
from storefeed.operators.joins import union_all
from storefeed.operators.ordering import ROW_NUMBER, aggregate_with_row_numbers
from storefeed.plans.datasets import DATASETS, INVENTORY, ROW_ID, SALES, Dataset
from storefeed.plans.dimensions import VARIANT_COLUMNS
from storefeed.plans.extracts import (
    extract_rows,
    build_labelled_aggregates,
    with_labels,
)
from storefeed.settings import DEFAULT_PERIOD, resolve_period
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import materialize


def barcode_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report product codes with multiple master rows and how much the fan-out overstates sales and stock."""
    warehouse = Warehouse.open(spark, source)
    duplicate_codes = (
        warehouse["product_master"]
        .filter(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(
            F.count("*").alias("inventory_factor"),
            F.count_distinct(F.struct(*VARIANT_COLUMNS)).alias("sales_factor"),
            F.count_distinct("barcode").alias("barcodes"),
        )
        .filter("inventory_factor > 1")
    )
    sales = (
        warehouse["sales_fact"]
        .groupBy("product_id")
        .agg(F.sum("sale_value").alias("sale_value"))
    )
    stock = (
        warehouse["inventory_fact"]
        .groupBy("product_id")
        .agg(F.count("*").alias("stock_rows"))
    )
    totals_by_code = (
        union_all([sales, stock])
        .join(
            warehouse["dim_product"].select("product_id", "product_code").distinct(),
            "product_id",
        )
        .groupBy("product_code")
        .agg(
            F.sum("sale_value").alias("sale_value"),
            F.sum("stock_rows").alias("stock_rows"),
        )
    )
    return duplicate_codes.join(totals_by_code, "product_code", "left").select(
        *duplicate_codes.columns,
        multiply_exact(
            or_zero("sale_value"), F.col("sales_factor") - 1, scale=10
        ).alias("excess_sale_value"),
        (or_zero("stock_rows") * (F.col("inventory_factor") - 1)).alias(
            "excess_inventory_rows"
        ),
    )


def reconcile(warehouse: Warehouse, dataset: Dataset, measure_name: str) -> DataFrame:
    """Reconcile a measure's monthly totals: exported = source - dropped + multiplied + rounding.

    The source and extract totals are computed independently, so the equation is a meaningful check.
    """
    (measure,) = (
        measure for measure in dataset.measures if measure.name == measure_name
    )
    value = F.col(measure.name)
    copies = F.col("copies")
    scale = measure.scale
    key_totals = materialize(
        warehouse[dataset.fact_table]
        .groupBy(*dataset.fact_keys)
        .agg(measure.over_facts())
    )
    labelled = with_labels(key_totals, warehouse, dataset)
    source_totals = (
        union_all([key_totals, labelled.select(*dataset.fact_keys, copies)])
        .groupBy(*dataset.fact_keys)
        .agg(F.max(value).alias(measure.name), or_zero(F.sum(copies)).alias("copies"))
        .groupBy(period_label().alias("periodo"))
        .agg(
            sum_or_zero(value, scale).alias("source_value"),
            sum_or_zero(F.when(copies == 0, value), scale).alias("dropped_value"),
            sum_or_zero(
                F.when(copies > 1, multiply_exact(value, copies - 1, scale)), scale
            ).alias("multiplied_value"),
        )
    )
    rounded_value = F.round(value, EXPORT_DECIMAL.scale)
    exported_totals = (
        labelled.groupBy(F.col("period").alias("periodo"), *dataset.row_id())
        .agg(replace(measure, places=scale).over_cells())
        .groupBy("periodo")
        .agg(
            F.sum(rounded_value - value).alias("rounding"),
            F.sum(rounded_value).alias("total"),
            F.count("*").alias("rows"),
        )
    )
    return source_totals.join(exported_totals, "periodo", "left").select(
        *source_totals.columns,
        or_zero("rounding").cast(DecimalType(38, scale)).alias("rounding_value"),
        or_zero("total")
        .cast(DecimalType(38, EXPORT_DECIMAL.scale))
        .alias("exported_value"),
        or_zero("rows").alias("exported_rows"),
    )


def sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly sale value between the warehouse and the exported files."""
    return reconcile(Warehouse.open(spark, source), SALES, "ValorVenta")


def inventory_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly booked units between the warehouse and the exported files.

    Units are summed across days, so the result is a control total rather than a stock level.
    """
    return reconcile(Warehouse.open(spark, source), INVENTORY, "Cantidad")


def sales_row_sources(
    spark: SparkSession, source: Source, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Trace each ``RowNum`` of a month's sales extract back to its source facts.

    Returns one row per extract row, product id and branch id, with the source quantity and value and
    the number of times the extract counts them. Use it to investigate a row disputed by a partner.
    """
    aggregates = build_labelled_aggregates(
        Warehouse.open(spark, source), SALES, [resolve_period(period)]
    )
    numbered = aggregate_with_row_numbers(
        aggregates, SALES.grain, [F.count("*").alias("cells")], within=["period"]
    )
    sources = aggregates.groupBy(*SALES.row_id(), *SALES.fact_keys).agg(
        F.max("Cantidad").cast("decimal(28,8)").alias("quantity"),
        F.max("ValorVenta").cast("decimal(28,8)").alias("sale_value"),
        F.sum("copies").alias("times_counted"),
    )
    row_numbers = numbered.select(
        *SALES.row_id(), F.col("period").alias("Periodo"), ROW_NUMBER
    )
    return row_numbers.join(sources, list(ROW_ID)).drop(*ROW_ID)


def _count_merged_rows(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Count a dataset's merged rows by month. A row merges several ids if their min and max differ."""
    keys_by_flag = {
        "merged_products": "product_id",
        "merged_branches": "branch_id",
        "merged_warehouses": "warehouse_id",
    }
    flags = [
        (F.min(key) != F.max(key) if key in dataset.fact_keys else F.lit(False)).alias(
            name
        )
        for name, key in keys_by_flag.items()
    ]
    extract = extract_rows(warehouse, dataset, labels=[], more=flags)
    is_merged = F.expr(" OR ".join(keys_by_flag))
    return extract.groupBy(dataset.tipo_column(), F.col("period").alias("Periodo")).agg(
        F.count("*").alias("extract_rows"),
        *(F.count_if(name).alias(name) for name in keys_by_flag),
        F.count_if(is_merged).alias("merged_rows"),
        sum_or_zero(F.when(is_merged, F.col("Cantidad")), AMOUNT_SCALE).alias(
            "merged_cantidad"
        ),
    )


def merged_label_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count extract rows that merge multiple products, branches or warehouses with identical labels."""
    warehouse = Warehouse.open(spark, source)
    return union_all(_count_merged_rows(warehouse, dataset) for dataset in DATASETS)


def _get_valid_pack_factors(warehouse: Warehouse) -> DataFrame:
    """Return the master's distinct nonzero ``pack_factor`` values per ``product_id``, matched by product code."""
    master = warehouse["product_master"].selectExpr(
        "product_code", "max_factor AS pack_factor"
    )
    factors = master.filter("pack_factor != 0").distinct()
    codes = warehouse["dim_product"].select("product_id", "product_code").distinct()
    return (
        codes.join(factors, "product_code")
        .select("product_id", "pack_factor")
        .distinct()
    )


def pack_factor_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report products whose facts have a null or zero pack factor, or one that differs from the master."""
    warehouse = Warehouse.open(spark, source)
    valid_factors = _get_valid_pack_factors(warehouse).withColumn(
        "is_known", F.lit(True)
    )
    products_with_factors = valid_factors.select(
        "product_id", F.col("is_known").alias("has_known")
    ).distinct()
    observed_factors = union_all(
        warehouse[dataset.fact_table]
        .filter(F.col("product_id").isNotNull())
        .groupBy(dataset.tipo_column(), "product_id", "pack_factor")
        .agg(F.count("*").alias("facts"), sum_or_zero("quantity", 10).alias("quantity"))
        for dataset in DATASETS
    )
    is_unusable = or_zero("pack_factor") == 0
    is_mismatch = ~is_unusable & F.isnotnull("has_known") & F.isnull("is_known")
    return (
        observed_factors.join(valid_factors, ["product_id", "pack_factor"], "left")
        .join(products_with_factors, "product_id", "left")
        .groupBy("tipo", "product_id")
        .agg(
            F.sum("facts").alias("fact_rows"),
            or_zero(F.sum(F.when(is_unusable, F.col("facts")))).alias("unusable_rows"),
            or_zero(F.sum(F.when(is_mismatch, F.col("facts")))).alias("deviating_rows"),
            sum_or_zero(F.when(is_unusable, F.col("quantity")), 10).alias(
                "uncounted_quantity"
            ),
        )
        .filter("unusable_rows + deviating_rows > 0")
    )


def profile_columns(rows: DataFrame, by: str) -> DataFrame:
    """Group by ``by`` and compute null, distinct and blank counts and max length for every other column.

    Value counts are partially aggregated before the shuffle, so no column or frequent value causes skew.
    """
    columns = [name for name in rows.columns if name != by]
    string_columns = [
        name for name in columns if isinstance(rows.schema[name].dataType, StringType)
    ]
    string_df = rows.select(by, *(F.col(name).cast("string") for name in columns))
    unpivoted = string_df.unpivot(by, columns, "column_name", "value")
    value = F.col("value")
    count = F.col("count")
    is_string = F.col("column_name").isin(string_columns)
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy(by, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            or_zero(F.sum(F.when(value.isNull(), count))).alias("null_values"),
            F.count(value).alias("distinct_values"),
            F.when(is_string, or_zero(F.sum(F.when(F.trim(value) == "", count)))).alias(
                "blank_values"
            ),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
    )


def extract_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the sales extract by month, before a partner loads it."""
    extract = extract_rows(Warehouse.open(spark, source), SALES)
    return profile_columns(extract.select(*SALES.partner_columns()), by="Periodo")
