"""Monthly sales summaries and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefeed.functions.measures import AMOUNT_SCALE, amount, or_zero, multiply_exact
from storefeed.functions.periods import date_of, period_of
from storefeed.functions.text import is_full_match
from storefeed.operators.joins import with_group_aggregates
from storefeed.operators.ordering import add_running_totals
from storefeed.plans.datasets import INVENTORY, SALES
from storefeed.plans.dimensions import (
    product_labels,
    with_branch,
    with_calendar,
    with_product,
)
from storefeed.plans.extracts import extract_rows
from storefeed.settings import PERIOD_PATTERN, require_at_least
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import materialize

# A product gets the first class whose limit (in percent) exceeds the cumulative share of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def _aggregate_branch_sales(warehouse: Warehouse) -> DataFrame:
    """Sum the sales extract's ``value`` and ``units`` by period, group, product code and branch code.

    The extract doesn't round these measures after summing, so its daily rows can be skipped and
    the facts pre-aggregated by month before the shuffle.
    """
    products = product_labels(warehouse, SALES.barcodes, SALES.needs_world)
    measures = {"value": "sale_value", "units": "quantity"}
    monthly_sales = (
        with_calendar(warehouse["sales_fact"], warehouse)
        .groupBy("period", "product_id", "branch_id")
        .agg(*(F.sum(amount(column)).alias(name) for name, column in measures.items()))
    )
    return (
        with_branch(with_product(monthly_sales, products), warehouse)
        .groupBy("period", "group_id", "product_code", "branch_code")
        .agg(
            *(
                F.sum(multiply_exact(F.col(name), F.col("copies"), AMOUNT_SCALE)).alias(
                    name
                )
                for name in measures
            )
        )
    )


def _aggregate_group_sales(warehouse: Warehouse) -> DataFrame:
    """Compute the sales extract's value, units and distinct product and branch counts by period and group."""
    return (
        _aggregate_branch_sales(warehouse)
        .groupBy("period", "group_id")
        .agg(
            F.sum("value").alias("sale_value"),
            F.sum("units").alias("sold_units"),
            F.count_distinct("product_code").alias("products"),
            F.count_distinct("branch_code").alias("branches"),
        )
    )


def _get_group_closing_stock(warehouse: Warehouse) -> DataFrame:
    """Return the inventory extract's latest day and that day's units for each period and group."""
    inventory = extract_rows(warehouse, INVENTORY, labels=["group_id", "day_key"])
    daily_units = inventory.groupBy("period", "group_id", "day_key").agg(
        F.sum("Cantidad").alias("units")
    )
    return daily_units.groupBy("period", "group_id").agg(
        F.max("day_key").alias("last_day"),
        F.max_by("units", "day_key").alias("last_units"),
    )


def supplier_monthly_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly sales, share, reach, closing stock and prior-month sales per supplier group.

    The closing date is the latest day in the period's inventory extract across all groups.
    """
    warehouse = Warehouse.open(spark, source)
    metrics = ["sale_value", "sold_units", "products", "branches"]
    monthly = _aggregate_group_sales(warehouse).join(
        _get_group_closing_stock(warehouse), ["period", "group_id"], "full"
    )
    monthly = with_group_aggregates(
        materialize(monthly.withColumns({name: or_zero(name) for name in metrics})),
        keys=["period"],
        spread_by="group_id",
        totals={
            "period_value": (F.sum, "sale_value"),
            "closing_day": (F.max, "last_day"),
        },
    )
    months_since_year_zero = F.expr("int(period) div 100 * 12 + int(period) % 100")
    month_index = F.when(
        is_full_match(F.col("period"), PERIOD_PATTERN), months_since_year_zero
    )
    previous_month_window = (
        Window.partitionBy("group_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    closing_units = F.when(
        F.col("last_day") == F.col("closing_day"), F.col("last_units")
    )
    return monthly.select(
        F.col("period").alias("Periodo"),
        F.col("group_id").alias("ID_PROVEEDOR"),
        *metrics,
        or_zero(closing_units).alias("closing_units"),
        F.expr("try_divide(double(sale_value), double(period_value))").alias(
            "value_share"
        ),
        F.when(
            month_index.isNotNull(), F.max("sale_value").over(previous_month_window)
        ).alias("previous_value"),
    )


def sales_hierarchy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the sales extract by month, with subtotals by category, line and brand.

    ``depth`` is the number of levels a row is grouped by, which distinguishes null labels from subtotals.
    """
    levels = ["CATEGORIA", "DESC_LINEA", "DESC_MARCA"]
    measures = {
        "extract_rows": F.lit(1),
        "cantidad": "Cantidad",
        "cajas": "Cajas",
        "valor_venta": "ValorVenta",
    }
    brand_totals = (
        extract_rows(
            Warehouse.open(spark, source),
            SALES,
            labels=[SALES.labels[name] for name in levels],
        )
        .groupBy(
            *(F.col(SALES.labels[name]).alias(name) for name in ("Periodo", *levels))
        )
        .agg(*(F.sum(column).alias(name) for name, column in measures.items()))
    )
    depth = F.lit(len(levels)) - F.bit_count(F.grouping_id())
    return (
        brand_totals.rollup("Periodo", *levels)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in measures))
        .filter("depth >= 0")
        .select("Periodo", "depth", *levels, *measures)
    )


def supplier_top_products(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return each supplier group's top products by monthly sale value, with each product's top branch."""
    require_at_least("top", top, 1)
    value = F.col("value")
    branch_sort_key = F.struct((-value).alias("rank"), "branch_code", value)
    best_branch = F.min(F.when(F.isnotnull("branch_code"), branch_sort_key))
    rank_window = Window.partitionBy("period", "group_id").orderBy(
        F.desc("sale_value"), "product_code"
    )
    return (
        _aggregate_branch_sales(Warehouse.open(spark, source))
        .dropna(subset=["product_code", "value"])
        .groupBy("period", "group_id", "product_code")
        .agg(F.sum(value).alias("sale_value"), best_branch.alias("best"))
        # Spark applies this limit in each task before the shuffle, which avoids shuffling entire groups.
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .selectExpr(
            "period AS Periodo",
            "group_id AS ID_PROVEEDOR",
            "place",
            "product_code AS CodProducto",
            "sale_value",
            "best.branch_code AS best_branch",
            "best.value AS best_branch_value",
        )
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by monthly sale value and classify them as A, B or C by cumulative share."""
    product_sales = (
        Warehouse.open(spark, source)["sales_fact"]
        .filter(F.isnotnull("product_id") & date_of().isNotNull())
        .groupBy(period_of().alias("periodo"), "product_id")
        .agg(F.sum("sale_value").alias("sale_value"), F.lit(1).alias("products"))
        .filter("sale_value > 0")
    )
    sort_order = [F.desc("sale_value"), "product_id"]
    ranked = add_running_totals(
        product_sales, sort_order, ["sale_value", "products"], within=["periodo"]
    )
    # Precision 33 lets the subtraction and percentages below retain all ten decimal places.
    running_total = F.col("running_sale_value").cast("decimal(33,10)")
    total = F.col("total_sale_value").cast("decimal(33,10)")
    scaled_preceding_total = (running_total - F.col("sale_value")) * 100
    class_cases = [
        F.when(scaled_preceding_total < total * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return ranked.select(
        "periodo",
        "product_id",
        "sale_value",
        F.col("running_products").alias("place"),
        (running_total.cast("double") / total.cast("double")).alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
    )
