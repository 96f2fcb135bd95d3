"""Time series reports on stock and sales. Facts are neither joined to lookups nor deduplicated.

Facts are summed by product, branch and day before any window function. Windows are partitioned by
product and branch, so each partition has at most one row per calendar day regardless of skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from storefeed.functions.measures import or_zero, sum_or_zero
from storefeed.functions.periods import date_of, period_of
from storefeed.operators.joins import union_all
from storefeed.sources.warehouse import Source, Warehouse

SERIES_KEYS = ["product_id", "branch_id"]
COVER_DAYS = 28


def daily_series_window() -> WindowSpec:
    """Return a window per product and branch, ordered so that range frames count calendar days."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("fact_date"))


def _aggregate_by_day(facts: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate facts by day, product and branch, excluding null keys and invalid dates."""
    valid_facts = facts.filter(
        F.isnotnull("product_id") & F.isnotnull("branch_id") & date_of().isNotNull()
    )
    return (
        valid_facts.groupBy("day_key", *SERIES_KEYS)
        .agg(*aggregates)
        .withColumn("fact_date", date_of())
    )


def daily_stock(warehouse: Warehouse) -> DataFrame:
    """Sum daily ``stock_units`` per product and branch across warehouses, excluding null quantities."""
    facts = warehouse["inventory_fact"].filter(F.isnotnull("quantity"))
    return _aggregate_by_day(facts, F.sum("quantity").alias("stock_units"))


def daily_sales_and_stock(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales and inventory facts by product, branch and day.

    The tables are unioned rather than joined, so only one shuffle is needed.
    """
    sales = warehouse["sales_fact"].withColumnRenamed("quantity", "sold_units")
    stock = warehouse["inventory_fact"].withColumnRenamed("quantity", "stock_units")
    facts = union_all(
        [
            sales.withColumn("is_sale", F.lit(True)),
            stock.withColumn("is_sale", F.lit(False)),
        ]
    )
    sums = (
        F.sum(name).alias(name) for name in ("sold_units", "sale_value", "stock_units")
    )
    only_sales = F.bool_and("is_sale")
    any_sales = F.bool_or("is_sale")
    presence = (
        F.when(only_sales, "sales_only").when(any_sales, "both").otherwise("stock_only")
    )
    return _aggregate_by_day(facts, *sums, presence.alias("presence"))


def rolling_sales_sum() -> Column:
    """Return the exact sum of ``sold_units`` over the ``COVER_DAYS`` calendar days ending on the row's date.

    Uses the difference of two running sums, since a sliding frame is fully recomputed for each row.
    """

    def cumulative_sales(offset: int) -> Column:
        window = daily_series_window().rangeBetween(Window.unboundedPreceding, offset)
        return or_zero(F.sum("sold_units").over(window)).cast("decimal(37,10)")

    return cumulative_sales(0) - cumulative_sales(-COVER_DAYS)


def sales_stock_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Report units sold, sale value and stock for each day, product and branch."""
    return daily_sales_and_stock(Warehouse.open(spark, source)).select(
        "fact_date", *SERIES_KEYS, "sold_units", "sale_value", "stock_units", "presence"
    )


def closing_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Compute opening, closing and average stock per month, product and branch over days with stock data."""
    return (
        daily_stock(Warehouse.open(spark, source))
        .groupBy(period_of().alias("periodo"), *SERIES_KEYS)
        .agg(
            F.count("*").alias("days_seen"),
            F.min("fact_date").alias("first_day"),
            F.max("fact_date").alias("last_day"),
            F.min_by("stock_units", "day_key").alias("opening_units"),
            F.max_by("stock_units", "day_key").alias("closing_units"),
            (F.sum("stock_units").cast("double") / F.count("*")).alias("average_units"),
        )
    )


def days_of_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute days of cover at the trailing four-week sales rate, flagging stock without sales as dead stock."""
    daily = daily_sales_and_stock(Warehouse.open(spark, source)).withColumn(
        "sold_28d", rolling_sales_sum()
    )
    stock = F.col("stock_units")
    sold = F.col("sold_28d")
    cover = F.when(stock <= 0, 0.0).when(
        sold > 0, COVER_DAYS * stock.cast("double") / sold.cast("double")
    )
    return daily.filter(stock.isNotNull()).select(
        "fact_date",
        *SERIES_KEYS,
        stock,
        sold,
        cover.alias("cover_days"),
        cover.isNull().alias("dead_stock"),
    )


def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive out-of-stock days per product and branch. A day without stock data ends a run."""
    stock = F.col("stock_units")
    has_next_day = (
        F.datediff(F.lead("fact_date").over(daily_series_window()), "fact_date") == 1
    )
    next_day_stock = F.when(has_next_day, F.lead(stock).over(daily_series_window()))
    # Gaps and islands: date minus row number is constant over consecutive days, so it identifies the run.
    spell_id = F.unix_date("fact_date") - F.row_number().over(daily_series_window())
    return (
        daily_stock(Warehouse.open(spark, source))
        .withColumn("restocked", or_zero(next_day_stock) > 0)
        .filter(stock <= 0)
        .withColumn("spell", spell_id)
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            F.min("fact_date").alias("first_day"),
            F.max("fact_date").alias("last_day"),
            F.count("*").cast("int").alias("spell_days"),
            F.min(stock).alias("lowest_units"),
            F.bool_or("restocked").alias("restocked"),
        )
        .drop("spell")
    )


def implied_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Infer monthly goods receipts and unexplained losses from each day's stock change plus sales."""
    daily = daily_sales_and_stock(Warehouse.open(spark, source)).dropna(
        subset="stock_units"
    )
    stock_delta = F.col("stock_units") - F.lag("stock_units").over(
        daily_series_window()
    )
    has_previous_day = (
        F.datediff("fact_date", F.lag("fact_date").over(daily_series_window())) == 1
    )
    flow = F.col("flow")
    return (
        daily.withColumn(
            "flow",
            F.when(
                has_previous_day,
                stock_delta.cast("decimal(37,10)") + or_zero("sold_units"),
            ),
        )
        .filter(flow.isNotNull())
        .groupBy(period_of().alias("periodo"), *SERIES_KEYS)
        .agg(
            F.count("*").alias("days_compared"),
            F.count_if(flow > 0).alias("receipt_days"),
            sum_or_zero(F.when(flow > 0, flow), 10).alias("received_units"),
            sum_or_zero(F.when(flow < 0, -flow), 10).alias("lost_units"),
        )
    )
