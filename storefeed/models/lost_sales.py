"""Estimate sales lost to stockouts."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.analytics.stock import SERIES_KEYS, daily_sales_and_stock
from storefeed.functions.measures import or_zero, deterministic_sum
from storefeed.models.demand import DAYS_PER_WEEK
from storefeed.operators.joins import with_group_aggregates
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import materialize

# Prior weight, in days, for shrinking a branch's sales rate towards the product's rate across all branches.
SMOOTHING_DAYS = 3.0


def _build_stock_days(warehouse: Warehouse) -> DataFrame:
    """Return daily sales for days with a known stock level. ``normal`` flags days that ended in stock."""
    has_price = (F.col("sold_units") > 0) & (F.col("sale_value") > 0)
    return (
        daily_sales_and_stock(warehouse)
        .dropna(subset="stock_units")
        .select(
            *SERIES_KEYS,
            "fact_date",
            (F.col("stock_units") > 0).alias("normal"),
            F.greatest("sold_units", F.lit(0)).alias("units"),
            F.when(has_price, F.col("sold_units")).alias("priced_units"),
            F.when(has_price, F.col("sale_value")).alias("value"),
        )
    )


def _fit_weekday_factor(in_stock_df: DataFrame) -> Column:
    """Fit weekday seasonality factors relative to the average day and return the one for ``fact_date``.

    Each weekday uses the median across its dates, so it is robust to a single holiday or duplicate load.
    """
    weekday = F.weekday("fact_date")
    daily_avg_df = in_stock_df.groupBy("fact_date").agg(
        F.avg("units").cast("double").alias("units")
    )
    weekday_medians = dict(
        daily_avg_df.filter("units > 0")
        .groupBy(weekday)
        .agg(F.median("units"))
        .collect()
    )
    average = fmean(weekday_medians.values()) if weekday_medians else 1.0
    factors = [weekday_medians.get(i, average) / average for i in range(DAYS_PER_WEEK)]
    return F.lit(factors).cast("array<decimal(8,6)>")[weekday]


def _estimate_baseline_demand(daily_df: DataFrame) -> DataFrame:
    """Estimate ``daily_demand`` on an average day and ``unit_price`` for each product and branch."""
    in_stock = F.col("normal")
    measure_cols = ["units", "exposure", "priced_units", "value"]
    in_stock_sums = (
        F.sum(F.when(in_stock, F.col(name))).alias(name) for name in measure_cols
    )
    pooled_df = with_group_aggregates(
        daily_df.groupBy(*SERIES_KEYS).agg(
            F.count_if(in_stock).alias("normal_days"), *in_stock_sums
        ),
        keys=["product_id"],
        spread_by="branch_id",
        totals={f"all_{name}": (F.sum, name) for name in measure_cols},
    )

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.try_divide(
            F.col(numerator).cast("double"), F.col(denominator).cast("double")
        )

    smoothed_units = or_zero("units") + SMOOTHING_DAYS * safe_divide(
        "all_units", "all_exposure"
    )
    price = F.coalesce(
        safe_divide("value", "priced_units"),
        safe_divide("all_value", "all_priced_units"),
    )
    return pooled_df.select(
        *SERIES_KEYS,
        "normal_days",
        (smoothed_units / (or_zero("exposure") + SMOOTHING_DAYS)).alias("daily_demand"),
        price.alias("unit_price"),
    )


def lost_sales_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the units and revenue lost to stockouts for each product and branch.

    Baseline demand is fitted on days that ended in stock, adjusted for weekday seasonality, and
    shrunk towards the product's rate across all branches where a branch has few such days. On a
    stockout day, lost units are baseline demand minus actual sales, floored at zero and valued at
    the average in-stock price. Both estimates are null for a product that was never in stock, and
    the value of any lost units is null if the product had no in-stock price.
    """
    daily_df = materialize(_build_stock_days(Warehouse.open(spark, source)))
    daily_df = daily_df.withColumn(
        "exposure", _fit_weekday_factor(daily_df.filter("normal"))
    )
    baseline_df = _estimate_baseline_demand(daily_df)
    shortfall = F.col("daily_demand") * F.col("exposure") - F.col("units")
    lost_units = deterministic_sum(F.when(shortfall < 0, 0).otherwise(shortfall))
    return (
        daily_df.filter("NOT normal")
        .join(baseline_df, SERIES_KEYS)
        .groupBy(*baseline_df.columns)
        .agg(F.count("*").alias("out_days"), lost_units.alias("lost_units"))
        .withColumn(
            "lost_value", F.expr("if(lost_units = 0, 0D, lost_units * unit_price)")
        )
    )
