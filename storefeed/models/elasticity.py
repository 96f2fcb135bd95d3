"""Estimate the price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.analytics.stock import SERIES_KEYS
from storefeed.plans.dimensions import product_categories
from storefeed.sources.warehouse import Source, Warehouse

# Minimum sum of squared deviations of log price. Below this, a category's slope is dominated by noise.
MIN_PRICE_VARIATION = 0.001


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Regress log units on log price for each category, with product-branch fixed effects.

    Co-moments per product and branch give the centred sums directly, which avoids joining the
    means back. The elasticity is null where price variation is below ``MIN_PRICE_VARIATION``.
    """
    warehouse = Warehouse.open(spark, source)
    units, revenue = (F.sum(name).cast("double") for name in ("quantity", "sale_value"))
    moments_df = (
        warehouse["sales_fact"]
        .dropna(subset=["day_key", *SERIES_KEYS])
        .filter("quantity > 0 AND sale_value > 0")
        .groupBy("day_key", *SERIES_KEYS)
        .agg(F.log(revenue / units).alias("x"), F.log(units).alias("y"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("days"),
            (F.covar_pop("x", "y") * F.count("*")).alias("xy"),
            (F.var_pop("x") * F.count("*")).alias("xx"),
        )
    )
    return (
        moments_df.groupBy("product_id")
        .agg(*(F.sum(name).alias(name) for name in ("days", "xy", "xx")))
        .join(product_categories(warehouse).dropna(), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("days").alias("observations"),
            F.count("*").alias("products"),
            F.when(F.sum("xx") >= MIN_PRICE_VARIATION, F.sum("xy") / F.sum("xx")).alias(
                "elasticity"
            ),
        )
    )
