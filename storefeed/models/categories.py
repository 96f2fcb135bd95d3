"""Predict a product's category from its name tokens and brand.

The model is naive Bayes, stored as a table of weights for each (feature, category) pair.
Counts are smoothed towards the category priors, so a feature never seen in a category has
zero weight and only observed pairs need rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.operators.joins import broadcast_if_small, join_lookup
from storefeed.plans.dimensions import product_categories
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import materialize

# Pseudo-count of products added to each feature, distributed across categories by their priors.
SMOOTHING_PRODUCTS = 5.0
# Products whose ID is divisible by this value are held out to measure accuracy.
HOLDOUT_MODULUS = 5


def _extract_hashed_features(warehouse: Warehouse) -> DataFrame:
    """Return each product's distinct features (brand and case-folded name tokens) as 64-bit hashes."""
    normalized_name = F.lower(F.upper(F.coalesce("product_name", F.lit(""))))
    tokens = F.regexp_extract_all(normalized_name, F.lit(r"[\p{L}\p{N}]+"), 0)
    brand = F.concat(F.lit("brand "), F.col("brand_id").cast("string"))
    feature = F.explode(F.array_append(tokens, brand)).alias("clue")
    features_df = warehouse["dim_product"].select("product_id", feature).dropna()
    return features_df.withColumn("clue", F.xxhash64("clue")).distinct()


def _argmax_category(score_col: str) -> Column:
    """Return an aggregate that selects the highest-scoring category, breaking ties by lowest ID."""
    return F.min(F.struct(-F.col(score_col), "category_id"))["category_id"]


def _to_fixed_point(value: Column) -> Column:
    """Convert to fixed point so that sums are order-independent and ties break deterministically."""
    return F.rint(value * 1e6).cast("bigint")


def product_category_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's known and predicted category, and its ``role``: 'train', 'test' or 'unlabelled'.

    Products with no features seen in training fall back to the most frequent training category.
    """
    warehouse = Warehouse.open(spark, source)
    role = (
        F.when(F.isnull("category_id"), "unlabelled")
        .when(F.col("product_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    products_df = materialize(product_categories(warehouse).withColumn("role", role))
    train_df = products_df.filter("role = 'train'")
    category_sizes_df = train_df.groupBy("category_id").agg(F.count("*").alias("size"))
    train_count, most_frequent_category = category_sizes_df.agg(
        F.sum("size"), _argmax_category("size")
    ).first()

    features_df = _extract_hashed_features(warehouse)
    prior = F.col("size") / (train_count or 1)
    feature_counts_df = (
        features_df.join(train_df, "product_id").groupBy("clue", "category_id").count()
    )
    weights_df = feature_counts_df.join(
        broadcast_if_small(category_sizes_df), "category_id"
    ).select(
        "clue",
        "category_id",
        _to_fixed_point(F.log(prior)).alias("prior"),
        _to_fixed_point(F.log1p(F.col("count") / (SMOOTHING_PRODUCTS * prior))).alias(
            "evidence"
        ),
    )
    predictions_df = (
        join_lookup(features_df, materialize(weights_df), "clue")
        .groupBy("product_id", "category_id")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
        .groupBy("product_id")
        .agg(_argmax_category("score").alias("best"))
    )
    return products_df.join(predictions_df, "product_id", "left").select(
        "product_id",
        F.col("category_id").alias("known_category"),
        "role",
        F.coalesce("best", F.lit(most_frequent_category)).alias("predicted_category"),
    )
