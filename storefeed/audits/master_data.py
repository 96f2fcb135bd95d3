"""Master data audits: supplier-to-group matching and entity resolution for suppliers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.functions.measures import or_zero
from storefeed.functions.text import remove_chars
from storefeed.operators.clusters import cluster_items
from storefeed.operators.joins import join_lookup, prepare_for_skew_join
from storefeed.operators.similarity import find_similar_pairs
from storefeed.plans.dimensions import groups_with_join_key, suppliers_with_join_key
from storefeed.sources.warehouse import Source, Warehouse

# Characters removed from names before fuzzy matching.
IGNORED_NAME_CHARS = " '.\r\n"
# Placeholder values for a missing barcode.
BLANK_BARCODES = ("", "0")


def _count_matching_groups(
    suppliers: DataFrame, groups: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Count matching groups per supplier. Each group has one name, so per-name counts are additive."""
    names = suppliers.select("supplier_id", key).distinct()
    match_counts = names.join(
        prepare_for_skew_join(groups.groupBy(key).count()), key, "left"
    )
    return match_counts.groupBy("supplier_id").agg(
        or_zero(F.sum("count")).alias(output_col)
    )


def supplier_match_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each supplier matches zero, one or multiple groups by name, with its total sales."""
    warehouse = Warehouse.open(spark, source)
    suppliers = suppliers_with_join_key(warehouse).dropna(subset="supplier_id")
    groups = groups_with_join_key(warehouse).withColumnRenamed(
        "group_name", "supplier_name"
    )
    sales = (
        warehouse["sales_fact"]
        .groupBy("product_id")
        .agg(F.sum("sale_value").alias("sale_value"))
    )
    supplier_totals = (
        warehouse["dim_product"]
        .select("supplier_id", "product_id")
        .dropna()
        .distinct()
        .join(sales, "product_id", "left")
        .groupBy("supplier_id")
        .agg(F.count("*").alias("products"), F.sum("sale_value").alias("sale_value"))
    )
    n_groups = F.col("matched_groups")
    status = (
        F.when(n_groups == 0, "no_group")
        .when(n_groups == 1, "one_group")
        .otherwise("several_groups")
    )
    return (
        _count_matching_groups(suppliers, groups, "name_key", "matched_groups")
        .join(
            _count_matching_groups(suppliers, groups, "supplier_name", "exact_groups"),
            "supplier_id",
        )
        .withColumn("status", status)
        .join(supplier_totals, "supplier_id", "left")
        .withColumns({name: or_zero(name) for name in ("products", "sale_value")})
    )


def supplier_group_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the closest group within edit distance 2, if any, for each unmatched supplier name."""
    warehouse = Warehouse.open(spark, source)
    groups = groups_with_join_key(warehouse)
    unmatched = (
        suppliers_with_join_key(warehouse)
        .join(groups, "name_key", "left_anti")
        .select("supplier_id", "supplier_name")
        .dropna()
        .distinct()
        .withColumn("query", remove_chars(F.lower("supplier_name"), IGNORED_NAME_CHARS))
    )
    group_names = groups.groupBy(
        remove_chars(F.lower("group_name"), IGNORED_NAME_CHARS).alias("known")
    ).agg(F.min("group_id").alias("group_id"), F.count("*").alias("groups"))
    best_matches = (
        find_similar_pairs(unmatched.select("query"), group_names.select("known"))
        .join(group_names, "known")
        .groupBy("query")
        .agg(
            F.min(F.struct("distance", "group_id")).alias("nearest"),
            F.sum("groups").alias("groups"),
        )
    )
    return unmatched.join(prepare_for_skew_join(best_matches), "query", "left").select(
        "supplier_id",
        "supplier_name",
        "nearest.group_id",
        "nearest.distance",
        or_zero("groups").alias("candidates"),
    )


def supplier_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster suppliers by shared name or company code, assigning a group if exactly one matches."""
    warehouse = Warehouse.open(spark, source)
    name_link = F.concat(F.lit("name "), F.nullif("name_key", F.lit("")))
    code_link = F.concat(F.lit("code "), F.nullifzero("supplier_code").cast("string"))
    links = suppliers_with_join_key(warehouse).withColumn(
        "link", F.explode(F.array(name_link, code_link))
    )
    members = cluster_items(links.dropna(subset="supplier_id"), "supplier_id", "link")
    cluster_sizes = members.groupBy("cluster").agg(
        F.min("supplier_id").alias("cluster_id"),
        F.count_if("is_first").alias("cluster_size"),
    )
    cluster_groups = (
        members.select("cluster", "link")
        .distinct()
        .join(groups_with_join_key(warehouse).withColumn("link", name_link), "link")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("groups"),
            F.when(F.count("*") == 1, F.min("group_id")).alias("group_id"),
        )
    )
    clusters = cluster_sizes.join(cluster_groups, "cluster", "left")
    return join_lookup(members.filter("is_first"), clusters, "cluster").select(
        "supplier_id",
        "cluster_id",
        "cluster_size",
        or_zero("groups").alias("cluster_groups"),
        "group_id",
    )


def product_code_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster product codes by shared barcode. Partners matching on barcode see one product per cluster."""
    barcode = F.trim("barcode")
    products = Warehouse.open(spark, source)["product_master"].dropna(
        subset="product_code"
    )
    products = products.withColumn(
        "barcode", F.when(~barcode.isin(*BLANK_BARCODES), barcode)
    )
    members = cluster_items(products, "product_code", "barcode")
    clusters = members.groupBy("cluster").agg(
        F.min("product_code").alias("cluster_code"),
        F.count_if("is_first").alias("cluster_size"),
        F.count_distinct("barcode").alias("cluster_barcodes"),
    )
    product_codes = members.filter("is_first").select("cluster", "product_code")
    return join_lookup(product_codes, clusters, "cluster").drop("cluster")
