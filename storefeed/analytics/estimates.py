"""Export size, supplier reach and quantile estimates from summaries that stay small at any fact count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefeed.functions.periods import period_of
from storefeed.functions.text import fingerprint
from storefeed.operators.joins import union_all
from storefeed.operators.ordering import chunk_number_of, compute_quantile_bounds
from storefeed.plans.datasets import DATASETS, Dataset
from storefeed.plans.dimensions import product_groups
from storefeed.plans.extracts import with_labels
from storefeed.settings import DEFAULT_CHUNK_SIZE, require_at_least
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import resolve_output_folder
from storefeed.storage.tables import Partitioning, VersionedTable

# HyperLogLog sketches of 2**14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _estimate_extract_size(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    fact_counts = warehouse[dataset.fact_table].groupBy(*dataset.fact_keys).count()
    joined_rows = F.sum(F.col("count") * F.col("copies"))
    estimated_rows = F.hll_sketch_estimate(
        F.hll_sketch_agg(fingerprint(dataset.grain), SKETCH_BITS)
    )
    return (
        with_labels(fact_counts, warehouse, dataset)
        .groupBy(dataset.tipo_column(), F.col("period").alias("periodo"))
        .agg(joined_rows.alias("joined_rows"), estimated_rows.alias("estimated_rows"))
    )


def export_size_estimate(
    spark: SparkSession, source: Source, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Estimate monthly row and chunk counts per extract without reading measures or shuffling labels."""
    require_at_least("chunk size", chunk_size, 1)
    warehouse = Warehouse.open(spark, source)
    estimates = union_all(
        _estimate_extract_size(warehouse, dataset) for dataset in DATASETS
    )
    return estimates.withColumn(
        "estimated_chunks", chunk_number_of(F.lit(chunk_size), "estimated_rows")
    )


class ReachSketches:
    """HyperLogLog sketches of the (product, branch) pairs with sales, per supplier group and month."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(
            spark, f"{root}/supplier_reach", Partitioning("period", F.col("periodo"))
        )

    def refresh(
        self, warehouse: Warehouse, periods: Sequence[str] | None = None
    ) -> None:
        """Rebuild the sketches for the given yyyyMM periods, or for all periods by default."""
        pair_counts = (
            warehouse.read("sales_fact", periods)
            .filter("quantity > 0")
            .dropna(subset=["day_key", "product_id", "branch_id"])
            .groupBy(period_of().alias("periodo"), "product_id", "branch_id")
            .count()
        )
        sketch = F.hll_sketch_agg(F.xxhash64("product_id", "branch_id"), SKETCH_BITS)
        monthly_sketches = (
            pair_counts.join(product_groups(warehouse), "product_id")
            .groupBy("group_id", "periodo")
            .agg(F.sum("count").alias("fact_rows"), sketch.alias("pairs"))
        )
        self.table.replace(monthly_sketches, periods)

    def estimates(self) -> DataFrame:
        """Estimate each group's monthly and overall (period 'all') reach using only the stored sketches."""
        monthly = self.table.read()
        overall = monthly.groupBy("group_id", F.lit("all").alias("periodo")).agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.hll_union_agg("pairs").alias("pairs"),
        )
        combined = monthly.unionByName(overall)
        return combined.withColumn(
            "estimated_pairs", F.hll_sketch_estimate("pairs")
        ).drop("pairs")


def supplier_reach_estimate(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Estimate the distinct (product, branch) pairs with sales per supplier group, monthly and overall."""
    sketches = ReachSketches(spark, resolve_output_folder(spark, root))
    sketches.refresh(Warehouse.open(spark, source))
    return sketches.estimates()


def balanced_read_bounds(
    spark: SparkSession, source: Source, slices: int = 32
) -> DataFrame:
    """Compute the product id bounds that split each fact table into evenly sized read partitions.

    A repeated bound indicates a hot key, which cannot be split across partitions.
    """
    warehouse = Warehouse.open(spark, source)
    histogram = union_all(
        warehouse[dataset.fact_table]
        .dropna(subset="product_id")
        .groupBy(dataset.tipo_column(), "product_id")
        .agg(F.count("*").alias("row_count"))
        for dataset in DATASETS
    )
    bounds = compute_quantile_bounds(histogram, "product_id", slices, within=["tipo"])
    return bounds.withColumn(
        "heavy_key", F.count("*").over(Window.partitionBy("tipo", "bound")) > 1
    )


def unit_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the min, max and approximate 5th, 50th and 95th percentile unit price per product."""
    price = F.col("sale_value").cast("double") / F.col("quantity").cast("double")
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        Warehouse.open(spark, source)["sales_fact"]
        .filter("product_id IS NOT NULL AND quantity > 0 AND sale_value > 0")
        .withColumn("price", price)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("price").alias("min_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
            F.max("price").alias("max_price"),
        )
    )
