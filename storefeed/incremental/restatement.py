"""Restate the exported history after products are renamed or suppliers are regrouped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefeed.functions.measures import AMOUNT_SCALE, sum_or_zero
from storefeed.incremental.delta import DeltaFeed
from storefeed.operators.joins import union_all
from storefeed.plans.datasets import DATASETS, Dataset
from storefeed.session import run_concurrently
from storefeed.sources.warehouse import Warehouse


def store_history(warehouse: Warehouse, root: str) -> None:
    """Store both extracts for all periods under ``root`` as the baseline that partners already have."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda dataset: DeltaFeed(spark, root, dataset).set_baseline(warehouse),
        DATASETS,
    )


def restate_history(warehouse: Warehouse, root: str) -> DataFrame:
    """Compare the history stored under ``root`` with extracts rebuilt from the warehouse's current lookups.

    Withdrawn ('delete'), added ('insert') and changed ('update') rows become the next delta of each
    dataset's feed. Returns one row per affected dataset, period and supplier group, with counts by
    change type and the group's row count and quantity before and after.
    """

    def advance_and_tag_rows(dataset: Dataset) -> DataFrame:
        feed = DeltaFeed(warehouse.spark, root, dataset)
        old_df = feed.state.read()
        changes_df = feed.advance(warehouse)
        new_df = feed.state.read()
        tagged_snapshots = (
            df.selectExpr(
                "period AS Periodo",
                "group_id AS ID_PROVEEDOR",
                f"'{tag}' AS mark",
                "Cantidad",
            )
            for tag, df in (("old", old_df), ("new", new_df))
        )
        tagged_changes_df = changes_df.selectExpr(
            "Periodo", "ID_PROVEEDOR", "change_type AS mark"
        )
        return union_all([*tagged_snapshots, tagged_changes_df]).select(
            dataset.tipo_column(), "*"
        )

    def has_tag(tag: str) -> Column:
        return F.col("mark") == tag

    tags_by_metric = {
        "withdrawn": "delete",
        "added": "insert",
        "changed": "update",
        "old": "old",
        "new": "new",
    }
    counts = (
        F.count_if(has_tag(tag)).alias(f"{metric}_rows")
        for metric, tag in tags_by_metric.items()
    )
    sums = (
        sum_or_zero(F.when(has_tag(tag), F.col("Cantidad")), AMOUNT_SCALE).alias(
            f"{tag}_cantidad"
        )
        for tag in ("old", "new")
    )
    return (
        union_all(run_concurrently(warehouse.spark, advance_and_tag_rows, DATASETS))
        .groupBy("tipo", "Periodo", "ID_PROVEEDOR")
        .agg(*counts, *sums)
        .filter("withdrawn_rows + added_rows + changed_rows > 0")
    )
