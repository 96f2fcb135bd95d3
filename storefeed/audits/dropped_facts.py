"""Audits of facts dropped from the extracts and the missing lookup rows responsible."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.functions.periods import period_label
from storefeed.operators.joins import (
    broadcast_if_small,
    prepare_for_skew_join,
    union_all,
)
from storefeed.plans.datasets import DATASETS, INVENTORY, SALES, Dataset
from storefeed.plans.dimensions import (
    groups_with_join_key,
    suppliers_with_join_key,
    get_lookup,
)
from storefeed.session import run_concurrently
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import materialize, resolve_output_folder
from storefeed.storage.tables import VersionedTable

EXPORTED = "exported"
# The lookups a fact must match, in evaluation order, followed by the success outcome.
OUTCOMES = (
    "day",
    "month",
    "year",
    "product",
    "brand",
    "line",
    "category",
    "world",
    "supplier",
    "group",
    "branch",
    "format",
    "warehouse",
    EXPORTED,
)


class LookupJoin(NamedTuple):
    """A lookup table joined on ``key``, with the downstream lookups its rows must match."""

    name: str
    key: str
    rows: DataFrame
    onward: tuple[LookupJoin, ...] = ()

    def reach(self) -> DataFrame:
        """Return, for each join key, the highest ``OUTCOMES`` index reached by any of its rows."""
        df = self.rows.select(self.key, *(lookup.key for lookup in self.onward))
        for lookup in self.onward:
            df = df.join(prepare_for_skew_join(lookup.reach()), lookup.key, "left")
        return df.groupBy(self.key).agg(
            F.max(_first_failure_position(self.onward)).alias(f"{self.name}_reach")
        )


def _first_failure_position(lookups: tuple[LookupJoin, ...]) -> Column:
    """Return the ``OUTCOMES`` index of the first failed lookup, or of ``EXPORTED`` if all match."""
    positions = [
        F.coalesce(f"{lookup.name}_reach", F.lit(OUTCOMES.index(lookup.name)))
        for lookup in lookups
    ]
    exported_position = F.lit(OUTCOMES.index(EXPORTED))
    return F.least(exported_position, *positions) if positions else exported_position


def _build_fact_joins(warehouse: Warehouse, dataset: Dataset) -> tuple[LookupJoin, ...]:
    """Build the lookup joins for a dataset's fact table, each with its downstream joins."""

    def build_lookup(kind: str, *children: LookupJoin) -> LookupJoin:
        return LookupJoin(kind, f"{kind}_id", get_lookup(warehouse, kind), children)

    category = (
        build_lookup("category", build_lookup("world"))
        if dataset.needs_world
        else build_lookup("category")
    )
    group = LookupJoin("group", "name_key", groups_with_join_key(warehouse))
    supplier = LookupJoin(
        "supplier", "supplier_id", suppliers_with_join_key(warehouse), (group,)
    )
    product_lookups = (build_lookup("brand"), build_lookup("line", category), supplier)
    lookups = (
        LookupJoin(
            "day",
            "day_key",
            warehouse["dim_day"],
            (build_lookup("month", build_lookup("year")),),
        ),
        LookupJoin("product", "product_id", warehouse["dim_product"], product_lookups),
        LookupJoin(
            "branch", "branch_id", warehouse["dim_branch"], (build_lookup("format"),)
        ),
        build_lookup("warehouse"),
    )
    return tuple(lookup for lookup in lookups if lookup.key in dataset.fact_keys)


def dropped_fact_audit(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Count facts by dataset, month and outcome, and quarantine dropped facts in ``<root>/dropped``.

    A fact's ``outcome`` is its first failed lookup, or 'exported'. Lookups are resolved once per
    key rather than per fact, so duplicate lookup rows cause no fan-out. Counts come from facts
    pre-aggregated by key; only the quarantine output joins individual fact rows.
    """
    warehouse, root = Warehouse.open(spark, source), resolve_output_folder(spark, root)

    def audit_dataset(dataset: Dataset) -> DataFrame:
        lookups = _build_fact_joins(warehouse, dataset)
        outcome_dfs = run_concurrently(
            spark,
            lambda lookup: broadcast_if_small(materialize(lookup.reach())),
            lookups,
        )

        def with_outcome(df: DataFrame) -> DataFrame:
            joined = df
            for lookup, outcome_df in zip(lookups, outcome_dfs):
                joined = joined.join(outcome_df, lookup.key, "left")
            return joined.select(
                *df.columns,
                F.lit(list(OUTCOMES))[_first_failure_position(lookups)].alias(
                    "outcome"
                ),
            )

        facts = warehouse[dataset.fact_table]
        quarantine = VersionedTable(spark, f"{root}/dropped/{dataset.fact_table}")
        quarantine.replace(with_outcome(facts).filter(F.col("outcome") != EXPORTED))
        totals = facts.groupBy(*dataset.fact_keys).agg(
            F.count("*").alias("facts"), F.sum("quantity").alias("quantity")
        )
        return (
            with_outcome(totals)
            .groupBy(dataset.tipo_column(), period_label().alias("periodo"), "outcome")
            .agg(
                F.sum("facts").alias("fact_rows"),
                F.sum("quantity").cast("decimal(38,10)").alias("quantity"),
            )
        )

    return union_all(run_concurrently(spark, audit_dataset, DATASETS))


def orphan_key_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List day, product, branch and warehouse keys referenced by facts but missing from the lookups."""
    warehouse = Warehouse.open(spark, source)
    lookups = {
        "day_key": warehouse["dim_day"],
        "product_id": warehouse["dim_product"],
        "branch_id": warehouse["dim_branch"],
        "warehouse_id": get_lookup(warehouse, "warehouse"),
    }
    lookup_key_dfs = [
        df.unpivot([], key, "key_name", "key_value") for key, df in lookups.items()
    ]
    fact_key_dfs = [
        warehouse[dataset.fact_table]
        .unpivot("loaded_at", dataset.fact_keys, "key_name", "key_value")
        .withColumn("tipo", F.lit(dataset.tipo))
        for dataset in DATASETS
    ]
    # Union in the lookup rows with a null tipo. The optimizer would push an anti join below
    # the aggregation, shuffling every fact row on a potentially skewed key.
    return (
        union_all([*fact_key_dfs, *lookup_key_dfs])
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(
            F.count_if(F.col("tipo") == SALES.tipo).alias("sales_rows"),
            F.count_if(F.col("tipo") == INVENTORY.tipo).alias("inventory_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.bool_or(F.isnull("tipo")).alias("known"),
        )
        .filter("NOT known")
        .drop("known")
    )
