"""Order-preserving encoding of extract labels as integer ranks, to reduce shuffle size.

An extract is grouped and sorted by about fifteen label columns, interleaved from four dimensions.
Each group of adjacent columns from one dimension is replaced by a single rank, computed over all of
that dimension's labels up to and including the group. A group only breaks ties left by earlier
columns, so the ranks group and sort exactly as the labels do, and a dimension's last rank uniquely
identifies all of its labels.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefeed.operators.joins import is_broadcastable, join_null_safe
from storefeed.operators.ordering import chunk_number_of, assign_chunks_to_tasks
from storefeed.operators.spreading import SaltedFrame, join_lookup_by_task
from storefeed.plans.datasets import Dataset
from storefeed.plans.dimensions import (
    branch_labels,
    calendar_labels,
    get_lookup,
    product_labels,
)
from storefeed.session import run_concurrently
from storefeed.sources.schemas import LOOKUP_TABLES
from storefeed.sources.warehouse import Warehouse
from storefeed.storage.scratch import materialize

# Maps each rank column name, in grain order, to the label columns it encodes.
LabelGroups = dict[str, list[str]]


class _RankedDimension(NamedTuple):
    key: str
    rows: DataFrame
    runs: LabelGroups
    small: bool

    def side(self, *columns: str) -> DataFrame:
        return (
            F.broadcast(self.rows.select(*columns))
            if self.small
            else self.rows.select(*columns)
        )

    def ranks(self) -> list[str]:
        extra_cols = [
            name
            for name in ("period", "group_id", "copies")
            if name in self.rows.columns
        ]
        return [self.key, *self.runs, *extra_cols]

    def texts(self) -> DataFrame:
        last_rank, labels = max(self.runs.items())
        return (
            self.side(last_rank, *labels, "stands_for_rank")
            .filter("stands_for_rank")
            .drop("stands_for_rank")
        )

    def label(self, df: DataFrame) -> DataFrame:
        last_rank, labels = max(self.runs.items())
        return df.drop(*labels).join(self.texts(), last_rank)


class LabelRanks:
    """The ranked dimensions of a dataset, materialized once per warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        dataset: Dataset,
        supplier_groups: Collection[int] | None = None,
    ):
        warehouse.check(LOOKUP_TABLES)
        groups = None if supplier_groups is None else frozenset(supplier_groups)
        builders = {
            "day_key": lambda: _rank_small_dimension(
                calendar_labels(warehouse), dataset.grain
            ),
            "branch_id": lambda: _rank_small_dimension(
                branch_labels(warehouse), dataset.grain
            ),
            "warehouse_id": lambda: _rank_small_dimension(
                get_lookup(warehouse, "warehouse"), dataset.grain
            ),
            "product_id": lambda: _rank_large_dimension(
                product_labels(
                    warehouse, dataset.barcodes, dataset.needs_world, groups
                ),
                dataset.grain,
            ),
        }

        def load_dimension(key: str) -> _RankedDimension:
            df = warehouse.prepared(
                ("ranks", key, dataset.grain, dataset.barcodes, groups), builders[key]
            )
            return _RankedDimension(
                key,
                df,
                _group_adjacent_labels(dataset.grain, df.columns),
                is_broadcastable(df),
            )

        dimensions = run_concurrently(
            warehouse.spark, load_dimension, dataset.fact_keys
        )
        self.order = sorted(name for dimension in dimensions for name in dimension.runs)
        self._products = dimensions.pop(dataset.fact_keys.index("product_id"))
        self._others = dimensions

    def rank(self, aggregates: DataFrame | SaltedFrame) -> DataFrame:
        """Inner join pre-aggregates to all dimensions, returning one row per label set with its ranks.

        Also adds the ``period``, ``group_id`` and ``copies`` columns.
        """
        products = self._products
        if isinstance(aggregates, SaltedFrame):
            ranked = aggregates.join(products.rows.select(*products.ranks()))
        else:
            ranked = aggregates.join(products.side(*products.ranks()), products.key)
        for dimension in self._others:
            ranked = ranked.join(dimension.side(*dimension.ranks()), dimension.key)
        return ranked

    def label(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Join labels to ranked rows, using ``num_partitions`` if the product dimension is too large to broadcast."""
        df = self._label_others(df, broadcast=False)
        products = self._products
        if not products.small:
            df = df.repartition(num_partitions, max(products.runs))
        return self._label_others(products.label(df), broadcast=True)

    def label_in_chunks(
        self, df: DataFrame, chunk_size: int, within: Sequence[str], num_partitions: int
    ) -> DataFrame:
        """Join labels to numbered rows, keeping each chunk in a single partition.

        Labels are joined after the shuffle. If the product dimension is too large to broadcast, chunks
        covering the same product range on different days share a partition, which receives only that range.
        """
        df = self._label_others(df, broadcast=False)
        products = self._products
        if products.small:
            df = products.label(
                df.repartition(
                    num_partitions, *within, chunk_number_of(F.lit(chunk_size))
                )
            )
        else:
            last_rank, labels = max(products.runs.items())
            cluster_cols = [
                *(name for name in within if name in labels),
                min(products.runs),
            ]
            df, num_partitions = assign_chunks_to_tasks(
                df, chunk_size, within, cluster_cols
            )
            df = join_lookup_by_task(
                df.drop(*labels), num_partitions, products.texts(), last_rank
            )
        return self._label_others(df, broadcast=True)

    def _label_others(self, df: DataFrame, broadcast: bool) -> DataFrame:
        """Join labels from non-product dimensions: the broadcastable ones if ``broadcast``, otherwise the rest."""
        for dimension in self._others:
            if dimension.small == broadcast:
                df = dimension.label(df)
        return df


def _group_adjacent_labels(
    grain: Sequence[str], columns: Collection[str]
) -> LabelGroups:
    label_groups, labels = {}, []
    for in_dimension, (first, *rest) in groupby(grain, columns.__contains__):
        if in_dimension:
            label_groups[f"rank_{grain.index(first):02}"] = labels = [
                *labels,
                first,
                *rest,
            ]
    return label_groups


def _rank_small_dimension(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Rank the calendar, branch or warehouse dimension in one partition, as these don't grow with the facts."""
    label_groups = _group_adjacent_labels(grain, df.columns)
    windows = {
        name: Window.partitionBy("whole").orderBy(*labels)
        for name, labels in label_groups.items()
    }
    ranked = df.coalesce(1).withColumn("whole", F.spark_partition_id())
    ranked = ranked.withColumns(
        {name: F.rank().over(window) for name, window in windows.items()}
    )
    return ranked.withColumn(
        "stands_for_rank",
        F.row_number().over(windows[max(label_groups)]) == F.col(max(label_groups)),
    )


def _rank_large_dimension(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Rank a dimension of any size. Ranks increase in label order but are not consecutive.

    Each range partition is ranked independently. Only the labels in a partition's last row can
    continue into later partitions, where they are assigned the rank of their first occurrence.
    """
    label_groups = _group_adjacent_labels(grain, df.columns)
    last_rank, labels = max(label_groups.items())
    sort_cols = [*labels, "product_id"]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols, "copies"
    )
    indexed = sorted_df.withColumns(
        {"place": F.monotonically_increasing_id(), "slice": F.spark_partition_id()}
    )
    local_ranks = {
        name: F.min("place").over(Window.partitionBy("slice", *prefix))
        for name, prefix in label_groups.items()
    }
    ranked = materialized = materialize(
        indexed.repartition("slice").withColumns(local_ranks)
    )
    boundary_rows = materialized.join(
        F.broadcast(materialized.groupBy("slice").agg(F.max("place").alias("place"))),
        "place",
        "left_semi",
    )
    for name, prefix in label_groups.items():
        min_ranks = F.broadcast(
            boundary_rows.groupBy(*prefix).agg(F.min(name).alias("first"))
        )
        ranked = join_null_safe(ranked, min_ranks, prefix, "left")
        ranked = ranked.withColumn(name, F.coalesce("first", name)).drop("first")
    return ranked.withColumn(
        "stands_for_rank", F.col("place") == F.col(last_rank)
    ).drop("place", "slice")
