"""Build the sales and inventory extracts.

Facts are first pre-aggregated to one row per combination of foreign keys, which limits skew from hot
products or branches. A second shuffle merges pre-aggregates with identical labels and assigns row
numbers. Both shuffles carry only numeric data, as labels are encoded as ranks until the final step.
Exports and deltas partition the first shuffle by product so the product dimension join can reuse it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.operators.ordering import (
    ROW_NUMBER,
    in_page,
    aggregate_with_row_numbers,
    add_running_totals,
)
from storefeed.operators.spreading import SaltedFrame, tasks_for
from storefeed.plans.datasets import INVENTORY, ROW_ID, SALES, Dataset
from storefeed.plans.dimensions import (
    BarcodeJoinMode,
    split_unique_and_shared_labels,
    product_labels,
    with_branch,
    with_calendar,
    with_lookups,
    with_product,
)
from storefeed.plans.ranks import LabelRanks
from storefeed.session import run_concurrently
from storefeed.settings import (
    DEFAULT_CHUNK_SIZE,
    DEFAULT_PERIOD,
    require_at_least,
    resolve_period,
)
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import materialize

DEFAULT_SUPPLIER_GROUPS = (252,)
DEFAULT_PAGE_OFFSET = 100


def with_labels(
    aggregates: DataFrame, warehouse: Warehouse, dataset: Dataset
) -> DataFrame:
    """Inner join pre-aggregates to all dimensions, returning one row per label set with its ``copies``."""
    products = product_labels(warehouse, dataset.barcodes, dataset.needs_world)
    return _with_calendar_and_location(
        with_product(aggregates, products), warehouse, dataset
    )


def _with_calendar_and_location(
    df: DataFrame, warehouse: Warehouse, dataset: Dataset
) -> DataFrame:
    df = with_branch(with_calendar(df, warehouse), warehouse)
    if "warehouse_id" in dataset.fact_keys:
        df = with_lookups(df, warehouse, "warehouse")
    return df


def aggregate_facts(facts: DataFrame, dataset: Dataset) -> DataFrame:
    """Pre-aggregate facts by their foreign keys, leaving the measures unrounded."""
    return facts.groupBy(*dataset.fact_keys).agg(
        *(measure.over_facts() for measure in dataset.measures)
    )


def aggregate_facts_by_product(facts: DataFrame, dataset: Dataset) -> SaltedFrame:
    """Pre-aggregate as in ``aggregate_facts``, partitioning by product and salting hot products by day."""
    agg_exprs = [measure.over_facts() for measure in dataset.measures]
    return SaltedFrame.of(facts, "product_id", "day_key").aggregate(
        dataset.fact_keys, agg_exprs
    )


def build_labelled_aggregates(
    warehouse: Warehouse, dataset: Dataset, periods: Sequence[str] | None = None
) -> DataFrame:
    """Return labelled pre-aggregates for the given periods (default: all)."""
    return with_labels(
        aggregate_facts(warehouse.read(dataset.fact_table, periods), dataset),
        warehouse,
        dataset,
    )


def extract_rows(
    warehouse: Warehouse,
    dataset: Dataset,
    periods: Sequence[str] | None = None,
    labels: Sequence[str] | None = None,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Return unnumbered extract rows (``period``, labels, measures) for the given periods (default: all).

    Passing ``labels`` keeps the same grain but prunes the other label columns from the shuffle.
    ``more`` adds aggregate expressions, evaluated over the pre-aggregates that make up each row.

    A row's pre-aggregates are already colocated unless several products share its labels. Only those
    products' pre-aggregates are reshuffled, with a partition count based on their row count.
    """
    keys = dataset.grain if labels is None else [*ROW_ID, *labels]
    measures = [measure.over_cells() for measure in dataset.measures]
    facts = warehouse.read(dataset.fact_table, periods)
    steps = (
        lambda: split_unique_and_shared_labels(
            warehouse, dataset.barcodes, dataset.needs_world
        ),
        lambda: aggregate_facts_by_product(facts, dataset),
    )
    label_splits, aggregates = run_concurrently(
        warehouse.spark, lambda step: step(), steps
    )
    labelled = (
        _with_calendar_and_location(aggregates.join(df), warehouse, dataset)
        for df in label_splits
    )
    unique_df, shared_df = (df.select("*", *dataset.row_id()) for df in labelled)
    repartitioned = shared_df.repartition(
        _estimate_task_count(facts, label_splits[1]), "period", *keys
    )
    shared_totals = repartitioned.groupBy("period", *keys).agg(*measures, *more)
    partition_cols = [name for name in aggregates.columns if name not in (labels or ())]
    unique_totals = (
        unique_df.groupBy(*partition_cols, "period", *keys)
        .agg(*measures, *more)
        .drop(*partition_cols)
    )
    return unique_totals.union(shared_totals)


def _estimate_task_count(facts: DataFrame, labels: DataFrame) -> int:
    """Estimate the task count from the row count of ``facts`` joined to ``labels`` on ``product_id``."""
    (row_count,) = (
        facts.groupBy("product_id")
        .count()
        .join(labels, "product_id")
        .select(F.sum("count"))
        .first()
    )
    return tasks_for(facts.sparkSession, row_count or 0)


class RankedExtract:
    """Builds numbered extract rows from pre-aggregates, with labels encoded as ranks.

    Range partitioning reads the pre-aggregates twice. Input partitioned by product is reread from
    that shuffle, which the rank join also reuses; other input is materialized. Rows outside the
    selected ``supplier_groups`` have no rank and are dropped by the join.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        dataset: Dataset,
        aggregates: DataFrame | SaltedFrame,
        supplier_groups: Collection[int] | None = None,
    ):
        is_partitioned = isinstance(aggregates, SaltedFrame)
        steps = (
            lambda: LabelRanks(warehouse, dataset, supplier_groups),
            lambda: aggregates if is_partitioned else materialize(aggregates),
        )
        self._dataset = dataset
        self._ranks, prepared = run_concurrently(
            warehouse.spark, lambda step: step(), steps
        )
        self._cells = self._ranks.rank(prepared)
        self._tasks = (
            prepared.tasks
            if is_partitioned
            else tasks_for(warehouse.spark, prepared.count())
        )

    @classmethod
    def of_periods(
        cls,
        warehouse: Warehouse,
        dataset: Dataset,
        periods: Sequence[str] | None = None,
        supplier_groups: Collection[int] | None = None,
    ) -> RankedExtract:
        """Create the extract for the given yyyyMM periods (default: all)."""
        aggregates = aggregate_facts(
            warehouse.read(dataset.fact_table, periods), dataset
        )
        return cls(warehouse, dataset, aggregates, supplier_groups)

    def numbered(self) -> DataFrame:
        """Return the rows in the partner's schema, with ``RowNum`` starting at 1 in each period."""
        return self._finish(self._ranks.label(self._number(self._cells), self._tasks))

    def in_chunks(
        self,
        chunk_size: int,
        cast_measures: Callable[[DataFrame], DataFrame],
        per_supplier_group: bool = False,
    ) -> DataFrame:
        """Return the ``numbered`` rows with each chunk in a single partition.

        ``cast_measures`` casts the measures to their final types before they are materialized and shuffled.
        With ``per_supplier_group``, ``RowNum`` starts at 1 in each period and group.
        """
        within = ["period", "group_id"] if per_supplier_group else ["period"]
        numbered = self._number(self._cells, within, cast_measures)
        return self._finish(
            self._ranks.label_in_chunks(numbered, chunk_size, within, self._tasks)
        )

    def page(self, offset: int, size: int) -> DataFrame:
        """Return a page of a single period's ``numbered`` rows after ``offset``, sorting only the days it spans."""
        aggregates = materialize(self._cells)
        daily_counts = (
            aggregates.select("day_key", *self._ranks.order)
            .distinct()
            .groupBy("day_key")
            .count()
        )
        day_offset = F.col("running_count") - F.col("count")
        page_days = add_running_totals(
            materialize(daily_counts), ["day_key"], ["count"]
        ).filter((F.col("running_count") > offset) & (day_offset < offset + size))
        first_day, last_day, skipped_rows = page_days.agg(
            F.min("day_key"), F.max("day_key"), F.min(day_offset)
        ).first()
        df = self._number(
            aggregates.filter(F.col("day_key").between(first_day, last_day))
        )
        df = df.withColumn(ROW_NUMBER, F.col(ROW_NUMBER) + (skipped_rows or 0)).filter(
            in_page(offset, size)
        )
        return self._finish(self._ranks.label(df, self._tasks))

    def _finish(self, labelled: DataFrame) -> DataFrame:
        return labelled.select(*self._dataset.partner_columns(), ROW_NUMBER)

    def _number(
        self,
        aggregates: DataFrame,
        within: Sequence[str] = ("period",),
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        measures = [measure.over_cells() for measure in self._dataset.measures]
        return aggregate_with_row_numbers(
            aggregates, self._ranks.order, measures, within, self._tasks, transform
        )


def build_numbered_extract(
    warehouse: Warehouse,
    dataset: Dataset,
    periods: Sequence[str] | None = None,
    supplier_groups: Collection[int] | None = None,
) -> DataFrame:
    """Build the extract in the partner's schema for the given yyyyMM periods (default: all).

    ``RowNum`` starts at 1 in each period.
    """
    return RankedExtract.of_periods(
        warehouse, dataset, periods, supplier_groups
    ).numbered()


def sales_extract(
    spark: SparkSession, source: Source, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return one month (yyyyMM or 'auto') of sales by day, product, supplier group, branch and barcode."""
    return build_numbered_extract(
        Warehouse.open(spark, source), SALES, [resolve_period(period)]
    )


def inventory_extract(
    spark: SparkSession, source: Source, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return one month (yyyyMM or 'auto') of daily stock by product, group, branch, warehouse and barcode."""
    return build_numbered_extract(
        Warehouse.open(spark, source), INVENTORY, [resolve_period(period)]
    )


def supplier_sales_extract(
    spark: SparkSession,
    source: Source,
    period: str = DEFAULT_PERIOD,
    supplier_groups: Collection[int] = DEFAULT_SUPPLIER_GROUPS,
) -> DataFrame:
    """Return one month of sales for the given supplier groups, for partners restricted to their own data."""
    warehouse = Warehouse.open(spark, source)
    return build_numbered_extract(
        warehouse, SALES, [resolve_period(period)], supplier_groups
    )


def supplier_inventory_extract(
    spark: SparkSession,
    source: Source,
    period: str = DEFAULT_PERIOD,
    supplier_groups: Collection[int] = DEFAULT_SUPPLIER_GROUPS,
) -> DataFrame:
    """Return one month of stock for the given supplier groups, for partners restricted to their own data."""
    warehouse = Warehouse.open(spark, source)
    return build_numbered_extract(
        warehouse, INVENTORY, [resolve_period(period)], supplier_groups
    )


def sales_extract_unique_barcode(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales for all months with one barcode per product, avoiding fan-out from the product master."""
    dataset = replace(SALES, barcodes=BarcodeJoinMode.PER_PRODUCT)
    return build_numbered_extract(Warehouse.open(spark, source), dataset)


def inventory_extract_unique_barcode(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock for all months with one barcode per product, avoiding fan-out from the product master."""
    dataset = replace(INVENTORY, barcodes=BarcodeJoinMode.PER_PRODUCT)
    return build_numbered_extract(Warehouse.open(spark, source), dataset)


def extract_page(
    spark: SparkSession,
    source: Source,
    period: str = DEFAULT_PERIOD,
    offset: int = DEFAULT_PAGE_OFFSET,
    size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Return ``size`` ordered rows of the sales extract after ``offset``, e.g. to regenerate a lost chunk."""
    require_at_least("offset", offset, 0)
    require_at_least("page size", size, 1)
    extract = RankedExtract.of_periods(
        Warehouse.open(spark, source), SALES, [resolve_period(period)]
    )
    return extract.page(offset, size).orderBy("Periodo", ROW_NUMBER)
