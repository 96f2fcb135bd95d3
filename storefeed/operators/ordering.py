"""Row numbers, running totals and exact quantiles over groups of any size.

A window function sends each group to one task. These operators instead split the data into
balanced range partitions (slices), compute results within each, and add an offset from the group's
preceding partitions. Only that last step spans a whole group, using one row per partition.

Range boundaries are sampled and vary between executions, so the partitioned rows are materialized
once and everything else is derived from that copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storefeed.functions.measures import or_zero
from storefeed.functions.text import column
from storefeed.operators.joins import broadcast_if_small, join_null_safe
from storefeed.operators.spreading import tasks_for
from storefeed.settings import require_at_least
from storefeed.storage.scratch import materialize

ROW_NUMBER = "RowNum"


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    unique_order: bool = False,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add a consecutive, 1-based ``RowNum`` per ``within`` group, sorting ascending with nulls first.

    Ties are broken by the remaining columns in schema order, so the result is independent of input
    order. Set ``unique_order`` if there are no ties. Identical rows get consecutive numbers and may
    span multiple partitions. ``transform`` runs once, after the sort, and may modify columns.
    """
    sort_cols = dict.fromkeys(
        [*within, *order_by, *(() if unique_order else rows.columns)]
    )
    keys = [column(name) for name in sort_cols]
    tagged_df = rows.withColumn("_origin", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(*keys, "_origin").drop("_origin")
    return _assign_global_row_numbers(
        transform(_add_sort_position(partitioned_df, keys)), within
    )


def aggregate_with_row_numbers(
    rows: DataFrame,
    group_by: Sequence[str],
    aggregates: Sequence[Column],
    within: Sequence[str],
    slices: int | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Aggregate by integer, date or string keys and add row numbers in key order.

    Range partitioning also co-locates equal keys, so both steps share one shuffle. ``slices`` is the
    number of partitions, chosen by Spark if omitted. See ``add_row_numbers`` for ``transform``.
    """
    keys = [column(name) for name in dict.fromkeys([*within, *group_by])]
    partitioned_df = (
        rows.repartitionByRange(slices, *keys)
        if slices
        else rows.repartitionByRange(*keys)
    )
    return _assign_global_row_numbers(
        transform(
            _add_sort_position(partitioned_df.groupBy(*keys).agg(*aggregates), keys)
        ),
        within,
    )


def _materialize_slices(
    partitioned_df: DataFrame, within: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Materialize the rows with their partition ID as ``_slice``, and return them with the grouping columns."""
    helper_cols = {"_slice": F.spark_partition_id()}
    if not within:
        # Treat the table as one group. A constant key avoids Spark's unpartitioned window
        # warning, which is misleading for a window over one row per partition.
        helper_cols["_table"], within = F.lit(0), ["_table"]
    return materialize(partitioned_df.withColumns(helper_cols)), within


def _preceding_slices_window(within: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_sort_position(partitioned_df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return partitioned_df.sortWithinPartitions(*keys).withColumn(
        "_place", F.monotonically_increasing_id()
    )


def _assign_global_row_numbers(
    sorted_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    materialized_df, within = _materialize_slices(sorted_df, within)
    sizes_df = materialized_df.groupBy("_slice", *within).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    preceding_count = or_zero(F.sum("_rows").over(_preceding_slices_window(within)))
    offsets_df = sizes_df.select(
        "_slice", *within, (preceding_count + 1 - F.col("_first")).alias("_shift")
    )
    return (
        join_null_safe(
            materialized_df, broadcast_if_small(offsets_df), ["_slice", *within]
        )
        .withColumn(ROW_NUMBER, F.col("_place") + F.col("_shift"))
        .drop("_slice", "_table", "_place", "_shift")
    )


def add_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<col>`` (the inclusive cumulative sum) and ``total_<col>`` for each of ``value_cols``.

    Both are computed per ``within`` group, treating nulls as 0. ``order_by`` must have no ties.
    """
    materialized_df, within = _materialize_slices(
        rows.repartitionByRange(*within, *order_by), within
    )
    subtotals_df = materialized_df.groupBy("_slice", *within).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    preceding_window = _preceding_slices_window(within)
    group_window = Window.partitionBy(*within)
    offsets_df = subtotals_df.select(
        "_slice",
        *within,
        *(
            or_zero(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in value_cols
        ),
        *(
            or_zero(F.sum(name).over(group_window)).alias(f"total_{name}")
            for name in value_cols
        ),
    )
    running_window = (
        Window.partitionBy("_slice", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {}
    for name in value_cols:
        data_type = subtotals_df.schema[name].dataType
        if isinstance(data_type, DecimalType):
            # Adding two precision-38 decimals would reduce the scale, so reserve a digit for the carry.
            data_type = DecimalType(37, data_type.scale)
        local_sum = or_zero(F.sum(name).over(running_window))
        running_totals[f"running_{name}"] = F.col(f"running_{name}").cast(
            data_type
        ) + local_sum.cast(data_type)
    joined_df = join_null_safe(
        materialized_df, broadcast_if_small(offsets_df), ["_slice", *within]
    )
    return joined_df.withColumns(running_totals).drop("_slice", "_table")


def compute_quantile_bounds(
    histogram_df: DataFrame, key: str, slices: int, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact boundaries that split each ``within`` group into ``slices`` equal-frequency buckets.

    ``histogram_df`` has one row per group and key, with its ``row_count``. The result has the grouping
    columns, ``bound_number`` from 1 to ``slices - 1``, the group's ``row_count``, and ``bound``: the first
    key whose cumulative count fills that many buckets. A hot key can appear as multiple boundaries.
    """
    require_at_least("slices", slices, 1)
    cumulative_df = add_running_totals(histogram_df, [key], ["row_count"], within)
    first = F.expr(
        f"(running_row_count - row_count) * {slices} div total_row_count + 1"
    )
    last = F.least(
        F.expr(f"running_row_count * {slices} div total_row_count"), F.lit(slices - 1)
    )
    return cumulative_df.select(
        *within,
        F.explode(
            F.when(first <= last, F.sequence(first, last).cast("array<int>"))
        ).alias("bound_number"),
        F.col("total_row_count").alias("row_count"),
        F.col(key).alias("bound"),
    )


def chunk_number_of(chunk_size: Column, row_number_col: str = ROW_NUMBER) -> Column:
    """Return the 1-based chunk number for a row number. Only the last chunk can be partial."""
    return F.call_function("div", F.col(row_number_col) - 1, chunk_size) + 1


def assign_chunks_to_tasks(
    rows: DataFrame,
    chunk_size: int,
    within: Sequence[str],
    locality_cols: Sequence[str],
) -> tuple[DataFrame, int]:
    """Assign each chunk of numbered rows a ``_task``, and return the rows and the task count.

    Chunks are ordered by their minimum values in ``locality_cols`` and divided evenly among tasks.
    """
    chunk_keys = [*within, "_chunk"]
    rows = rows.withColumn("_chunk", chunk_number_of(F.lit(chunk_size)))
    min_aggs = {f"_least_{name}": F.min(name) for name in locality_cols}
    chunks_df = materialize(
        rows.groupBy(*chunk_keys).agg(
            *(expr.alias(name) for name, expr in min_aggs.items())
        )
    )
    num_chunks = max(chunks_df.count(), 1)
    num_tasks = min(num_chunks, tasks_for(rows.sparkSession, num_chunks * chunk_size))
    task_id = F.expr(f"int(({ROW_NUMBER} - 1) * {num_tasks} div {num_chunks})").alias(
        "_task"
    )
    assignments_df = add_row_numbers(chunks_df, list(min_aggs)).select(
        *chunk_keys, task_id
    )
    return (
        join_null_safe(rows, broadcast_if_small(assignments_df), chunk_keys).drop(
            "_chunk"
        ),
        num_tasks,
    )


def in_page(offset: int, size: int) -> Column:
    """Return a pagination predicate on ``RowNum`` that selects the ``size`` rows after ``offset``."""
    require_at_least("offset", offset, 0)
    require_at_least("page size", size, 1)
    return F.col(ROW_NUMBER).between(offset + 1, offset + size)
