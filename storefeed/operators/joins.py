"""Null-safe joins, skew joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefeed.storage.scratch import materialize

BROADCAST_BYTES = 8 * 2**20
ROWS_PER_SALT = 250_000
HOT_KEY_SHARE = 1e-4
GROUP_PARTS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided join, keeping one copy of the join keys."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def except_distinct(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``other_df``, using null-safe equality.

    An anti join would send all duplicates of a row to one task. This deduplicates before the shuffle.
    """
    return (
        union_all([rows, other_df.withColumn("_seen", F.lit(True))])
        .groupBy(*rows.columns)
        .agg(F.max("_seen").alias("_seen"))
        .filter("_seen IS NULL")
        .drop("_seen")
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    totals: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    ``totals`` maps new column names to ``F.sum``, ``F.min`` or ``F.max`` and its input. Each group is
    hashed on ``spread_by`` into at most ``GROUP_PARTS`` buckets, whose partial aggregates are then merged.
    """
    bucketed_df = rows.withColumn(
        "_part", F.pmod(F.xxhash64(spread_by), F.lit(GROUP_PARTS))
    )
    partial_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()
    ]
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(*keys))
        for name, (agg_fn, _) in totals.items()
    }
    aggregated_df = (
        bucketed_df.groupBy(*keys, "_part").agg(*partial_aggs).withColumns(final_aggs)
    )
    return join_null_safe(
        bucketed_df.drop(*totals), aggregated_df, [*keys, "_part"]
    ).drop("_part")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its grouping keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the
    join. A side already partitioned by the join key skips that shuffle, so this resets its partitioning.
    """
    return aggregated_df.hint("rebalance")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on input file sizes, is within the broadcast threshold."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= BROADCAST_BYTES
    )


def _materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it is small enough to broadcast.

    Spark often greatly overestimates the size of aggregates and joins, so a DataFrame estimated
    above the threshold is materialized and checked again.
    """
    if is_broadcastable(rows):
        return rows, True
    materialized_df = materialize(rows)
    return materialized_df, is_broadcastable(materialized_df)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise leave it for a shuffle join.

    AQE would also switch to a broadcast join, but only after starting to shuffle the other side.
    """
    rows, is_small = _materialize_and_check_size(rows)
    return F.broadcast(rows) if is_small else rows


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table, broadcasting it if small and salting otherwise."""
    lookup_df, is_small = _materialize_and_check_size(lookup_df)
    return (
        rows.join(F.broadcast(lookup_df), key, how)
        if is_small
        else join_salted(rows, lookup_df, key, how)
    )


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left-sided shuffle join, salting hot keys (including null) across tasks.

    Only lookup rows for hot keys are replicated. A hot key must account for more than ``HOT_KEY_SHARE``
    of the rows, which bounds the number of hot keys and therefore the size of their broadcast.
    """
    key_counts_df = materialize(rows.groupBy(key).agg(F.count("*").alias("_rows")))
    (total_rows,) = key_counts_df.select(F.sum("_rows")).first()
    hot_keys_df = key_counts_df.filter(
        F.col("_rows") > max(rows_per_salt, (total_rows or 0) * HOT_KEY_SHARE)
    )
    hot_keys_df = F.broadcast(
        hot_keys_df.select(key, F.ceil(F.col("_rows") / rows_per_salt).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salting by input partition ID also splits identical rows and is stable across task retries.
    salted_df = join_null_safe(rows, hot_keys_df, [key], "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
