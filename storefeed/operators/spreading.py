"""Shuffle helpers that size partitions by row count.

Spark sizes partitions by compressed bytes. Highly compressible data can therefore put millions of
rows in one partition, causing sorts and aggregations to spill.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefeed.operators.joins import HOT_KEY_SHARE, union_all

ROWS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return a task count that keeps the cores busy with at most ``ROWS_PER_TASK`` rows per task."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(min_tasks, ceil(row_count / ROWS_PER_TASK))


def join_lookup_by_task(
    rows: DataFrame, num_partitions: int, lookup: DataFrame, key: str
) -> DataFrame:
    """Repartition rows by ``_task``, then join a lookup within each partition.

    The lookup must be unique on ``key``. Each lookup row is shuffled once per partition that needs
    it, rather than once per matching row.
    """
    task_lookup = rows.select("_task", key).distinct().join(lookup, key)
    lookup_structs = task_lookup.select(
        "_task", key, F.struct(*lookup.drop(key).columns).alias("_lookup")
    )
    lookup_value = F.first("_lookup", ignorenulls=True).over(
        Window.partitionBy("_task", key)
    )
    combined = (
        union_all([rows, lookup_structs])
        .repartitionById(num_partitions, "_task")
        .withColumn("_found", lookup_value)
    )
    return (
        combined.filter("_lookup IS NULL")
        .select(*rows.columns, "_found.*")
        .drop("_task")
    )


@dataclass(frozen=True)
class SaltedFrame:
    """A DataFrame partitioned by a key, so aggregations and joins on that key reuse one shuffle.

    Each ``hot`` key is salted into ``salts`` buckets. ``columns`` are the partitioning columns.
    """

    rows: DataFrame
    columns: Sequence[str]
    tasks: int
    hot: Sequence[int] = ()
    salts: int = 1

    @classmethod
    def of(cls, rows: DataFrame, key: str, split_by: str) -> SaltedFrame:
        """Drop null keys and repartition, colocating rows with the same ``key`` and ``split_by``.

        A hot key must exceed ``HOT_KEY_SHARE`` of the rows, which bounds the number of keys collected.
        """
        rows = rows.filter(F.col(key).isNotNull())
        row_count = rows.count()
        num_partitions = tasks_for(rows.sparkSession, row_count)
        hot_threshold = max(ROWS_PER_TASK / 4, row_count * HOT_KEY_SHARE)
        counts = rows.groupBy(key).count().filter(F.col("count") > hot_threshold)
        hot_key_counts = dict(counts.collect()) if row_count > ROWS_PER_TASK else {}
        if not hot_key_counts:
            return cls(rows.repartition(num_partitions, key), [key], num_partitions)
        num_salts = ceil(max(hot_key_counts.values()) / hot_threshold)
        salt = F.when(
            F.col(key).isin(*hot_key_counts), F.pmod(F.hash(split_by), F.lit(num_salts))
        ).otherwise(0)
        columns = [key, "_salt"]
        return cls(
            rows.withColumn("_salt", salt).repartition(num_partitions, *columns),
            columns,
            num_partitions,
            list(hot_key_counts),
            num_salts,
        )

    def aggregate(
        self, keys: Sequence[str], aggregates: Sequence[Column]
    ) -> SaltedFrame:
        """Aggregate without a shuffle. ``keys`` must include the ``key`` and ``split_by`` columns."""
        return replace(
            self,
            rows=self.rows.groupBy(*dict.fromkeys([*self.columns, *keys])).agg(
                *aggregates
            ),
        )

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join on the key, shuffling only the lookup. Each key's rows are contiguous within a partition."""
        if self.hot:
            max_salt = F.when(
                F.col(self.columns[0]).isin(*self.hot), self.salts - 1
            ).otherwise(0)
            lookup = lookup.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), max_salt))
            )
        return self.rows.join(
            lookup.repartition(self.tasks, *self.columns).hint("merge"),
            list(self.columns),
        )
