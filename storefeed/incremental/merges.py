"""Fact tables maintained by incrementally merging each load.

A merge reads and rewrites only the day partitions that its load affects, and commits them atomically.
Facts with a null merge key cannot be matched and are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storefeed.functions.measures import amount, units_to_cases
from storefeed.sources.landing import (
    NULL_KEY,
    partition_by_day,
    has_null_key,
    quarantine_table,
)
from storefeed.sources.schemas import FACT_KEYS, check_schema, declared_schema
from storefeed.storage.tables import Load, VersionedTable


def _quarantine_null_keys(
    facts: DataFrame, table_name: str, quarantine: VersionedTable, load: Load
) -> DataFrame:
    """Quarantine a load's facts that have a null key and return the remaining rows."""
    check_schema(table_name, facts.schema)
    facts = facts.select(*declared_schema(table_name).names)
    quarantine.append(
        facts.filter(has_null_key(table_name)).withColumn("outcome", F.lit(NULL_KEY)),
        load,
    )
    return facts.filter(~has_null_key(table_name))


class SalesTotals:
    """Sales totals by day, product and branch, stored under ``root``."""

    KEYS = FACT_KEYS["sales_fact"]
    SCHEMA = """
        day_key int, product_id bigint, branch_id bigint, fact_rows bigint, cantidad decimal(28,8),
        cajas decimal(30,10), valor_venta decimal(28,8), last_loaded_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(
            spark, f"{root}/sales_totals", partition_by_day(), self.SCHEMA
        )
        self.quarantine = quarantine_table(spark, self.table.path, "sales_fact")

    def merge(self, facts: DataFrame, load: Load) -> None:
        """Add a load's facts to the totals. Idempotent: merging the same load again is a no-op."""
        increments_df = _quarantine_null_keys(
            facts, "sales_fact", self.quarantine, load
        ).select(
            *self.KEYS,
            F.lit(1).alias("fact_rows"),
            amount("quantity").alias("cantidad"),
            units_to_cases(F.col("case_units")).alias("cajas"),
            amount("sale_value").alias("valor_venta"),
            F.col("loaded_at").alias("last_loaded_at"),
        )
        self.table.merge(increments_df, self._add_up, load)

    def read(self) -> DataFrame:
        """Read the totals. Cases are stored unrounded so that they are rounded only once across all loads."""
        return self.table.read().withColumn(
            "cajas", F.col("cajas").cast("decimal(28,2)")
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("fact_rows", "cantidad", "cajas", "valor_venta")
        )
        totals_df = df.groupBy(*self.KEYS).agg(
            *sums, F.max("last_loaded_at").alias("last_loaded_at")
        )
        return totals_df.to(StructType.fromDDL(self.SCHEMA))


class LatestInventory:
    """Inventory facts stored under ``root``, where a corrected snapshot replaces the earlier one."""

    KEYS = FACT_KEYS["inventory_fact"]

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(
            spark, f"{root}/latest_inventory", partition_by_day()
        )
        self.quarantine = quarantine_table(spark, self.table.path, "inventory_fact")

    def merge(self, facts: DataFrame, load: Load) -> None:
        """Upsert a load. An older row never overwrites a newer one, so loads may arrive out of order."""
        valid_df = _quarantine_null_keys(facts, "inventory_fact", self.quarantine, load)
        self.table.merge(valid_df, self._keep_latest, load)

    def read(self) -> DataFrame:
        """Read the distinct rows of the latest load for each day, product, branch and warehouse."""
        return self.table.read()

    def _keep_latest(self, df: DataFrame) -> DataFrame:
        # Spark also applies the rank limit before the shuffle, so a hot key's old rows aren't shuffled.
        recency_rank = F.rank().over(
            Window.partitionBy(*self.KEYS).orderBy(F.desc("loaded_at"))
        )
        return (
            df.distinct().withColumn("age", recency_rank).filter("age = 1").drop("age")
        )
