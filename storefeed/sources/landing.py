"""Warehouse ingestion into landing tables: valid facts are partitioned by month, invalid ones quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storefeed.functions.periods import NO_PERIOD, date_of, month_label, period_of
from storefeed.operators.joins import union_all
from storefeed.session import run_concurrently
from storefeed.sources.schemas import FACT_KEYS, LOOKUP_TABLES, declared_schema
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import resolve_output_folder
from storefeed.storage.tables import Partitioning, VersionedTable

LANDED = "landed"
BAD_DAY = "bad_day"
NULL_KEY = "null_key"


def partition_by_month() -> Partitioning:
    """Partition by the month of ``day_key``. Keys without a valid month share one partition."""
    return Partitioning("period", month_label())


def partition_by_day() -> Partitioning:
    """Partition by ``day_key``. Invalid dates fall back to their ``partition_by_month`` value."""
    day = F.when(date_of().isNotNull(), F.col("day_key").cast("string"))
    return Partitioning("day", F.coalesce(day, month_label()), gather=True)


def has_null_key(fact_table: str) -> Column:
    """Return a predicate that is true when any key column of the fact table is null."""
    return F.expr(" OR ".join(f"{key} IS NULL" for key in FACT_KEYS[fact_table]))


def quarantine_table(spark: SparkSession, root: str, fact_table: str) -> VersionedTable:
    """Return the table under ``root`` that stores rejected facts unchanged, with the reason in ``outcome``."""
    schema = StructType(list(declared_schema(fact_table))).add("outcome", "string")
    return VersionedTable(spark, f"{root}/quarantine/{fact_table}", schema=schema)


class LandedFacts:
    """A landed fact table and its quarantine table."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._name = name
        self.table = VersionedTable(
            spark, f"{root}/{name}", partition_by_month(), declared_schema(name)
        )
        self.quarantine = quarantine_table(spark, root, name)

    def sort_out(self, facts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split facts into valid rows and rejected rows (invalid date or null key) with their ``outcome``."""
        outcome = F.when(date_of().isNull(), BAD_DAY).when(
            has_null_key(self._name), NULL_KEY
        )
        return facts_df.filter(outcome.isNull()), facts_df.withColumn(
            "outcome", outcome
        ).dropna(subset="outcome")

    def read(self) -> DataFrame:
        """Return the union of landed and quarantined rows, with ``outcome`` and ``periodo`` columns."""
        stored_df = union_all(
            [
                self.table.read().withColumn("outcome", F.lit(LANDED)),
                self.quarantine.read(),
            ]
        )
        period = F.when(F.col("outcome") == BAD_DAY, NO_PERIOD).otherwise(period_of())
        return stored_df.withColumn("periodo", period)


def _land_table(warehouse: Warehouse, root: str, name: str) -> DataFrame:
    """Overwrite a landing table and return the written rows with the columns needed for the summary."""
    table_name = F.lit(name).alias("table_name")
    if name not in FACT_KEYS:
        lookup_df = VersionedTable(warehouse.spark, f"{root}/{name}").replace(
            warehouse[name]
        )
        return lookup_df.select(
            table_name,
            F.lit(NO_PERIOD).alias("periodo"),
            F.lit(LANDED).alias("outcome"),
        )
    landed = LandedFacts(warehouse.spark, root, name)
    valid_df, invalid_df = landed.sort_out(warehouse[name])
    landed.quarantine.replace(invalid_df)
    landed.table.replace(valid_df)
    return landed.read().select(table_name, "periodo", "outcome", "quantity")


def warehouse_landing(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Land both fact tables and all lookup tables under ``root``, overwriting any previous landing.

    Returns the row count and total quantity written, by table, month and outcome.
    """
    warehouse, root = Warehouse.open(spark, source), resolve_output_folder(spark, root)
    table_names = [*FACT_KEYS, *LOOKUP_TABLES]
    warehouse.check(table_names)
    written_dfs = run_concurrently(
        spark, lambda name: _land_table(warehouse, root, name), table_names
    )
    return (
        union_all(written_dfs)
        .groupBy("table_name", "periodo", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("quantity").cast("decimal(38,10)").alias("quantity"),
        )
    )


def open_landed_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the landing tables as a warehouse. Only the requested months' partitions are listed and read."""
    return Warehouse(
        spark,
        lambda name, periods: VersionedTable(spark, f"{root}/{name}").read(periods),
    )
