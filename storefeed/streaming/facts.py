"""Streaming jobs for sales and inventory facts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.exports.extracts import chunk_store, publish
from storefeed.functions.measures import amount
from storefeed.functions.periods import clock_reading, date_of, month_label
from storefeed.operators.joins import except_distinct
from storefeed.operators.spreading import SaltedFrame, tasks_for
from storefeed.plans.datasets import SALES, Dataset
from storefeed.plans.dimensions import product_groups
from storefeed.plans.extracts import RankedExtract, aggregate_facts
from storefeed.settings import HISTORY_CHUNK_SIZE, require_at_least
from storefeed.sources.landing import LandedFacts, partition_by_day, partition_by_month
from storefeed.sources.warehouse import Warehouse
from storefeed.storage.scratch import materialize
from storefeed.storage.tables import Load, VersionedTable
from storefeed.streaming.file_stream import FileStream


class SnapshotStream(FileStream):
    """Maintains each period's chunked export, refreshing only the periods affected by a batch.

    Late-arriving rows span many days, so each batch only appends its partial aggregates. A day
    partition is compacted into one folder once it has ``MOST_FOLDERS`` of them.
    """

    MOST_FOLDERS = 32

    def __init__(
        self,
        lookups: Warehouse,
        root: str,
        chunk_size: int = HISTORY_CHUNK_SIZE,
        dataset: Dataset = SALES,
    ):
        super().__init__(
            lookups.spark, root, f"{dataset.tipo}_snapshots", dataset.fact_table
        )
        self._lookups = lookups
        self._dataset = dataset
        self._chunk_size = require_at_least("chunk size", chunk_size, 1)
        self.cells = VersionedTable(
            self.spark,
            f"{self.folder}/cells",
            partition_by_day()._replace(gather=False),
        )
        self.snapshots = chunk_store(self.spark, self.folder, dataset)

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        """Append the batch's daily aggregates, then export the affected months from the stored aggregates.

        Raw facts from earlier batches are never rescanned.
        """
        dataset = self._dataset
        facts = batch_df.filter(F.col("day_key").isNotNull())
        aggs = [measure.over_parts() for measure in dataset.measures]
        self.cells.append(
            aggregate_facts(self._in_days(facts), dataset)
            .groupBy(*dataset.fact_keys)
            .agg(*aggs),
            load_id,
        )
        if days_to_compact := [
            day
            for day, folders in self.cells.current().folders.items()
            if len(folders) >= self.MOST_FOLDERS
        ]:
            self.cells.replace(
                self._in_days(self.cells.read(days_to_compact))
                .groupBy(*dataset.fact_keys)
                .agg(*aggs),
                days_to_compact,
            )
        months = sorted({day[:6] for day in self.cells.partitions_of(facts)})
        partial_totals = self.cells.read(
            [day for day in self.cells.current().folders if day[:6] in months]
        )
        totals = SaltedFrame.of(partial_totals, "product_id", "day_key").aggregate(
            dataset.fact_keys, aggs
        )
        publish(
            RankedExtract(self._lookups, dataset, totals),
            self.snapshots,
            self._chunk_size,
            months,
        )

    def read(self) -> DataFrame:
        """Return the rows of every period's snapshot, with their ``chunk_number``."""
        return self.snapshots.current().rows()

    def _in_days(self, df: DataFrame) -> DataFrame:
        """Range-partition by the fact keys, so one shuffle co-locates each key and each task writes few days."""
        return df.repartitionByRange(
            tasks_for(self.spark, df.count()), *self._dataset.fact_keys
        )


class IngestStream(FileStream):
    """Ingests inventory facts, deduplicating identical rows and quarantining invalid ones."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "ingest", "inventory_fact")
        self.landed = LandedFacts(spark, self.folder, self.source_table)

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        """Append the rows that aren't stored yet.

        Duplicates have the same month and load time, so only stored rows within the batch's
        months and ``loaded_at`` range are scanned.
        """
        months, *time_range = batch_df.agg(
            F.collect_set(month_label()), F.min("loaded_at"), F.max("loaded_at")
        ).first()
        time_filter = F.isnull("loaded_at")
        if all(time_range):
            time_filter |= F.col("loaded_at").between(*map(clock_reading, time_range))
        valid_df, invalid_df = self.landed.sort_out(batch_df)
        table = self.landed.table
        quarantine = self.landed.quarantine
        table.append(
            except_distinct(valid_df, table.read(months).filter(time_filter)), load_id
        )
        quarantine.append(
            except_distinct(invalid_df, quarantine.read().filter(time_filter)), load_id
        )

    def read(self) -> DataFrame:
        """Return the row count and total quantity by month, load date and outcome."""
        return (
            self.landed.read()
            .groupBy(
                "periodo", F.col("loaded_at").cast("date").alias("load_date"), "outcome"
            )
            .agg(F.count("*").alias("row_count"), F.sum("quantity").alias("quantity"))
        )


class SupplierSalesStream(FileStream):
    """Maintains running daily sales totals for each supplier group."""

    SCHEMA = """
        day_key int, group_id bigint, fact_rows bigint, cantidad decimal(28,8),
        valor_venta decimal(28,8), last_loaded_at timestamp_ntz"""

    def __init__(self, lookups: Warehouse, root: str):
        super().__init__(lookups.spark, root, "supplier_sales", "sales_fact")
        self._lookups = lookups
        self.table = VersionedTable(
            self.spark, f"{self.folder}/totals", partition_by_month(), self.SCHEMA
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        """Merge the batch into the daily totals, pre-aggregating by product to avoid join skew."""
        facts = batch_df.filter(F.col("day_key").isNotNull()).select(
            "day_key",
            "product_id",
            F.lit(1).alias("fact_rows"),
            amount("quantity").alias("cantidad"),
            amount("sale_value").alias("valor_venta"),
            F.col("loaded_at").alias("last_loaded_at"),
        )
        groups = self._lookups.prepared(
            "product_groups", partial(product_groups, self._lookups)
        )
        product_totals = self._daily_totals(facts, "product_id").join(
            groups, "product_id"
        )
        aggregate_by_group = partial(self._daily_totals, key="group_id")
        self.table.merge(
            materialize(aggregate_by_group(product_totals)), aggregate_by_group, load_id
        )

    def read(self) -> DataFrame:
        """Return one row per day and supplier group."""
        return self.table.read()

    @staticmethod
    def _daily_totals(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy("day_key", key).agg(
            F.sum("fact_rows").alias("fact_rows"),
            *(
                F.sum(name).cast("decimal(28,8)").alias(name)
                for name in ("cantidad", "valor_venta")
            ),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )


class CurrentStockStream(FileStream):
    """Maintains the latest known stock for each product, branch and warehouse.

    A daily load updates keys across the whole table, so each batch only appends its latest row per
    key, and reads deduplicate (merge-on-read). The table is compacted into one folder once it has
    ``MOST_FOLDERS`` of them.
    """

    KEYS = ("product_id", "branch_id", "warehouse_id")
    SCHEMA = """
        product_id bigint, branch_id bigint, warehouse_id bigint, stock_date date,
        quantity decimal(18,4), loaded_at timestamp_ntz"""
    MOST_FOLDERS = 32

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "current_stock", "inventory_fact")
        self.table = VersionedTable(spark, f"{self.folder}/stock", schema=self.SCHEMA)

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        """Upsert rows by latest stock date, breaking ties by latest load time, then highest quantity."""
        snapshots = batch_df.select(
            *self.KEYS, date_of().alias("stock_date"), "quantity", "loaded_at"
        )
        self.table.append(self._latest(snapshots.dropna()), load_id)
        if len(self.table.current().folders_of()) >= self.MOST_FOLDERS:
            self.table.replace(self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each product, branch and warehouse."""
        return self._latest(self.table.read())

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("stock_date", "loaded_at", "quantity")).alias("latest")
        return (
            df.groupBy(*self.KEYS)
            .agg(latest)
            .select(
                *self.KEYS, "latest.stock_date", "latest.quantity", "latest.loaded_at"
            )
        )
