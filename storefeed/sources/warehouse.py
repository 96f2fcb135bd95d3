"""Access to the source tables by name, independent of the storage backend."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.functions.periods import clock_reading, in_periods
from storefeed.session import run_concurrently
from storefeed.sources.schemas import FACT_KEYS, check_schema, declared_schema
from storefeed.storage.scratch import materialize

# Reads a table by name. It may use the requested periods (None for all) to prune partitions.
TableReader = Callable[[str, Sequence[str] | None], DataFrame]


class Warehouse:
    """The source tables, each opened lazily and validated against its declared schema."""

    def __init__(self, spark: SparkSession, reader: TableReader):
        self.spark = spark
        self._reader = reader
        self._opened: dict[str, DataFrame] = {}
        self._prepared: dict[Hashable, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Open a folder of ``<name>.parquet`` tables, or return an existing warehouse unchanged."""
        if isinstance(source, Warehouse):
            return source
        return cls(
            spark, lambda name, _: spark.read.parquet(f"{source}/{name}.parquet")
        )

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        tables: Mapping[str, str],
        renames: Mapping[str, Mapping[str, str]] | None = None,
    ) -> Warehouse:
        """Create a warehouse backed by Spark catalog tables or views.

        ``tables`` maps declared table names to catalog names. ``renames`` maps, for each declared
        table, the catalog's column names to the declared ones.
        """

        def read_table(name: str, _: Sequence[str] | None) -> DataFrame:
            column_mapping = dict((renames or {}).get(name, {}))
            return spark.table(tables.get(name, name)).withColumnsRenamed(
                column_mapping
            )

        return cls(spark, read_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._checked(name, None)
        return self._opened[name]

    def check(self, names: Iterable[str]) -> None:
        """Eagerly open the given tables and validate their schemas concurrently."""
        run_concurrently(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._opened],
        )

    def read(self, name: str, periods: Sequence[str] | None = None) -> DataFrame:
        """Read a full table, or a fact table filtered to the given yyyyMM periods."""
        if periods is None:
            return self[name]
        return self._checked(name, periods).filter(in_periods(periods))

    def prepared(self, key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a table on first use and cache it by ``key``. It must depend only on lookup tables."""
        if key not in self._prepared:
            self._prepared[key] = materialize(build(), lasting=True)
        return self._prepared[key]

    def with_facts(self, fact_table: str, df: DataFrame) -> Warehouse:
        """Return a copy of the warehouse with one fact table replaced by ``df``."""
        return self._with_same_lookups(
            lambda name, periods: df if name == fact_table else self.read(name, periods)
        )

    def with_lookups(self, **tables: DataFrame) -> Warehouse:
        """Return a copy of the warehouse with the given lookup tables replaced."""
        return Warehouse(
            self.spark,
            lambda name, periods: (
                tables[name] if name in tables else self.read(name, periods)
            ),
        )

    def as_of(self, cutoff: datetime) -> Warehouse:
        """Return a copy of the warehouse with only the facts loaded before ``cutoff``."""
        before_cutoff = F.col("loaded_at") < clock_reading(cutoff)
        return self._with_same_lookups(
            lambda name, periods: self.read(name, periods).filter(before_cutoff)
        )

    def _with_same_lookups(self, fact_reader: TableReader) -> Warehouse:
        def read_table(name: str, periods: Sequence[str] | None) -> DataFrame:
            return fact_reader(name, periods) if name in FACT_KEYS else self[name]

        warehouse = Warehouse(self.spark, read_table)
        warehouse._prepared = self._prepared
        return warehouse

    def _checked(self, name: str, periods: Sequence[str] | None) -> DataFrame:
        df = self._reader(name, periods)
        check_schema(name, df.schema)
        declared_columns = declared_schema(name).names
        if df.columns != declared_columns:
            df = df.toDF(*map(str.lower, df.columns)).select(*declared_columns)
        return df


Source = str | os.PathLike | Warehouse
