"""Versioned Parquet tables with atomic commits.

Spark's overwrite deletes before it renames, so a failure in between loses data. Here every write goes
to a new version folder, and a small commit file, written last, lists the active folders::

    <table>/<version>/period=202403/part-....parquet
    <table>/_commits/0000000007.json

Readers never see a partial write. An uncommitted version left by an interrupted job is deleted when
that job's application exits. Committed files are never deleted: ``obsolete_folders`` lists what a
retention job may remove. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from storefeed.storage import files

_UNPARTITIONED = ""
_VERSION_NAME = re.compile("v([0-9]+)-[0-9a-f]{32}")


class Partitioning(NamedTuple):
    """A table's partition spec. ``value`` must be non-null, low-cardinality and path-safe.

    Set ``gather`` when every task would otherwise write a small file to every partition. It
    rebalances rows by partition value first, scaling the number of tasks to the data size.
    """

    name: str
    value: Column
    gather: bool = False


class Load(NamedTuple):
    """Idempotency key used to skip replayed loads. Sequence numbers must increase per source."""

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its schema, each partition's folders, and the loads applied so far."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def has_applied(self, load: Load | None) -> bool:
        """Return whether this snapshot already includes the load."""
        return load is not None and self.loads.get(load.source, -1) >= load.sequence

    def folders_of(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the folders of the given partitions (default: all), relative to the table path."""
        selected = self.folders if partitions is None else sorted(set(partitions))
        return [
            folder
            for partition in selected
            for folder in self.folders.get(partition, [])
        ]


@dataclass(frozen=True)
class StagedVersion:
    """A written but uncommitted version, not yet visible to readers."""

    base: Commit
    home: files.ManagedFolder
    schema: StructType
    folders: dict[str, str]


class VersionedTable:
    """A table that supports atomic partition overwrites and appends.

    A table that declares a ``schema`` reads as empty before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.partitioning = partitioning
        self._schema = schema

    def current(self) -> Commit:
        """Return the latest commit."""
        name = files.last_name(self.spark, f"{self.path}/_commits")
        return (
            Commit(**files.read_json(self.spark, f"{self.path}/_commits/{name}"))
            if name
            else Commit()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later writes don't affect it."""
        commit = self.current()
        schema = StructType.fromJson(commit.schema) if commit.schema else self._schema
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.scan(commit.folders_of(partitions), schema)

    def scan(self, folders: Iterable[str], schema: StructType | str) -> DataFrame:
        """Read the given folders, relative to the table path."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        values_df = rows.select(self.partitioning.value.cast("string")).distinct()
        return sorted(value for (value,) in values_df.collect())

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the given partitions (default: all) with ``rows`` and read them back."""
        self.commit(self.write(rows), replacing=partitions)
        return self.read(partitions)

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        """Append ``rows``, unless the load has already been applied."""
        base = self.current()
        if not base.has_applied(load):
            self.commit(self.write(rows, base), replacing=(), load=load)

    def merge(
        self,
        rows: DataFrame,
        merge_func: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``rows``, unless the load has already been applied.

        ``merge_func`` receives the union of those partitions' existing rows and the new rows.
        """
        base = self.current()
        if base.has_applied(load):
            return
        affected_partitions = self.partitions_of(rows)
        if folders := base.folders_of(affected_partitions):
            rows = self.scan(folders, StructType.fromJson(base.schema)).unionByName(
                rows
            )
        self.commit(
            self.write(merge_func(rows), base), replacing=affected_partitions, load=load
        )

    def write(self, rows: DataFrame, base: Commit | None = None) -> StagedVersion:
        """Stage a new version without committing it."""
        base = base or self.current()
        version_folder = files.ManagedFolder(
            self.spark, self.path, f"v{base.number + 1:06d}"
        )
        if self.partitioning is None:
            rows.write.mode("append").parquet(version_folder.path)
            return StagedVersion(
                base, version_folder, rows.schema, {_UNPARTITIONED: version_folder.name}
            )
        partition_column, partition_expr, rebalance = self.partitioning
        output_df = rows.withColumn(partition_column, partition_expr)
        if rebalance:
            output_df = output_df.hint("rebalance", partition_column)
        output_df.write.mode("append").partitionBy(partition_column).parquet(
            version_folder.path
        )
        partition_folders = files.list_names(self.spark, version_folder.path)
        folders = {
            folder.partition("=")[2]: f"{version_folder.name}/{folder}"
            for folder in partition_folders
        }
        return StagedVersion(base, version_folder, rows.schema, folders)

    def commit(
        self,
        version: StagedVersion,
        replacing: Collection[str] | None,
        load: Load | None = None,
    ) -> None:
        """Commit a staged version, overwriting the partitions in ``replacing`` (all if None)."""
        base = version.base
        replaced = base.folders if replacing is None else set(replacing)
        folders = {
            key: paths for key, paths in base.folders.items() if key not in replaced
        }
        for partition, folder in version.folders.items():
            folders[partition] = [*folders.get(partition, []), folder]
        loads = {**base.loads, load.source: load.sequence} if load else base.loads
        commit = Commit(base.number + 1, version.schema.jsonValue(), folders, loads)
        path = f"{self.path}/_commits/{commit.number:010d}.json"
        version.home.keep()
        files.publish_json(self.spark, path, asdict(commit))

    def obsolete_folders(self) -> list[str]:
        """List superseded or orphaned folders. In-progress writes are never included."""
        commit = self.current()
        active_folders = set(commit.folders_of())
        active_versions = {folder.partition("/")[0] for folder in active_folders}
        candidates = []
        for name in files.list_names(self.spark, self.path):
            version_match = _VERSION_NAME.fullmatch(name)
            if (
                not version_match
                or int(version_match[1]) > commit.number
                or name in active_folders
            ):
                continue
            if name in active_versions:
                candidates += [
                    f"{name}/{part}"
                    for part in files.list_names(self.spark, f"{self.path}/{name}")
                ]
            else:
                candidates.append(name)
        return [
            f"{self.path}/{folder}"
            for folder in candidates
            if folder not in active_folders
        ]
