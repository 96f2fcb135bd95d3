"""Storage of numbered rows as one Parquet file per chunk, with a file manifest.

Each dataset has a folder under the export root that any Parquet reader can read directly::

    ventas/export_period=202403/part-....parquet    one file per chunk
    ventas/export_period=202403/_export/            manifest and export version
    _history/ventas/<export>/export_period=202403/  previous exports, archived in full

Each period is written to a staging folder, manifest last, and then published with a single rename. Its
folder therefore always holds one complete export and never mixes chunks from different exports. The
replaced export is archived so that an unfinished run can still deliver its own files. The manifest
records each file's timestamped delivery name. Concurrent writes to a dataset are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, TimestampType

from storefeed.functions.text import column, fingerprint
from storefeed.operators.joins import prepare_for_skew_join, union_all
from storefeed.operators.ordering import ROW_NUMBER, chunk_number_of
from storefeed.session import session_setting
from storefeed.settings import require_at_least
from storefeed.storage import files
from storefeed.storage.scratch import materialize
from storefeed.storage.small_files import LOCAL_FILE_SCHEME, write_small_files

# File name template and timestamp format for chunks delivered to the partner.
FILE_NAME = "%s_data_%s_chunk_%d.parquet"
STAMP_FORMAT = "%Y%m%d_%H%M%S"

HISTORY_FOLDER = "_history"
PERIOD_FOLDER = "export_period"
RECIPIENT_FOLDER = "export_recipient"
ADDED_COLUMNS = (ROW_NUMBER, "chunk_number", PERIOD_FOLDER, RECIPIENT_FOLDER)

_MANIFEST = "_export/manifest"
_LAYOUT = "_export/layout.json"
_RECIPIENT_FILE = f"{PERIOD_FOLDER}=%s/{RECIPIENT_FOLDER}=%s/part-%05d.snappy.parquet"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

MANIFEST_SCHEMA = """
    tipo string, periodo string, recipient string, chunk_number bigint, total_chunks bigint,
    row_count bigint, first_row bigint, last_row bigint, control_totals map<string, decimal(38,10)>,
    checksum bigint, size_bytes bigint, file_name string, path string"""


def control_total(column_name: str) -> Column:
    """Return the per-file sum of a decimal column, as recorded in the manifest."""
    return F.col("control_totals")[column_name].cast(DecimalType(28, 2))


@dataclass(frozen=True)
class Export:
    """A snapshot of exported periods, pinned to ``versions`` and unaffected by later exports."""

    store: ChunkStore
    versions: Mapping[str, str]

    def folders(self) -> dict[str, str]:
        """Map each period to its current location, in either the dataset folder or its history."""
        return {
            period: self.store.folder_of(period, version)
            for period, version in self.versions.items()
        }

    def manifest(self) -> DataFrame:
        """Return one row per file with its numbering, counts, control totals, checksum, delivery name and path."""
        folders = self.folders()
        manifest_df = self.store.scan(
            [f"{folder}/{_MANIFEST}" for folder in folders.values()], MANIFEST_SCHEMA
        )
        base_paths = F.map_from_arrays(
            F.lit(list(folders)), F.lit(list(folders.values()))
        ).cast("map<string, string>")
        return manifest_df.withColumn(
            "path", F.concat(base_paths[F.col("periodo")], "path")
        )

    def rows(self) -> DataFrame:
        """Read the exported rows, adding the ``chunk_number`` of each row's file."""
        period_dfs = []
        for folder in self.folders().values():
            layout = files.read_json(self.store.spark, f"{folder}/{_LAYOUT}")
            df = self.store.scan([folder], StructType.fromJson(layout["schema"]))
            period_dfs.append(
                df.withColumn(
                    "chunk_number", chunk_number_of(F.lit(layout["chunk_size"]))
                )
            )
        if not period_dfs:
            return self.store.scan([], self.store.schema).withColumn(
                "chunk_number", F.lit(None).cast("bigint")
            )
        return union_all(period_dfs)

    def is_complete(self) -> bool:
        """Return whether every file in the manifest still exists with its recorded size."""
        spark = self.store.spark
        folders = list(self.folders().values())
        if not all(files.exists(spark, f"{folder}/{_MANIFEST}") for folder in folders):
            return False
        existing_files = spark.read.format("binaryFile").load(
            folders, recursiveFileLookup=True
        )
        existing_files = existing_files.select(
            "path", F.col("length").alias("size_bytes")
        )
        return (
            self.manifest()
            .join(existing_files, existing_files.columns, "left_anti")
            .isEmpty()
        )


class ChunkStore:
    """Storage for one dataset's chunk files, under ``<root>/<tipo>``.

    Each row's period comes from the ``Periodo`` column, unless a fixed ``period`` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tipo: str,
        file_prefix: str,
        schema: StructType,
        period: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.path = files.qualify_path(spark, f"{root}/{tipo}")
        self.history = files.qualify_path(spark, f"{root}/{HISTORY_FOLDER}/{tipo}")
        self._tipo = tipo
        self._file_prefix = file_prefix
        self._period = F.col("Periodo") if period is None else F.lit(period)

    def current(self, periods: Collection[str] | None = None) -> Export:
        """Return the current snapshot of the given periods (all periods by default)."""
        versions = {
            period: self._version_of(period)
            for period in self._periods_in(self.path, periods)
        }
        return Export(
            self, {period: version for period, version in versions.items() if version}
        )

    def folder_of(self, period: str, version: str) -> str:
        """Return the folder that holds the given version of a period."""
        base_path = (
            self.path
            if self._version_of(period) == version
            else f"{self.history}/{version}"
        )
        return _period_folder(base_path, period)

    def replaced_exports(self) -> list[str]:
        """List the folders of archived exports, oldest first."""
        return [
            f"{self.history}/{version}"
            for version in files.list_names(self.spark, self.history)
        ]

    def scan(self, folders: Collection[str], schema: StructType | str) -> DataFrame:
        """Recursively read the Parquet files in the given folders."""
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def export(
        self,
        numbered_df: DataFrame,
        chunk_size: int,
        exported_at: datetime | None = None,
        periods: Collection[str] | None = None,
        split_by: str | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        prepartitioned: bool = False,
    ) -> Export:
        """Publish rows, overwriting the given periods (all by default). Empty periods have no folder.

        ``RowNum`` must be consecutive from 1 in each period. With ``split_by``, each value of that
        column is a recipient with its own subfolder and row numbering. ``transform`` produces the final
        columns after repartitioning by chunk, and must preserve the partitioning.
        Set ``prepartitioned`` to skip that shuffle when each chunk is already in a single partition.
        """
        require_at_least("chunk size", chunk_size, 1)
        df = transform(
            numbered_df
            if prepartitioned
            else self._in_chunks(numbered_df, chunk_size, split_by)
        )
        staging = files.ManagedFolder(
            self.spark, f"{self.history}/_drafts", datetime.now().strftime(STAMP_FORMAT)
        )
        self._write_chunks(df, chunk_size, split_by, staging.path)
        staged_periods = self._periods_in(staging.path)
        with _limit_listing_parallelism(self.spark) if split_by else nullcontext():
            file_stats = self._contents(staging, staged_periods, df.schema, split_by)
        manifest = self._manifest(file_stats, chunk_size, exported_at or datetime.now())
        manifest_writer = manifest.withColumn(
            PERIOD_FOLDER, F.col("periodo")
        ).write.partitionBy(PERIOD_FOLDER)
        manifest_writer.parquet(f"{staging.path}/_manifests")

        layout = {
            "version": staging.name,
            "chunk_size": chunk_size,
            "schema": df.schema.jsonValue(),
        }
        old_versions = self.current(
            None if periods is None else [*periods, *staged_periods]
        ).versions
        for period in sorted({*old_versions, *staged_periods}):
            source = _period_folder(staging.path, period)
            target = _period_folder(self.path, period)
            if period in staged_periods:
                files.move(
                    self.spark,
                    _period_folder(f"{staging.path}/_manifests", period),
                    f"{source}/{_MANIFEST}",
                )
                files.publish_json(self.spark, f"{source}/{_LAYOUT}", layout)
            if period in old_versions:
                files.move(
                    self.spark,
                    target,
                    _period_folder(f"{self.history}/{old_versions[period]}", period),
                )
            if period in staged_periods:
                files.move(self.spark, source, target)
        staging.remove()
        return Export(self, dict.fromkeys(staged_periods, staging.name))

    def _periods_in(
        self, folder: str, periods: Collection[str] | None = None
    ) -> list[str]:
        names = (name.partition("=") for name in files.list_names(self.spark, folder))
        return [
            period
            for key, _, period in names
            if key == PERIOD_FOLDER and (periods is None or period in periods)
        ]

    def _version_of(self, period: str) -> str | None:
        """Return a period's current export version, if any. Folders not created by an export are never modified."""
        layout_path = f"{_period_folder(self.path, period)}/{_LAYOUT}"
        return (
            files.read_json(self.spark, layout_path)["version"]
            if files.exists(self.spark, layout_path)
            else None
        )

    def _in_chunks(
        self, df: DataFrame, chunk_size: int, split_by: str | None
    ) -> DataFrame:
        """Repartition the rows so that each chunk is in a single partition."""
        # Narrow rows and small files cost more to process than their size suggests. An explicit
        # partition count prevents Spark from coalescing partitions by size.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        recipient_columns = [column(split_by)] if split_by else []
        return df.repartition(
            num_partitions,
            self._period,
            *recipient_columns,
            chunk_number_of(F.lit(chunk_size)),
        )

    def _write_chunks(
        self, df: DataFrame, chunk_size: int, split_by: str | None, path: str
    ) -> None:
        """Write one file per chunk, in row order.

        Each task holds whole chunks and sorts them, so a folder's only partial chunk comes last. Starting
        a new file every ``chunk_size`` rows therefore splits exactly on chunk boundaries. Most recipients
        have few rows, so their files use the cheaper small-file writer where it is supported.
        """
        partition_columns = {PERIOD_FOLDER: self._period} | (
            {RECIPIENT_FOLDER: column(split_by)} if split_by else {}
        )
        sorted_df = df.withColumns(partition_columns).sortWithinPartitions(
            *partition_columns, ROW_NUMBER
        )
        if (
            split_by
            and path.startswith(LOCAL_FILE_SCHEME)
            and not _has_timestamp_columns(df)
        ):
            values = (
                F.coalesce(
                    F.url_encode(F.col(name).cast("string")), F.lit(_NULL_FOLDER)
                )
                for name in partition_columns
            )
            file_path = F.format_string(
                _RECIPIENT_FILE, *values, chunk_number_of(F.lit(chunk_size))
            )
            output_df = sorted_df.withColumn("_file", file_path).drop(
                *partition_columns
            )
            write_small_files(output_df, path)
            return
        with _use_millisecond_timestamps(df):
            sorted_df.write.option("maxRecordsPerFile", chunk_size).parquet(
                path, "append", list(partition_columns)
            )

    def _contents(
        self,
        staging: files.ManagedFolder,
        periods: Collection[str],
        schema: StructType,
        split_by: str | None,
    ) -> DataFrame:
        """Read the staged files back and compute per-file statistics. ``path`` is relative to the period folder."""
        decimal_columns = [
            field.name for field in schema if isinstance(field.dataType, DecimalType)
        ]
        sums = [
            F.sum(column(name)).try_cast(DecimalType(38, 10))
            for name in decimal_columns
        ]
        recipient = column(split_by) if split_by else F.lit(None)
        # Spark returns the path as a URI, so escape plus signs to keep them from being decoded as spaces.
        relative_path = F.replace(
            F.regexp_extract("path", f"{staging.name}/[^/]*(.*)", 1),
            F.lit("+"),
            F.lit("%2B"),
        )
        return (
            self.scan(
                [_period_folder(staging.path, period) for period in periods], schema
            )
            .groupBy(
                F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_size").alias("size_bytes"),
                self._period.alias("periodo"),
                recipient.cast("string").alias("recipient"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.min(ROW_NUMBER).alias("first_row"),
                F.max(ROW_NUMBER).alias("last_row"),
                F.map_from_arrays(F.lit(decimal_columns), F.array(*sums)).alias(
                    "control_totals"
                ),
                F.bit_xor(fingerprint(schema.names)).alias("checksum"),
            )
            .withColumn("path", F.url_decode(relative_path))
        )

    def _manifest(
        self, file_stats: DataFrame, chunk_size: int, exported_at: datetime
    ) -> DataFrame:
        """Assign chunk numbers and delivery names, failing unless each file holds exactly one chunk."""
        file_stats = materialize(file_stats).withColumn(
            "delivery", F.struct("periodo", "recipient")
        )
        chunk_counts = file_stats.groupBy("delivery").agg(
            F.count("*").alias("total_chunks")
        )
        chunk_number, last_row_chunk = (
            chunk_number_of(F.lit(chunk_size), name)
            for name in ("first_row", "last_row")
        )
        is_full_or_last = (F.col("row_count") == chunk_size) | (
            chunk_number == F.col("total_chunks")
        )
        error = F.raise_error(
            F.concat(
                F.lit("row numbers have gaps or repeats around "), "periodo", "path"
            )
        )
        timestamp = F.lit(exported_at.strftime(STAMP_FORMAT))
        metadata = {
            "tipo": F.lit(self._tipo),
            "chunk_number": F.when(
                (chunk_number == last_row_chunk) & is_full_or_last, chunk_number
            ).otherwise(error),
            "file_name": F.format_string(
                FILE_NAME, F.lit(self._file_prefix), timestamp, chunk_number
            ),
        }
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(MANIFEST_SCHEMA)
        ]
        return (
            file_stats.join(prepare_for_skew_join(chunk_counts), "delivery")
            .withColumns(metadata)
            .select(*columns)
        )


def _period_folder(base_path: str, period: str) -> str:
    return f"{base_path}/{PERIOD_FOLDER}={period}"


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Cap file listing parallelism, since Spark defaults to one task per folder and each recipient has a folder."""
    parallelism = str(4 * spark.sparkContext.defaultParallelism)
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def _has_timestamp_columns(df: DataFrame) -> bool:
    return any(isinstance(field.dataType, TimestampType) for field in df.schema)


def _use_millisecond_timestamps(df: DataFrame) -> AbstractContextManager:
    """Write timestamps as UTC milliseconds, which Spark supports only through a session setting."""
    if not _has_timestamp_columns(df):
        return nullcontext()
    return session_setting(
        df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MILLIS"
    )
