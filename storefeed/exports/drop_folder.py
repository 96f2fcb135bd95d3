"""Drop folders: flat directories that hold chunk files from multiple runs under their delivery file names."""

from __future__ import annotations

import re
from datetime import datetime
from shutil import copyfileobj

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storefeed.functions.periods import clock_reading
from storefeed.operators.joins import prepare_for_skew_join, union_all
from storefeed.operators.ordering import add_running_totals
from storefeed.plans.datasets import Dataset
from storefeed.sources.footers import check_footers
from storefeed.storage import files
from storefeed.storage.scratch import materialize
from storefeed.storage.tables import Partitioning, VersionedTable
from storefeed.storage.task_files import Record, create_file, map_files, open_file


class DropFolder:
    """The chunk files of one dataset in a drop folder."""

    def __init__(self, spark: SparkSession, path: str, dataset: Dataset):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.dataset = dataset
        prefix = re.escape(dataset.file_prefix)
        self._name = rf"\A{prefix}_data_([0-9]{{8}}_[0-9]{{6}})_chunk_([1-9][0-9]{{0,17}})\.parquet\z"

    def receive(self, manifest: DataFrame) -> int:
        """Copy a manifest's files into this folder under their delivery names and return the file count."""
        if not manifest.groupBy("file_name").count().filter("count > 1").isEmpty():
            raise ValueError(
                "file names repeat across periods and recipients; give each a folder of its own"
            )
        folder = self.path

        def copy_file(file: Record) -> Record:
            with open_file(file["path"]) as source, create_file(
                f"{folder}/{file['file_name']}"
            ) as target:
                copyfileobj(source, target)
            return file

        files_df = manifest.select("path", "file_name").repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        return map_files(files_df, copy_file, "file_name string").count()

    def listing(self) -> DataFrame:
        """List files with ``chunk_number`` and ``written_at`` parsed from their names (null if malformed)."""
        files_df = self._load(self.spark.read.format("binaryFile"))
        return files_df.select("path", "file_name", "chunk_number", "written_at")

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the files timestamped within an inclusive range, adding ``chunk_number`` and ``written_at``.

        Fails if any of those files differs from the export schema in column names, order or types.
        """
        schema = self.dataset.file_schema()
        expected = schema.simpleString()

        def describe_schema_mismatch(actual: StructType) -> str:
            return (
                ""
                if actual.simpleString() == expected
                else f"it has {actual.simpleString()}, not {expected}"
            )

        # Filtering on the file name lets Spark prune the other files without opening them.
        in_range = F.col("written_at").between(
            clock_reading(since or datetime.min), clock_reading(until or datetime.max)
        )
        check_footers(self.listing().filter(in_range), describe_schema_mismatch)
        return (
            self._load(self.spark.read.format("parquet").schema(schema))
            .filter(in_range)
            .drop("file_name")
        )

    def _load(self, reader: DataFrameReader) -> DataFrame:
        raw_ts, chunk = (
            F.regexp_extract("file_name", self._name, group) for group in (1, 2)
        )
        iso_ts = F.regexp_replace(
            raw_ts, "(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
        )
        parsed_columns = {
            "chunk_number": chunk.try_cast("bigint"),
            "written_at": iso_ts.try_cast("timestamp_ntz"),
        }
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return (
            reader.load(paths)
            .select("*", "_metadata.file_name")
            .withColumns(parsed_columns)
        )


def _assign_files_to_runs(folder: DropFolder, recorded_totals: DataFrame) -> DataFrame:
    """Assign each validly named file to the latest run that started at or before its timestamp.

    Also returns one row per run, so runs without files are kept. To avoid a range join, files and
    runs are sorted into one timeline, where the running count of run starts identifies the run.
    """
    starts = (
        recorded_totals.dropna(subset="run_at")
        .groupBy("run_at")
        .agg(F.max("total_chunks").alias("total_chunks"))
    )
    events = union_all(
        [starts.withColumn("starts", F.lit(1)), folder.listing().dropna()]
    )
    timeline = add_running_totals(
        events, [F.coalesce("run_at", "written_at"), "file_name"], ["starts"]
    )
    runs = timeline.filter("starts = 1").select(
        "running_starts", "run_at", "total_chunks"
    )
    chunks = timeline.filter("starts IS NULL").select(
        "running_starts", "file_name", "chunk_number", "written_at"
    )
    return union_all(
        [chunks.join(prepare_for_skew_join(runs), "running_starts", "left"), runs]
    )


def consolidate(folder: DropFolder, recorded_totals: DataFrame, root: str) -> DataFrame:
    """Publish the folder's latest complete run as the current data for its period and return its rows.

    ``recorded_totals`` provides ``total_chunks`` for each run start time, ``run_at``. A file belongs
    to the latest run that started at or before its timestamp. A run is complete if it contains
    exactly chunks 1 to ``total_chunks``, with no duplicates. Rows are written to
    ``<root>/<tipo>_current``. Incomplete runs, orphaned files and misnamed files are reported in
    ``<root>/<tipo>_findings``.
    """
    spark, tipo = folder.spark, folder.dataset.tipo
    chunks = materialize(_assign_files_to_runs(folder, recorded_totals))
    runs = (
        chunks.filter("run_at IS NOT NULL")
        .groupBy("run_at", "total_chunks")
        .agg(
            F.count("file_name").alias("found_files"),
            F.count_distinct(
                F.expr("if(chunk_number <= total_chunks, chunk_number, NULL)")
            ).alias("found_chunks"),
            F.max("written_at").alias("finished_at"),
        )
    )
    is_complete = F.expr(
        "found_files > 0 AND found_files = found_chunks AND found_chunks <=> total_chunks"
    )
    findings = {
        "incomplete_run": runs.filter(~is_complete),
        "file_of_no_run": chunks.filter("run_at IS NULL").select("file_name"),
        "misnamed_file": folder.listing()
        .filter("written_at IS NULL")
        .select("file_name"),
    }
    VersionedTable(spark, f"{root}/{tipo}_findings").replace(
        union_all(
            df.select(F.lit(name).alias("finding"), "*")
            for name, df in findings.items()
        )
    )

    schema = folder.dataset.file_schema().add("chunk_number", "long")
    schema = schema.add("run_at", "timestamp_ntz").add("written_at", "timestamp_ntz")
    current_table = VersionedTable(
        spark,
        f"{root}/{tipo}_current",
        Partitioning("period", F.col("Periodo")),
        schema,
    )
    (latest_run,) = (
        runs.filter(is_complete).agg(F.max(F.struct("run_at", "finished_at"))).first()
    )
    if latest_run is None:
        return current_table.read(partitions=[])
    run_df = folder.read(*latest_run).withColumn(
        "run_at", clock_reading(latest_run.run_at)
    )
    version = current_table.write(run_df.select(*schema.names))
    current_table.commit(version, replacing=version.folders)
    return current_table.read(version.folders)
