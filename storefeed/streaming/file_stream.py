"""Base class for streams that update stored tables from Parquet files in an input directory.

Rows can arrive months late and none may be dropped, so no watermark could ever evict state, and
Spark's state store would grow into a second copy of the tables. The stored tables hold the state
instead. Each commits its last batch ID atomically with the rows, which makes replays idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storefeed.sources.footers import check_footers
from storefeed.sources.schemas import declared_schema, schema_faults
from storefeed.storage import files
from storefeed.storage.scratch import scratch_scope
from storefeed.storage.tables import Load

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FileStream(ABC):
    """A file-based stream over a single source table.

    Its checkpoint and tables are stored in ``<root>/streams/<name>`` and must stay in sync. To
    reset the stream, use another root or delete that entire directory.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, source_table: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, f"{root}/streams/{name}")
        self.source_table = source_table

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stream's current result."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering at an interval such as '5 minutes'.

        Without an interval, the query processes all available files and stops.

        A file with a missing or mistyped column fails the query before its batch writes anything,
        and the error names the file. Once the file is fixed in place, a restart retries the batch.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            reader.load(str(input_dir), recursiveFileLookup=True)
            .select("path")
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def _take(self, paths_df: DataFrame, batch_id: int) -> None:
        schema = declared_schema(self.source_table)
        check_footers(paths_df, partial(schema_faults, schema))
        batch_df = self.spark.read.schema(schema).parquet(
            *(files.escape_glob(path) for (path,) in paths_df.collect())
        )
        with scratch_scope():
            self.apply(batch_df, Load("stream", batch_id))
