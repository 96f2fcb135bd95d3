"""Streaming job that tracks completed deliveries from the upload log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.delivery.history import (
    DELIVERY_KEYS,
    is_successful_attempt,
    with_delivery_total,
)
from storefeed.storage.tables import Load, Partitioning, VersionedTable
from storefeed.streaming.file_stream import FileStream


class CompletionStream(FileStream):
    """Maintains a table of deliveries whose chunks have all been uploaded successfully.

    It is derived from a chunk progress table, which holds one row for all of a chunk's successful
    attempts and one row per failed attempt, so a failure logged twice is counted only once.
    """

    SCHEMA = """
        run_id bigint, tipo string, total_chunks int, first_sent_at timestamp_ntz,
        completed_at timestamp_ntz, failed_attempts bigint"""
    # Consecutive run IDs share a bucket, so a batch of recent runs rewrites only a few buckets.
    RUN_BUCKET = "pmod(run_id div 256, 64)"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "deliveries", "upload_log")
        partitioning = Partitioning("bucket", F.expr(self.RUN_BUCKET), gather=True)
        self.progress = VersionedTable(
            spark, f"{self.folder}/chunk_progress", partitioning
        )
        self.table = VersionedTable(
            spark, f"{self.folder}/whole_deliveries", partitioning, self.SCHEMA
        )

    def apply(self, batch_df: DataFrame, load_id: Load) -> None:
        """Merge the batch's attempts and recompute completion for the affected buckets.

        A completed delivery is removed if an increase in its chunk total leaves it incomplete.
        """
        failed_attempt = F.when(~is_successful_attempt(), F.col("attempt_id")).alias(
            "failed_attempt"
        )
        attempts = batch_df.select(
            *DELIVERY_KEYS, "chunk_number", failed_attempt, "total_chunks", "sent_at"
        )
        self.progress.merge(attempts, _aggregate_attempts, load_id)
        buckets = self.progress.partitions_of(attempts)
        self.table.replace(
            _find_completed_deliveries(self.progress.read(buckets)), buckets
        )

    def read(self) -> DataFrame:
        """Return one row per completed delivery, with its completion time."""
        return self.table.read()


def _aggregate_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(*DELIVERY_KEYS, "chunk_number", "failed_attempt").agg(
        F.max("total_chunks").alias("total_chunks"), F.min("sent_at").alias("sent_at")
    )


def _find_completed_deliveries(progress: DataFrame) -> DataFrame:
    is_delivered = F.col("in_range") & F.col("failed_attempt").isNull()
    return (
        with_delivery_total(progress)
        .groupBy(*DELIVERY_KEYS, "total_chunks")
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max(F.when(is_delivered, F.col("sent_at"))).alias("completed_at"),
            F.count("failed_attempt").alias("failed_attempts"),
            F.count_if(is_delivered).alias("arrived_chunks"),
        )
        .filter("total_chunks >= 1 AND arrived_chunks = total_chunks")
        .drop("arrived_chunks")
    )
