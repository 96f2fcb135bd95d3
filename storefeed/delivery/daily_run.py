"""The daily run: export a month of sales and inventory, upload every file, and report delivery status.

Run state is checkpointed in ``<root>/_runs/<timestamp>`` so that another process can resume it. It
includes the settings, the exported versions, each attempt's failures, and the delivery receipts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.delivery.endpoint import Endpoint
from storefeed.delivery.receipts import ReceiptLog
from storefeed.exports.chunks import STAMP_FORMAT, Export, control_total
from storefeed.exports.extracts import chunk_store, export_periods
from storefeed.operators.joins import union_all
from storefeed.plans.datasets import DATASETS, Dataset
from storefeed.session import run_concurrently
from storefeed.settings import require_at_least, resolve_period
from storefeed.sources.warehouse import Warehouse
from storefeed.storage import files

log = logging.getLogger(__name__)


class ExportRun:
    """A persisted export run. ``run_id`` is its start timestamp and defaults to the latest run."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self._spark = spark
        self._root = files.qualify_path(spark, root)
        self.run_id = run_id or files.last_name(spark, f"{self._root}/_runs") or ""
        self._folder = f"{self._root}/_runs/{self.run_id}"
        if not files.exists(spark, f"{self._folder}/settings.json"):
            raise FileNotFoundError(f"there is no run at {self._folder}")
        settings = files.read_json(spark, f"{self._folder}/settings.json")
        self.period: str = settings["period"]
        self.chunk_size: int = settings["chunk_size"]
        self.started_at = datetime.strptime(self.run_id, STAMP_FORMAT)
        self.receipts = ReceiptLog(spark, f"{self._folder}/receipts")

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        root: str,
        period: str,
        chunk_size: int,
        now: datetime | None = None,
    ) -> ExportRun:
        """Validate and persist the run settings. Period 'auto' is resolved here and fixed for the run.

        Idempotent: starting again with the same timestamp and settings returns the same run.
        """
        now = now or datetime.now()
        settings = {
            "period": resolve_period(period, now),
            "chunk_size": require_at_least("chunk size", chunk_size, 1),
        }
        run_id = now.strftime(STAMP_FORMAT)
        path = f"{root}/_runs/{run_id}/settings.json"
        if not files.exists(spark, path):
            files.publish_json(spark, path, settings)
        elif files.read_json(spark, path) != settings:
            raise ValueError(f"run {run_id} was already started with other settings")
        return cls(spark, root, run_id)

    def attempt(
        self,
        warehouse: Warehouse,
        endpoint: Endpoint,
        now: datetime | None = None,
        datasets: Sequence[Dataset] = DATASETS,
    ) -> None:
        """Run any pending exports and uploads. ``now`` is only used to timestamp the attempt.

        Datasets are exported concurrently and uploaded sequentially.
        """
        attempt = self._last_attempt() + 1
        attempt_dir = f"{self._folder}/attempts/{attempt:06d}"
        files.publish_json(
            self._spark,
            f"{attempt_dir}/started.json",
            (now or datetime.now()).isoformat(),
        )

        @contextmanager
        def capture_failure(dataset: Dataset) -> Iterator[None]:
            try:
                yield
            except Exception as error:
                # Record the failure for the report instead of raising, so the other dataset still runs.
                log.exception("run %s: %s failed", self.run_id, dataset.tipo)
                reason = f"{type(error).__name__}: {error}"
                files.publish_json(
                    self._spark, f"{attempt_dir}/failures/{dataset.tipo}.json", reason
                )

        def try_export(dataset: Dataset) -> Export | None:
            with capture_failure(dataset):
                return self._complete_export(warehouse, dataset, attempt)
            return None

        for dataset, export in zip(
            datasets, run_concurrently(self._spark, try_export, datasets)
        ):
            if export:
                with capture_failure(dataset):
                    self.receipts.deliver(export.manifest(), endpoint, attempt)

    def report(self) -> DataFrame:
        """Return one delivery status row per chunk, plus a row with null chunk fields per failed dataset."""
        exports = (
            self._recorded_export(dataset) or self._export(dataset, {})
            for dataset in DATASETS
        )
        chunks = self.receipts.outcomes(
            union_all(export.manifest() for export in exports)
        ).select(
            "tipo",
            "periodo",
            "chunk_number",
            "total_chunks",
            "row_count",
            control_total("Cantidad").alias("cantidad"),
            "file_name",
            "attempt",
            "http_status",
            "response_body",
            "delivered",
            "error",
        )
        failures = [
            (tipo, self.period, False, error) for tipo, error in self.failures().items()
        ]
        if not failures:
            return chunks
        schema = "tipo string, periodo string, delivered boolean, error string"
        return union_all([chunks, self._spark.createDataFrame(failures, schema)])

    def summary(self) -> DataFrame:
        """Return delivery counts and completion status for each dataset that has chunks or failed."""
        return (
            self.report()
            .groupBy("tipo", "periodo")
            .agg(
                F.count("chunk_number").alias("total_chunks"),
                F.count_if("delivered").alias("delivered_chunks"),
                F.bool_and("delivered").alias("complete"),
                F.max("error").alias("error"),
            )
        )

    def failures(self) -> dict[str, str]:
        """Return the error message for each dataset that failed in the latest attempt."""
        failures_dir = f"{self._folder}/attempts/{self._last_attempt():06d}/failures"
        return {
            name.removesuffix(".json"): files.read_json(
                self._spark, f"{failures_dir}/{name}"
            )
            for name in files.list_names(self._spark, failures_dir)
        }

    def _last_attempt(self) -> int:
        return int(files.last_name(self._spark, f"{self._folder}/attempts") or 0)

    def _export(self, dataset: Dataset, versions: Mapping[str, str]) -> Export:
        return Export(chunk_store(self._spark, self._root, dataset), versions)

    def _recorded_export(self, dataset: Dataset) -> Export | None:
        folder = f"{self._folder}/exports/{dataset.tipo}"
        latest_file = files.last_name(self._spark, folder)
        return (
            self._export(
                dataset, files.read_json(self._spark, f"{folder}/{latest_file}")
            )
            if latest_file
            else None
        )

    def _complete_export(
        self, warehouse: Warehouse, dataset: Dataset, attempt: int
    ) -> Export:
        """Return this run's export of the dataset if all its files exist; otherwise write a new one."""
        existing_export = self._recorded_export(dataset)
        if existing_export and existing_export.is_complete():
            return existing_export
        log.info("run %s: exporting %s of %s", self.run_id, dataset.tipo, self.period)
        export = export_periods(
            warehouse,
            dataset,
            [self.period],
            self._root,
            self.chunk_size,
            self.started_at,
        )
        versions_path = f"{self._folder}/exports/{dataset.tipo}/{attempt:06d}.json"
        files.publish_json(self._spark, versions_path, export.versions)
        return export


def run_export(
    warehouse: Warehouse,
    period: str,
    chunk_size: int,
    root: str,
    endpoint: Endpoint,
    now: datetime | None = None,
) -> ExportRun:
    """Start a run for a month (yyyyMM or 'auto') and execute its first attempt."""
    run = ExportRun.start(warehouse.spark, root, period, chunk_size, now)
    run.attempt(warehouse, endpoint, now)
    return run


def restart_export(
    warehouse: Warehouse,
    root: str,
    endpoint: Endpoint,
    run_id: str | None = None,
    now: datetime | None = None,
) -> ExportRun:
    """Resume a run with its original period and file names, uploading only undelivered chunks."""
    run = ExportRun(warehouse.spark, root, run_id)
    run.attempt(warehouse, endpoint, now)
    return run
