"""Intermediate results, persisted to shared storage to survive executor loss."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storefeed.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset, and gets a temporary one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storefeed-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, root: str | os.PathLike | None = None
) -> str:
    """Return the qualified output path: ``root`` if given, otherwise a unique path on shared storage."""
    return files.qualify_path(
        spark, root or f"{get_shared_folder(spark)}/storefeed-output-{uuid4().hex}"
    )


def create_temporary_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create a temporary folder on shared storage and return its path.

    The folder is deleted when the enclosing ``scratch_scope`` exits. If there is no scope, or if
    ``lasting`` is set, it is deleted on application exit.
    """
    folder = files.ManagedFolder(
        spark,
        files.qualify_path(spark, get_shared_folder(spark)),
        "storefeed-temporary",
    )
    if not lasting and (cleanup := _cleanup.get()):
        cleanup.callback(folder.remove)
    return folder.path


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back. See ``create_temporary_folder`` for cleanup."""
    folder = create_temporary_folder(df.sparkSession, lasting)
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's temporary tables on exit. Results must be written elsewhere before then."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
