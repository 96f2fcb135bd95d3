"""Tests for typed, chunked exports and export file validation."""

import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storefeed.exports import sql
from storefeed.exports.chunks import ChunkStore
from storefeed.session import session_setting
from tests.building import days
from tests.comparing import to_local_path, values

CLOCK = datetime(2024, 3, 31, 23, 30)


def read_export_files(export):
    """Return (manifest row, Arrow table) pairs, reading each file as a non-Spark consumer would."""
    manifest = (
        export.manifest().orderBy("periodo", "recipient", "chunk_number").collect()
    )
    return [
        (entry, pq.ParquetFile(to_local_path(entry.path)).read()) for entry in manifest
    ]


def test_export_with_row_number_gaps_is_not_published(spark, root):
    df = spark.range(1, 20, step=2).toDF("RowNum")
    store = ChunkStore(spark, root, "things", "thing", df.schema, period="all")
    with pytest.raises(Exception, match="gaps or repeats"):
        store.export(df, chunk_size=4)
    assert store.current().manifest().isEmpty()


def test_split_by_many_recipients_writes_complete_chunks_and_preserves_parquet_types(
    spark, root
):
    column_exprs = (
        "id % 100 AS partner",
        "id div 100 + 1 AS RowNum",
        "CAST(id / 4 AS decimal(18,2)) AS amount",
    )
    df = spark.range(300).selectExpr(
        "'202403' AS Periodo", "DATE '2024-03-05' AS day", *column_exprs
    )
    split_store, unsplit_store = (
        ChunkStore(spark, root, tipo, "venta", df.schema) for tipo in ("split", "whole")
    )
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        export = split_store.export(df, chunk_size=2, split_by="partner")
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - prior_job_ids
    ]
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= max(
        8, 4 * spark.sparkContext.defaultParallelism
    )

    assert values(export.rows(), *df.columns) == values(df)
    assert (
        values(export.manifest(), "chunk_number", "row_count")
        == [(1, 2)] * 100 + [(2, 1)] * 100
    )
    paths = [
        to_local_path(values(result.manifest(), "path")[0])
        for result in (export, unsplit_store.export(df.filter("partner = 0"), 2))
    ]
    split_schema, unsplit_schema = (
        [
            (c.name, c.physical_type, str(c.logical_type))
            for c in pq.ParquetFile(p).schema
        ]
        for p in paths
    )
    assert split_schema == unsplit_schema
