"""Reconcile copied chunk files against the source export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.exports.chunks import Export
from storefeed.exports.drop_folder import DropFolder
from storefeed.functions.text import fingerprint
from storefeed.operators.joins import union_all
from storefeed.operators.ordering import ROW_NUMBER
from storefeed.storage.scratch import materialize
from storefeed.storage.tables import VersionedTable


def check_copy(
    export: Export, folder: DropFolder, root: str, run_at: datetime | None = None
) -> DataFrame:
    """Count the copy's missing, duplicated and altered rows for each chunk of a period's export.

    ``run_at`` limits the check to files with that timestamp. Every mismatched row number is written to
    ``<root>/<tipo>_faults``, including those that the export doesn't have in that chunk. Rows are
    compared by a 64-bit fingerprint of all columns, so only three numbers per row are shuffled.
    """
    row_hash = fingerprint(folder.dataset.file_schema().names)
    keys = ["chunk_number", ROW_NUMBER]
    expected_df = export.rows().select(*keys, row_hash.alias("wanted"))
    combined_df = union_all(
        [
            expected_df,
            folder.read(run_at, run_at).select(*keys, row_hash.alias("found")),
        ]
    )
    expected_hash = F.max("wanted")
    copy_count = F.count("found")
    is_altered = (F.min("found") != expected_hash) | (F.max("found") != expected_hash)
    comparison_df = materialize(
        combined_df.groupBy(*keys).agg(
            expected_hash.isNotNull().alias("expected"),
            copy_count.alias("copies"),
            is_altered.eqNullSafe(True).alias("altered"),
        )
    )
    mismatches_df = comparison_df.filter("NOT expected OR copies != 1 OR altered")
    VersionedTable(folder.spark, f"{root}/{folder.dataset.tipo}_faults").replace(
        mismatches_df
    )
    return (
        comparison_df.groupBy("chunk_number")
        .agg(
            F.count_if("expected").alias("expected_rows"),
            F.sum("copies").alias("found_rows"),
            F.count_if(F.col("copies") == 0).alias("missing_rows"),
            F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("surplus_rows"),
            F.count_if("altered").alias("altered_rows"),
        )
        .filter(F.col("expected_rows") > 0)
        .withColumn("intact", F.expr("missing_rows + surplus_rows + altered_rows = 0"))
    )
