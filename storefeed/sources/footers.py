"""Per-file Parquet schema validation. Spark would otherwise read a missing column as null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storefeed.sources.schemas import SchemaError
from storefeed.storage.task_files import Record, map_files, read_parquet_schema


def check_footers(
    files_df: DataFrame, get_schema_errors: Callable[[StructType], str]
) -> None:
    """Raise ``SchemaError``, naming one file, if any ``path`` has an unreadable or invalid schema."""

    def validate_footer(file: Record) -> Record:
        try:
            return {
                **file,
                "faults": get_schema_errors(read_parquet_schema(file["path"])),
            }
        except (ValueError, TypeError) as error:
            return {**file, "faults": f"no readable schema ({error})"}

    results_df = map_files(
        files_df.select("path"), validate_footer, "path string, faults string"
    )
    count, example = (
        results_df.filter("faults != ''")
        .agg(F.count("*"), F.min(F.struct("path", "faults")))
        .first()
    )
    if count:
        raise SchemaError(
            f"{count} file(s) can't be used, such as {example.path}: {example.faults}"
        )
