"""Shared helpers for corpus operators: table loading, ID deduplication and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.operators.joins import broadcast_if_small
from storefeed.storage.scratch import materialize


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``<corpus_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def coalesce_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Return exactly one row per ``key``.

    Rows with a null key are dropped, since no result could reference them. Among duplicates, the
    greatest row when ordered by the other columns is kept. Only duplicate rows are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys_df = (
        df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(key)
    )
    if duplicate_keys_df.isEmpty():
        return df
    duplicate_keys_df = broadcast_if_small(materialize(duplicate_keys_df))
    max_rows_df = (
        df.join(duplicate_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(F.max(F.struct("*")).alias("_row"))
    )
    return df.join(duplicate_keys_df, key, "left_anti").unionByName(
        materialize(max_rows_df.select("_row.*"))
    )


def select_document_texts(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and any extra columns, then apply ``deduplicate_by_id``."""
    return deduplicate_by_id(
        documents_df.select(
            F.col("doc_id").cast("long"), coalesce_to_empty("text"), *extra_cols
        ),
        "doc_id",
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its ID as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst would inline a regular column's expression into downstream filters and into lambdas,
    which evaluate it for every array element. It does not inline across a generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
        ),
    )
