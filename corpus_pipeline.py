"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the columns in
``DOCUMENT_COLUMNS``; other columns are dropped. Every stage drops rows with a null ``doc_id`` and
deduplicates by ``doc_id``, keeping the greatest row. Any other column may be null. Null text is
treated as empty, text is never truncated on read, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.llm.corpus import deduplicate_by_id, read_table
from storefeed.llm.decontamination import drop_contaminated
from storefeed.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from storefeed.llm.near_duplicates import near_duplicate_groups
from storefeed.llm.packing import pack_examples
from storefeed.llm.quality_rules import filter_by_quality, build_language_profiles
from storefeed.llm.queries import END_ID, TOKENIZER
from storefeed.operators.joins import broadcast_if_small
from storefeed.storage.scratch import materialize, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _select_unique_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS), "doc_id")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or match none of the corpus's language profiles."""
    documents = _select_unique_documents(docs)
    return filter_by_quality(documents, build_language_profiles(documents))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last of those documents.

    Every document is retained, and ``n_chars`` is recomputed.
    """
    documents = _select_unique_documents(docs)
    return apply_bitmaps(documents, build_keep_bitmaps(documents)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id per group."""
    documents = _select_unique_documents(docs)
    duplicate_ids = near_duplicate_groups(documents).filter("NOT kept").select("doc_id")
    return documents.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item of the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(
        _select_unique_documents(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each with a checksum and a position in a 4,096-token sequence."""
    return pack_examples(docs, TOKENIZER, END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
    return docs
