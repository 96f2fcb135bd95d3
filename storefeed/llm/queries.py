"""Queries that run the corpus operators with production settings on the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.llm.archive_reader import locate_records, read_records, resolve_revisits
from storefeed.llm.archive_writer import write_packages
from storefeed.llm.corpus import select_document_texts, in_fold, read_table
from storefeed.llm.decontamination import flag_contaminated
from storefeed.llm.html_text import extract_text, learn_templates
from storefeed.llm.language_model import score_texts, train_language_model
from storefeed.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from storefeed.llm.near_duplicates import near_duplicate_groups
from storefeed.llm.packing import pack_examples
from storefeed.llm.passage_dedup import deduplicate_passages
from storefeed.llm.quality_classifier import classify_texts, train_classifier
from storefeed.llm.quality_rules import (
    evaluate_document_quality,
    build_language_profiles,
)
from storefeed.llm.sketches import SimilarityConfig
from storefeed.storage.scratch import materialize, create_temporary_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
QUALITY_THRESHOLD = 0.7


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a hidden Markov model trained on six of seven folds; the other is ``held_out``."""
    documents_df = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 7)
    scores_df = score_texts(
        documents_df, train_language_model(documents_df.filter(~is_held_out))
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it is close enough to a corpus language to be kept."""
    documents_df = read_table(spark, folder, "documents")
    return evaluate_document_quality(
        documents_df, build_language_profiles(documents_df)
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences and the CRC-32 of its token ids."""
    chunks_df = pack_examples(read_table(spark, folder, "documents"), tokenizer, END_ID)
    return chunks_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document overlaps a benchmark item."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group: its connected component at 80% four-word shingle similarity."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(width=4)
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Archive the pages, then summarize each page using only the written packages.

    A revisit record reports the payload size and digest read from its original response, whose page
    is ``refers_to``. Without ``archive_folder``, the packages only last until the application exits.
    """
    packages = write_packages(
        read_table(spark, folder, "pages"),
        archive_folder or create_temporary_folder(spark),
    )
    records_df = read_records(locate_records(packages)).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    summaries_df = materialize(
        records_df.select(
            "record_id", "record_type", "refers_to", "page_id", *payload_columns
        )
    )
    return resolve_revisits(summaries_df, "page_id", *payload_columns).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of shared lines dropped from each document and the SHA-256 of the remaining text."""
    texts_df = select_document_texts(read_table(spark, folder, "documents"))
    bitmaps_df = materialize(build_keep_bitmaps(texts_df))
    digests_df = apply_bitmaps(texts_df, bitmaps_df).select(
        "doc_id", F.sha2("text", 256).alias("kept_sha256")
    )
    return bitmaps_df.join(digests_df, "doc_id").select(
        "doc_id", "n_lines", "n_dropped", "kept_sha256", "keep_runs"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing its site's template boilerplate."""
    pages_df = read_table(spark, folder, "pages")
    return extract_text(pages_df, learn_templates(pages_df))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels that aren't ``held_out``."""
    documents_df = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 4)
    model = train_classifier(
        documents_df, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return classify_texts(documents_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and return each document with its removed spans."""
    return deduplicate_passages(read_table(spark, folder, "documents"))
