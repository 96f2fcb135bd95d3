"""Detect benchmark items in training documents, allowing for token substitutions.

A spaced seed hashes the tokens at the 1 positions of a fixed mask and ignores those at the 0
positions (Ma, Tromp and Li, 2002). The masks are chosen so that every overlap within the tolerance
produces at least one matching seed (Kucherov, Noé and Roytberg, 2005). Documents and items are
joined on seed, and each hit is verified against the surrounding tokens. Only built-in Spark
functions are used; texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefeed.llm.corpus import (
    select_document_texts,
    coalesce_to_empty,
    with_columns_evaluated_once,
)
from storefeed.operators.joins import broadcast_if_small
from storefeed.storage.scratch import materialize

# The prefilter bitmap has at most 2**20 64-bit slots (16 MB including slot IDs), regardless of benchmark size.
_SLOT_BITS = 20


def _set_bit_positions(mask: str) -> list[int]:
    return [i for i, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and overlap criteria: ``window`` aligned tokens with at most ``substitutions`` mismatches.

    Raises ``ValueError`` if the masks could miss such an overlap.
    """

    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has at most 32 tokens, and more tokens than substitutions"
            )
        if not self.masks or any(
            mask.strip("0") != mask or not 0 < len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "each mask must begin and end with 1 and fit in the window"
            )
        mask_placements = [
            {shift + i for i in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                positions.isdisjoint(substituted_positions)
                for positions in mask_placements
            ):
                raise ValueError(
                    f"the masks miss an overlap whose tokens {substituted_positions} are substituted"
                )

    @property
    def shortest(self) -> int:
        """Minimum number of tokens needed to produce a seed."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed in its window."""
        return self.window - self.shortest


def find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping document, benchmark item and alignment.

    Tokens are lowercased runs of letters, marks and digits, indexed from 0. Each row has ``doc_id``,
    ``item_id``, ``first_token`` and ``last_token`` (the document's outermost matching positions in
    any verified window), and ``item_token`` (the item position aligned with ``first_token``).

    Positions outside either text count as substitutions. An item too short to fill a window under
    that rule must match in full, and an item shorter than every mask is never detected.
    """
    return _compute_overlap_spans(
        documents_df.select(F.col("doc_id").cast("long"), coalesce_to_empty("text")),
        benchmark_df,
        seeds,
    )


def flag_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each document's ``doc_id``, a ``contaminated`` flag and overlap statistics.

    ``n_items`` is the number of items matched by ``find_overlaps``, and ``overlap_tokens`` is the
    length of the longest overlap. ``item_id`` is that overlap's item, with ties going to the largest ID.

    Null and empty texts on either side never match, and texts are never truncated. Items that
    share an ID, including null, count as one. Null and duplicate document IDs are handled by
    ``deduplicate_by_id``. Other columns are ignored. An empty benchmark flags nothing.
    """
    texts_df = select_document_texts(documents_df)
    overlap_length = (F.col("last_token") - F.col("first_token") + 1).cast("long")
    item_overlaps_df = (
        _compute_overlap_spans(texts_df, benchmark_df, seeds)
        .groupBy("doc_id", "item_id")
        .agg(F.max(overlap_length).alias("length"))
    )
    overlap_stats_df = item_overlaps_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max(F.struct("length", "item_id")).alias("longest"),
    )
    return (
        texts_df.select("doc_id")
        .join(overlap_stats_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("longest.length", F.lit(0)).alias("overlap_tokens"),
            F.col("longest.item_id").alias("item_id"),
        )
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows whose ID has a benchmark overlap, preserving all columns. Null IDs count as one ID."""
    contaminated_ids_df = (
        find_overlaps(documents_df, benchmark_df, seeds)
        .select(F.col("doc_id").alias("found"))
        .distinct()
    )
    packed_df = documents_df.select("doc_id", F.struct("*").alias("row"))
    return packed_df.join(
        broadcast_if_small(contaminated_ids_df),
        F.col("doc_id").eqNullSafe(F.col("found")),
        "left_anti",
    ).select("row.*")


def _compute_overlap_spans(
    texts_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    context_tokens = F.slice("tokens", F.col("at") + 1, seeds.lead + seeds.window)
    item_seeds_df = _explode_seeds(
        benchmark_df.select("item_id", coalesce_to_empty("text")).distinct(), seeds
    ).select(
        "seed",
        "item_id",
        F.col("at").alias("item_at"),
        context_tokens.alias("item_around"),
        F.least("n_tokens", F.lit(seeds.window - seeds.substitutions)).alias("needed"),
    )
    item_seeds_df = materialize(item_seeds_df)
    candidates_df = _prefilter_by_seed(
        _explode_seeds(texts_df, seeds), item_seeds_df
    ).select("seed", "doc_id", "at", context_tokens.alias("around"))
    hits_df = candidates_df.join(broadcast_if_small(item_seeds_df), "seed")

    # Bit i is set if the document and item match at the i-th context token.
    token_matches = [
        F.col("around")[i] == F.col("item_around")[i]
        for i in range(seeds.lead + seeds.window)
    ]
    match_bitmask = sum(
        F.when(is_match, 1 << i).otherwise(0).cast("long")
        for i, is_match in enumerate(token_matches)
    )
    hits_df = with_columns_evaluated_once(hits_df, agreed=match_bitmask)
    window_bitmasks = [
        F.col("agreed").bitwiseAND((1 << seeds.window) - 1 << shift)
        for shift in range(seeds.lead + 1)
    ]
    verified_df = hits_df.withColumn(
        "bits", F.explode(F.array(*window_bitmasks))
    ).filter(F.bit_count("bits") >= F.col("needed"))
    context_start = F.col("at") - seeds.lead
    bits = F.col("bits")
    spans_df = verified_df.groupBy(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")
    ).agg(
        F.min(context_start + F.bit_count(bits.bitwiseXOR(bits - 1)) - 1).alias(
            "first_token"
        ),
        F.max(context_start + F.length(F.bin(bits)) - 1).alias("last_token"),
    )
    return spans_df.withColumn(
        "item_token", F.col("first_token") - F.col("shift")
    ).drop("shift")


def _explode_seeds(texts_df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per mask and position ``at``, with its ``seed`` and the text's hashed ``tokens``.

    The token array is padded with nulls so that a window can extend past either end.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^a-z\p{L}\p{M}\p{N}]+"), "")
    left_pad, right_pad = (
        F.array_repeat(F.lit(None).cast("long"), size)
        for size in (seeds.lead, seeds.window)
    )
    tokens_df = with_columns_evaluated_once(
        texts_df,
        tokens=F.concat(
            left_pad, F.transform(words, lambda word: F.xxhash64(word)), right_pad
        ),
    )
    tokens_df = tokens_df.drop("text").withColumn(
        "n_tokens", F.size("tokens") - seeds.lead - seeds.window
    )
    last_position = F.col("n_tokens") - seeds.shortest
    positions_df = tokens_df.withColumn(
        "at", F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position)))
    )

    def hash_seed(mask: str) -> Column:
        seed_tokens = [
            F.col("tokens")[F.col("at") + (seeds.lead + i)]
            for i in _set_bit_positions(mask)
        ]
        return F.xxhash64(F.lit(int(mask, 2)), *seed_tokens)

    return positions_df.withColumn(
        "seed", F.explode(F.array(*map(hash_seed, seeds.masks)))
    )


def _prefilter_by_seed(doc_seeds_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Keep rows whose seed may match an item, reducing the shuffle if the benchmark is too large to broadcast."""
    slot = F.shiftrightunsigned("seed", 64 - _SLOT_BITS).alias("slot")
    seed_bit = F.expr("shiftleft(1L, int(seed & 63))")
    bitmap_df = item_seeds_df.groupBy(slot).agg(F.bit_or(seed_bit).alias("taken"))
    return (
        doc_seeds_df.select("*", slot)
        .join(F.broadcast(bitmap_df), "slot")
        .filter(F.col("taken").bitwiseAND(seed_bit) != 0)
    )
