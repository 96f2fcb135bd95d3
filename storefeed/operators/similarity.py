"""Exact similarity join for strings within edit distance 2, using blocking to avoid a cross join.

Each known string is split into ``NUM_SEGMENTS`` even segments. Two edits affect at most two of them,
so a matching string retains the substrings before, between and after those two, each shifted by at
most one position per edit. The blocking key is a hash of these three substrings. It covers three
quarters of the string, and the number of keys per string is independent of its length.

Blocks that are still oversized, as happens with numbered names, are refined by splitting the two
excluded segments in the same way until no oversized block remains. Refinement never drops a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefeed.operators.joins import union_all
from storefeed.storage.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 8
# Refinement expands each query key into about 250 keys, so it pays off for blocks above roughly twice that size.
MAX_TEXTS_PER_KEY = 500


def find_similar_pairs(
    query_df: DataFrame, known_df: DataFrame, texts_per_key: int = MAX_TEXTS_PER_KEY
) -> DataFrame:
    """Return all distinct (``query``, ``known``) pairs within two edits, with their ``distance``.

    Each input must have a single string column. An edit inserts, deletes or replaces one code point.
    """
    distance = F.levenshtein("query", "known", MAX_EDITS)
    pairs = find_candidate_pairs(query_df, known_df, texts_per_key).withColumn(
        "distance", distance
    )
    return pairs.filter("distance >= 0").distinct()


def find_candidate_pairs(
    query_df: DataFrame, known_df: DataFrame, texts_per_key: int = MAX_TEXTS_PER_KEY
) -> DataFrame:
    """Return candidate pairs, once per shared blocking key. Includes every pair within two edits."""
    query_keys, known_keys = (
        df.toDF("text")
        .dropna()
        .distinct()
        .selectExpr("text", "text AS rest", "0L AS key")
        for df in (query_df, known_df)
    )
    candidates = []
    while True:
        query_keys, known_keys = _refine_blocking_keys(
            query_keys, changes=[-1, 0, 1]
        ), _refine_blocking_keys(known_keys, changes=[0])
        splittable = known_keys.filter(F.length("rest") > MAX_EDITS)
        hot_keys = materialize(
            splittable.groupBy("key").count().filter(F.col("count") > texts_per_key)
        )
        final_keys = known_keys.join(hot_keys, "key", "left_anti").selectExpr(
            "key", "text AS known"
        )
        # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
        candidates.append(
            query_keys.selectExpr("key", "text AS query").join(
                final_keys.hint("merge"), "key"
            )
        )
        if hot_keys.isEmpty():
            return union_all(candidates).drop("key")
        query_keys, known_keys = (
            materialize(df.join(hot_keys, "key", "left_semi").distinct())
            for df in (query_keys, known_keys)
        )


def _refine_blocking_keys(df: DataFrame, changes: list[int]) -> DataFrame:
    """Hash all but two segments of ``rest`` into ``key``. The excluded segments become the new ``rest``.

    Emits one row per segment pair and combination of length ``changes`` to those segments.
    """
    first = F.col("first")
    second = F.col("second")
    shift = F.col("first_change")
    combinations = (
        df.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(NUM_SEGMENTS - 2))))
        .withColumn("second", F.explode(F.sequence(first + 1, F.lit(NUM_SEGMENTS - 1))))
        .withColumn("first_change", F.explode(F.lit(changes)))
        .withColumn("second_change", F.explode(F.lit(changes)))
    )
    length_delta = shift + F.col("second_change")
    known_length = F.length("rest") - length_delta

    def segment_start(segment: Column) -> Column:
        return F.call_function("div", known_length * segment, F.lit(NUM_SEGMENTS)).cast(
            "int"
        )

    def substring(start: Column, end: Column) -> Column:
        return F.substring("rest", start + 1, end - start)

    first_start = segment_start(first)
    second_end = segment_start(second + 1) + length_delta
    first_end = segment_start(first + 1) + shift
    second_start = segment_start(second) + shift
    key_parts = [
        substring(F.lit(0), first_start),
        substring(first_end, second_start),
        substring(second_end, F.length("rest")),
    ]
    # Treat adjacent segments as a single span, regardless of where the edits fall within it.
    excluded = F.when(
        first_end == second_start, substring(first_start, second_end)
    ).otherwise(
        F.concat(substring(first_start, first_end), substring(second_start, second_end))
    )
    key = F.xxhash64("key", known_length, first, second, *key_parts)
    return combinations.select("text", excluded.alias("rest"), key.alias("key"))
