"""Quality rules that compare a document's character and common-word distributions with its language's.

A language profile is two histograms learned from the corpus: the relative frequencies of six character
classes and of the most common short words. Symbol noise, all-caps text and keyword lists have a large
Jensen-Shannon distance from every profile. Only built-in Spark functions are used, and documents are
evaluated within their input partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, whitespace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefeed.llm.corpus import coalesce_to_empty, with_columns_evaluated_once
from storefeed.storage.scratch import materialize

# Character classes: non-uppercase letters, prose punctuation, uppercase letters and digits.
# Whitespace and all remaining symbols are the other two classes.
_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARER_CLASSES = {
    "punctuation": r""".,;:'"()?\-¿«»‘’“”„–—…、。，""",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
}


class LanguageProfile(NamedTuple):
    """A language's distributions over character classes and common ``words``, with a final bin for all other words."""

    language: str
    character_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    A document fails the base checks if it has fewer than ``min_words`` words (too few for a histogram)
    or more than ``max_repeat_percent`` of its words are in repeated trigrams. Otherwise it is rejected
    if its character distance from the profile exceeds ``character_distance``, or if its character and
    word distances both exceed ``joint_distance``. Short texts have more sampling noise, so each
    distance threshold is raised by ``chance / sqrt(n)``, where ``n`` is the character or word count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    character_distance: float = 0.3
    joint_distance: float = 0.135
    chance: float = 1.0


def build_language_profiles(
    documents: DataFrame,
    common_words: int = 16,
    max_word_length: int = 5,
    min_documents: int = 10,
    max_languages: int = 256,
) -> list[LanguageProfile]:
    """Build a profile for each ``lang`` value with at least ``min_documents`` texts.

    Rows with a null language or a null or empty text are excluded. Character frequencies are medians
    across documents, for robustness to outliers. Common words are the most frequent words of up to
    ``max_word_length`` letters, with ties broken alphabetically. ``max_languages`` bounds the model
    size: only the languages with the most documents get a profile.
    """
    texts_df = documents.select(
        F.col("lang").cast("string"), coalesce_to_empty("text")
    ).filter("lang IS NOT NULL AND text != ''")
    char_freqs_df = with_columns_evaluated_once(
        _with_character_counts(texts_df),
        shares=_normalize_counts(F.col("characters"), F.col("length")),
    )
    # Rounding limits each median's aggregation state to about a thousand distinct values.
    medians = [
        F.median(F.round(F.col("shares")[i], 3)) for i in range(len(_RARER_CLASSES) + 3)
    ]
    languages_df = char_freqs_df.groupBy("lang").agg(
        F.count("*").alias("documents"), F.array(*medians).alias("medians")
    )

    words_df = texts_df.select(
        "lang", F.explode(_words(_normalize_whitespace("text"))).alias("word")
    )
    counts_df = words_df.groupBy(
        "lang", F.when(F.length("word") <= max_word_length, F.col("word")).alias("word")
    ).count()
    # Aggregate in two steps so the regex only runs on distinct words.
    counts_df = counts_df.groupBy(
        "lang", F.when(F.col("word").rlike(r"^\p{L}+$"), F.col("word")).alias("word")
    )
    counts_df = materialize(counts_df.agg(F.sum("count").alias("count")))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = (
        counts_df.filter("word IS NOT NULL")
        .withColumn("place", rank)
        .filter(F.col("place") <= common_words)
    )
    common_df = top_words_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("word", "count"))).alias("common")
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))

    profiles_df = (
        languages_df.filter(F.col("documents") >= min_documents)
        .join(totals_df, "lang")
        .join(common_df, "lang", "left")
    )
    profiles = []
    for row in (
        profiles_df.orderBy(F.desc("documents"), "lang").limit(max_languages).collect()
    ):
        frequencies = dict(row.common or ())
        word_counts = [*frequencies.values(), row.total - sum(frequencies.values())]
        character_shares = tuple(
            median / (sum(row.medians) or 1) for median in row.medians
        )
        word_shares = tuple(count / row.total for count in word_counts)
        profiles.append(
            LanguageProfile(row.lang, character_shares, tuple(frequencies), word_shares)
        )
    return profiles


def evaluate_document_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag.

    Words are runs of characters other than ASCII whitespace. The metrics are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in repeated trigrams)
    and ``base_failed`` (see ``QualityThresholds``). A document that passes the base checks also gets
    its ``character_distance`` and ``word_distance`` to the nearest profile, named in ``language``,
    so a missing or wrong ``lang`` has no effect. If there are no profiles, it is kept.

    Every row is evaluated independently on its full text, even if its id is null or duplicated. A null
    text has no words and fails. Other columns are ignored, and empty input produces no rows.
    """
    return _with_quality_metrics(
        documents.select("doc_id", coalesce_to_empty("text")), profiles, thresholds
    ).select(
        "doc_id",
        *(
            F.col(name).cast("long")
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        "base_failed",
        "kept",
        *(
            F.col("nearest")[name].alias(name)
            for name in ("language", "character_distance", "word_distance")
        ),
    )


def filter_by_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_document_quality`` keeps, with all their columns, in a single pass."""
    df = documents.select(F.struct("*").alias("row"), coalesce_to_empty("text"))
    return (
        _with_quality_metrics(df, profiles, thresholds).filter("kept").select("row.*")
    )


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return F.sqrt(
        F.greatest(
            F.aggregate(terms, F.lit(0.0), lambda total, term: total + term), F.lit(0.0)
        )
    )


def _with_quality_metrics(
    df: DataFrame, profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
) -> DataFrame:
    n_words = F.col("n_words")
    df = with_columns_evaluated_once(
        _with_character_counts(df), words=_words(F.col("spaced"))
    ).withColumn("n_words", F.size("words"))
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    df = with_columns_evaluated_once(
        df,
        hashes=_hash_trigrams(F.col("words")),
        n_dup_lines=_evaluate_once(
            F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
            _count_duplicates,
        ),
        tally=_evaluate_once(
            F.filter("words", lambda word: word.isin(vocabulary)), _build_word_count_map
        ),
    )
    # The duplicate check and sort use codegen when outside a lambda. Only sort if a trigram repeats.
    df = df.withColumn(
        "in_order",
        F.when(_count_duplicates(F.col("hashes")) > 0, F.sort_array("hashes")),
    )
    n_repeat_words = _count_repeated_words(F.col("hashes"), F.col("in_order"))
    df = df.withColumn(
        "n_repeat_words", F.when(F.isnull("in_order"), 0).otherwise(n_repeat_words)
    )
    is_repetitive = 100 * F.col("n_repeat_words").cast(
        "long"
    ) > thresholds.max_repeat_percent * n_words.cast("long")
    df = df.withColumn(
        "base_failed", (n_words < max(thresholds.min_words, 1)) | is_repetitive
    )
    df = with_columns_evaluated_once(
        df, nearest=F.when(~F.col("base_failed"), _find_nearest_language(profiles))
    )
    char_distance = F.col("nearest.character_distance") - thresholds.chance / F.sqrt(
        "length"
    )
    word_distance = F.col("nearest.word_distance") - thresholds.chance / F.sqrt(n_words)
    is_outlier = (char_distance > thresholds.character_distance) | (
        F.least(char_distance, word_distance) > thresholds.joint_distance
    )
    return df.withColumns(
        {
            "word_chars": F.col("length") - F.col("characters")[0],
            "n_symbols": F.length(F.regexp_replace("symbols", r"[^#*$%&|<>]+", "")),
            "kept": F.when(F.col("nearest").isNull(), ~F.col("base_failed")).otherwise(
                ~is_outlier
            ),
        }
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def _normalize_whitespace(column_name: str) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return F.regexp_replace(column_name, "[\t-\r]", " ")


def _words(normalized_text: Column) -> Column:
    # Splitting on a single literal character bypasses the regex engine and is several times faster.
    return F.array_remove(F.split(normalized_text, " "), "")


def _with_character_counts(df: DataFrame) -> DataFrame:
    """Add ``spaced`` (whitespace-normalized text), ``length``, ``characters`` (counts by class) and ``symbols``."""
    # Strip most of the text with an explicit ASCII class first, which matches much faster than Unicode classes.
    remainder = F.regexp_replace("text", f"[{whitespace}{ascii_lowercase}]+", "")
    df = df.withColumns(
        {
            "length": F.length("text"),
            "spaced": _normalize_whitespace("text"),
            "rest": remainder,
        }
    )
    df = df.withColumn(
        "spaces",
        F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" "))),
    )
    for name, char_class in _RARER_CLASSES.items():
        df = df.withColumns(
            {
                name: F.length("rest"),
                "rest": F.regexp_replace("rest", f"[{char_class}]+", ""),
            }
        )
        df = df.withColumn(name, F.col(name) - F.length("rest"))
    df = df.withColumn("symbols", F.regexp_replace("rest", f"[{_LETTERS}]+", ""))
    other_counts = [*map(F.col, _RARER_CLASSES), F.length("symbols")]
    letter_count = F.col("length") - F.col("spaces") - sum(other_counts)
    return with_columns_evaluated_once(
        df, characters=F.array("spaces", letter_count, *other_counts)
    )


def _normalize_counts(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda count: count / total)


def _count_duplicates(items: Column) -> Column:
    """Count the items that duplicate an earlier one."""
    return F.size(items) - F.size(F.array_distinct(items))


def _hash_trigrams(words: Column) -> Column:
    """Hash every word trigram. Each word is hashed once, then bit-shifted according to its position in the trigram."""

    def build_trigram_hashes(hashes: Column) -> Column:
        def combine_hashes(first: Column, i: Column) -> Column:
            mixed = (
                F.shiftleft(first, 1)
                .bitwiseXOR(hashes[i + 1])
                .bitwiseXOR(F.shiftrightunsigned(hashes[i + 2], 1))
            )
            # The value is never null. Marking it non-nullable lets Spark sort the hashes as primitives.
            return F.coalesce(mixed, F.lit(0))

        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), combine_hashes
        )

    return _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), build_trigram_hashes
    )


def _count_repeated_words(hashes: Column, sorted_hashes: Column) -> Column:
    """Count the words covered by repeated trigrams, given the trigram hashes in text order and sorted.

    A word is not covered if all three trigrams containing it are unique. Those three then remain
    adjacent after the repeated trigrams are removed. Each end is padded with two sentinel trigrams.
    """

    def hash_spans(trigrams: Column) -> Column:
        span_starts = F.slice(trigrams, 1, F.size(trigrams) - 2)
        return F.transform(
            span_starts, lambda first, i: F.xxhash64(first, trigrams[i + 2])
        )

    duplicates = F.filter(
        F.slice(sorted_hashes, 2, F.size(sorted_hashes)),
        lambda value, i: value == sorted_hashes[i],
    )
    left_pad, right_pad = (
        F.array(*(F.xxhash64(F.lit(sentinel)) for sentinel in pair))
        for pair in ((1, 2), (3, 4))
    )
    padded = F.concat(left_pad, hashes, right_pad)
    intact_spans = F.array_intersect(
        _evaluate_once(F.array_except(padded, duplicates), hash_spans),
        _evaluate_once(padded, hash_spans),
    )
    return F.size(hashes) + 2 - F.size(intact_spans)


def _build_word_count_map(words: Column) -> Column:
    """Map each word to its count. Intended for arrays with few distinct words."""

    def build_entry(word: Column) -> Column:
        return F.struct(word, F.size(words) - F.size(F.array_remove(words, word)))

    return F.map_from_entries(F.transform(F.array_distinct(words), build_entry))


def _find_nearest_language(profiles: Sequence[LanguageProfile]) -> Column:
    """Return the language that minimizes the sum of character and word distances, with both distances."""
    fields = "language: string, character_shares: array<double>, words: array<string>, word_shares: array<double>"
    literals = [
        F.struct(F.lit(language), *(F.lit(list(values)) for values in arrays))
        for language, *arrays in profiles
    ]

    def append_other_count(counts: Column) -> Column:
        return F.array_append(
            counts,
            F.aggregate(
                counts, F.col("n_words"), lambda remaining, count: remaining - count
            ),
        )

    def compute_distances(profile: Column) -> Column:
        counts = F.transform(
            profile["words"],
            lambda word: F.coalesce(F.try_element_at("tally", word), F.lit(0)),
        )
        char_distance = jensen_shannon(
            _normalize_counts(F.col("characters"), F.col("length")),
            profile["character_shares"],
        )
        word_distance = jensen_shannon(
            _normalize_counts(
                _evaluate_once(counts, append_other_count), F.col("n_words")
            ),
            profile["word_shares"],
        )
        distances = char_distance.alias("character_distance"), word_distance.alias(
            "word_distance"
        )
        return F.struct(profile["language"].alias("language"), *distances)

    def add_sort_key(candidate: Column) -> Column:
        return F.struct(
            (candidate["character_distance"] + candidate["word_distance"]).alias("sum"),
            candidate.alias("found"),
        )

    candidates = F.transform(
        F.array(*literals).cast(f"array<struct<{fields}>>"), compute_distances
    )
    return F.array_min(F.transform(candidates, add_sort_key))["found"]
