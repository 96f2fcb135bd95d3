"""Pure-Python reference implementations of the operators, used to verify their results."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log10
from string import ascii_lowercase, ascii_uppercase

WHITE_SPACE = " \t\n\v\f\r"


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text):
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def sliding_windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def compute_text_metrics(text):
    """Return a text's quality metrics, followed by whether it fails the quality check.

    The metrics count words, characters in words, symbols, duplicate lines and words in repeated trigrams.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 2 * repeated_word_count > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def unigram_scores(texts, training_texts):
    """Map each ID to its token, in-vocabulary and training token counts and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*words(ascii_lower(text)), None]
    )
    total, scores = counts.total(), {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*words(ascii_lower(text)), None]]
        score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        scores[doc_id] = (
            len(frequencies),
            sum(count > 0 for count in frequencies),
            total,
            score,
        )
    return scores


def remove_shared_lines(texts, min_length=40, min_documents=5):
    """Map each ID to the lines that remain after cross-document line deduplication."""
    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id in lines:
        for line in lines[doc_id]:
            doc_ids_by_line[ascii_lower(line).strip(WHITE_SPACE)].add(doc_id)

    def should_keep(doc_id, key):
        return (
            len(key) < min_length
            or len(doc_ids_by_line[key]) < min_documents
            or doc_id == max(doc_ids_by_line[key])
        )

    return {
        i: [
            line
            for line in lines[i]
            if should_keep(i, ascii_lower(line).strip(WHITE_SPACE))
        ]
        for i in lines
    }


def find_similar_groups(texts, shingle_size, threshold_percent=80):
    """Group documents into connected components by the Jaccard similarity of their shingles.

    Return sorted rows of document ID, distinct shingle count and the smallest ID in the component.
    """
    shingles = {}
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words(ascii_lower(text))
        shingles[doc_id] = (
            set(sliding_windows(tokens, min(shingle_size, len(tokens))))
            if tokens
            else set()
        )
        for shingle in shingles[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), shared_count in Counter(
        pair for ids in doc_ids_by_shingle.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * shared_count
            >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - shared_count)
            and b not in groups[a]
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts
    )


def overlaps(text, item, window_size=13, max_substitutions=2, min_tokens=7):
    """Return whether any aligned window of a text and a benchmark item has enough matching tokens."""
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    min_matches = min(len(item_tokens), window_size - max_substitutions)
    for offset in (
        range(-len(item_tokens), len(doc_tokens))
        if len(item_tokens) >= min_tokens
        else ()
    ):
        match_positions = [
            i
            for i, token in enumerate(item_tokens)
            if 0 <= i + offset < len(doc_tokens) and doc_tokens[i + offset] == token
        ]
        if any(
            last - first < window_size
            for first, last in zip(match_positions, match_positions[min_matches - 1 :])
        ):
            return True
    return False
