"""Synthetic text generators and edge case data for tests."""

import random

from pyspark.sql import functions as F

COMMON_WORDS = {
    "en": "the of and to in is that it".split(),
    "es": "de la que el en y los se".split(),
}
SYLLABLES = {
    "en": "th er an ing st ly ou wh ed sh".split(),
    "es": "ción ña do rr ll ez ja mi os ue".split(),
}

CLASHING_NAMES = """
    row count rank label score kept words tokens length position first high low lines seed at found host
    template payload digest original partition prompt keep_runs n_words component_id _row _rows""".split()


def generate_words(count, seed, lang="en"):
    """Generate random words: about a third are common words of the language, and the rest rarely repeat."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )
        for _ in range(count)
    ]


def generate_prose(count, seed, lang="en"):
    return " ".join(generate_words(count, seed, lang))


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


LONG_TEXT = "\n".join(generate_prose(100, f"long {line}") for line in range(600))
PLAIN_TEXT = generate_prose(80, "plain")

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f\n"),
    (4, "Ünï CODE \U0001f34e İ \x00 <|endoftext|> a\u0085b"),
    (5, LONG_TEXT),
    (6, "x" * 20_000),
    (7, PLAIN_TEXT),
    (7, PLAIN_TEXT),
    (-8, "a first text"),
    (-8, "a second text"),
    (None, generate_prose(60, "nameless")),
]

# Expected texts after dropping null IDs and deduplicating by doc_id.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}
