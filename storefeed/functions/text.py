"""Helpers for matching and cleaning strings, and for referencing columns with arbitrary names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(_quote_identifier(name))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def remove_chars(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    return F.translate(text, characters, "")


def normalize_name(name: str) -> Column:
    """Normalize a supplier or group name for matching by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(name))


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns. Spark's hash skips nulls, so a null flag is added per column."""
    quoted_columns = [_quote_identifier(name) for name in columns]
    null_flags = [f"{identifier} IS NULL" for identifier in quoted_columns]
    return F.expr(f"xxhash64({seed}, {', '.join(quoted_columns + null_flags)})")
