"""String parsers for source types that have no Spark equivalent.

Parsers return null for malformed input and never raise. Input is validated with a regex before
casting, so results don't depend on the session time zone, ANSI mode or parser policy.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefeed.functions.text import is_full_match, remove_chars

_HEX = "[0-9a-fA-F]"
_HYPHENATED_UUID = f"{_HEX}{{8}}(?:-{_HEX}{{4}}){{3}}-{_HEX}{{12}}"
_UUID = rf"{_HYPHENATED_UUID}|\{{{_HYPHENATED_UUID}\}}|{_HEX}{{32}}"

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_DAY_FIRST_DATE = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = f"{_MINUTE}:[0-5][0-9]"
_FRACTION = r"(?:\.[0-9]{1,7})?"
_OFFSET = "(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))"


def is_uuid(text: Column) -> Column:
    """Check whether the text is a UUID: 8-4-4-4-12 hex digits (optionally in braces) or 32 unhyphenated ones."""
    return is_full_match(F.trim(text), _UUID)


def _extract_uuid_hex(text: Column) -> Column:
    return F.when(
        is_uuid(text), F.translate(remove_chars(text, " {}-"), "ABCDEF", "abcdef")
    )


def uuid_text(text: Column) -> Column:
    """Normalize a UUID to its canonical lowercase 8-4-4-4-12 form."""
    return F.regexp_replace(
        _extract_uuid_hex(text), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def uuid_bytes(text: Column) -> Column:
    """Convert a UUID string to 16 bytes in big-endian order."""
    return F.unhex(_extract_uuid_hex(text))


def _to_year_first_date(text: Column) -> Column:
    return F.regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")


def day_first_date(text: Column) -> Column:
    """Parse a d/M/yyyy date, with or without zero padding."""
    return F.when(
        is_full_match(text, _DAY_FIRST_DATE), _to_year_first_date(text).try_cast("date")
    )


def lenient_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd or d/M/yyyy date with an optional HH:mm:ss as ``timestamp_ntz``."""
    text = F.trim(text)
    pattern = f"{_ISO_DATE}(?:[ T]{_SECOND})?|{_DAY_FIRST_DATE}(?: {_SECOND})?"
    return F.when(
        is_full_match(text, pattern),
        _to_year_first_date(text).try_cast("timestamp_ntz"),
    )


def _parse_fixed_width_int(text: Column, start: int, length: int) -> Column:
    """Parse a fixed-width integer field, right-padding with zeros if the text ends early."""
    return F.rpad(F.substring(text, start, length), length, "0").try_cast("bigint")


def micros_of_day(text: Column) -> Column:
    """Parse HH:mm[:ss[.fffffff]] as microseconds since midnight, truncating any seventh fractional digit."""
    text = F.trim(text)
    seconds = (
        _parse_fixed_width_int(text, 1, 2) * 3600
        + _parse_fixed_width_int(text, 4, 2) * 60
        + _parse_fixed_width_int(text, 7, 2)
    )
    micros = seconds * 1_000_000 + _parse_fixed_width_int(text, 10, 6)
    return F.when(is_full_match(text, f"{_MINUTE}|{_SECOND}{_FRACTION}"), micros)


class OffsetTimestamp(NamedTuple):
    """A parsed timestamp with a UTC offset: wall-clock time 10:00 at -05:00 is the instant 15:00 UTC."""

    instant: Column
    wall_clock: Column
    offset_minutes: Column


def parse_offset_timestamp(text: Column) -> OffsetTimestamp:
    """Parse an ISO timestamp that ends in 'Z' or a signed HH:mm offset, truncating to milliseconds."""
    text = F.trim(text)
    is_well_formed = is_full_match(
        text, f"{_ISO_DATE}[ T]{_SECOND}{_FRACTION} ?{_OFFSET}"
    )
    truncated_text = F.regexp_extract(text, r"^.{19}(?:\.[0-9]{1,3})?", 0)
    wall_clock = F.when(is_well_formed, truncated_text.try_cast("timestamp_ntz"))
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    signed_minutes = sign * (
        _parse_fixed_width_int(text, -5, 2) * 60 + _parse_fixed_width_int(text, -2, 2)
    )
    offset_minutes = (
        F.when(wall_clock.isNull(), None)
        .when(text.endswith("Z"), 0)
        .otherwise(signed_minutes)
    )
    instant = F.timestamp_millis(
        F.unix_millis(interpret_as_utc(wall_clock)) - offset_minutes * 60_000
    )
    return OffsetTimestamp(instant, wall_clock, offset_minutes.cast("int"))


def interpret_as_utc(wall_clock: Column) -> Column:
    """Convert a wall-clock timestamp to ``timestamp_ltz``, interpreting it as UTC."""
    return F.concat(wall_clock.cast("string"), F.lit("Z")).try_cast("timestamp_ltz")


def conversion_status(source: Column, converted: Column) -> Column:
    """Return 'missing' for a null source, 'invalid' for a failed conversion and 'valid' otherwise."""
    return (
        F.when(source.isNull(), "missing")
        .when(converted.isNull(), "invalid")
        .otherwise("valid")
    )
