"""Validation of shared job settings, and defaults for the built-in queries."""

from __future__ import annotations

import re
from datetime import datetime

AUTO = "auto"
PERIOD_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"

# Fixed defaults keep queries deterministic when they are called without settings.
DEFAULT_PERIOD = "202403"
DEFAULT_CHUNK_SIZE = 2500
HISTORY_CHUNK_SIZE = 5000


def resolve_period(setting: str, now: datetime | None = None) -> str:
    """Resolve a period setting to a yyyyMM month; 'auto' is the current month in local time."""
    return (
        (now or datetime.now()).strftime("%Y%m")
        if setting == AUTO
        else require_month(setting)
    )


def require_month(period: str) -> str:
    """Return ``period`` if it is a valid yyyyMM month; otherwise raise ``ValueError``."""
    if not isinstance(period, str) or not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(f"period must be a month written as yyyyMM, not {period!r}")
    return period


def require_at_least(name: str, value: int, minimum: int) -> int:
    """Return ``value`` if it is an integer of at least ``minimum``; otherwise raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )
    return value
