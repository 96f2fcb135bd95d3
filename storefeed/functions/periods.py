"""Day keys and periods.

A day key is a date encoded as a yyyyMMdd integer. Its period is the first six characters of its
string representation, whether or not the key is a valid date.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefeed.settings import PERIOD_PATTERN, require_month

NO_PERIOD = "none"
MAX_INT32 = 2**31 - 1


def period_of(day_key: str = "day_key") -> Column:
    """Return the period of a day key, or null for a null key."""
    return F.substring(F.col(day_key).cast("string"), 1, 6)


def period_label(day_key: str = "day_key") -> Column:
    """Return the period of a day key, or 'none' for a null key."""
    return F.coalesce(period_of(day_key), F.lit(NO_PERIOD))


def month_label(day_key: str = "day_key") -> Column:
    """Return the period of a day key, or 'none' if the period is null or not a valid month."""
    return F.when(
        period_of(day_key).rlike(PERIOD_PATTERN), period_of(day_key)
    ).otherwise(NO_PERIOD)


def day_key_ranges(period: str) -> list[tuple[int, int]]:
    """Return the inclusive ranges of 32-bit integers prefixed by a yyyyMM period, one per digit count."""
    if require_month(period).startswith("0"):
        return []
    prefix = int(period)
    scales = (10**digits for digits in range(5))
    return [
        (prefix * scale, min((prefix + 1) * scale - 1, MAX_INT32))
        for scale in scales
        if prefix * scale <= MAX_INT32
    ]


def in_periods(periods: Iterable[str], day_key: str = "day_key") -> Column:
    """Check whether a day key falls in any of the periods.

    Range predicates on the raw key can be pushed down to Parquet and database scans, whereas
    a substring comparison would require a full scan.
    """
    key = F.col(day_key)
    predicates = [
        key.between(*bounds) for period in periods for bounds in day_key_ranges(period)
    ]
    return reduce(or_, predicates, F.lit(False))


def date_of(day_key: str = "day_key") -> Column:
    """Convert a day key to a date, returning null unless it is a valid eight-digit yyyyMMdd date."""
    year = F.expr(f"int({day_key} div 10000)")
    month = F.expr(f"int({day_key} div 100) % 100")
    day = F.col(day_key) % 100
    month_start = F.when(
        year.between(1000, 9999) & month.between(1, 12),
        F.make_date(year, month, F.lit(1)),
    )
    is_valid_day = (day >= 1) & (
        (day <= 28) | (day <= F.dayofmonth(F.last_day(month_start)))
    )
    return F.when(is_valid_day, F.date_add(month_start, day - 1))


def clock_reading(clock: datetime) -> Column:
    """Convert a datetime's wall-clock time to a ``timestamp_ntz`` literal, unaffected by time zone settings."""
    return F.lit(clock.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
