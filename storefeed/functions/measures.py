"""Exact decimal arithmetic. Decimals use HALF_UP rounding (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

AMOUNT_SCALE = 8
CASE_SCALE = 10
EXPORT_DECIMAL = DecimalType(18, 2)


def amount(name: str) -> Column:
    """Round a sales quantity or value to the scale used for aggregation."""
    return F.round(name, AMOUNT_SCALE)


def units_to_cases(units: Column, pack_factor: str = "pack_factor") -> Column:
    """Convert units to cases at scale 10, returning 0 if either input is null or the pack factor is 0."""
    # A dividend of scale 9 gives a quotient of scale 20. That is enough that rounding in the
    # division cannot affect the tenth decimal place for any 32-bit factor.
    quotient = F.try_divide(units.cast(DecimalType(24, 9)), F.col(pack_factor))
    return F.coalesce(F.round(quotient, CASE_SCALE), F.lit(0))


def units_to_full_cases(units: Column, pack_factor: str = "pack_factor") -> Column:
    """Convert units to full cases by integer division, matching a source with integer columns."""
    return or_zero(F.call_function("div", units, F.nullifzero(pack_factor)))


def multiply_exact(value: Column, count: Column, scale: int) -> Column:
    """Multiply a decimal of the given scale by a count without precision loss.

    Spark reduces the scale when a product could need more than 38 digits, so the operands are
    narrowed to 27 and 10 digits first.
    """
    product = value.cast(DecimalType(27, scale)) * count.cast(DecimalType(10, 0))
    return F.when(count == 1, value.cast(DecimalType(38, scale))).otherwise(product)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str, scale: int) -> Column:
    """Return the exact sum as a 38-digit decimal, or 0 if there are no non-null values."""
    return or_zero(F.sum(value)).cast(DecimalType(38, scale))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles to six decimal places, with a result that is independent of row order."""
    return (
        F.sum(F.rint(value * 1e6).cast("bigint").cast(DecimalType(20, 0))).cast(
            "double"
        )
        / 1e6
    )


def rounded_to(value: Column, target: DecimalType = EXPORT_DECIMAL) -> Column:
    """Round a decimal to a narrower type, returning null on overflow."""
    return value.try_cast(target)


def truncated_to(value: Column, target: DecimalType = EXPORT_DECIMAL) -> Column:
    """Truncate a decimal towards zero to a narrower type, returning null on overflow."""
    truncated = F.when(value < 0, F.ceil(value, target.scale)).otherwise(
        F.floor(value, target.scale)
    )
    return truncated.try_cast(target)


def cast_or_fail(name: str, target: DataType) -> Column:
    """Cast a numeric column, failing the job on overflow regardless of session settings."""
    overflow_error = F.raise_error(
        F.lit(f"column {name}: a value does not fit {target.simpleString()}")
    )
    return F.when(
        F.col(name).isNotNull(),
        F.coalesce(F.col(name).try_cast(target), overflow_error),
    )
