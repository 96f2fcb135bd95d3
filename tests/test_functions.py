"""Tests for settings, periods, decimal arithmetic and string parsing."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storefeed.functions import conversions as convert
from storefeed.functions.measures import (
    units_to_cases,
    units_to_full_cases,
    rounded_to,
    deterministic_sum,
    multiply_exact,
    truncated_to,
)
from storefeed.functions.periods import MAX_INT32, date_of, day_key_ranges
from storefeed.functions.text import fingerprint
from storefeed.session import session_setting
from storefeed.settings import require_at_least, resolve_period

UUID = "0a1b2c3d-4e5f-6071-8293-a4b5c6d7e8f9"


def assert_maps(spark, column_fn, expected, input_type="string"):
    """Assert that a column function maps each key to its value, with and without ANSI mode."""
    df = spark.createDataFrame([(value,) for value in expected], f"value {input_type}")
    for ansi_enabled in ("true", "false"):
        with session_setting(spark, "spark.sql.ansi.enabled", ansi_enabled):
            assert (
                dict(df.select("value", column_fn(F.col("value"))).collect())
                == expected
            )


def test_auto_period_resolves_to_month_of_given_time():
    assert resolve_period("auto", datetime(2024, 3, 31, 23, 59)) == "202403"
    assert resolve_period("202312", datetime(2024, 3, 31)) == "202312"


@pytest.mark.parametrize(
    "period",
    ["", "AUTO", "2024", "202413", "202400", "202403\n", "２０２４03", None, 202403],
)
def test_malformed_periods_are_rejected(period):
    with pytest.raises(ValueError, match="period"):
        resolve_period(period)


@pytest.mark.parametrize("size", [0, -1, 2.5, "3", True, None])
def test_sizes_must_be_positive_integers(size):
    with pytest.raises(ValueError, match="chunk size"):
        require_at_least("chunk size", size, 1)


@settings(database=None)
@given(
    st.integers(0, 9999), st.integers(1, 12), st.integers(0, 4), st.integers(-2, 10_001)
)
def test_day_key_ranges_are_equivalent_to_period_prefix_match(
    year, month, suffix_digits, offset
):
    period = f"{year:04d}{month:02d}"
    key = min(int(period) * 10**suffix_digits + offset, MAX_INT32)
    assert any(low <= key <= high for low, high in day_key_ranges(period)) == str(
        key
    ).startswith(period)


def test_date_of_parses_only_valid_yyyymmdd_keys(spark):
    valid = {
        20240229: date(2024, 2, 29),
        10000101: date(1000, 1, 1),
        99991231: date(9999, 12, 31),
    }
    invalid = [
        None,
        0,
        -20240301,
        2024031,
        19000229,
        20240431,
        20240300,
        20241301,
        120240301,
    ]
    assert_maps(
        spark, lambda _: date_of("value"), valid | dict.fromkeys(invalid), "int"
    )


def test_units_to_cases_rounds_once_and_returns_zero_when_undefined(spark):
    # 1 / 20000000001 is just below the rounding midpoint at scale 10.
    inputs = [
        ("10", 4),
        ("-2", 3),
        ("5", 0),
        ("5", None),
        (None, 3),
        ("0.1", 2_000_000_001),
    ]
    df = spark.createDataFrame(inputs, "units string, pack_factor int")
    units = F.col("units").cast("decimal(18,4)")
    fractional_cases, full_cases = zip(
        *df.select(units_to_cases(units), units_to_full_cases(units)).collect()
    )
    assert fractional_cases == (Decimal("2.5"), Decimal("-0.6666666667"), 0, 0, 0, 0)
    assert full_cases == (2, 0, 0, 0, 0, 0)


def test_multiply_exact_preserves_decimal_scale(spark):
    value = F.lit("12345678901234.0000000001").cast("decimal(38,10)")
    (product,) = (
        spark.range(3, 4).select(multiply_exact(value, F.col("id"), scale=10)).first()
    )
    assert product == Decimal("37037036703702.0000000003")


def test_deterministic_sum_is_independent_of_row_order(spark):
    df = spark.range(1, 2000).select((1e6 / F.col("id")).alias("value"))
    sums = {
        df.repartition(num_partitions).agg(deterministic_sum(F.col("value"))).first()[0]
        for num_partitions in (1, 7)
    }
    assert len(sums) == 1


def test_decimal_narrowing_rounds_or_truncates_and_returns_null_on_overflow(spark):
    inputs = [
        Decimal(text) for text in ("2.345", "-2.345", "9999999999999999.995", "1e17")
    ]
    rounded = [Decimal("2.35"), Decimal("-2.35"), None, None]
    truncated = [
        Decimal("2.34"),
        Decimal("-2.34"),
        Decimal("9999999999999999.99"),
        None,
    ]
    assert_maps(spark, rounded_to, dict(zip(inputs, rounded)), "decimal(28,8)")
    assert_maps(spark, truncated_to, dict(zip(inputs, truncated)), "decimal(28,8)")


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("x", None), (None, "x"), ("x", ""), ("", "x")], "`a.b` string, c string"
    )
    assert df.select(fingerprint(df.columns)).distinct().count() == 4


def test_parses_uuid_formats(spark):
    valid = [UUID.upper(), f"  {{{UUID}}} ", UUID.replace("-", "")]
    invalid = [
        None,
        "",
        f"{{{UUID}",
        f"{{{UUID.replace('-', '')}}}",
        f"{UUID}\n",
        f"\t{UUID}",
        UUID[1:],
    ]
    assert_maps(
        spark, convert.uuid_text, dict.fromkeys(valid, UUID) | dict.fromkeys(invalid)
    )
    assert_maps(
        spark,
        convert.uuid_bytes,
        {UUID: bytes.fromhex(UUID.replace("-", "")), "x": None},
    )


def test_parses_day_first_dates(spark):
    valid = dict.fromkeys(["05/03/2024", "5/3/2024"], date(2024, 3, 5))
    invalid = [
        "31/02/2024",
        "12/13/2024",
        "5/3/24",
        "005/3/2024",
        "1/1/0000",
        "2024-03-05",
        None,
    ]
    assert_maps(spark, convert.day_first_date, valid | dict.fromkeys(invalid))


def test_parses_mixed_format_timestamps(spark):
    valid = {
        " 2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "5/3/2024 23:59:59": datetime(2024, 3, 5, 23, 59, 59),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = [
        "2024",
        "2024-3-5",
        "03/25/2024",
        "5/3/2024T10:00:00",
        "2024-03-05 10:00",
        "٢٠٢٤-03-05",
        "",
    ]
    assert_maps(spark, convert.lenient_timestamp, valid | dict.fromkeys(invalid))


def test_parses_time_of_day_to_microseconds(spark):
    valid = {
        "00:00": 0,
        " 01:02:03 ": 3_723_000_000,
        "00:00:00.5": 500_000,
        "23:59:59.9999999": 86_399_999_999,
    }
    invalid = [
        "24:00:00",
        "1:02",
        "10:60",
        "10:00.5",
        "10:00:00.",
        "10:00:00.12345678",
        "",
    ]
    assert_maps(spark, convert.micros_of_day, valid | dict.fromkeys(invalid))


def test_parses_offset_timestamps(spark):
    def parse_to_struct(column):
        parsed = convert.parse_offset_timestamp(column)
        return F.struct(
            F.unix_millis(parsed.instant), parsed.wall_clock, parsed.offset_minutes
        )

    valid = {
        "1970-01-01 10:00:00.9999999 -05:00": (
            54_000_999,
            datetime(1970, 1, 1, 10, 0, 0, 999_000),
            -300,
        ),
        "1970-01-01T00:00:00+00:30": (-1_800_000, datetime(1970, 1, 1), 30),
        "1969-12-31T23:59:59.5 Z": (
            -500,
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            0,
        ),
    }
    invalid = [
        "1970-01-01 10:00:00",
        "1970-02-30T10:00:00Z",
        "1970-01-01T10:00:00+14:01",
        "soon",
        None,
    ]
    assert_maps(
        spark, parse_to_struct, valid | dict.fromkeys(invalid, (None, None, None))
    )
