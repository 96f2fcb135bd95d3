"""Conversion of table columns to the data types used in export files.

Types are resolved once from the whole table, so all chunks of an export share the same schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from storefeed.functions import conversions as convert
from storefeed.functions.measures import EXPORT_DECIMAL, rounded_to, truncated_to
from storefeed.functions.text import column
from storefeed.sources.schemas import SchemaError
from storefeed.sources.warehouse import Source, Warehouse

FLAT_TYPES = (
    BooleanType,
    NumericType,
    StringType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
    DayTimeIntervalType,
)


@dataclass(frozen=True)
class ExportTypes:
    """The logical types of string columns, and the storage options for each type.

    ``keep_wall_clock`` stores 10:00 at -05:00 as 10:00 UTC instead of the equivalent 15:00 UTC.
    ``promote_timestamps`` converts an untyped column that contains only dates to timestamps.
    """

    uuids: Sequence[str] = ()
    offset_timestamps: Sequence[str] = ()
    times_of_day: Sequence[str] = ()
    untyped: Sequence[str] = ()
    decimal: DecimalType = EXPORT_DECIMAL
    truncate_decimals: bool = False
    uuids_as_bytes: bool = False
    keep_wall_clock: bool = False
    promote_timestamps: bool = False


PLAIN_TYPES = ExportTypes()
PRICE_CHANGE_TYPES = ExportTypes(
    uuids=("row_guid",),
    offset_timestamps=("changed_at",),
    times_of_day=("cutoff_time",),
    untyped=("attr_a", "attr_b", "attr_c", "attr_d", "attr_e"),
)


def to_flat_table(df: DataFrame, types: ExportTypes = PLAIN_TYPES) -> DataFrame:
    """Cast untyped columns to string, and raise ``SchemaError`` listing any columns with non-flat types."""
    df = df.withColumns({name: column(name).cast("string") for name in types.untyped})
    unsupported = [
        f"{field.name} ({field.dataType.simpleString()})"
        for field in df.schema
        if not isinstance(field.dataType, FLAT_TYPES)
    ]
    if unsupported:
        raise SchemaError(
            f"export files hold only flat columns, not {', '.join(unsupported)}"
        )
    return df


def infer_types(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return one row per untyped column, with the type that matches all of its non-null values."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("filled_values"),
            F.count_if(convert.is_uuid(column(name))).alias("uuid_values"),
            F.count(convert.lenient_timestamp(column(name))).alias("timestamp_values"),
        )
        for name in column_names
    ]
    non_null_count = F.col("filled_values")
    export_type = (
        F.when(non_null_count == 0, "string")
        .when(non_null_count == F.col("uuid_values"), "uuid")
        .when(non_null_count == F.col("timestamp_values"), "timestamp")
        .otherwise("string")
    )
    stats_df = df.agg(F.array(*column_stats).alias("tallies")).select(
        F.inline("tallies")
    )
    return stats_df.withColumn("export_type", export_type)


def resolve_conversions(
    df: DataFrame, types: ExportTypes = PLAIN_TYPES
) -> dict[str, Column]:
    """Return an expression for each column that needs conversion. Unconvertible values become null."""
    inferred_types = {}
    if types.untyped:
        inferred_types = dict(
            infer_types(df, types.untyped)
            .select("column_name", "export_type")
            .collect()
        )
    convert_decimal = truncated_to if types.truncate_decimals else rounded_to
    convert_uuid = convert.uuid_bytes if types.uuids_as_bytes else convert.uuid_text

    conversions = {}
    for field in df.schema:
        name, value = field.name, column(field.name)
        if isinstance(field.dataType, DecimalType):
            conversions[name] = convert_decimal(value, types.decimal)
        elif name in types.uuids or inferred_types.get(name) == "uuid":
            conversions[name] = convert_uuid(value)
        elif name in types.times_of_day:
            conversions[name] = convert.micros_of_day(value)
        elif name in types.offset_timestamps:
            parsed = convert.parse_offset_timestamp(value)
            wall_clock = convert.interpret_as_utc(parsed.wall_clock)
            conversions[name] = wall_clock if types.keep_wall_clock else parsed.instant
        elif types.promote_timestamps and inferred_types.get(name) == "timestamp":
            conversions[name] = convert.lenient_timestamp(value)
    return conversions


def convert_or_fail(df: DataFrame, conversions: Mapping[str, Column]) -> DataFrame:
    """Apply conversions, failing the job with the column name if a non-null value can't be converted."""
    strict_conversions = {}
    for name, converted in conversions.items():
        message = F.concat(
            F.lit(f"column {name}: cannot export "), column(name).cast("string")
        )
        strict_conversions[name] = F.when(
            column(name).isNotNull(), F.coalesce(converted, F.raise_error(message))
        )
    return df.withColumns(strict_conversions)


def convert_and_record_errors(
    df: DataFrame, conversions: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    """Apply conversions, recording each failure in ``_lost`` with its keys, ``column_name`` and ``source_value``."""
    aliases = {name: f"_converted_{index}" for index, name in enumerate(conversions)}
    converted_df = df.withColumns(
        {aliases[name]: value for name, value in conversions.items()}
    )
    bad_values = [
        F.when(F.isnull(alias), column(name).cast("string"))
        for name, alias in aliases.items()
    ]

    def build_error(name: Column, source: Column) -> Column:
        return F.struct(
            *map(column, keys), name.alias("column_name"), source.alias("source_value")
        )

    entries = F.zip_with(
        F.lit(list(aliases)).cast("array<string>"),
        F.array(*bad_values).cast("array<string>"),
        build_error,
    )
    errors = F.filter(entries, lambda entry: entry["source_value"].isNotNull())
    output_columns = {name: F.col(alias) for name, alias in aliases.items()}
    return converted_df.withColumns({"_lost": errors, **output_columns}).drop(
        *aliases.values()
    )


def _read_price_changes(spark: SparkSession, source: Source) -> DataFrame:
    return Warehouse.open(spark, source)["price_changes"]


def decimal_narrowing(spark: SparkSession, source: Source) -> DataFrame:
    """Round and truncate each new price to the export's decimal(18,2), flagging precision loss and overflow."""
    price = F.col("new_price")
    rounded = rounded_to(price)
    status = (
        F.when(price.isNull(), "missing")
        .when(rounded.isNull(), "overflow")
        .when(rounded == price, "exact")
        .otherwise("rounded")
    )
    return _read_price_changes(spark, source).select(
        "change_id",
        rounded.alias("rounded"),
        truncated_to(price).alias("truncated"),
        status.alias("status"),
    )


def uuid_conformance(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each price change's identifier to canonical UUID text and 16-byte binary, if it is a valid UUID."""
    guid = F.col("row_guid")
    return _read_price_changes(spark, source).select(
        "change_id",
        convert.uuid_text(guid).alias("uuid_text"),
        convert.uuid_bytes(guid).alias("uuid_bytes"),
        convert.conversion_status(guid, convert.uuid_bytes(guid)).alias("status"),
    )


def offset_timestamp_conformance(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each price change's timestamp into a UTC instant and a local time, with millisecond precision."""
    parsed_columns = convert.parse_offset_timestamp(F.col("changed_at"))._asdict()
    return (
        _read_price_changes(spark, source)
        .withColumns(parsed_columns)
        .select("change_id", *parsed_columns)
    )


def time_of_day_conformance(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each price change's cutoff time to microseconds since midnight, if it is a valid time."""
    cutoff = F.col("cutoff_time")
    micros = convert.micros_of_day(cutoff)
    return _read_price_changes(spark, source).select(
        "change_id",
        micros.alias("micros_of_day"),
        convert.conversion_status(cutoff, micros).alias("status"),
    )


def lenient_timestamp_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the date-like values in the untyped price change columns ``attr_b`` and ``attr_c``."""
    return _read_price_changes(spark, source).select(
        "change_id",
        convert.lenient_timestamp(F.col("attr_b")).alias("parsed_b"),
        convert.lenient_timestamp(F.col("attr_c")).alias("parsed_c"),
    )


def untyped_column_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the export type of each untyped price change column, with the supporting value counts."""
    return infer_types(_read_price_changes(spark, source), PRICE_CHANGE_TYPES.untyped)
