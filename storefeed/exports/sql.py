"""DuckDB reference queries for the conversions and exports, used to test the Spark jobs."""

from storefeed.plans.sql import (
    INVENTORY_EXTRACT,
    SALES_EXTRACT,
    inventory_rows,
    sales_rows,
)

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_OFFSET = "(?:Z|([+-])([0-9]{2}):([0-5][0-9]))"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UNTYPED = ("attr_a", "attr_b", "attr_c", "attr_d", "attr_e")


def _parse_uuid_sql(name: str) -> str:
    hyphenated = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    pattern = f"{hyphenated}|[{{]{hyphenated}[}}]|[0-9a-f]{{32}}"
    text = f"lower(trim({name}, ' '))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS UUID)::VARCHAR END"


def _parse_timestamp_sql(name: str) -> str:
    pattern = f"{_DATE}([ T]{_TIME})?|[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}( {_TIME})?"
    formats = [
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%d/%m/%Y",
        "%d/%m/%Y %H:%M:%S",
    ]
    text = f"trim({name}, ' ')"
    parsed = f"try_strptime({text}, {formats})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def _conversion_status_sql(source: str, converted: str) -> str:
    return f"CASE WHEN {source} IS NULL THEN 'missing' WHEN {converted} IS NULL THEN 'invalid' ELSE 'valid' END"


DECIMAL_NARROWING = """
    SELECT change_id, try_cast(round(new_price, 2) AS DECIMAL(18,2)) AS rounded,
        try_cast(new_price - new_price % 0.01 AS DECIMAL(18,2)) AS truncated,
        CASE WHEN new_price IS NULL THEN 'missing' WHEN rounded IS NULL THEN 'overflow'
            WHEN rounded = new_price THEN 'exact' ELSE 'rounded' END AS status
    FROM price_changes"""

UUID_CONFORMANCE = f"""
    SELECT change_id, {_parse_uuid_sql("row_guid")} AS uuid_text, unhex(replace(uuid_text, '-', '')) AS uuid_bytes,
        {_conversion_status_sql("row_guid", "uuid_text")} AS status
    FROM price_changes"""

OFFSET_TIMESTAMP_CONFORMANCE = f"""
    WITH split AS (
        SELECT change_id, unnest(regexp_extract(
            trim(changed_at, ' '),
            '^({_DATE})[ T]({_TIME})(?:[.]([0-9]{{1,7}}))? ?{_OFFSET}$',
            ['on_day', 'at_time', 'at_hour', 'fraction', 'direction', 'offset_hh', 'offset_mm']))
        FROM price_changes),
    readings AS (
        SELECT change_id,
            try_cast(on_day || ' ' || at_time || '.' || rpad(fraction, 3, '0') AS TIMESTAMP) AS wall_clock,
            if(direction = '-', -1, 1) * (('0' || offset_hh)::INT * 60 + ('0' || offset_mm)::INT)
                AS offset_minutes
        FROM split)
    SELECT change_id, timezone('UTC', wall_clock - to_minutes(offset_minutes)) AS instant, wall_clock,
        offset_minutes
    FROM price_changes
    LEFT JOIN (FROM readings WHERE year(wall_clock) > 0 AND abs(offset_minutes) <= 840) USING (change_id)"""

TIME_OF_DAY_CONFORMANCE = f"""
    SELECT change_id,
        CASE WHEN regexp_full_match(trim(cutoff_time, ' '),
            '([01][0-9]|2[0-3]):[0-5][0-9]|{_TIME}([.][0-9]{{1,7}})?')
            THEN epoch_us(DATE '1970-01-01' + try_cast(left(trim(cutoff_time, ' '), 15) AS TIME)) END
                AS micros_of_day,
        {_conversion_status_sql("cutoff_time", "micros_of_day")} AS status
    FROM price_changes"""

LENIENT_TIMESTAMP_PARSE = f"""
    SELECT change_id, {_parse_timestamp_sql("attr_b")} AS parsed_b, {_parse_timestamp_sql("attr_c")} AS parsed_c
    FROM price_changes"""

UNTYPED_COLUMN_INFERENCE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS filled_values, count({_parse_uuid_sql(name)}) AS uuid_values,
        count({_parse_timestamp_sql(name)}) AS timestamp_values,
        CASE filled_values WHEN 0 THEN 'string' WHEN uuid_values THEN 'uuid'
            WHEN timestamp_values THEN 'timestamp' ELSE 'string' END AS export_type
    FROM price_changes""" for name in _UNTYPED)


def chunked_export_sql(
    query: str, decimal_columns: tuple[str, ...], chunk_size: int = 2500
) -> str:
    """Build a query that returns numbered rows as they would be read back from their chunk files."""
    decimal_casts = ", ".join(
        f"round({name}, 2)::DECIMAL(18,2) AS {name}" for name in decimal_columns
    )
    return f"SELECT * REPLACE ({decimal_casts}), (RowNum - 1) // {chunk_size} + 1 AS chunk_number FROM ({query})"


SALES_DECIMALS = ("Cantidad", "Cajas", "ValorVenta")
INVENTORY_DECIMALS = ("StockFisico", "TCP", "CUC", "CPC", "TUC", "Cantidad", "Cajas")

SALES_EXPORT = chunked_export_sql(SALES_EXTRACT, SALES_DECIMALS)

INVENTORY_EXPORT = chunked_export_sql(INVENTORY_EXTRACT, INVENTORY_DECIMALS)

PRODUCT_MASTER_EXPORT = chunked_export_sql(
    """
    SELECT *, row_number() OVER (
        ORDER BY barcode NULLS FIRST, product_code NULLS FIRST, description NULLS FIRST, active NULLS FIRST,
            status_code NULLS FIRST, max_factor NULLS FIRST, sku NULLS FIRST, avg_cost NULLS FIRST) AS RowNum
    FROM product_master""",
    ("avg_cost",),
)

_UNTYPED_VALUES = ", ".join(
    f"if('{name}' IN (FROM uuid_columns), {_parse_uuid_sql(name)}, {name}) AS {name}"
    for name in _UNTYPED
)

TYPED_TABLE_EXPORT = chunked_export_sql(
    f"""
    WITH uuid_columns AS (SELECT column_name FROM ({UNTYPED_COLUMN_INFERENCE}) WHERE export_type = 'uuid')
    SELECT price_changes.* REPLACE (
            rounded AS new_price, uuid_text AS row_guid, instant AS changed_at, micros_of_day AS cutoff_time,
            {_UNTYPED_VALUES}),
        row_number() OVER (ORDER BY change_id) AS RowNum
    FROM price_changes
    JOIN ({DECIMAL_NARROWING}) USING (change_id)
    JOIN ({UUID_CONFORMANCE}) USING (change_id)
    JOIN ({OFFSET_TIMESTAMP_CONFORMANCE}) USING (change_id)
    JOIN ({TIME_OF_DAY_CONFORMANCE}) USING (change_id)""",
    ("new_price",),
)


def manifests_sql(chunk_size: int, timestamp: str, fact_filter: str = "true") -> str:
    """Build a query listing both datasets' chunk files for all periods, from facts matching ``fact_filter``."""
    sales, inventory = (
        f"(FROM {table} WHERE {fact_filter})"
        for table in ("sales_fact", "inventory_fact")
    )
    datasets = [
        (
            "ventas",
            "venta",
            chunked_export_sql(sales_rows(sales), SALES_DECIMALS, chunk_size),
        ),
        (
            "inventario",
            "inventario",
            chunked_export_sql(
                inventory_rows(inventory), INVENTORY_DECIMALS, chunk_size
            ),
        ),
    ]
    return " UNION ALL ".join(
        f"""
        SELECT '{tipo}' AS tipo, Periodo AS periodo, chunk_number,
            count(*) OVER (PARTITION BY Periodo) AS total_chunks, count(*) AS row_count,
            min(RowNum) AS first_row, max(RowNum) AS last_row, sum(Cantidad)::DECIMAL(28,2) AS cantidad,
            sum(Cajas)::DECIMAL(28,2) AS cajas,
            '{prefix}_data_{timestamp}_chunk_' || chunk_number || '.parquet' AS file_name
        FROM ({query}) GROUP BY Periodo, chunk_number"""
        for tipo, prefix, query in datasets
    )


HISTORY_BACKFILL = manifests_sql(5000, "20240501_020000")

_SALES_PER_GROUP = f"""
    SELECT * REPLACE (row_number() OVER (PARTITION BY ID_PROVEEDOR ORDER BY RowNum) AS RowNum)
    FROM ({SALES_EXTRACT})"""

SUPPLIER_SPLIT_EXPORT = f"""
    SELECT ID_PROVEEDOR, chunk_number, count(*) OVER (PARTITION BY ID_PROVEEDOR) AS total_chunks,
        count(*) AS row_count, sum(Cantidad)::DECIMAL(28,2) AS cantidad,
        sum(ValorVenta)::DECIMAL(28,2) AS valor_venta
    FROM ({chunked_export_sql(_SALES_PER_GROUP, SALES_DECIMALS)}) GROUP BY ID_PROVEEDOR, chunk_number"""
