"""Builders for small source tables used in tests. All names, codes and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from storefeed.sources.schemas import TABLES, declared_schema

LOOKUP_KINDS = (
    "year",
    "month",
    "world",
    "category",
    "line",
    "brand",
    "format",
    "warehouse",
)

_FACT = dict(
    day_key=20240305,
    product_id=1,
    branch_id=1,
    quantity=10,
    pack_factor=1,
    loaded_at="2024-03-06",
)

# One default row per table, with matching join keys. Tests specify only the fields they override.
DEFAULT_ROWS = {
    "sales_fact": dict(_FACT, case_units=10, sale_value=100),
    "inventory_fact": dict(_FACT, warehouse_id=1, physical_stock=10),
    "dim_day": dict(day_key=20240305, date_text="05/03/2024", month_id=1),
    "dim_branch": dict(
        branch_id=1, branch_code="0001", branch_name="Centro", format_id=1
    ),
    "dim_lookup": dict(lookup_id=1, lookup_name="Uno", parent_id=1),
    "dim_product": dict(
        product_id=1,
        product_code="P1",
        product_name="Arroz",
        supplier_id=1,
        brand_id=1,
        line_id=1,
    ),
    "dim_supplier": dict(supplier_id=1, supplier_name="Molinos"),
    "supplier_group": dict(group_id=252, group_name="Molinos"),
    "product_master": dict(
        product_code="P1", active=True, status_code="A", max_factor=1, barcode="775"
    ),
    "price_changes": dict(change_id=1),
    "export_runs": dict(
        run_id=1,
        site_id=1,
        started_at="2024-03-10",
        period_setting="auto",
        chunk_size_setting="100",
    ),
    "upload_log": dict(
        attempt_id=1,
        run_id=1,
        tipo="ventas",
        periodo="auto",
        chunk_number=1,
        total_chunks=1,
        file_name="first.parquet",
        sent_at="2024-03-10",
        http_status=200,
    ),
}


def make_lookup_rows(*extra_rows):
    """Return a default row for each lookup kind, followed by any extra rows."""
    return [*(dict(kind=kind) for kind in LOOKUP_KINDS), *extra_rows]


def days(*day_keys):
    """Return ``dim_day`` rows for the given keys."""
    return [
        dict(day_key=key, date_text=f"{key % 100}/{key // 100 % 100}/{key // 10000}")
        for key in day_keys
    ]


def day_key(day):
    """Convert a date to its yyyyMMdd integer key."""
    return int(f"{day:%Y%m%d}")


def _cast_value(value, data_type):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(table_name, rows):
    """Build an Arrow table with a source table's schema, filling omitted fields from its default row."""
    schema = to_arrow_schema(declared_schema(table_name))
    filled_rows = [{**DEFAULT_ROWS[table_name], **row} for row in rows]
    assert all(row.keys() <= set(schema.names) for row in filled_rows)
    return pa.table(
        {
            f.name: [_cast_value(row.get(f.name), f.type) for row in filled_rows]
            for f in schema
        },
        schema,
    )


def write_tables(folder, **rows):
    """Write every source table, using default rows where none are given, and return the folder."""
    rows.setdefault("dim_lookup", make_lookup_rows())
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [{}])), folder / f"{name}.parquet"
        )
    return str(folder)


_DAY_KEYS = [
    *(day_key(date(2024, 2, 27) + timedelta(offset)) for offset in range(6)),
    *(20231231, 20240101, 20240317, 20240318, 20240319),
    *(None, 0, -20240301, 202403, 2024031, 20240332, 20241301, 2024030101),
]
# Timestamps around the job cutoffs and within the daylight saving time (DST) gap.
_TIMESTAMPS = [
    "2024-01-31T23:59:59.999999",
    "2024-02-05",
    "2024-03-10T01:59:30",
    "2024-03-10T02:00:29.999999",
    "2024-03-10T02:30",
    "2024-03-10T02:31",
    "2024-03-10T03:00",
    "2024-03-15",
    "2024-04-02",
]
_AMOUNTS = [None, 0, 1, 1, 2, 7, -3, "2.5", "-2.5", "0.005", "0.0049", "12345678.9999"]
_HIGH_PRECISION_AMOUNTS = [
    *_AMOUNTS,
    "0.000000005",
    "-0.0000000049",
    "99999999.9999999999",
]
_LABELS = [None, "", " ", "a", "A", "a ", "Ñ", "￮", "\U0001f34e"]
_NAMES = [
    None,
    "",
    "  ",
    "Ábaco",
    "ÁBACO ",
    " Ábaco",
    "Abaco",
    "D'Sol\n",
    "DSol",
    "d'sol\r\n",
    "Río S.A.",
]
_CODES = [None, "01", "1", "01 ", "02", "03", "04", "05"]
_IDS = [1, 1, 1, 1, 1, 2, 2, 2, 2, 3, 3, 9, None]
_FACT_VALUES = dict(
    day_key=_DAY_KEYS,
    product_id=[None, -1, 1, 1, 1, 2, 3, 4, 5, 6, 99, 2**62 + 1],
    branch_id=_IDS,
    pack_factor=[None, 0, 1, 3, 6, 7, -4, 2**31 - 1],
    loaded_at=_TIMESTAMPS,
)
_UUID = "0A1B2C3D-4E5F-6071-8293-A4B5C6D7E8F9"
_UUIDS = [None, _UUID, f" {{{_UUID.lower()}}} ", _UUID.replace("-", "")]
_DATES = [
    None,
    "2024-02-29",
    " 5/3/2024 ",
    "2024-03-10T02:30:00",
    "31/12/9999 23:59:59",
    "0001-01-01",
]
_INVALID_DATES = [
    "",
    "42",
    "03/25/2024",
    "2023-02-29",
    "2024-3-5",
    "2024-03-05\n",
    "2024-03-05 24:00:00",
]

# Maps each table to its row count and the candidate values for each column.
_MESSY_VALUES = {
    "sales_fact": (
        700,
        dict(
            _FACT_VALUES,
            quantity=_HIGH_PRECISION_AMOUNTS,
            case_units=_AMOUNTS,
            sale_value=_HIGH_PRECISION_AMOUNTS,
        ),
    ),
    "inventory_fact": (
        700,
        dict(_FACT_VALUES, warehouse_id=_IDS)
        | dict.fromkeys(
            ["physical_stock", "tcp", "cuc", "cpc", "tuc", "quantity"], _AMOUNTS
        ),
    ),
    "dim_day": (
        40,
        dict(
            day_key=_DAY_KEYS,
            date_text=[None, "1/3/2024", "01/03/2024", "31/02/2024", "1/3/24"],
            month_id=_IDS,
        ),
    ),
    "dim_branch": (
        6,
        dict(
            branch_id=_IDS,
            branch_code=[None, "01", "02"],
            branch_name=[None, "Sur"],
            format_id=_IDS,
        ),
    ),
    "dim_lookup": (
        32,
        dict(kind=LOOKUP_KINDS, lookup_id=_IDS, lookup_name=_LABELS, parent_id=_IDS),
    ),
    "dim_product": (
        16,
        dict(
            product_id=_FACT_VALUES["product_id"],
            product_code=_CODES,
            product_name=_LABELS,
        )
        | dict.fromkeys(["supplier_id", "brand_id", "line_id"], _IDS),
    ),
    "dim_supplier": (
        14,
        dict(
            supplier_id=[None, 1, 1, 2, 2, 3, 4, 5, 6],
            supplier_pk=[None, 0, 5],
            supplier_code=[None, None, 0, 0, 7, 8],
            supplier_name=_NAMES,
        ),
    ),
    "supplier_group": (6, dict(group_name=_NAMES)),
    "product_master": (
        14,
        dict(
            product_code=_CODES,
            description=[None, "a"],
            active=[None, True, False],
            max_factor=[None, 0, 3, 6],
            barcode=[None, "", "0", " 0", "9", "9 ", "10", "11"],
            sku=_LABELS,
            avg_cost=_AMOUNTS,
        ),
    ),
    "price_changes": (
        80,
        dict(
            row_guid=[*_UUIDS, "", f"{{{_UUID}", f"{_UUID}\n", _UUID.replace("A", "G")],
            approved=[None, True, False],
            priority=[None, 0, 255],
            weight_kg=[None, 0.1, float("inf")],
            margin=[None, -1e-300, float("nan")],
            new_price=[
                None,
                1,
                "2.345",
                "-2.345",
                "-0.004",
                "9999999999999999.995",
                "-10000000000000000",
            ],
            valid_from=[None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)],
            created_at=[None, *_TIMESTAMPS],
            changed_at=[
                None,
                "2024-03-10 02:30:00.9999999 -05:00",
                " 1969-12-31T23:59:59.5Z ",
                "1582-10-10T00:00:00+14:00",
                "2024-03-05T10:00:00-00:30",
                "2024-03-05T10:00:00+14:01",
                "2024-02-30 10:00:00 Z",
                "2024-03-05 10:00:00",
            ],
            cutoff_time=[
                None,
                "",
                "00:00",
                " 07:05:09 ",
                "23:59:59.9999999",
                "12:00:00.5",
                "24:00:00",
                "7:05",
            ],
            row_version=[None, b"", b"\x00\xff"],
            remark=[*_LABELS, "long " * 4000],
            attr_a=_UUIDS,
            attr_b=_DATES,
            attr_c=_DATES + _INVALID_DATES,
            attr_d=[*_UUIDS, ""],
        ),
    ),
    "export_runs": (
        40,
        dict(
            site_id=[1, 2, 3],
            started_at=_TIMESTAMPS,
            period_setting=[
                None,
                "auto",
                "auto",
                " auto ",
                "AUTO",
                "202403",
                "202402",
                "202413",
                "202403\n",
            ],
            chunk_size_setting=[
                None,
                "5",
                "5",
                "5",
                " 007 ",
                "0",
                "+5",
                "2147483647",
                "2147483648",
                "9" * 30,
            ],
        ),
    ),
    "upload_log": (
        300,
        dict(
            run_id=range(250, 292),
            tipo=["ventas", "inventario"],
            chunk_number=[0, 1, 1, 1, 2, 2, 3],
            total_chunks=[-1, 0, 1, 1, 2],
            file_name=["a", "A", "b"],
            sent_at=_TIMESTAMPS,
            http_status=[None, 199, 200, 200, 200, 299, 300, 500],
        ),
    ),
}
_SERIAL_IDS = {
    "supplier_group": "group_id",
    "price_changes": "change_id",
    "export_runs": "run_id",
    "upload_log": "attempt_id",
}


def write_messy_tables(folder, seed):
    """Write every source table with randomly sampled edge-case values, and return the folder."""
    rng = random.Random(seed)
    tables = {}
    for name, (num_rows, columns) in _MESSY_VALUES.items():
        rows = [
            {column: rng.choice(values) for column, values in columns.items()}
            for _ in range(num_rows)
        ]
        if name in _SERIAL_IDS:
            rows = [
                {**row, _SERIAL_IDS[name]: row_id}
                for row_id, row in enumerate(rows, start=253)
            ]
        if name == "upload_log" or name not in _SERIAL_IDS:
            rows += rng.choices(rows, k=num_rows // 6)
        tables[name] = rows + (make_lookup_rows() if name == "dim_lookup" else [{}])
    return write_tables(folder, **tables)
