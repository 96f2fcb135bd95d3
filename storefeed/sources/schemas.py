"""Declared schemas of the source tables. All columns are nullable."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

TABLES = {
    "sales_fact": """
        day_key int, product_id bigint, branch_id bigint, quantity decimal(18,10),
        case_units decimal(18,4), pack_factor int, sale_value decimal(18,10),
        loaded_at timestamp_ntz""",
    "inventory_fact": """
        day_key int, product_id bigint, branch_id bigint, warehouse_id bigint, pack_factor int,
        physical_stock decimal(18,4), tcp decimal(18,4), cuc decimal(18,4), cpc decimal(18,4),
        tuc decimal(18,4), quantity decimal(18,4), loaded_at timestamp_ntz""",
    "dim_day": "day_key int, date_text string, month_id bigint",
    "dim_branch": "branch_id bigint, branch_code string, branch_name string, format_id bigint",
    "dim_lookup": "lookup_id bigint, kind string, lookup_name string, parent_id bigint",
    "dim_product": """
        product_id bigint, product_code string, product_name string, supplier_id bigint,
        brand_id bigint, line_id bigint""",
    "dim_supplier": """
        supplier_id bigint, supplier_pk bigint, supplier_code bigint, supplier_name string""",
    "supplier_group": "group_id bigint, group_name string",
    "product_master": """
        product_code string, description string, active boolean, status_code string,
        max_factor int, barcode string, sku string, avg_cost decimal(18,4)""",
    "price_changes": """
        change_id bigint, row_guid string, product_code string, branch_id bigint,
        approved boolean, priority smallint, pack_factor int, weight_kg float, margin double,
        new_price decimal(28,8), valid_from date, created_at timestamp_ntz, changed_at string,
        cutoff_time string, row_version binary, remark string, attr_a string, attr_b string,
        attr_c string, attr_d string, attr_e string""",
    "export_runs": """
        run_id bigint, site_id bigint, started_at timestamp_ntz, period_setting string,
        chunk_size_setting string""",
    "upload_log": """
        attempt_id bigint, run_id bigint, tipo string, periodo string, chunk_number int,
        total_chunks int, file_name string, sent_at timestamp_ntz, http_status int,
        response_body string""",
}

FACT_KEYS = {
    "sales_fact": ("day_key", "product_id", "branch_id"),
    "inventory_fact": ("day_key", "product_id", "branch_id", "warehouse_id"),
}

LOOKUP_TABLES = (
    "dim_day",
    "dim_branch",
    "dim_lookup",
    "dim_product",
    "dim_supplier",
    "supplier_group",
    "product_master",
)


class SchemaError(ValueError):
    """Raised when a table or file does not match the expected schema."""


@cache
def declared_schema(table: str) -> StructType:
    """Return the required schema of a source table."""
    return StructType.fromDDL(TABLES[table])


def schema_faults(declared: StructType, found: StructType) -> str:
    """Return a message listing missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in found}
    errors = []
    for field in declared:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    return "; ".join(errors)


def check_schema(table: str, found: StructType) -> None:
    """Raise ``SchemaError`` listing any declared columns that are missing or have the wrong type."""
    if errors := schema_faults(declared_schema(table), found):
        raise SchemaError(f"{table}: {errors}")
