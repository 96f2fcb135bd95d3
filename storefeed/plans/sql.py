"""DuckDB reference queries for the dimensions and extracts, used to test the Spark plans."""

from storefeed.functions.sql import (
    PERIOD,
    sum_cases_sql,
    lookup_join_sql,
    names_match_sql,
)

_CLEANED_SUPPLIER = """
    supplier_id, coalesce(supplier_pk, 0) AS supplier_pk,
    coalesce(regexp_replace(supplier_name, '[''\\n]', '', 'g'), 'Sin categoria') AS supplier_name,
    coalesce(supplier_code, 0) AS supplier_code"""

SUPPLIER_DIMENSION = f"""
    SELECT {_CLEANED_SUPPLIER}, group_id, group_name
    FROM dim_supplier s JOIN supplier_group ON {names_match_sql("s.supplier_name", "group_name")}"""

SUPPLIER_NAME_CLEANUP = f"""
    SELECT {_CLEANED_SUPPLIER},
        s.supplier_pk IS NULL OR s.supplier_code IS NULL OR s.supplier_name IS NULL
            OR regexp_matches(s.supplier_name, '[''\\n]') AS changed
    FROM dim_supplier s"""

PRODUCT_MASTER_COLLAPSE = """
    SELECT product_code, description, active, max(barcode) AS barcode, status_code,
        max(sku) AS sku, max_factor, max(avg_cost) AS avg_cost
    FROM product_master GROUP BY ALL"""

_CATALOGUE = f"""
    SELECT product_id, product_code, product_name, brand_row.lookup_name AS brand_name,
        line_row.lookup_name AS line_name, category_row.lookup_name AS category_name,
        category_row.parent_id AS world_id, group_id, group_name
    FROM dim_product
    JOIN ({SUPPLIER_DIMENSION}) USING (supplier_id)
    {lookup_join_sql("brand", "brand_id")}
    {lookup_join_sql("line", "line_id")}
    {lookup_join_sql("category", "line_row.parent_id")}"""

PRODUCT_DIMENSION = f"""
    SELECT product_id, product_code, product_name, brand_name, line_name, category_name,
        world_row.lookup_name AS world_name, world_row.kind IS NOT NULL AS has_world, group_id, group_name,
        row_number() OVER (PARTITION BY combination ORDER BY world_name NULLS FIRST) = 1 AS for_sales
    FROM (SELECT *, row_number() OVER () AS combination FROM ({_CATALOGUE}))
    {lookup_join_sql("world", "world_id", "LEFT")}"""

PRODUCT_GROUPS = f"""
    SELECT DISTINCT product_id, group_id FROM dim_product JOIN ({SUPPLIER_DIMENSION}) USING (supplier_id)"""

_VARIANTS = f"({PRODUCT_MASTER_COLLAPSE})"
_ONE_BARCODE = (
    "(SELECT product_code, max(barcode) AS barcode FROM product_master GROUP BY ALL)"
)


def _labelled_facts_sql(facts: str, master: str) -> str:
    return f"""
        SELECT fact.*, {PERIOD} AS period, date_text, month_row.lookup_name AS month_name,
            year_row.lookup_name AS year_name, product.* EXCLUDE (product_id), branch_code, branch_name,
            format_row.lookup_name AS format_name, barcode
        FROM {facts} fact
        JOIN dim_day USING (day_key)
        {lookup_join_sql("month", "month_id")}
        {lookup_join_sql("year", "month_row.parent_id")}
        JOIN ({_CATALOGUE}) product USING (product_id)
        JOIN dim_branch USING (branch_id)
        {lookup_join_sql("format", "format_id")}
        LEFT JOIN {master} USING (product_code)"""


def sales_rows(
    facts: str = "sales_fact", master: str = _VARIANTS, more: str = ""
) -> str:
    """Build the query for sales rows, numbered per period. ``more`` appends extra columns."""
    grain = """
        day_key, date_text, month_name, year_name, category_name, product_code, product_name, group_id,
        group_name, brand_name, line_name, branch_name, format_name, branch_code, barcode"""
    return f"""
        SELECT period AS Periodo,
            CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS FECHA,
            month_name AS MES, year_name AS ANIO, category_name AS CATEGORIA, product_code AS CodProducto,
            product_name AS PRODUCTO, group_id AS ID_PROVEEDOR, group_name AS DESC_PROVEEDOR,
            brand_name AS DESC_MARCA, line_name AS DESC_LINEA, branch_name AS Sucursal,
            format_name AS Formato, branch_code AS COD_SUCURSAL, coalesce(barcode, '0') AS CODIGOBARRAS,
            sum(round(quantity, 8))::DECIMAL(28,8) AS Cantidad, {sum_cases_sql("case_units")} AS Cajas,
            sum(round(sale_value, 8))::DECIMAL(28,8) AS ValorVenta, {_row_number_sql(grain)}, {more}
        FROM ({_labelled_facts_sql(facts, master)})
        GROUP BY period, {grain}"""


def inventory_rows(
    facts: str = "inventory_fact", master: str = "product_master", more: str = ""
) -> str:
    """Build the query for inventory rows, numbered per period. ``more`` appends extra columns."""
    grain = """
        day_key, date_text, group_id, group_name, brand_name, line_name, warehouse_row.lookup_name,
        branch_name, category_name, product_code, product_name, month_name, year_name, world_row.lookup_name,
        format_name, branch_code, barcode"""
    measures = {
        "StockFisico": "physical_stock",
        "TCP": "tcp",
        "CUC": "cuc",
        "CPC": "cpc",
        "TUC": "tuc",
        "Cantidad": "quantity",
    }
    sum_exprs = ", ".join(
        f"round(sum(stock.{column}), 2)::DECIMAL(28,2) AS {alias}"
        for alias, column in measures.items()
    )
    return f"""
        SELECT period AS Periodo, date_text AS FECHA, group_id AS ID_PROVEEDOR, group_name AS DESC_PROVEEDOR,
            brand_name AS Marca, line_name AS Linea, warehouse_row.lookup_name AS Almacen,
            branch_name AS Sucursal, category_name AS Categoria, product_code AS CodProducto,
            product_name AS Producto, month_name AS Mes, year_name AS Anio, world_row.lookup_name AS Mundo,
            format_name AS Formato, branch_code AS COD_SUCURSAL, coalesce(barcode, '0') AS CODIGOBARRAS,
            max(pack_factor) AS FactorMax, {sum_exprs}, {sum_cases_sql("round(quantity)")} AS Cajas,
            {_row_number_sql(grain)}, {more}
        FROM ({_labelled_facts_sql(facts, master)}) stock
        {lookup_join_sql("warehouse", "warehouse_id")}
        {lookup_join_sql("world", "world_id")}
        GROUP BY period, {grain}"""


def _row_number_sql(grain: str) -> str:
    order_by = ", ".join(f"{key} NULLS FIRST" for key in grain.split(","))
    return f"row_number() OVER (PARTITION BY period ORDER BY {order_by}) AS RowNum"


SALES_EXTRACT = f"SELECT * FROM ({sales_rows()}) WHERE Periodo = '202403'"

INVENTORY_EXTRACT = f"SELECT * FROM ({inventory_rows()}) WHERE Periodo = '202403'"

SUPPLIER_SALES_EXTRACT = f"""
    SELECT * REPLACE (row_number() OVER (ORDER BY RowNum) AS RowNum)
    FROM ({SALES_EXTRACT}) WHERE ID_PROVEEDOR = 252"""

SUPPLIER_INVENTORY_EXTRACT = f"""
    SELECT * REPLACE (row_number() OVER (ORDER BY RowNum) AS RowNum)
    FROM ({INVENTORY_EXTRACT}) WHERE ID_PROVEEDOR = 252"""

SALES_EXTRACT_UNIQUE_BARCODE = sales_rows(master=_ONE_BARCODE)

INVENTORY_EXTRACT_UNIQUE_BARCODE = inventory_rows(master=_ONE_BARCODE)

EXTRACT_PAGE = f"SELECT * FROM ({SALES_EXTRACT}) ORDER BY RowNum LIMIT 2500 OFFSET 100"
