"""DuckDB reference queries for the audits, used to test the Spark jobs."""

from storefeed.functions.sql import FACT_DATE, PERIOD, lookup_join_sql, names_match_sql
from storefeed.plans.datasets import SALES
from storefeed.plans.sql import PRODUCT_MASTER_COLLAPSE, inventory_rows, sales_rows

_BOTH_FACTS = """
    SELECT 'ventas' AS tipo, * FROM sales_fact
    UNION ALL BY NAME SELECT 'inventario' AS tipo, * FROM inventory_fact"""

DROPPED_FACT_AUDIT = f"""
    WITH facts AS MATERIALIZED (SELECT *, row_number() OVER () AS fact FROM ({_BOTH_FACTS})),
    paths AS (
        SELECT fact, list_position([
            d.day_key IS NULL, month_row.kind IS NULL, year_row.kind IS NULL, p.product_id IS NULL,
            brand_row.kind IS NULL, line_row.kind IS NULL, category_row.kind IS NULL,
            tipo = 'inventario' AND world_row.kind IS NULL, s.supplier_id IS NULL, g.group_id IS NULL,
            b.branch_id IS NULL, format_row.kind IS NULL, tipo = 'inventario' AND warehouse_row.kind IS NULL,
            true], true) AS step
        FROM facts f
        LEFT JOIN dim_day d ON d.day_key = f.day_key
        {lookup_join_sql("month", "month_id", "LEFT")}
        {lookup_join_sql("year", "month_row.parent_id", "LEFT")}
        LEFT JOIN dim_product p ON p.product_id = f.product_id
        {lookup_join_sql("brand", "brand_id", "LEFT")}
        {lookup_join_sql("line", "line_id", "LEFT")}
        {lookup_join_sql("category", "line_row.parent_id", "LEFT")}
        {lookup_join_sql("world", "category_row.parent_id", "LEFT")}
        LEFT JOIN dim_supplier s ON s.supplier_id = p.supplier_id
        LEFT JOIN supplier_group g ON {names_match_sql("supplier_name", "group_name")}
        LEFT JOIN dim_branch b ON b.branch_id = f.branch_id
        {lookup_join_sql("format", "format_id", "LEFT")}
        {lookup_join_sql("warehouse", "warehouse_id", "LEFT")})
    SELECT tipo, coalesce({PERIOD}, 'none') AS periodo,
        ['day', 'month', 'year', 'product', 'brand', 'line', 'category', 'world', 'supplier', 'group',
            'branch', 'format', 'warehouse', 'exported'][step] AS outcome,
        count(*) AS fact_rows, sum(quantity)::DECIMAL(38,10) AS quantity
    FROM facts JOIN (SELECT fact, max(step) AS step FROM paths GROUP BY fact) USING (fact) GROUP BY ALL"""

_KEY_LOOKUPS = {
    "day_key": "dim_day",
    "product_id": "dim_product",
    "branch_id": "dim_branch",
    "warehouse_id": "(SELECT lookup_id AS warehouse_id FROM dim_lookup WHERE kind = 'warehouse')",
}

ORPHAN_KEY_WORKLIST = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_name, {key}::BIGINT AS key_value, count(*) FILTER (tipo = 'ventas') AS sales_rows,
        count(*) FILTER (tipo = 'inventario') AS inventory_rows, min(loaded_at) AS first_loaded_at,
        max(loaded_at) AS last_loaded_at
    FROM ({_BOTH_FACTS}) ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY ALL"""
    for key, table in _KEY_LOOKUPS.items()
)

_OF_THIS_CODE = "WHERE product_id IN (SELECT product_id FROM dim_product WHERE product_code = codes.product_code)"

BARCODE_FANOUT_AUDIT = f"""
    SELECT product_code, inventory_factor, sales_factor, barcodes,
        (sales_factor - 1) * coalesce((SELECT sum(sale_value) FROM sales_fact {_OF_THIS_CODE}), 0)
            AS excess_sale_value,
        (inventory_factor - 1) * (SELECT count(*) FROM inventory_fact {_OF_THIS_CODE})
            AS excess_inventory_rows
    FROM (
        SELECT product_code, count(*) AS inventory_factor, count(DISTINCT barcode) AS barcodes
        FROM product_master GROUP BY ALL) codes
    JOIN (SELECT product_code, count(*) AS sales_factor FROM ({PRODUCT_MASTER_COLLAPSE}) GROUP BY ALL)
        USING (product_code)
    WHERE inventory_factor >= 2"""


def _reconciliation_sql(
    fact_table: str, value_expr: str, rows: str, measure: str
) -> str:
    return f"""
        WITH facts AS MATERIALIZED (
            SELECT *, row_number() OVER () AS fact_id, coalesce({value_expr}, 0) AS worth FROM {fact_table}),
        exported AS ({rows}),
        uses AS (
            SELECT fact_id, count(*) AS times
            FROM (SELECT unnest(fact_ids) AS fact_id FROM exported) GROUP BY ALL),
        sources AS (
            SELECT coalesce({PERIOD}, 'none') AS periodo, sum(worth) AS source_value,
                sum(if(times IS NULL, worth, 0)) AS dropped_value,
                sum(worth * (coalesce(times, 1) - 1)) AS multiplied_value
            FROM facts LEFT JOIN uses USING (fact_id) GROUP BY ALL)
        SELECT sources.*, coalesce(sum(round({measure}, 2) - unrounded), 0) AS rounding_value,
            coalesce(sum(round({measure}, 2)), 0) AS exported_value, count(RowNum) AS exported_rows
        FROM sources LEFT JOIN exported ON exported.Periodo = sources.periodo GROUP BY ALL"""


_BEHIND_THE_ROW = "list(fact_id) AS fact_ids, sum(worth) AS unrounded"

SALES_RECONCILIATION = _reconciliation_sql(
    "sales_fact",
    "round(sale_value, 8)",
    sales_rows("facts", more=_BEHIND_THE_ROW),
    "ValorVenta",
)

INVENTORY_RECONCILIATION = _reconciliation_sql(
    "inventory_fact",
    "quantity",
    inventory_rows("facts", more=_BEHIND_THE_ROW),
    "Cantidad",
)

SALES_ROW_SOURCES = f"""
    WITH facts AS MATERIALIZED (SELECT *, row_number() OVER () AS fact_id FROM sales_fact),
    uses AS (
        SELECT Periodo, RowNum, unnest(fact_ids) AS fact_id
        FROM ({sales_rows("facts", more="list(fact_id) AS fact_ids")}) WHERE Periodo = '202403')
    SELECT Periodo, RowNum, day_key, product_id, branch_id,
        sum(round(quantity, 8))::DECIMAL(28,8) AS quantity,
        sum(round(sale_value, 8))::DECIMAL(28,8) AS sale_value, times_counted
    FROM (SELECT *, count(*) AS times_counted FROM uses GROUP BY ALL) JOIN facts USING (fact_id)
    GROUP BY ALL"""

_SEVERAL = "count(DISTINCT product_id) > 1 AS products, count(DISTINCT branch_id) > 1 AS branches"

MERGED_LABEL_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{tipo}' AS tipo, Periodo, count(*) AS extract_rows, count(*) FILTER (products) AS merged_products,
        count(*) FILTER (branches) AS merged_branches, count(*) FILTER (warehouses) AS merged_warehouses,
        count(*) FILTER (products OR branches OR warehouses) AS merged_rows,
        coalesce(sum(Cantidad) FILTER (products OR branches OR warehouses), 0)::DECIMAL(38,8)
            AS merged_cantidad
    FROM ({extract_sql}) GROUP BY ALL"""
    for tipo, extract_sql in [
        ("ventas", sales_rows(more=f"{_SEVERAL}, false AS warehouses")),
        (
            "inventario",
            inventory_rows(
                more=f"{_SEVERAL}, count(DISTINCT warehouse_id) > 1 AS warehouses"
            ),
        ),
    ]
)

SUPPLIER_MATCH_AUDIT = f"""
    SELECT *, CASE matched_groups WHEN 0 THEN 'no_group' WHEN 1 THEN 'one_group'
        ELSE 'several_groups' END AS status,
        (SELECT count(DISTINCT product_id) FROM dim_product WHERE supplier_id = s.supplier_id) AS products,
        coalesce((
            SELECT sum(sale_value) FROM sales_fact
            WHERE product_id IN (SELECT product_id FROM dim_product WHERE supplier_id = s.supplier_id)
        ), 0) AS sale_value
    FROM (
        SELECT supplier_id, count(DISTINCT group_id) AS matched_groups,
            count(DISTINCT group_id) FILTER (supplier_name = group_name) AS exact_groups
        FROM dim_supplier LEFT JOIN supplier_group ON {names_match_sql("supplier_name", "group_name")}
        WHERE supplier_id IS NOT NULL GROUP BY ALL) s"""

PACK_FACTOR_AUDIT = f"""
    WITH known AS (
        SELECT product_id, list(max_factor) AS factors
        FROM dim_product JOIN product_master USING (product_code) WHERE max_factor != 0 GROUP BY ALL)
    SELECT tipo, product_id, count(*) AS fact_rows,
        count(*) FILTER (coalesce(pack_factor, 0) = 0) AS unusable_rows,
        count(*) FILTER (pack_factor != 0 AND NOT list_contains(factors, pack_factor)) AS deviating_rows,
        coalesce(sum(quantity) FILTER (coalesce(pack_factor, 0) = 0), 0) AS uncounted_quantity
    FROM ({_BOTH_FACTS}) LEFT JOIN known USING (product_id) WHERE product_id IS NOT NULL
    GROUP BY tipo, product_id HAVING unusable_rows + deviating_rows > 0"""

BRANCH_FEED_CHECK = f"""
    WITH different AS (
        SELECT *, count(*) AS copies
        FROM ({_BOTH_FACTS}) SEMI JOIN dim_day USING (day_key) SEMI JOIN dim_branch USING (branch_id)
        GROUP BY ALL),
    spans AS (
        SELECT tipo, branch_id, min(day_key) AS first_day, max(day_key) AS last_day
        FROM different GROUP BY ALL),
    due AS (
        SELECT DISTINCT tipo, branch_id, day_key
        FROM spans JOIN dim_day ON day_key BETWEEN first_day AND last_day)
    SELECT tipo, branch_id, day_key, coalesce(sum(copies), 0)::BIGINT AS fact_rows,
        count(copies) AS distinct_rows,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
        CASE WHEN count(copies) = 0 THEN 'missing' WHEN min(copies) > 1 THEN 'doubled' ELSE 'ok' END AS status
    FROM due LEFT JOIN different USING (tipo, branch_id, day_key) GROUP BY ALL"""

LATE_ARRIVAL_PROFILE = f"""
    SELECT *, sum(fact_rows) OVER (whole_month ORDER BY load_date) / sum(fact_rows) OVER whole_month
        AS share_loaded
    FROM (
        SELECT tipo, {PERIOD} AS periodo, loaded_at::DATE AS load_date,
            (loaded_at::DATE - last_day({FACT_DATE}))::INT AS days_after_month, count(*) AS fact_rows
        FROM ({_BOTH_FACTS}) WHERE {FACT_DATE} IS NOT NULL GROUP BY ALL)
    WINDOW whole_month AS (PARTITION BY tipo, periodo)"""


def _column_profile_sql(name: str) -> str:
    if name in ("FECHA", "ID_PROVEEDOR", "Cantidad", "Cajas", "ValorVenta"):
        blank_count_sql, max_length_sql = "NULL", "NULL"
    else:
        blank_count_sql = f"count(*) FILTER (trim({name}, ' ') = '')"
        max_length_sql = f"max(length({name}))"
    return f"""
        SELECT Periodo, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_values,
            count(DISTINCT {name}) AS distinct_values, ({blank_count_sql})::BIGINT AS blank_values,
            ({max_length_sql})::INT AS max_length
        FROM extracted GROUP BY Periodo"""


EXTRACT_COLUMN_PROFILE = (
    f"WITH extracted AS MATERIALIZED ({sales_rows()})"
    + " UNION ALL ".join(
        _column_profile_sql(name)
        for name in SALES.file_schema().names
        if name not in ("Periodo", "RowNum")
    )
)


def _connected_components_sql(members_sql: str) -> str:
    """Build the CTEs ``members`` (item, link) and ``clusters`` (the minimum of each item's component)."""
    return f"""
        WITH RECURSIVE members AS ({members_sql}),
        connected(item, other) AS (
            SELECT DISTINCT item, item FROM members
            UNION
            SELECT connected.item, b.item
            FROM connected JOIN members a ON a.item = other JOIN members b ON b.link = a.link),
        clusters AS (SELECT item, min(other) AS head, count(*) AS size FROM connected GROUP BY item)"""


_CODE_LINKS = """
    SELECT DISTINCT product_code AS item, nullif(nullif(trim(barcode, ' '), ''), '0') AS link
    FROM product_master WHERE product_code IS NOT NULL"""

PRODUCT_CODE_CLUSTERS = f"""{_connected_components_sql(_CODE_LINKS)}
    SELECT item AS product_code, head AS cluster_code, size AS cluster_size, cluster_barcodes
    FROM clusters
    JOIN (
        SELECT head, count(DISTINCT link) AS cluster_barcodes FROM clusters JOIN members USING (item)
        GROUP BY head
    ) USING (head)"""

_SUPPLIER_LINKS = """
    SELECT DISTINCT supplier_id AS item,
        unnest(['n' || nullif(lower(rtrim(supplier_name, ' ')), ''), 'c' || nullif(supplier_code, 0)]) AS link
    FROM dim_supplier WHERE supplier_id IS NOT NULL"""

SUPPLIER_IDENTITY_CLUSTERS = f"""{_connected_components_sql(_SUPPLIER_LINKS)}
    SELECT item AS supplier_id, head AS cluster_id, size AS cluster_size, cluster_groups,
        CASE WHEN cluster_groups = 1 THEN first_group END AS group_id
    FROM clusters
    JOIN (
        SELECT head, count(DISTINCT group_id) AS cluster_groups, min(group_id) AS first_group
        FROM clusters JOIN members USING (item)
        LEFT JOIN supplier_group ON link = 'n' || lower(rtrim(group_name, ' ')) GROUP BY head
    ) USING (head)"""
