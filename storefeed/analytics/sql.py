"""DuckDB reference queries for the reports, and exact baselines for testing the estimates."""

from storefeed.functions.sql import FACT_DATE, PERIOD
from storefeed.plans.sql import PRODUCT_GROUPS, inventory_rows, sales_rows


def _valid_facts_sql(fact_table: str) -> str:
    return f"""(
        SELECT *, {FACT_DATE} AS fact_date FROM {fact_table}
        WHERE fact_date IS NOT NULL AND product_id IS NOT NULL AND branch_id IS NOT NULL)"""


DAILY_STOCK = f"""
    SELECT fact_date, product_id, branch_id, sum(quantity)::DECIMAL(28,4) AS stock_units
    FROM {_valid_facts_sql("inventory_fact")} WHERE quantity IS NOT NULL GROUP BY ALL"""

_DAILY_SALES = f"""
    SELECT fact_date, product_id, branch_id, sum(quantity)::DECIMAL(28,10) AS sold_units,
        sum(sale_value)::DECIMAL(28,10) AS sale_value
    FROM {_valid_facts_sql("sales_fact")} GROUP BY ALL"""

SALES_STOCK_DAILY = f"""
    SELECT fact_date, product_id, branch_id, sold_units, sale_value, stock_units,
        CASE WHEN stock.fact_date IS NULL THEN 'sales_only' WHEN sales.fact_date IS NULL THEN 'stock_only'
            ELSE 'both' END AS presence
    FROM ({_DAILY_SALES}) sales
    FULL JOIN (
        SELECT fact_date, product_id, branch_id, sum(quantity)::DECIMAL(28,4) AS stock_units
        FROM {_valid_facts_sql("inventory_fact")} GROUP BY ALL
    ) stock USING (fact_date, product_id, branch_id)"""

CLOSING_STOCK = f"""
    SELECT strftime(fact_date, '%Y%m') AS periodo, product_id, branch_id, count(*) AS days_seen,
        min(fact_date) AS first_day, max(fact_date) AS last_day,
        arg_min(stock_units, fact_date) AS opening_units,
        arg_max(stock_units, fact_date) AS closing_units, avg(stock_units)::DOUBLE AS average_units
    FROM ({DAILY_STOCK}) GROUP BY ALL"""

DAYS_OF_COVER = f"""
    SELECT *,
        CASE WHEN stock_units <= 0 THEN 0
            WHEN sold_28d > 0 THEN 28 * stock_units::DOUBLE / sold_28d END AS cover_days,
        cover_days IS NULL AS dead_stock
    FROM (
        SELECT stock.*, coalesce(sum(sold_units), 0) AS sold_28d
        FROM ({DAILY_STOCK}) stock
        LEFT JOIN ({_DAILY_SALES}) sales ON sales.product_id = stock.product_id
            AND sales.branch_id = stock.branch_id
            AND sales.fact_date BETWEEN stock.fact_date - 27 AND stock.fact_date
        GROUP BY ALL)"""

STOCKOUT_SPELLS = f"""
    WITH stock AS ({DAILY_STOCK}),
    out_days AS (FROM stock WHERE stock_units <= 0),
    starts AS (
        SELECT product_id, branch_id, fact_date, fact_date AS first_day
        FROM out_days
        ANTI JOIN (SELECT * REPLACE (fact_date + 1 AS fact_date) FROM out_days)
            USING (product_id, branch_id, fact_date)),
    spells AS (
        SELECT product_id, branch_id, first_day, max(out_days.fact_date) AS last_day,
            count(*)::INT AS spell_days,
            min(stock_units) AS lowest_units
        FROM out_days ASOF JOIN starts USING (product_id, branch_id, fact_date) GROUP BY ALL)
    SELECT spells.*, coalesce(stock_units > 0, false) AS restocked
    FROM spells LEFT JOIN (SELECT *, fact_date - 1 AS last_day FROM stock)
        USING (product_id, branch_id, last_day)"""

IMPLIED_RECEIPTS = f"""
    WITH stock AS ({DAILY_STOCK}),
    flows AS (
        SELECT fact_date, product_id, branch_id, stock_units - day_before + coalesce(sold_units, 0) AS flow
        FROM stock
        JOIN (SELECT fact_date + 1 AS fact_date, product_id, branch_id, stock_units AS day_before FROM stock)
            USING (fact_date, product_id, branch_id)
        LEFT JOIN ({_DAILY_SALES}) USING (fact_date, product_id, branch_id))
    SELECT strftime(fact_date, '%Y%m') AS periodo, product_id, branch_id, count(*) AS days_compared,
        count(*) FILTER (flow > 0) AS receipt_days, sum(greatest(flow, 0)) AS received_units,
        sum(greatest(-flow, 0)) AS lost_units
    FROM flows GROUP BY ALL"""

SUPPLIER_MONTHLY_SCORECARD = f"""
    WITH stock AS (
        SELECT Periodo, ID_PROVEEDOR,
            if(day_key = max(day_key) OVER (PARTITION BY Periodo), Cantidad, 0) AS closing
        FROM ({inventory_rows(more="day_key")})),
    months AS (
        SELECT Periodo, ID_PROVEEDOR, coalesce(sum(ValorVenta), 0) AS sale_value,
            coalesce(sum(Cantidad), 0) AS sold_units, count(DISTINCT CodProducto) AS products,
            count(DISTINCT COD_SUCURSAL) AS branches, coalesce(sum(closing), 0) AS closing_units
        FROM (FROM ({sales_rows()}) UNION ALL BY NAME FROM stock) GROUP BY ALL),
    month_after AS (
        SELECT strftime(strptime(Periodo, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS Periodo, ID_PROVEEDOR,
            sale_value AS previous_value
        FROM months WHERE regexp_full_match(Periodo, '[0-9]{{4}}(0[1-9]|1[0-2])'))
    SELECT months.*,
        sale_value::DOUBLE / nullif(sum(sale_value) OVER (PARTITION BY Periodo), 0) AS value_share,
        previous_value
    FROM months LEFT JOIN month_after USING (Periodo, ID_PROVEEDOR)"""

SALES_HIERARCHY_ROLLUP = f"""
    SELECT Periodo, (3 - grouping(CATEGORIA) - grouping(DESC_LINEA) - grouping(DESC_MARCA))::INT AS depth,
        CATEGORIA, DESC_LINEA, DESC_MARCA, count(*) AS extract_rows, sum(Cantidad) AS cantidad,
        sum(Cajas) AS cajas, sum(ValorVenta) AS valor_venta
    FROM ({sales_rows()}) GROUP BY Periodo, ROLLUP (CATEGORIA, DESC_LINEA, DESC_MARCA)"""

SUPPLIER_TOP_PRODUCTS = f"""
    WITH branches AS (
        SELECT Periodo, ID_PROVEEDOR, CodProducto, COD_SUCURSAL, sum(ValorVenta) AS worth
        FROM ({sales_rows()}) WHERE CodProducto IS NOT NULL AND ValorVenta IS NOT NULL GROUP BY ALL),
    best AS (
        FROM branches WHERE COD_SUCURSAL IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY Periodo, ID_PROVEEDOR, CodProducto ORDER BY worth DESC, COD_SUCURSAL) = 1)
    SELECT Periodo, ID_PROVEEDOR,
        row_number() OVER (PARTITION BY Periodo, ID_PROVEEDOR ORDER BY sale_value DESC, CodProducto)::INT
            AS place,
        CodProducto, sale_value, COD_SUCURSAL AS best_branch, worth AS best_branch_value
    FROM (SELECT Periodo, ID_PROVEEDOR, CodProducto, sum(worth) AS sale_value FROM branches GROUP BY ALL)
    LEFT JOIN best USING (Periodo, ID_PROVEEDOR, CodProducto)
    QUALIFY place <= 10"""

PRODUCT_ABC_CLASSES = f"""
    WITH products AS (
        SELECT {PERIOD} AS periodo, product_id, sum(sale_value)::DECIMAL(28,10) AS sale_value
        FROM sales_fact WHERE product_id IS NOT NULL AND {FACT_DATE} IS NOT NULL GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER by_value AS place, sum(sale_value) OVER by_value AS so_far,
            sum(sale_value) OVER (PARTITION BY periodo) AS total
        FROM products WHERE sale_value > 0
        WINDOW by_value AS (PARTITION BY periodo ORDER BY sale_value DESC, product_id))
    SELECT periodo, product_id, sale_value, place, so_far::DOUBLE / total AS cumulative_share,
        CASE WHEN (so_far - sale_value) * 100 < total * 80 THEN 'A'
            WHEN (so_far - sale_value) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""

EXACT_EXPORT_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{tipo}' AS tipo, Periodo AS periodo, sum(joined)::BIGINT AS joined_rows, count(*) AS extract_rows
    FROM ({build_query(more="count(*) AS joined")}) GROUP BY ALL"""
    for tipo, build_query in [("ventas", sales_rows), ("inventario", inventory_rows)]
)

EXACT_SUPPLIER_REACH = f"""
    SELECT group_id, coalesce(period, 'all') AS periodo, count(*) AS fact_rows,
        count(DISTINCT (product_id, branch_id)) AS pairs
    FROM (SELECT *, {PERIOD} AS period FROM sales_fact) JOIN ({PRODUCT_GROUPS}) USING (product_id)
    WHERE quantity > 0 AND day_key IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY group_id, ROLLUP (period)"""
