"""DuckDB reference queries used to test the exactly specified parts of the model outputs."""

from storefeed.analytics.sql import DAILY_STOCK
from storefeed.functions.sql import FACT_DATE, lookup_join_sql

KNOWN_CATEGORIES = f"""
    SELECT product_id, min(category_row.lookup_id) AS known_category,
        CASE WHEN known_category IS NULL THEN 'unlabelled' WHEN product_id % 5 = 0 THEN 'test'
            ELSE 'train' END AS role
    FROM dim_product
    {lookup_join_sql("line", "line_id", "LEFT")}
    {lookup_join_sql("category", "line_row.parent_id", "LEFT")}
    WHERE product_id IS NOT NULL GROUP BY product_id"""

PRICE_ELASTICITY = f"""
    WITH days AS (
        SELECT product_id, branch_id, ln(sum(quantity)) AS y, ln(sum(sale_value)::DOUBLE / sum(quantity)) AS x
        FROM sales_fact WHERE day_key IS NOT NULL AND branch_id IS NOT NULL AND quantity > 0
            AND sale_value > 0
        GROUP BY day_key, product_id, branch_id),
    centred AS (
        SELECT product_id, x - avg(x) OVER series AS x, y - avg(y) OVER series AS y
        FROM days WINDOW series AS (PARTITION BY product_id, branch_id))
    SELECT known_category AS category_id, count(*) AS observations, count(DISTINCT product_id) AS products,
        CASE WHEN sum(x * x) >= 0.001 THEN sum(x * y) / sum(x * x) END AS elasticity
    FROM centred JOIN ({KNOWN_CATEGORIES}) USING (product_id) WHERE known_category IS NOT NULL GROUP BY ALL"""

ACTUAL_AND_BASELINE_DEMAND = f"""
    WITH days AS (
        SELECT product_id, {FACT_DATE} AS fact_date, sum(quantity)::DECIMAL(28,10) AS units
        FROM sales_fact WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL),
    horizon AS (
        SELECT product_id, unnest(range(14))::INT AS ahead
        FROM (SELECT DISTINCT product_id FROM days WHERE fact_date BETWEEN '2024-02-19' AND '2024-03-17'))
    SELECT h.product_id, DATE '2024-03-18' + ahead AS forecast_date, coalesce(a.units, 0) AS actual_units,
        coalesce(b.units, 0) AS baseline_units
    FROM horizon h
    LEFT JOIN days a ON a.product_id = h.product_id AND a.fact_date = DATE '2024-03-18' + ahead
    LEFT JOIN days b ON b.product_id = h.product_id AND b.fact_date = DATE '2024-03-11' + ahead % 7"""

STOCKOUT_OUTCOMES = f"""
    WITH stock AS ({DAILY_STOCK})
    SELECT product_id, branch_id, fact_date, stock_units, EXISTS (
        FROM stock later
        WHERE later.product_id = today.product_id AND later.branch_id = today.branch_id
            AND later.stock_units <= 0
            AND later.fact_date BETWEEN today.fact_date + 1 AND today.fact_date + 7) AS ran_out
    FROM stock today WHERE stock_units > 0 AND fact_date BETWEEN '2024-03-18' AND '2024-03-24'"""
