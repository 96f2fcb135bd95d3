"""DuckDB reference queries for testing the Spark delivery simulations and log reports."""

from storefeed.exports.sql import TYPED_TABLE_EXPORT, manifests_sql
from storefeed.functions.sql import PERIOD

_MARCH_CHUNKS = (
    f"SELECT * FROM ({manifests_sql(2500, '20240331_233000')}) WHERE periodo = '202403'"
)

DAILY_EXPORT_RUN = f"""
    SELECT tipo, periodo, chunk_number, total_chunks, row_count, cantidad, file_name, 200 AS http_status
    FROM ({_MARCH_CHUNKS})"""

CHUNK_DELIVERY = f"""
    SELECT tipo, periodo, chunk_number, total_chunks, file_name,
        CASE chunk_number % 5 WHEN 2 THEN 500 WHEN 3 THEN NULL ELSE 200 END AS http_status,
        CASE http_status WHEN 500 THEN 'error' WHEN 200 THEN row_count::VARCHAR END AS response_body,
        chunk_number % 5 NOT IN (2, 3) AS delivered
    FROM ({_MARCH_CHUNKS}) WHERE tipo = 'inventario'"""

EXPORT_RUN_RESTART = f"""
    SELECT tipo, periodo, chunk_number, total_chunks, row_count, file_name,
        if(tipo = 'ventas' AND chunk_number % 2 = 1, 1, 2) AS delivered_in,
        if(tipo = 'ventas' AND chunk_number % 2 = 0, 2, 1) AS posts
    FROM ({_MARCH_CHUNKS})"""

TYPED_TABLE_DELIVERY = f"""
    SELECT *, max(chunk_number) OVER () AS total_chunks,
        'precios_data_20240331_233000_chunk_' || chunk_number || '.parquet' AS file_name,
        CASE chunk_number % 5 WHEN 2 THEN 500 WHEN 3 THEN NULL ELSE 200 END AS http_status,
        CASE http_status WHEN 500 THEN 'error' WHEN 200 THEN (count(*) OVER (PARTITION BY chunk_number))::VARCHAR
        END AS response_body,
        chunk_number % 5 NOT IN (2, 3) AS delivered
    FROM ({TYPED_TABLE_EXPORT})"""


def _manifests_as_of_sql(day: str) -> str:
    return f"""
        SELECT TIMESTAMP '{day}' AS run_at, tipo, periodo, chunk_number, total_chunks, row_count, cantidad,
            file_name
        FROM ({manifests_sql(5000, f"{day.replace('-', '')}_000000", f"loaded_at < '{day}'")})"""


_BETWEEN_RUNS = "WHERE loaded_at >= '2024-04-05' AND loaded_at < '2024-05-01'"

LATE_FACT_CATCH_UP = f"""
    WITH first_run AS (
        SELECT *, if((tipo, periodo, chunk_number) = ('inventario', '202401', 1), 503, 200) AS http_status
        FROM ({_manifests_as_of_sql("2024-04-05")})),
    due AS (
        SELECT tipo, periodo FROM first_run WHERE http_status = 503
        UNION SELECT 'ventas', {PERIOD} FROM sales_fact {_BETWEEN_RUNS}
        UNION SELECT 'inventario', {PERIOD} FROM inventory_fact {_BETWEEN_RUNS})
    FROM first_run
    UNION ALL SELECT *, 200 FROM ({_manifests_as_of_sql("2024-05-01")}) SEMI JOIN due USING (tipo, periodo)"""

ATTEMPTS = "SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS accepted FROM upload_log"

DELIVERY_REPORT = f"""
    WITH tried AS (
        SELECT *, max(total_chunks) OVER (PARTITION BY run_id, tipo) AS total FROM ({ATTEMPTS})),
    counted AS (
        SELECT run_id, tipo, total, count(*) AS attempts, max(sent_at) AS last_sent_at,
            count(DISTINCT chunk_number) FILTER (chunk_number BETWEEN 1 AND total) AS sent,
            count(DISTINCT chunk_number) FILTER (chunk_number BETWEEN 1 AND total AND accepted) AS arrived
        FROM tried GROUP BY ALL)
    SELECT run_id, tipo, total AS total_chunks, attempts, arrived AS delivered_chunks,
        sent - arrived AS failed_chunks, greatest(total, 0) - sent AS unsent_chunks,
        failed_chunks = 0 AND unsent_chunks = 0 AS complete, last_sent_at
    FROM counted"""

RESEND_LIST = f"""
    WITH tried AS ({ATTEMPTS}),
    unsent AS (
        SELECT run_id, tipo, file_name, chunk_number, count(*) OVER same_file AS attempts,
            http_status AS last_status, sent_at AS last_sent_at
        FROM tried WINDOW same_file AS (PARTITION BY run_id, tipo, file_name)
        QUALIFY NOT bool_or(accepted) OVER same_file
            AND row_number() OVER (same_file ORDER BY sent_at DESC, attempt_id DESC) = 1)
    SELECT *, EXISTS (
        FROM tried t WHERE accepted AND t.run_id = u.run_id AND t.tipo = u.tipo
            AND t.chunk_number = u.chunk_number
    ) AS number_taken
    FROM unsent u"""

RUN_SETTINGS_CHECK = """
    SELECT run_id,
        CASE WHEN wanted = 'auto' THEN strftime(started_at, '%Y%m')
            WHEN regexp_full_match(wanted, '[0-9]{6}') AND right(wanted, 2) BETWEEN '01' AND '12' THEN wanted
        END AS periodo,
        CASE WHEN regexp_full_match(size, '[0-9]+') THEN nullif(try_cast(size AS INT), 0) END AS chunk_size,
        CASE WHEN periodo IS NULL THEN 'bad_period' WHEN chunk_size IS NULL THEN 'bad_chunk_size'
            ELSE 'ok' END AS verdict,
        coalesce(started_at < previous_start + INTERVAL 60 SECOND, false) AS double_start
    FROM (
        SELECT *, trim(period_setting, ' ') AS wanted, trim(chunk_size_setting, ' ') AS size,
            lag(started_at) OVER (PARTITION BY site_id ORDER BY started_at, run_id) AS previous_start
        FROM export_runs)"""

_VALID_RUNS = f"""
    SELECT run_id, site_id, periodo, started_at
    FROM export_runs JOIN ({RUN_SETTINGS_CHECK}) USING (run_id) WHERE verdict = 'ok'"""

MISSED_RUN_REPORT = f"""
    WITH watched AS (
        SELECT site_id, unnest(generate_series(
            min(started_at)::DATE, (SELECT max(started_at)::DATE FROM export_runs), INTERVAL 1 DAY))::DATE AS on_day
        FROM export_runs GROUP BY site_id),
    missed AS (
        SELECT *, on_day - (row_number() OVER (PARTITION BY site_id ORDER BY on_day))::INT AS stretch
        FROM (FROM watched EXCEPT SELECT site_id, started_at::DATE FROM ({_VALID_RUNS})))
    SELECT site_id, min(on_day) AS first_day, max(on_day) AS last_day, count(*)::INT AS missed_days,
        bool_or(day(on_day + 1) = 1) AS spans_month_end
    FROM missed GROUP BY site_id, stretch"""

DELIVERY_FAILURE_REASONS = f"""
    WITH tried AS (
        SELECT *, bool_or(accepted) OVER (PARTITION BY run_id, tipo, file_name) AS arrived FROM ({ATTEMPTS}))
    SELECT site_id, tipo, http_status, response_body, count(*) AS attempts, count(DISTINCT run_id) AS runs,
        count(DISTINCT (run_id, file_name)) AS files,
        count(DISTINCT (run_id, file_name)) FILTER (NOT arrived) AS undelivered_files,
        min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
        last(run_id ORDER BY sent_at, attempt_id) AS last_run_id,
        last(file_name ORDER BY sent_at, attempt_id) AS last_file_name
    FROM tried LEFT JOIN export_runs USING (run_id) WHERE NOT accepted GROUP BY ALL"""

_LATE_FACTS_FILTER = f"WHERE {PERIOD} = periodo AND loaded_at > last_run_at"

STALE_PERIOD_REPORT = f"""
    SELECT *, missed_sales_rows + missed_inventory_rows > 0 AS stale
    FROM (
        SELECT *, (SELECT count(*) FROM sales_fact {_LATE_FACTS_FILTER}) AS missed_sales_rows,
            coalesce((SELECT sum(sale_value) FROM sales_fact {_LATE_FACTS_FILTER}), 0) AS missed_sale_value,
            (SELECT count(*) FROM inventory_fact {_LATE_FACTS_FILTER}) AS missed_inventory_rows
        FROM (SELECT site_id, periodo, max(started_at) AS last_run_at FROM ({_VALID_RUNS}) GROUP BY ALL))"""

SUPERSEDED_FILES = f"""
    WITH runs AS ({_VALID_RUNS}),
    keepers AS (
        SELECT site_id, periodo, tipo, run_id AS superseded_by, started_at AS kept_start
        FROM runs JOIN ({DELIVERY_REPORT}) USING (run_id) WHERE complete
        QUALIFY row_number() OVER (
            PARTITION BY site_id, periodo, tipo ORDER BY started_at DESC, run_id DESC) = 1)
    SELECT run_id, tipo, file_name, site_id, periodo, superseded_by
    FROM (SELECT DISTINCT run_id, tipo, file_name FROM upload_log)
    JOIN runs USING (run_id) JOIN keepers USING (site_id, periodo, tipo)
    WHERE (started_at, run_id) < (kept_start, superseded_by)"""
