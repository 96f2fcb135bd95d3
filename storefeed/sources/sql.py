"""DuckDB reference query for the landing summary, used to test the Spark job."""

from storefeed.functions.sql import PERIOD, fact_outcome_sql
from storefeed.sources.schemas import FACT_KEYS, LOOKUP_TABLES

_ALL_ROWS = " UNION ALL BY NAME ".join(
    [
        *(
            f"SELECT '{name}' AS table_name, day_key, quantity, {fact_outcome_sql(*keys)} AS outcome FROM {name}"
            for name, keys in FACT_KEYS.items()
        ),
        *(
            f"SELECT '{name}' AS table_name, 'landed' AS outcome FROM {name}"
            for name in LOOKUP_TABLES
        ),
    ]
)

WAREHOUSE_LANDING = f"""
    SELECT table_name, if(outcome = 'bad_day' OR day_key IS NULL, 'none', {PERIOD}) AS periodo, outcome,
        count(*) AS row_count, sum(quantity)::DECIMAL(38,10) AS quantity
    FROM ({_ALL_ROWS}) GROUP BY ALL"""
