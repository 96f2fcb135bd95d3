"""SQL fragments shared by the DuckDB reference queries."""

PERIOD = "left(day_key::VARCHAR, 6)"
FACT_DATE = "CASE WHEN day_key BETWEEN 10000000 AND 99999999 THEN try_strptime(day_key::VARCHAR, '%Y%m%d')::DATE END"


def sum_cases_sql(units: str) -> str:
    """Build SQL for the rounded sum of cases, using integer arithmetic because DuckDB divides as doubles."""
    scaled = f"(({units})::DECIMAL(28,4) * 10000)::HUGEINT * 1000000"
    factor = "nullif(pack_factor, 0)::HUGEINT"
    quotient = f"sign({scaled}) * sign({factor}) * ((2 * abs({scaled}) + abs({factor})) // (2 * abs({factor})))"
    return f"round(sum(coalesce({quotient}, 0))::DECIMAL(27,0) * 0.0000000001, 2)::DECIMAL(28,2)"


def names_match_sql(left: str, right: str) -> str:
    """Build a predicate that compares two names, ignoring case and trailing spaces."""
    return f"lower(rtrim({left}, ' ')) = lower(rtrim({right}, ' '))"


def lookup_join_sql(kind: str, key: str, how: str = "") -> str:
    """Build a join to the ``dim_lookup`` rows of the given kind, aliased as ``<kind>_row``."""
    return f"{how} JOIN dim_lookup {kind}_row ON {kind}_row.kind = '{kind}' AND {kind}_row.lookup_id = {key}"


def fact_outcome_sql(*keys: str) -> str:
    """Build an expression for a fact's ingestion outcome: 'landed' or the rejection reason."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    return f"CASE WHEN {FACT_DATE} IS NULL THEN 'bad_day' WHEN {has_null_key} THEN 'null_key' ELSE 'landed' END"
