"""Helpers for comparing Spark and DuckDB results by column name, type and value."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from storefeed.sources.schemas import TABLES


def run_sql(folder, statement):
    """Run a SQL statement in DuckDB against the tables in a folder and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(conn.sql(statement))


def _normalize_table(table):
    """Convert timezone-aware timestamps to UTC and sort by all columns, floating-point ones last."""
    utc = pa.timestamp("us", "UTC")
    table = table.cast(
        pa.schema(
            (f.name, utc if getattr(f.type, "tz", None) else f.type)
            for f in table.schema
        )
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(df, expected):
    """Assert that a DataFrame has the same columns, types and rows as an Arrow table, ignoring row order."""
    actual, expected = _normalize_table(df.toArrow()), _normalize_table(expected)
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_sql(df, folder, statement):
    """Assert that a DataFrame equals the result of a SQL statement over the tables in a folder."""
    assert_same_rows(df, run_sql(folder, statement))


def computed(spark, query, folder):
    """Return a query's ``schema`` and rows, using a separate session so queries can run concurrently."""
    df = query(spark.newSession(), folder)
    arrow_table = df.toArrow()
    return SimpleNamespace(schema=df.schema, toArrow=lambda: arrow_table)


def nulls_first(row):
    """Return a sort key that orders nulls first, as Spark does."""
    return [(value is not None, value) for value in row]


def values(df, *columns):
    """Collect rows as tuples in ascending order, nulls first. Single-column rows become scalars."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(selected_df.collect(), key=nulls_first)
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def parametrize_with_sql(sql_module, *queries):
    """Parametrize a test with each query and the SQL constant of the same name, uppercased, in a module."""
    cases = [
        pytest.param(q, getattr(sql_module, q.__name__.upper()), id=q.__name__)
        for q in queries
    ]
    return pytest.mark.parametrize("query, statement", cases)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def to_local_path(path):
    """Convert a ``file:`` path returned by Spark to a local path."""
    return Path(path.removeprefix("file:"))
