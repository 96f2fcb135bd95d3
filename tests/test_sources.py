"""Tests for reading tables from folders, catalogs and databases into the landing zone."""

import pyarrow.parquet as pq
import pytest

from storefeed.plans.extracts import sales_extract
from storefeed.sources import sql
from storefeed.sources.landing import (
    LandedFacts,
    open_landed_warehouse,
    warehouse_landing,
)
from storefeed.sources.schemas import SchemaError
from storefeed.sources.warehouse import Warehouse
from tests.building import make_arrow_table, write_tables
from tests.comparing import (
    parametrize_with_sql,
    assert_matches_sql,
    to_local_path,
    values,
)

# Dummy test credential; the embedded database does not authenticate.
PASSWORD = "not-a-real-password"


@parametrize_with_sql(sql, warehouse_landing)
def test_matches_sql(result_of, tables, query, statement):
    assert_matches_sql(result_of(query, tables), tables, statement)


def test_schema_mismatch_fails_landing_before_any_write(spark, tmp_path, root):
    source_dir = write_tables(tmp_path)
    invalid_branches = (
        make_arrow_table("dim_branch", [{}])
        .drop_columns("format_id")
        .set_column(1, "branch_code", [[1]])
    )
    pq.write_table(invalid_branches, tmp_path / "dim_branch.parquet")
    with pytest.raises(
        SchemaError,
        match="dim_branch: .*branch_code is bigint, not string.*format_id is missing",
    ):
        warehouse_landing(spark, source_dir, root)
    assert not to_local_path(root).exists()


def test_landing_is_idempotent_and_reads_prune_by_month(spark, warehouse_of, root):
    facts = [
        {},
        {},
        dict(day_key=20240201),
        dict(day_key=20240230, branch_id=None),
        dict(product_id=None),
    ]
    warehouse = warehouse_of(sales_fact=facts)
    first_result, second_result = (
        values(warehouse_landing(spark, warehouse, root)) for _ in range(2)
    )
    assert first_result == second_result

    march_df = open_landed_warehouse(spark, root).read("sales_fact", ["202403"])
    assert march_df.count() == 2
    assert all("period=202403" in path for path in march_df.inputFiles())
    quarantine_df = LandedFacts(spark, root, "sales_fact").quarantine.read()
    assert values(quarantine_df, "day_key", "outcome") == [
        (20240230, "bad_day"),
        (20240305, "null_key"),
    ]


def test_catalog_source_supports_name_mappings_and_ignores_extra_columns(spark):
    partners_df = spark.createDataFrame(
        [("Sol", 7, True)], "title string, GROUP_ID long, extra boolean"
    )
    partners_df.createOrReplaceTempView("partners")
    warehouse = Warehouse.from_catalog(
        spark,
        {"supplier_group": "partners"},
        renames={"supplier_group": {"title": "group_name"}},
    )
    assert warehouse["supplier_group"].first().asDict() == {
        "group_id": 7,
        "group_name": "Sol",
    }
