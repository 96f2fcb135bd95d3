"""Tests for the fact table, extract and master data audits."""

import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storefeed.audits import dropped_facts, extract_values, feeds, master_data, sql
from storefeed.operators import spreading
from storefeed.storage.tables import VersionedTable
from tests.brute_force import edit_distance
from tests.building import days
from tests.comparing import (
    parametrize_with_sql,
    assert_matches_sql,
    get_physical_plan,
    values,
)


@parametrize_with_sql(
    sql,
    dropped_facts.dropped_fact_audit,
    dropped_facts.orphan_key_worklist,
    extract_values.barcode_fanout_audit,
    extract_values.sales_reconciliation,
    extract_values.inventory_reconciliation,
    extract_values.sales_row_sources,
    extract_values.merged_label_audit,
    extract_values.pack_factor_audit,
    extract_values.extract_column_profile,
    feeds.branch_feed_check,
    feeds.late_arrival_profile,
    master_data.supplier_match_audit,
    master_data.supplier_identity_clusters,
    master_data.product_code_clusters,
)
def test_matches_sql(result_of, tables, query, statement):
    assert_matches_sql(result_of(query, tables), tables, statement)


def test_dropped_fact_is_attributed_to_furthest_join_reached(spark, warehouse_of, root):
    warehouse = warehouse_of(
        dim_product=[
            {},
            dict(brand_id=9),
            dict(product_id=2, brand_id=9),
            dict(product_id=2, supplier_id=9),
        ],
        sales_fact=[
            {},
            dict(product_id=2, branch_id=9),
            dict(branch_id=9),
            dict(day_key=None, product_id=9),
        ],
        inventory_fact=[],
    )
    audit = dropped_facts.dropped_fact_audit(spark, warehouse, root)
    assert values(audit, "periodo", "outcome", "fact_rows") == [
        ("202403", "branch", 1),
        ("202403", "exported", 1),
        ("202403", "supplier", 1),
        ("none", "day", 1),
    ]
    dropped = VersionedTable(spark, f"{root}/dropped/sales_fact").read()
    assert values(dropped, "product_id", "outcome") == [
        (1, "branch"),
        (2, "supplier"),
        (9, "day"),
    ]


def test_audit_aggregates_facts_before_joining(spark, warehouse_of, root):
    plan = get_physical_plan(
        dropped_facts.dropped_fact_audit(spark, warehouse_of(), root)
    )
    nodes = re.split(r"\n\n(?=\(\d+\) )", plan)
    post_scan_nodes = [
        next_node for node, next_node in pairwise(nodes) if "_fact.parquet" in node
    ]
    assert len(post_scan_nodes) == 2 and all(
        "partial_count" in node for node in post_scan_nodes
    )


def test_sales_reconciliation_balances_exactly(spark, messy):
    months = extract_values.sales_reconciliation(spark, messy).collect()
    assert any(
        month.dropped_value and month.multiplied_value and month.rounding_value
        for month in months
    )
    for _, source, dropped, multiplied, rounding, exported, _ in months:
        assert exported == source - dropped + multiplied + rounding


def test_feed_check_finds_calendar_gaps_across_years(spark, warehouse_of):
    day_keys = [20221230, 20221230, 20240102, 20240102]
    warehouse = warehouse_of(
        dim_day=days(20221229, 20221230, 20230601, 20230601, 20240102, 20240103),
        sales_fact=[
            *(dict(day_key=key) for key in day_keys),
            dict(day_key=20240102, quantity=None),
        ],
        inventory_fact=[],
    )
    assert values(
        feeds.branch_feed_check(spark, warehouse), "day_key", "fact_rows", "status"
    ) == [
        (20221230, 2, "doubled"),
        (20230601, 0, "missing"),
        (20240102, 3, "ok"),
    ]


def test_supplier_group_suggestions_match_brute_force(spark, tables):
    def read_distinct_rows(table, *columns):
        rows = pq.read_table(
            f"{tables}/{table}.parquet", columns=list(columns)
        ).drop_null()
        return set(zip(*rows.to_pydict().values()))

    def normalize_name(name):
        return "".join(char for char in name.lower() if char not in " '.\r\n")

    groups = read_distinct_rows("supplier_group", "group_id", "group_name")
    expected = []
    for supplier_id, name in read_distinct_rows(
        "dim_supplier", "supplier_id", "supplier_name"
    ):
        if all(
            name.lower().rstrip(" ") != group_name.lower().rstrip(" ")
            for _, group_name in groups
        ):
            distances = [
                (
                    edit_distance(normalize_name(name), normalize_name(group_name)),
                    group_id,
                )
                for group_id, group_name in groups
            ]
            candidates = [candidate for candidate in distances if candidate[0] <= 2]
            distance, group_id = min(candidates, default=(None, None))
            expected.append((supplier_id, name, group_id, distance, len(candidates)))
    assert any(row[-1] for row in expected)
    assert values(master_data.supplier_group_suggestions(spark, tables)) == sorted(
        expected
    )


def test_column_profile_bounds_rows_per_partition(spark, warehouse_of, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(
        extract_values,
        "profile_columns",
        lambda rows, by: rows.select(F.spark_partition_id()),
    )
    warehouse = warehouse_of(
        dim_product=[dict(product_id=n, product_code=f"P{n}") for n in range(1000)],
        sales_fact=[dict(product_id=n) for n in range(1000)],
    )
    partition_sizes = Counter(
        values(extract_values.extract_column_profile(spark, warehouse))
    )
    assert partition_sizes.total() == 1000 and max(partition_sizes.values()) < 100


def test_column_profile_bounds_rows_per_partition_with_shared_product_labels(
    spark, warehouse_of, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 50)
    warehouse = warehouse_of(
        dim_product=[
            dict(product_id=n, product_code=f"P{n // 2}") for n in range(1200)
        ],
        sales_fact=[dict(product_id=n) for n in range(1200)],
    )
    monkeypatch.setattr(
        extract_values,
        "profile_columns",
        lambda rows, by: rows.select(F.spark_partition_id(), "Cantidad"),
    )
    partition_ids, quantities = zip(
        *values(extract_values.extract_column_profile(spark, warehouse))
    )
    assert quantities == (20,) * 600
    assert max(Counter(partition_ids).values()) <= 50
