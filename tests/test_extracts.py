"""Tests for the dimensions and the sales and inventory extracts."""

import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from storefeed.operators import joins, ordering, spreading
from storefeed.plans import dimensions, extracts, ranks, sql
from storefeed.plans.datasets import INVENTORY, SALES, SALES_IN_FULL_CASES
from storefeed.plans.dimensions import BarcodeJoinMode
from storefeed.plans.extracts import (
    extract_page,
    extract_rows,
    inventory_extract,
    build_labelled_aggregates,
    sales_extract,
)
from storefeed.session import session_setting
from storefeed.sources.warehouse import Warehouse
from storefeed.storage.scratch import materialize
from tests.building import day_key, days, make_lookup_rows
from tests.comparing import (
    parametrize_with_sql,
    assert_matches_sql,
    get_physical_plan,
    values,
)


@parametrize_with_sql(
    sql,
    dimensions.supplier_dimension,
    dimensions.supplier_name_cleanup,
    dimensions.product_master_collapse,
    dimensions.product_dimension,
    extracts.sales_extract,
    extracts.inventory_extract,
    extracts.supplier_sales_extract,
    extracts.supplier_inventory_extract,
    extracts.sales_extract_unique_barcode,
    extracts.inventory_extract_unique_barcode,
    extracts.extract_page,
)
def test_matches_sql(result_of, tables, query, statement):
    assert_matches_sql(result_of(query, tables), tables, statement)


def test_supplier_dimension_joins_on_raw_name(spark, warehouse_of):
    names = ["ÁBACO  ", " Ábaco", "Abaco", "D'Sol\r\n", "D'Mar", None]
    warehouse = warehouse_of(
        dim_supplier=[dict(supplier_name=name) for name in names],
        supplier_group=[
            dict(group_id=i, group_name=name)
            for i, name in enumerate(["Ábaco", "D'Sol\r\n", "DMar", None])
        ],
    )
    matched_df = dimensions.supplier_dimension(spark, warehouse)
    assert values(matched_df, "group_id", "supplier_name", "supplier_pk") == [
        (0, "ÁBACO  ", 0),
        (1, "DSol\r", 0),
    ]


def test_product_master_collapse_takes_max_of_each_column_independently(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        product_master=[dict(barcode="9", sku="A"), dict(barcode="10", sku="B")]
    )
    assert values(
        dimensions.product_master_collapse(spark, warehouse), "barcode", "sku"
    ) == [("9", "B")]


def test_sales_rounds_before_aggregation_and_inventory_rounds_after(
    spark, warehouse_of
):
    small_measures = dict(quantity="0.000000004", sale_value="-0.000000005")
    units_and_factors = [(10, 4), (5, 0), (5, None), (None, 3)]
    warehouse = warehouse_of(
        sales_fact=[
            dict(small_measures, case_units=units, pack_factor=factor)
            for units, factor in units_and_factors
        ],
        inventory_fact=[
            dict(physical_stock="0.004", quantity="2.5", pack_factor=2),
            dict(physical_stock="0.004", quantity=None, pack_factor=6),
        ],
    )
    assert values(
        sales_extract(spark, warehouse), "Cantidad", "Cajas", "ValorVenta"
    ) == [(0, Decimal("2.5"), Decimal("-0.00000004"))]
    assert values(
        inventory_extract(spark, warehouse), "StockFisico", "TCP", "Cajas", "FactorMax"
    ) == [(Decimal("0.01"), None, Decimal("1.5"), 6)]


@pytest.mark.parametrize(
    "dataset, expected",
    [
        (SALES, [("2", 20)]),
        (INVENTORY, [(None, 10), ("0", 10), ("2", 30)]),
        (replace(INVENTORY, barcodes=BarcodeJoinMode.PER_PRODUCT), [("2", 10)]),
    ],
    ids=["per variant", "per master row", "per product"],
)
def test_product_master_join_fans_out_facts(warehouse_of, dataset, expected):
    variant_rows = [dict(barcode=barcode) for barcode in (None, "0", "2", "2")]
    warehouse = warehouse_of(
        product_master=[*variant_rows, dict(barcode="2", status_code="B")]
    )
    assert values(extract_rows(warehouse, dataset), "barcode", "Cantidad") == expected


def test_sales_in_full_cases_excludes_partial_cases(warehouse_of):
    warehouse = warehouse_of(
        sales_fact=[dict(case_units=units, pack_factor=4) for units in (10, 10, -3)]
    )
    assert values(extract_rows(warehouse, SALES_IN_FULL_CASES), "Cajas") == [4]


def test_join_fan_out_is_counted_without_materializing_rows(warehouse_of):
    duplicate_rows = [{}] * 1000
    aggregates_df = build_labelled_aggregates(
        warehouse_of(
            dim_product=duplicate_rows,
            dim_supplier=duplicate_rows,
            product_master=duplicate_rows,
        ),
        INVENTORY,
    )
    assert values(aggregates_df, "copies") == [10**9]


def test_only_inventory_requires_world_lookup(warehouse_of):
    warehouse = warehouse_of(
        dim_lookup=[row for row in make_lookup_rows() if row["kind"] != "world"]
    )
    assert [
        extract_rows(warehouse, dataset).count() for dataset in (SALES, INVENTORY)
    ] == [1, 0]


def test_ids_with_equal_labels_aggregate_into_one_row(warehouse_of):
    warehouse = warehouse_of(
        dim_lookup=make_lookup_rows(dict(kind="warehouse", lookup_id=2)),
        dim_product=[{}, dict(product_id=2)],
        inventory_fact=[{}, dict(warehouse_id=2), dict(product_id=2)],
    )
    assert values(extract_rows(warehouse, INVENTORY), "Cantidad") == [30]


def test_auto_period_extracts_current_month(spark, warehouse_of):
    day_keys = [day_key(date.today()), 20240305]
    warehouse = warehouse_of(
        dim_day=days(*day_keys), sales_fact=[dict(day_key=key) for key in day_keys]
    )
    assert values(sales_extract(spark, warehouse, "auto"), "Periodo") == [
        str(day_keys[0])[:6]
    ]


def test_last_page_returns_remaining_rows_in_order(spark, warehouse_of):
    day_keys = range(20240310, 20240300, -1)
    warehouse = warehouse_of(
        dim_day=days(*day_keys), sales_fact=[dict(day_key=key) for key in day_keys]
    )
    page = extract_page(spark, warehouse, offset=7, size=5).collect()
    assert [(row.RowNum, row.FECHA.day) for row in page] == [(8, 8), (9, 9), (10, 10)]


@pytest.mark.parametrize(
    "settings", [dict(offset=-1), dict(size=0), dict(period="2024-03")]
)
def test_invalid_settings_are_rejected_before_reading(spark, root, settings):
    with pytest.raises(ValueError):
        extract_page(spark, root, **settings)


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(
        build_labelled_aggregates(Warehouse.open(spark, sample), SALES, ["202403"])
    )
    (scan,) = (node for node in plan.split("\n\n") if "sales_fact" in node)
    assert "GreaterThanOrEqual(day_key,20240300)" in scan
    assert "loaded_at" not in scan
    assert not any(
        node in plan
        for node in ("SinglePartition", "Cartesian", "NestedLoop", "Python")
    )


@pytest.mark.parametrize(
    "limit, shuffle_joins", [(joins.BROADCAST_BYTES, []), (20_000, ["product_id"])]
)
def test_product_dimension_is_shuffled_only_above_broadcast_threshold(
    spark, sample, monkeypatch, limit, shuffle_joins
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        label_join_plan = get_physical_plan(
            build_labelled_aggregates(Warehouse.open(spark, sample), INVENTORY)
        )
        extract_df = sales_extract(spark, sample)
        assert ("SortMergeJoin" in get_physical_plan(extract_df)) == bool(shuffle_joins)
    assert (
        re.findall(r"SortMergeJoin.*\nLeft keys \[1\]: \[([a-z_]+)", label_join_plan)
        == shuffle_joins
    )
    assert_matches_sql(extract_df, sample, sql.SALES_EXTRACT)


def test_product_labels_are_cached_across_fact_snapshots(warehouse_of):
    warehouse = warehouse_of()
    current_labels, historical_labels = (
        dimensions.product_labels(snapshot, SALES.barcodes, SALES.needs_world)
        for snapshot in (warehouse, warehouse.as_of(datetime(2024, 1, 1)))
    )
    assert current_labels is historical_labels


@pytest.fixture
def stored(monkeypatch):
    """Capture (physical plan, DataFrame) pairs for the aggregates and numbered rows that extracts materialize."""
    captured = []

    def materialize_spy(df):
        captured.append((get_physical_plan(df), materialize(df)))
        return captured[-1][1]

    for module in (extracts, ordering):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return captured


def test_row_numbering_without_broadcast_shuffles_no_raw_facts_or_labels(
    spark, messy, stored, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_sql(
            extracts.supplier_inventory_extract(spark, messy),
            messy,
            sql.SUPPLIER_INVENTORY_EXTRACT,
        )
    (aggregation_plan, _), (numbering_plan, _) = stored
    assert "Join" not in aggregation_plan and "partial_sum" in aggregation_plan
    assert "inventory_fact" not in numbering_plan and "_name" not in numbering_plan


def test_pagination_numbers_rows_only_for_days_in_page(spark, warehouse_of, stored):
    day_keys = range(20240301, 20240311)
    warehouse = warehouse_of(
        dim_day=days(*day_keys), sales_fact=[dict(day_key=key) for key in day_keys]
    )
    assert values(extract_page(spark, warehouse, offset=4, size=2), "RowNum") == [5, 6]
    assert stored[-1][1].count() == 2
    assert extract_page(spark, warehouse, offset=10).isEmpty()


def test_equal_labels_share_rank_across_partitions_without_shuffle_join(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    label_exprs = ("nullif(id % 3, 0) AS line", "id % 2 AS barcode")
    products_df = spark.range(3000).selectExpr(
        "id AS product_id", "1 AS copies", *label_exprs
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        ranked_df = ranks._rank_large_dimension(
            products_df, ["line", "branch", "barcode"]
        )
        assert "SortMergeJoin" not in get_physical_plan(ranked_df)
        rank_counts = values(
            ranked_df.groupBy(
                "line", "barcode", "rank_00", "rank_02", "stands_for_rank"
            ).count()
        )
    assert [row[4:] for row in rank_counts] == [(False, 499), (True, 1)] * 6
    line_ranks, barcode_ranks = (
        [row[col_index] for row in rank_counts[::2]] for col_index in (2, 3)
    )
    assert line_ranks[::2] == line_ranks[1::2] == sorted(set(line_ranks))
    assert barcode_ranks == sorted(set(barcode_ranks))


def test_row_numbering_keeps_rows_per_task_bounded(spark, sample, stored, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 30_000)
    extract_df = extracts.sales_extract_unique_barcode(spark, sample)
    assert max(values(stored[-1][1].groupBy("_slice").count(), "count")) < 2000
    assert_matches_sql(extract_df, sample, sql.SALES_EXTRACT_UNIQUE_BARCODE)
