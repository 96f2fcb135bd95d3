"""Tests for delta exports and incremental table merges."""

from decimal import Decimal
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from storefeed.incremental import delta, sql
from storefeed.incremental.delta import (
    DeltaFeed,
    inventory_delta_export,
    sales_delta_export,
)
from storefeed.incremental.merges import LatestInventory, SalesTotals
from storefeed.operators import spreading
from storefeed.plans.datasets import INVENTORY
from storefeed.sources.schemas import SchemaError
from storefeed.storage.tables import Load
from tests.building import days
from tests.comparing import (
    parametrize_with_sql,
    assert_matches_sql,
    to_local_path,
    get_physical_plan,
    values,
)


@parametrize_with_sql(sql, sales_delta_export, inventory_delta_export)
def test_matches_sql(result_of, tables, query, statement):
    assert_matches_sql(result_of(query, tables), tables, statement)


def test_delta_captures_changes_between_stored_and_new_state(spark, warehouse_of, root):
    def make_inventory_warehouse(quantity_by_day):
        facts = [
            dict(day_key=key, quantity=quantity)
            for key, quantity in quantity_by_day.items()
        ]
        return warehouse_of(
            dim_day=days(*quantity_by_day), inventory_fact=facts, product_master=[]
        )

    feed = DeltaFeed(spark, root, INVENTORY)
    feed.set_baseline(
        make_inventory_warehouse({20240101: None, 20240201: None, 20240202: 5})
    )
    updated_warehouse = make_inventory_warehouse(
        {20231231: 1, 20240101: None, 20240201: 0}
    )
    assert values(
        feed.advance(updated_warehouse),
        "day_key",
        "change_type",
        "old_Cantidad",
        "Cantidad",
    ) == [
        (20231231, "insert", None, 1),
        (20240201, "update", None, 0),
        (20240202, "delete", 5, None),
    ]
    assert sorted(feed.delta(2).current().folders) == ["202312", "202402"]
    assert feed.advance(updated_warehouse).isEmpty()

    corrected_warehouse = make_inventory_warehouse(
        {20231231: 2, 20240101: 2, 20240201: 0}
    )
    assert values(feed.advance(corrected_warehouse, ["202401"]), "day_key") == [
        20240101
    ]
    assert values(feed.advance(corrected_warehouse), "day_key") == [20231231]

    # Deltas never overwrite each other; combined, they give the net changes from the baseline to the latest state.
    assert feed.pending() == range(2, 6)
    assert values(
        feed.pending_changes(), "day_key", "change_type", "old_Cantidad", "Cantidad"
    ) == [
        (20231231, "insert", None, 2),
        (20240101, "update", None, 2),
        (20240201, "update", None, 0),
        (20240202, "delete", 5, None),
    ]
    feed.acknowledge(4)
    assert values(feed.pending_changes(), "day_key", "change_type", "old_Cantidad") == [
        (20231231, "update", 1)
    ]


def test_delta_export_retry_returns_same_changes(spark, warehouse_of, root):
    warehouse = warehouse_of(sales_fact=[{}, dict(loaded_at="2024-03-20")])
    first, second = (
        values(sales_delta_export(spark, warehouse, root), "old_cantidad", "Cantidad")
        for _ in range(2)
    )
    assert first == second == [(10, 20)]


def test_late_arriving_row_rewrites_only_its_partition_and_preserves_types(
    spark, warehouse_of, root
):
    totals = SalesTotals(spark, root)
    day_keys = (20240305, 20240306, 20240332, 0, 77, -20240305, 99999999)
    totals.merge(
        warehouse_of(sales_fact=[dict(day_key=key) for key in day_keys])["sales_fact"],
        Load("all"),
    )
    before = totals.table.current()
    totals.merge(warehouse_of()["sales_fact"], Load("late"))
    after = totals.table.current()

    assert sorted(after.folders) == ["202403", "20240305", "20240306", "none"]
    assert [
        partition
        for partition in after.folders
        if after.folders[partition] != before.folders[partition]
    ] == ["20240305"]
    assert (
        len(
            {
                tuple(pq.read_schema(path).types)
                for path in to_local_path(totals.table.path).glob("v*/*/*.parquet")
            }
        )
        == 1
    )


def test_sales_totals_merge_is_idempotent_and_rounds_cases_once(
    spark, warehouse_of, root
):
    partial_case_row = dict(case_units=1, pack_factor=3, quantity=None)
    loads = {
        "monday": [partial_case_row, dict(day_key=20240201), dict(branch_id=None)],
        "tuesday": [dict(partial_case_row, loaded_at="2024-04-01")],
    }
    for load_name in ("monday", "tuesday", "monday"):
        totals = SalesTotals(spark, root)
        totals.merge(
            warehouse_of(sales_fact=loads[load_name])["sales_fact"], Load(load_name)
        )

    assert values(
        totals.read(), "day_key", "fact_rows", "cantidad", "cajas", "valor_venta"
    ) == [
        (20240201, 1, 10, 10, 100),
        (20240305, 2, None, Decimal("0.67"), 200),
    ]
    assert values(totals.quarantine.read(), "branch_id", "outcome") == [
        (None, "null_key")
    ]


def test_merge_rejects_schema_mismatch(spark, root):
    with pytest.raises(SchemaError, match="day_key is missing"):
        SalesTotals(spark, root).merge(spark.range(1), Load("monday"))


@pytest.mark.parametrize("order", [("early", "late"), ("late", "early")])
def test_merge_keeps_latest_snapshot_regardless_of_load_order(
    spark, warehouse_of, root, order
):
    correction = dict(loaded_at="2024-03-09")
    loads = {
        "early": [{}, dict(day_key=20240201), dict(warehouse_id=None)],
        "late": [
            dict(correction, quantity=None),
            dict(correction, quantity=None),
            dict(correction, quantity=4),
        ],
    }
    inventory = LatestInventory(spark, root)
    for load_name in order:
        inventory.merge(
            warehouse_of(inventory_fact=loads[load_name])["inventory_fact"],
            Load(load_name),
        )

    assert values(inventory.read(), "day_key", "quantity") == [
        (20240201, 10),
        (20240305, None),
        (20240305, 4),
    ]
    assert inventory.quarantine.read().count() == 1
    (february_folder,) = inventory.table.current().folders["20240201"]
    assert february_folder.startswith(f"v{order.index('early') + 1:06d}")


def make_six_product_warehouse(warehouse_of, *extra_facts):
    day_keys = range(20240301, 20240311)
    return warehouse_of(
        dim_day=days(*day_keys),
        dim_product=[
            dict(product_id=product_id, product_code=f"P{product_id}")
            for product_id in range(6)
        ],
        inventory_fact=[
            *(
                dict(day_key=key, product_id=product_id)
                for key in day_keys
                for product_id in range(6)
            ),
            *extra_facts,
        ],
    )


def test_stored_state_is_clustered_by_product(spark, warehouse_of, root):
    feed = DeltaFeed(spark, root, INVENTORY)
    feed.set_baseline(make_six_product_warehouse(warehouse_of))
    codes_per_file = [
        pq.read_table(path)["product_code"]
        for path in to_local_path(feed.state.path).glob("v*/*/*.parquet")
    ]
    assert [
        len(list(group))
        for codes in codes_per_file
        for _, group in groupby(codes.to_pylist())
    ] == [10] * 6


def test_delta_is_unchanged_when_skewed_products_are_split(spark, messy, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    monkeypatch.setattr("storefeed.incremental.delta.tasks_for", lambda *_: 4)
    assert_matches_sql(
        inventory_delta_export(spark, messy), messy, sql.INVENTORY_DELTA_EXPORT
    )


def test_single_pending_delta_is_read_without_shuffle(spark, warehouse_of, root):
    changes_df = inventory_delta_export(
        spark, warehouse_of(inventory_fact=[{}, dict(loaded_at="2024-03-20")]), root
    )
    assert "Exchange" not in get_physical_plan(changes_df)
    assert values(changes_df, "change_type", "old_Cantidad", "Cantidad") == [
        ("update", 10, 20)
    ]


def test_delta_shuffles_only_rows_of_changed_products(
    spark, warehouse_of, root, monkeypatch
):
    shuffled_row_counts = []
    monkeypatch.setattr(
        delta,
        "tasks_for",
        lambda _, row_count: shuffled_row_counts.append(row_count) or 2,
    )
    feed = DeltaFeed(spark, root, INVENTORY)
    feed.set_baseline(make_six_product_warehouse(warehouse_of))
    baseline_df = feed.state.read()
    changes_df = feed.advance(
        make_six_product_warehouse(warehouse_of, dict(product_id=4))
    )
    assert values(changes_df, "CodProducto", "old_Cantidad", "Cantidad") == [
        ("P4", 10, 20)
    ]

    monkeypatch.setattr(delta, "CHECKSUM_BUCKETS", 1)
    assert values(
        delta.extract_changes(baseline_df, feed.state.read(), INVENTORY)
    ) == values(changes_df)
    assert shuffled_row_counts == [20, 120]
