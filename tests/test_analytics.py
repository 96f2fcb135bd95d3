"""Tests for analytics reports and for the accuracy of estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from math import ceil

import pytest

from storefeed.analytics import estimates, sales, sql, stock
from storefeed.plans.datasets import DATASETS
from tests.comparing import (
    parametrize_with_sql,
    assert_matches_sql,
    get_physical_plan,
    run_sql,
    values,
)


def query_sorted_rows(tables, statement):
    return sorted(zip(*run_sql(tables, statement).to_pydict().values()))


@parametrize_with_sql(
    sql,
    stock.sales_stock_daily,
    stock.closing_stock,
    stock.days_of_cover,
    stock.stockout_spells,
    stock.implied_receipts,
    sales.supplier_monthly_scorecard,
    sales.sales_hierarchy_rollup,
    sales.supplier_top_products,
    sales.product_abc_classes,
)
def test_matches_sql(result_of, tables, query, statement):
    assert_matches_sql(result_of(query, tables), tables, statement)


def test_stockout_spans_year_boundary_but_splits_on_null_quantity(spark, warehouse_of):
    quantities = {20231231: 0, 20240101: -2, 20240102: None, 20240103: 0, 20240104: 5}
    warehouse = warehouse_of(
        inventory_fact=[dict(day_key=key, quantity=q) for key, q in quantities.items()]
    )
    assert values(stock.stockout_spells(spark, warehouse)) == [
        (1, 1, date(2023, 12, 31), date(2024, 1, 1), 2, -2, False),
        (1, 1, date(2024, 1, 3), date(2024, 1, 3), 1, 0, True),
    ]


def test_days_of_cover_uses_28_calendar_day_window(spark, warehouse_of):
    units_sold = {20240206: 1000, 20240207: 13, 20240305: 1, 20240306: 1000}
    warehouse = warehouse_of(
        sales_fact=[dict(day_key=key, quantity=q) for key, q in units_sold.items()]
    )
    assert values(stock.days_of_cover(spark, warehouse), "sold_28d", "cover_days") == [
        (14, 20.0)
    ]


@pytest.mark.parametrize(
    "second, classes",
    [("15", "ABC"), ("15.0000000001", "AAC"), ("14.9999999999", "ABB")],
)
def test_abc_class_thresholds_are_exact(spark, warehouse_of, second, classes):
    facts = [
        dict(product_id=product_id, sale_value=value)
        for product_id, value in enumerate([80, second, 5])
    ]
    ranked = sales.product_abc_classes(spark, warehouse_of(sales_fact=facts))
    assert values(ranked, "place", "abc_class") == list(enumerate(classes, 1))


def test_top_products_limit_is_applied_before_shuffle(spark, sample):
    assert "10, Partial" in get_physical_plan(
        sales.supplier_top_products(spark, sample)
    )


def test_size_estimates_are_within_five_percent(spark, tables):
    estimated = values(estimates.export_size_estimate(spark, tables))
    exact = query_sorted_rows(tables, sql.EXACT_EXPORT_SIZES)
    for (*actual_fields, estimate, chunk_count), (*expected_fields, row_count) in zip(
        estimated, exact, strict=True
    ):
        assert actual_fields == expected_fields
        assert estimate == pytest.approx(row_count, rel=0.05, abs=5)
        assert chunk_count == ceil(estimate / 2500) >= 1


def test_reach_estimates_are_within_five_percent(spark, tables):
    estimated = values(estimates.supplier_reach_estimate(spark, tables))
    exact = query_sorted_rows(tables, sql.EXACT_SUPPLIER_REACH)
    for (*actual_fields, estimate), (*expected_fields, pair_count) in zip(
        estimated, exact, strict=True
    ):
        assert actual_fields == expected_fields
        assert estimate == pytest.approx(pair_count, rel=0.05, abs=2)


def test_overall_reach_is_computed_from_stored_monthly_sketches(
    spark, warehouse_of, root
):
    sketches = estimates.ReachSketches(spark, root)
    for day, branches in ((20240201, (1, 2)), (20240301, (2, 3))):
        warehouse = warehouse_of(
            sales_fact=[dict(day_key=day, branch_id=branch) for branch in branches]
        )
        sketches.refresh(warehouse, [str(day)[:6]])
    assert values(sketches.estimates()) == [
        (252, "202402", 2, 2),
        (252, "202403", 2, 2),
        (252, "all", 4, 3),
    ]


def test_read_bounds_match_exact_quantiles(spark, tables):
    expected = []
    for dataset in DATASETS:
        ids = query_sorted_rows(
            tables,
            f"SELECT product_id FROM {dataset.fact_table} WHERE product_id IS NOT NULL",
        )
        bounds = [ids[ceil(n * len(ids) / 32) - 1][0] for n in range(1, 32)]
        bound_counts = Counter(bounds)
        expected += [
            (dataset.tipo, n, len(ids), bound, bound_counts[bound] > 1)
            for n, bound in enumerate(bounds, 1)
        ]
    assert values(estimates.balanced_read_bounds(spark, tables)) == sorted(expected)


def test_price_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, tables
):
    prices_sql = """
        SELECT product_id, list_sort(list(sale_value::DOUBLE / quantity::DOUBLE)) FROM sales_fact
        WHERE product_id IS NOT NULL AND quantity > 0 AND sale_value > 0 GROUP BY product_id"""
    estimated = values(estimates.unit_price_quantiles(spark, tables))
    for (product_id, count, *quantile_prices), (expected_id, prices) in zip(
        estimated, query_sorted_rows(tables, prices_sql), strict=True
    ):
        assert (product_id, count, quantile_prices) == (
            expected_id,
            len(prices),
            sorted(quantile_prices),
        )
        assert (quantile_prices[0], quantile_prices[-1]) == pytest.approx(
            (prices[0], prices[-1])
        )
        for quantile, price in zip((0.05, 0.5, 0.95), quantile_prices[1:]):
            lower_rank = bisect_left(prices, price * (1 - 1e-12))
            upper_rank = bisect_right(prices, price * (1 + 1e-12))
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.01) * count
                and upper_rank >= (quantile - 0.01) * count
            )
