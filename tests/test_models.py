"""Tests for the models: deterministic output columns, holdout accuracy and absence of data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefeed.models import sql
from storefeed.models.categories import product_category_prediction
from storefeed.models.demand import demand_forecast
from storefeed.models.elasticity import price_elasticity
from storefeed.models.lost_sales import lost_sales_estimate
from storefeed.models.stockouts import stockout_risk
from storefeed.sources.warehouse import Warehouse
from tests.building import day_key, make_lookup_rows
from tests.comparing import parametrize_with_sql, assert_matches_sql, values

TEN_WEEKS = [date(2024, 1, 8) + timedelta(offset) for offset in range(70)]


def warehouse_as_of(warehouse, last_day_key):
    """Return the warehouse with facts after `last_day_key` removed and the remaining facts repartitioned."""
    for table_name in ("sales_fact", "inventory_fact"):
        warehouse = warehouse.with_facts(
            table_name,
            warehouse[table_name]
            .where(F.col("day_key") <= last_day_key)
            .repartition(5),
        )
    return warehouse


@parametrize_with_sql(sql, price_elasticity)
def test_matches_sql(result_of, tables, query, statement):
    assert_matches_sql(result_of(query, tables), tables, statement)


def test_elasticity_uses_only_within_product_variation(spark, warehouse_of):
    # The higher-priced product sells more, but doubling either product's price cuts its units sold to a quarter.
    observations = [(1, 16, 1), (1, 4, 2), (2, 400, 10), (2, 100, 20)]
    facts = [
        dict(
            day_key=day, product_id=product_id, quantity=units, sale_value=units * price
        )
        for day, (product_id, units, price) in enumerate(observations, 20240301)
    ]
    warehouse = warehouse_of(sales_fact=facts, dim_product=[{}, dict(product_id=2)])
    assert values(price_elasticity(spark, warehouse)) == [(1, 4, 2, pytest.approx(-2))]


def test_forecast_covers_active_products(spark, tables):
    forecast_df = demand_forecast(spark, tables)
    assert_matches_sql(
        forecast_df.drop("forecast_units"), tables, sql.ACTUAL_AND_BASELINE_DEMAND
    )
    assert all(
        0 <= units < float("inf") for units in values(forecast_df, "forecast_units")
    )


def test_forecast_beats_last_week_baseline_without_data_leakage(spark, sample):
    forecast_df = demand_forecast(spark, sample)
    model_error, baseline_error = forecast_df.selectExpr(
        "sum(abs(forecast_units - actual_units))",
        "double(sum(abs(baseline_units - actual_units)))",
    ).first()
    assert model_error < 0.85 * baseline_error

    as_of_forecast_df = demand_forecast(
        spark, warehouse_as_of(Warehouse.open(spark, sample), 20240317)
    )
    assert values(as_of_forecast_df.drop("actual_units")) == values(
        forecast_df.drop("actual_units")
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers(spark, warehouse_of):
    facts = [
        dict(day_key=day_key(day), quantity=2)
        for day in TEN_WEEKS
        for _ in range(1 + day.weekday())
    ]
    outliers = [
        dict(day_key=20240314, quantity=1_000_000),
        *[dict(day_key=20240305)] * 500,
    ]
    forecast_df = demand_forecast(spark, warehouse_of(sales_fact=facts + outliers))
    units_by_date = dict(values(forecast_df, "forecast_date", "forecast_units"))
    assert list(units_by_date.values()) == [2, 4, 6, 8, 10, 12, 14] * 2


def test_forecast_uses_history_from_earlier_months(spark, warehouse_of):
    def get_max_forecast(history_day_keys):
        facts = [
            dict(day_key=20240317, quantity=1),
            *(dict(day_key=key, quantity=5) for key in history_day_keys),
        ]
        return max(
            values(
                demand_forecast(spark, warehouse_of(sales_fact=facts)), "forecast_units"
            )
        )

    assert (get_max_forecast([]), get_max_forecast(range(20231201, 20231232))) == (1, 5)


def test_stockout_risk_covers_in_stock_days(spark, tables):
    risk_df = stockout_risk(spark, tables)
    assert_matches_sql(risk_df.drop("risk"), tables, sql.STOCKOUT_OUTCOMES)
    assert all(0 <= risk <= 1 for risk in values(risk_df, "risk"))


def test_stockout_risk_meets_holdout_auc_threshold_without_data_leakage(spark, sample):
    risk_df = stockout_risk(spark, sample)
    positive_scores, negative_scores = (
        np.array(values(risk_df.where(condition), "risk"))
        for condition in ("ran_out", "NOT ran_out")
    )
    assert min(len(positive_scores), len(negative_scores)) >= 100
    assert (np.sign(positive_scores[:, None] - negative_scores) + 1).mean() / 2 >= 0.85

    as_of_risk_df = stockout_risk(
        spark, warehouse_as_of(Warehouse.open(spark, sample), 20240319)
    )
    assert values(as_of_risk_df.drop("ran_out")) == values(
        risk_df.where("fact_date <= '2024-03-19'").drop("ran_out")
    )


def test_every_product_is_assigned_category_from_training_set(spark, tables):
    predictions_df = product_category_prediction(spark, tables)
    assert_matches_sql(
        predictions_df.drop("predicted_category"), tables, sql.KNOWN_CATEGORIES
    )
    train_categories = values(predictions_df.where("role = 'train'"), "known_category")
    assert set(values(predictions_df, "predicted_category")) <= set(train_categories)


def test_category_holdout_accuracy_beats_majority_class_baseline(spark, sample):
    predictions_pdf = product_category_prediction(spark, sample).toPandas()
    train_pdf, test_pdf = (
        predictions_pdf[predictions_pdf.role == role] for role in ("train", "test")
    )
    baseline_accuracy = (
        test_pdf.known_category == train_pdf.known_category.mode().min()
    ).mean()
    assert len(test_pdf) >= 100
    assert (
        test_pdf.known_category == test_pdf.predicted_category
    ).mean() >= baseline_accuracy + 0.4


def test_category_prediction_depends_only_on_name_and_brand(spark, warehouse_of):
    train_rows = [
        (1, "Arroz extra", 1, 1),
        (2, "Arroz largo", 1, 1),
        (3, "Jabón líquido", 2, 2),
    ]
    holdout_rows = [
        (5, "JABÓN\nLÍQUIDO", 2, 1),
        (6, "jabón líquido", 2, None),
        (7, None, None, None),
    ]
    columns = ("product_id", "product_name", "brand_id", "line_id")
    warehouse = warehouse_of(
        dim_lookup=make_lookup_rows(
            dict(kind="line", lookup_id=2, parent_id=2),
            dict(kind="category", lookup_id=2),
        ),
        dim_product=[dict(zip(columns, row)) for row in train_rows + holdout_rows],
    )
    predictions_df = product_category_prediction(spark, warehouse).where(
        "role != 'train'"
    )
    assert values(predictions_df, "product_id", "predicted_category") == [
        (5, 2),
        (6, 2),
        (7, 1),
    ]


def test_lost_sales_estimate_recovers_simulated_unmet_demand(spark, warehouse_of):
    rng = random.Random(2)
    sales_rows = []
    inventory_rows = []
    unmet_demand = {}
    for product_id, branch_id, day in (
        (p, b, day) for p in (1, 2, 3) for b in (1, 2) for day in TEN_WEEKS
    ):
        fact = dict(day_key=day_key(day), product_id=product_id, branch_id=branch_id)
        is_weekend = day.weekday() >= 5
        demand = round(
            10
            * product_id
            * branch_id
            * (3 if is_weekend else 1)
            * rng.uniform(0.8, 1.2)
        )
        if rng.random() < (0.3 if is_weekend else 0.05):
            inventory_rows.append(dict(fact, quantity=0))
            unmet_demand[product_id, branch_id] = (
                unmet_demand.get((product_id, branch_id), 0) + demand
            )
        else:
            inventory_rows.append(fact)
            sales_rows.append(dict(fact, quantity=demand, sale_value=demand * 2.5))

    estimates = lost_sales_estimate(
        spark, warehouse_of(sales_fact=sales_rows, inventory_fact=inventory_rows)
    ).collect()
    lost_units = {(row.product_id, row.branch_id): row.lost_units for row in estimates}
    assert lost_units == pytest.approx(unmet_demand, rel=0.15)
    assert all(
        row.lost_value == pytest.approx(2.5 * row.lost_units) for row in estimates
    )


def test_lost_sales_estimate_falls_back_to_other_branches_or_null(spark, warehouse_of):
    inventory_rows = [
        {},
        dict(branch_id=2, quantity=0),
        dict(branch_id=3, quantity=-1),
        dict(product_id=2, quantity=0),
    ]
    sales_rows = [
        {},
        dict(branch_id=2, quantity=4),
        dict(branch_id=3, quantity=25),
        dict(day_key=None),
    ]
    estimates_df = lost_sales_estimate(
        spark, warehouse_of(sales_fact=sales_rows, inventory_fact=inventory_rows)
    )
    assert values(
        estimates_df, "product_id", "branch_id", "lost_units", "lost_value"
    ) == [
        (1, 2, 6.0, 60.0),
        (1, 3, 0.0, 0.0),
        (2, 1, None, None),
    ]
