"""Predict the probability of a stockout within a week for each product and branch.

The model is a logistic regression on four features and their pairwise products. Each feature is
discretized into fixed bins, so one pass over the history reduces it to outcome counts per bin
combination. Training needs only those counts, at most 33 x 15 x 17 x 11 rows regardless of data
size. Because the counts are integers, the fit is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefeed.analytics.stock import (
    COVER_DAYS,
    SERIES_KEYS,
    daily_sales_and_stock,
    rolling_sales_sum,
    daily_series_window,
)
from storefeed.models.demand import DEFAULT_CUTOFF_DATE, DAYS_PER_WEEK
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import materialize

RIDGE_PENALTY = 0.1
NEWTON_STEPS = 25

Value = TypeVar("Value", Column, np.ndarray)


class FeatureBins(NamedTuple):
    """A feature's range and the number of equal-width steps used to discretize it."""

    low: float
    high: float
    steps: int

    def snap(self, value: Column) -> Column:
        """Clip ``value`` to the range, round it to the nearest step and scale it to [-1, 1]."""
        normalized = F.least(
            F.greatest((value - self.low) / (self.high - self.low), F.lit(0.0)),
            F.lit(1.0),
        )
        return F.rint(normalized * self.steps) * (2 / self.steps) - 1


def _build_features() -> dict[str, Column]:
    """Build the binned stock features, using only the current and preceding days."""
    stock = F.col("stock_units").cast("double")
    expanding_window = daily_series_window().rangeBetween(Window.unboundedPreceding, 0)
    rolling_window = daily_series_window().rangeBetween(1 - COVER_DAYS, 0)
    daily_sales = (
        F.greatest(rolling_sales_sum().cast("double"), F.lit(0.0)) / COVER_DAYS
    )
    avg_stock = F.greatest(F.avg(stock).over(rolling_window), F.lit(0.0))
    # Additive smoothing stabilizes the ratios for slow-moving products and short histories.
    stockout_rate = (F.count_if(stock <= 0).over(expanding_window) + 0.2) / (
        F.count(stock).over(expanding_window) + 5
    )
    return {
        "cover": FeatureBins(-2, 6, 32).snap(
            F.log((stock + 0.5) / (daily_sales + 0.05))
        ),
        "size": FeatureBins(0, 7, 14).snap(F.log1p(stock)),
        "fill": FeatureBins(-3, 1, 16).snap(F.log((stock + 1) / (avg_stock + 1))),
        "record": FeatureBins(0, 1, 10).snap(F.sqrt(stockout_rate)),
    }


def _expand_polynomial_terms(features: Sequence[Value]) -> list[Value]:
    return [*features, *(a * b for a, b in combinations_with_replacement(features, 2))]


def _fit_logistic_regression(bin_counts: np.ndarray) -> list[float]:
    """Fit the intercept and one weight per term from rows of features, sample count and stockout count."""
    *features, num_samples, num_stockouts = bin_counts.T
    design = np.column_stack(
        [np.ones(len(bin_counts)), *_expand_polynomial_terms(features)]
    )
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        risk = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = (
            design.T @ (num_stockouts - num_samples * risk) - RIDGE_PENALTY * weights
        )
        hessian = design.T * (
            num_samples * risk * (1 - risk)
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient)
    return weights.round(6).tolist()


def stockout_risk(
    spark: SparkSession, source: Source, last_known_day: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Return the predicted risk and actual outcome for each in-stock day in the week after ``last_known_day``.

    To avoid leakage, training uses only days whose one-week label window ends by ``last_known_day``.
    """
    features = _build_features()
    label_window = daily_series_window().rangeBetween(1, DAYS_PER_WEEK)
    label = F.bool_or(F.col("stock_units") <= 0).over(label_window).eqNullSafe(True)
    day_offset = F.datediff("fact_date", F.lit(last_known_day))
    samples_df = materialize(
        daily_sales_and_stock(Warehouse.open(spark, source))
        .withColumns({**features, "ran_out": label})
        .filter((F.col("stock_units") > 0) & (day_offset <= DAYS_PER_WEEK))
        .select(*SERIES_KEYS, "fact_date", "stock_units", "ran_out", *features)
    )
    counts_df = (
        samples_df.filter(day_offset <= -DAYS_PER_WEEK)
        .groupBy(*features)
        .agg(F.count("*"), F.count_if("ran_out"))
    )
    intercept, *weights = _fit_logistic_regression(
        np.array(sorted(counts_df.collect()), float).reshape(-1, len(counts_df.columns))
    )
    terms = _expand_polynomial_terms([F.col(name) for name in features])
    logit = sum(
        (term * weight for term, weight in zip(terms, weights)), F.lit(intercept)
    )
    return (
        samples_df.filter(day_offset >= 1)
        .withColumn("risk", 1 / (1 + F.exp(-logit)))
        .drop(*features)
    )
