"""Forecast daily unit sales per product over a two-week horizon.

The model uses the full history, weighted towards recent days. Each product's history is an array
with one entry per day.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import accumulate, chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.functions.measures import or_zero, deterministic_sum
from storefeed.functions.periods import date_of
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import materialize

DEFAULT_CUTOFF_DATE = date(2024, 3, 17)
DAYS_PER_WEEK = 7
HORIZON_DAYS = 14
ACTIVE_DAYS = 28

# Candidate half-lives, in days, for the exponential decay. Ties go to the first one listed.
HALF_LIVES = (28, 7, 14, 56)


def _aggregate_daily_units(warehouse: Warehouse, last_known_day: date) -> DataFrame:
    """Aggregate ``units`` and sales ``lines`` by product and ``day``, the offset from ``last_known_day``."""
    max_day_key = int(f"{last_known_day + timedelta(HORIZON_DAYS):%Y%m%d}")
    return (
        warehouse["sales_fact"]
        .filter(F.col("day_key") <= max_day_key)
        .dropna(subset=["product_id", "quantity"])
        .groupBy(
            "product_id", F.datediff(date_of(), F.lit(last_known_day)).alias("day")
        )
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines"))
        .dropna(subset="day")
    )


class _MedianModel(NamedTuple):
    """A weighted-median forecast using history up to ``origin``, with weights halving every ``half_life`` days.

    ``traffic`` maps each day to the chain-wide number of sales lines. A product's rate is the
    weighted median of its daily units divided by traffic. Expected traffic is the weighted median
    for the same weekday. Medians minimize absolute error and are robust to outliers and duplicate loads.
    """

    origin: int
    half_life: int
    traffic: Mapping[int, int]

    @property
    def days(self) -> list[int]:
        """The days up to ``origin`` with any sales, in ascending order."""
        return sorted(day for day in self.traffic if day <= self.origin)

    def weight(self, day: int | Column) -> float | Column:
        """Return the exponential decay weight for ``day``."""
        return 0.5 ** ((self.origin - day) / self.half_life)

    def rate(self, sales: Column) -> Column:
        """Return a product's weighted median rate.

        ``sales`` must be sorted by descending rate. Days without sales count as trailing zeros.
        """

        def merge(acc: Column, sale: Column) -> Column:
            updated = F.struct(
                (acc["left"] - self.weight(sale["day"])).alias("left"),
                sale["rate"].alias("rate"),
            )
            return F.when(
                (acc["left"] > 0) & (sale["day"] <= self.origin), updated
            ).otherwise(acc)

        initial = F.struct(
            F.lit(sum(map(self.weight, self.days)) / 2).alias("left"),
            F.lit(0.0).alias("rate"),
        )
        return F.aggregate(
            sales,
            initial,
            merge,
            lambda acc: F.when(acc["left"] <= 0, acc["rate"]).otherwise(0.0),
        )

    def expected_traffic(self) -> Column:
        """Return the weighted median traffic for the weekday of each row's ``day``."""

        def weighted_median(days: list[int]) -> float:
            days = sorted(days, key=self.traffic.get)
            cum_weights = list(accumulate(map(self.weight, days)))
            return float(
                next(
                    (
                        self.traffic[day]
                        for day, cum_weight in zip(days, cum_weights)
                        if 2 * cum_weight >= cum_weights[-1]
                    ),
                    0,
                )
            )

        days_by_weekday = (
            [day for day in self.days if day % DAYS_PER_WEEK == i]
            for i in range(DAYS_PER_WEEK)
        )
        return F.lit(list(map(weighted_median, days_by_weekday)))[
            F.pmod("day", F.lit(DAYS_PER_WEEK))
        ]


def _units_on(day: Column) -> Column:
    return or_zero(F.try_element_at("units_by_day", day))


def demand_forecast(
    spark: SparkSession, source: Source, last_known_day: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Forecast two weeks of daily units for each product sold in the four weeks up to ``last_known_day``.

    The half-life is selected by backtesting on the last two known weeks. The output also includes
    actual units and a seasonal naive baseline: units sold on the same weekday of the last known week.
    """
    day = F.col("day")
    daily_df = materialize(
        _aggregate_daily_units(Warehouse.open(spark, source), last_known_day)
    )
    traffic = dict(daily_df.filter(day <= 0).groupBy(day).agg(F.sum("lines")).collect())
    traffic_map = F.create_map(*map(F.lit, chain(*traffic.items()))).cast(
        "map<int, bigint>"
    )
    backtest_models = [
        _MedianModel(-HORIZON_DAYS, half_life, traffic) for half_life in HALF_LIVES
    ]
    final_models = [model._replace(origin=0) for model in backtest_models]
    recent_units = F.collect_list(F.when(day > -HORIZON_DAYS, F.struct(day, "units")))
    sale_entry = F.when((day <= 0) & (F.col("units") > 0), F.struct("rate", day))
    backtest_rates, rates = (
        F.array(*(model.rate(F.col("sales")) for model in models))
        for models in (backtest_models, final_models)
    )
    products_df = materialize(
        daily_df.withColumn(
            "rate", F.col("units").cast("double") / F.try_element_at(traffic_map, day)
        )
        .groupBy("product_id")
        .agg(
            F.bool_or(day.between(1 - ACTIVE_DAYS, 0)).alias("active"),
            F.sort_array(F.collect_list(sale_entry), asc=False).alias("sales"),
            F.map_from_entries(recent_units).alias("units_by_day"),
        )
        .filter("active")
        .select(
            "product_id",
            "units_by_day",
            backtest_rates.alias("trial_rates"),
            rates.alias("rates"),
        )
    )

    def explode_horizon(origin: int) -> DataFrame:
        horizon = F.sequence(F.lit(origin + 1), F.lit(origin + HORIZON_DAYS))
        return products_df.withColumn("day", F.explode(horizon))

    error_aggs = [
        deterministic_sum(
            F.abs(
                F.col("trial_rates")[index] * model.expected_traffic() - _units_on(day)
            )
        )
        for index, model in enumerate(backtest_models)
    ]
    backtest_errors = (
        explode_horizon(-HORIZON_DAYS).agg(*map(or_zero, error_aggs)).first()
    )
    best_index = backtest_errors.index(min(backtest_errors))
    return explode_horizon(0).select(
        "product_id",
        F.date_add(F.lit(last_known_day), day).alias("forecast_date"),
        _units_on(day).alias("actual_units"),
        _units_on((day - 1) % DAYS_PER_WEEK + 1 - DAYS_PER_WEEK).alias(
            "baseline_units"
        ),
        (
            F.col("rates")[best_index] * final_models[best_index].expected_traffic()
        ).alias("forecast_units"),
    )
