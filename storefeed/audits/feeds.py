"""Audits of the completeness and timeliness of daily branch feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefeed.functions.periods import date_of, period_of
from storefeed.operators.joins import broadcast_if_small, union_all
from storefeed.plans.datasets import DATASETS, Dataset
from storefeed.sources.warehouse import Source, Warehouse


def _aggregate_daily_branch_feeds(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Aggregate feed statistics by branch and day, ignoring facts with an unknown branch or day."""
    facts = warehouse[dataset.fact_table]
    return (
        facts.join(broadcast_if_small(warehouse["dim_day"]), "day_key", "left_semi")
        .join(broadcast_if_small(warehouse["dim_branch"]), "branch_id", "left_semi")
        .groupBy(*facts.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(dataset.tipo_column(), "branch_id", F.col("day_key").alias("sent_day"))
        .agg(
            F.struct(
                F.sum("copies").alias("fact_rows"),
                F.count("*").alias("distinct_rows"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
                F.when(F.min("copies") > 1, "doubled").otherwise("ok").alias("status"),
            ).alias("sent")
        )
    )


def branch_feed_check(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each calendar day from a branch's first feed to its last as 'ok', 'missing' or 'doubled'."""
    warehouse = Warehouse.open(spark, source)
    daily_feeds = union_all(
        _aggregate_daily_branch_feeds(warehouse, dataset) for dataset in DATASETS
    )
    # Each feed day's range includes the gap after it. Bucketing by year makes the range join an equi-join.
    next_feed_day = F.lead("sent_day").over(
        Window.partitionBy("tipo", "branch_id").orderBy("sent_day")
    )
    date_ranges = daily_feeds.withColumn(
        "until", F.coalesce(next_feed_day - 1, "sent_day")
    ).withColumn(
        "year", F.explode(F.expr("sequence(sent_day div 10000, until div 10000)"))
    )
    calendar = (
        warehouse["dim_day"]
        .selectExpr("day_key", "day_key div 10000 AS year")
        .distinct()
    )
    return (
        date_ranges.join(broadcast_if_small(calendar), "year")
        .filter("day_key BETWEEN sent_day AND until")
        .withColumn(
            "sent", F.when(F.col("day_key") == F.col("sent_day"), F.col("sent"))
        )
        .select("tipo", "branch_id", "day_key", "sent.*")
        .fillna({"fact_rows": 0, "distinct_rows": 0, "status": "missing"})
    )


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative share of each month's facts loaded as of each load date.

    Runs with period 'auto' stop refreshing a month after its last day. ``days_after_month`` counts from
    that day, and ``share_loaded`` shows how long refreshes must continue to capture late-arriving facts.
    """
    warehouse = Warehouse.open(spark, source)
    daily_loads = union_all(
        warehouse[dataset.fact_table]
        .filter(date_of().isNotNull())
        .groupBy(
            dataset.tipo_column(),
            F.last_day(date_of()).alias("month_end"),
            F.col("loaded_at").cast("date").alias("load_date"),
        )
        .agg(F.count("*").alias("fact_rows"), F.max("day_key").alias("day_key"))
        for dataset in DATASETS
    )
    month_window = Window.partitionBy("tipo", "month_end")
    cumulative_rows = F.sum("fact_rows").over(month_window.orderBy("load_date"))
    return daily_loads.select(
        "tipo",
        period_of().alias("periodo"),
        "load_date",
        F.datediff("load_date", "month_end").alias("days_after_month"),
        "fact_rows",
        (cumulative_rows / F.sum("fact_rows").over(month_window)).alias("share_loaded"),
    )
