"""Reports on past runs, built from the run records and upload log of all sites."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from storefeed.delivery.receipts import SUCCESS_STATUSES
from storefeed.functions.periods import period_of
from storefeed.functions.text import is_full_match
from storefeed.operators.joins import (
    broadcast_if_small,
    prepare_for_skew_join,
    union_all,
    with_group_aggregates,
)
from storefeed.operators.ordering import add_running_totals
from storefeed.settings import AUTO, PERIOD_PATTERN
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage.scratch import materialize

DELIVERY_KEYS = ["run_id", "tipo"]


def is_successful_attempt() -> Column:
    """Return whether a logged upload attempt succeeded. A missing response counts as a failure."""
    return F.col("http_status").between(*SUCCESS_STATUSES).eqNullSafe(True)


def with_delivery_total(chunks: DataFrame) -> DataFrame:
    """Set ``total_chunks`` to its maximum per delivery, and flag valid chunk numbers as ``in_range``."""
    chunks = with_group_aggregates(
        chunks, DELIVERY_KEYS, "chunk_number", {"total_chunks": (F.max, "total_chunks")}
    )
    return chunks.withColumn(
        "in_range", F.col("chunk_number").between(1, F.col("total_chunks"))
    )


def _get_distinct_attempts(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    """Return the deduplicated attempts from the upload log."""
    base_columns = [
        "attempt_id",
        *DELIVERY_KEYS,
        "chunk_number",
        "sent_at",
        "http_status",
    ]
    return warehouse["upload_log"].select(*base_columns, *extra_columns).distinct()


def delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the delivered, failed and unsent chunks for each run and dataset in the upload log."""
    chunks = (
        _get_distinct_attempts(Warehouse.open(spark, source), "total_chunks")
        .groupBy(*DELIVERY_KEYS, "chunk_number")
        .agg(
            F.max("total_chunks").alias("total_chunks"),
            F.count("*").alias("attempts"),
            F.bool_or(is_successful_attempt()).alias("delivered"),
            F.max("sent_at").alias("sent_at"),
        )
    )
    in_range = F.col("in_range")
    is_delivered = F.col("delivered")
    expected_count = F.greatest("total_chunks", F.lit(0))
    delivered_count = F.count_if(in_range & is_delivered)
    return (
        with_delivery_total(chunks)
        .groupBy(*DELIVERY_KEYS, "total_chunks")
        .agg(
            F.sum("attempts").alias("attempts"),
            delivered_count.alias("delivered_chunks"),
            F.count_if(in_range & ~is_delivered).alias("failed_chunks"),
            (expected_count - F.count_if(in_range)).alias("unsent_chunks"),
            (delivered_count == expected_count).alias("complete"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def resend_list(spark: SparkSession, source: Source) -> DataFrame:
    """List undelivered files, and whether another file was delivered with the same chunk number."""
    warehouse = Warehouse.open(spark, source)
    latest = F.max(F.struct("sent_at", "attempt_id", "chunk_number", "http_status"))
    undelivered = (
        _get_distinct_attempts(warehouse, "file_name")
        .groupBy(*DELIVERY_KEYS, "file_name")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(is_successful_attempt()).alias("delivered"),
            latest.alias("latest"),
        )
        .filter(~F.col("delivered"))
        .select("*", "latest.*")
    )
    chunk_keys = [*DELIVERY_KEYS, "chunk_number"]
    delivered = (
        warehouse["upload_log"]
        .filter(is_successful_attempt())
        .select(*chunk_keys, F.lit(True).alias("taken"))
        .distinct()
    )
    return undelivered.join(
        prepare_for_skew_join(delivered), chunk_keys, "left"
    ).select(
        *DELIVERY_KEYS,
        "file_name",
        "chunk_number",
        "attempts",
        F.col("http_status").alias("last_status"),
        F.col("sent_at").alias("last_sent_at"),
        F.col("taken").isNotNull().alias("number_taken"),
    )


def delivery_failure_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize failed uploads by site, dataset, HTTP status and response body, with counts and times.

    ``undelivered_files`` counts the files that had no successful attempt. Attempts from an unknown
    run have a null site.
    """
    warehouse = Warehouse.open(spark, source)
    file_keys = [*DELIVERY_KEYS, "file_name"]
    response_columns = ["http_status", "response_body"]
    delivered = (
        warehouse["upload_log"]
        .filter(is_successful_attempt())
        .select(*file_keys, F.lit(True).alias("arrived"))
        .distinct()
    )
    failures_by_file = (
        _get_distinct_attempts(warehouse, "file_name", "response_body")
        .filter(~is_successful_attempt())
        .groupBy(*file_keys, *response_columns)
        .agg(
            F.count("*").alias("attempts"),
            F.min("sent_at").alias("first_sent_at"),
            F.max(F.struct("sent_at", "attempt_id", "run_id", "file_name")).alias(
                "latest"
            ),
        )
    )
    return (
        failures_by_file.join(prepare_for_skew_join(delivered), file_keys, "left")
        .join(warehouse["export_runs"].select("run_id", "site_id"), "run_id", "left")
        .groupBy("site_id", "tipo", *response_columns)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count_distinct("run_id").alias("runs"),
            F.count("*").alias("files"),
            F.count_if(F.isnull("arrived")).alias("undelivered_files"),
            F.min("first_sent_at").alias("first_sent_at"),
            *(
                F.max("latest")[name].alias(f"last_{name}")
                for name in ("sent_at", "run_id", "file_name")
            ),
        )
    )


def _validate_run_settings(warehouse: Warehouse) -> DataFrame:
    """Resolve each run's ``periodo`` and ``chunk_size``, and add the validation result as ``verdict``."""
    period = F.trim("period_setting")
    chunk_size = F.trim("chunk_size_setting")
    start_month = F.format_string(
        "%04d%02d", F.year("started_at"), F.month("started_at")
    )
    resolved_settings = {
        "periodo": F.when(period == AUTO, start_month).when(
            is_full_match(period, PERIOD_PATTERN), period
        ),
        "chunk_size": F.when(
            is_full_match(chunk_size, "0*[1-9][0-9]*"), chunk_size.try_cast("int")
        ),
    }
    validation_status = (
        F.when(F.col("periodo").isNull(), "bad_period")
        .when(F.col("chunk_size").isNull(), "bad_chunk_size")
        .otherwise("ok")
    )
    return (
        warehouse["export_runs"]
        .withColumns(resolved_settings)
        .withColumn("verdict", validation_status)
    )


def _get_valid_runs(warehouse: Warehouse) -> DataFrame:
    valid_runs = _validate_run_settings(warehouse).filter("verdict = 'ok'")
    return valid_runs.select("run_id", "site_id", "periodo", "started_at")


def run_settings_check(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve and validate each run's settings, and flag starts within a minute of the site's previous run.

    Runs are bucketed by minute to avoid sorting all of a site's runs. A run is a ``double_start`` if it
    isn't the first in its bucket, or if the previous bucket's last run started less than a minute earlier.
    """
    warehouse = Warehouse.open(spark, source)
    one_minute = F.expr("INTERVAL 1 MINUTE")
    minute = F.expr(
        "started_at - make_dt_interval(0, 0, 0, extract(SECOND FROM started_at))"
    )
    runs = _validate_run_settings(warehouse).withColumns(
        {"minute": minute, "start": F.struct("started_at", "run_id")}
    )
    current_minute = runs.select("site_id", "minute", "start")
    next_minute = runs.select(
        "site_id", (F.col("minute") + one_minute).alias("minute"), "started_at"
    )
    minute_buckets = (
        union_all([current_minute, next_minute])
        .groupBy("site_id", "minute")
        .agg(
            F.min("start").alias("first_start"),
            F.max("started_at").alias("last_before"),
        )
    )
    within_one_minute = (
        F.col("started_at") < F.col("last_before") + one_minute
    ).eqNullSafe(True)
    is_double_start = (F.col("start") != F.col("first_start")) | within_one_minute
    return runs.join(
        prepare_for_skew_join(minute_buckets), ["site_id", "minute"]
    ).select(
        "run_id",
        "periodo",
        "chunk_size",
        "verdict",
        is_double_start.alias("double_start"),
    )


def missed_run_report(
    spark: SparkSession, source: Source, until: date | None = None
) -> DataFrame:
    """Find the date ranges in which a site had no run with valid settings.

    Each site is checked from its first run, valid or not, through ``until``, which defaults to the latest
    run date across all sites. This includes sites that have stopped running or never had valid settings.
    If a gap has ``spans_month_end`` set, no run with period 'auto' exported that month's last days.
    """
    runs = _validate_run_settings(Warehouse.open(spark, source)).withColumn(
        "day", F.col("started_at").cast("date")
    )
    end_date = F.lit(until or runs.select(F.max("day")).first()[0]).cast("date")
    runs = runs.filter(F.col("day") <= end_date)
    sentinel_dates = F.array(
        F.date_sub(F.min("day"), 1), F.date_add(end_date, 1)
    ).alias("days")
    sentinel_rows = (
        runs.groupBy("site_id")
        .agg(sentinel_dates)
        .select("site_id", F.explode("days").alias("day"))
    )
    run_days = (
        runs.filter("verdict = 'ok'")
        .select("site_id", "day")
        .distinct()
        .union(sentinel_rows)
    )
    next_run_day = F.lead("day").over(Window.partitionBy("site_id").orderBy("day"))
    return (
        run_days.withColumns(
            {"first_day": F.date_add("day", 1), "last_day": F.date_sub(next_run_day, 1)}
        )
        .drop("day")
        .filter("first_day <= last_day")
        .withColumn("missed_days", F.datediff("last_day", "first_day") + 1)
        .withColumn("spans_month_end", F.last_day("first_day") <= F.col("last_day"))
    )


def stale_period_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the late-arriving facts loaded after the last run for each site and exported month.

    To avoid joining facts to sites, loads and last runs are unioned into one timeline per month, in
    descending time order. The running totals at each run then cover exactly the loads that came after it.
    """
    warehouse = Warehouse.open(spark, source)
    last_runs = (
        _get_valid_runs(warehouse)
        .groupBy("site_id", "periodo")
        .agg(F.max("started_at").alias("moment"))
    )
    period_cutoffs = broadcast_if_small(
        last_runs.groupBy("periodo").agg(F.min("moment").alias("earliest"))
    )

    def group_late_facts(fact_table: str) -> GroupedData:
        """Group the facts that at least one site missed by month and load time."""
        facts = warehouse[fact_table].withColumns(
            {"periodo": period_of(), "moment": F.col("loaded_at")}
        )
        return (
            facts.join(period_cutoffs, "periodo")
            .filter("moment > earliest")
            .groupBy("periodo", "moment")
        )

    late_sales = group_late_facts("sales_fact").agg(
        F.count("*").alias("sales"), F.sum("sale_value").alias("value")
    )
    late_inventory = group_late_facts("inventory_fact").agg(F.count("*").alias("stock"))
    # Runs sort first on ties, because a load with the same timestamp as a run is not late.
    sort_order = [F.desc("moment"), F.asc_nulls_last("site_id"), F.col("sales")]
    timeline = add_running_totals(
        union_all([last_runs, late_sales, late_inventory]),
        sort_order,
        ["sales", "value", "stock"],
        within=["periodo"],
    )
    return timeline.filter(F.col("site_id").isNotNull()).selectExpr(
        "site_id",
        "periodo",
        "moment AS last_run_at",
        "running_sales AS missed_sales_rows",
        "CAST(running_value AS decimal(38,10)) AS missed_sale_value",
        "running_stock AS missed_inventory_rows",
        "running_sales + running_stock > 0 AS stale",
    )


def superseded_files(spark: SparkSession, source: Source) -> DataFrame:
    """List the files superseded by a later complete delivery for the same site, month and dataset.

    No files are deleted.
    """
    warehouse = Warehouse.open(spark, source)
    runs = _get_valid_runs(warehouse).withColumn(
        "start", F.struct("started_at", "run_id")
    )
    deliveries = with_group_aggregates(
        materialize(
            delivery_report(spark, warehouse)
            .select(*DELIVERY_KEYS, "complete")
            .join(runs, "run_id")
        ),
        keys=["site_id", "periodo", "tipo"],
        spread_by="run_id",
        totals={"keeper": (F.max, F.when(F.col("complete"), F.col("start")))},
    )
    superseded_deliveries = deliveries.filter(F.col("start") < F.col("keeper"))
    logged_files = (
        warehouse["upload_log"].select(*DELIVERY_KEYS, "file_name").distinct()
    )
    return logged_files.join(superseded_deliveries, DELIVERY_KEYS).select(
        *DELIVERY_KEYS,
        "file_name",
        "site_id",
        "periodo",
        F.col("keeper.run_id").alias("superseded_by"),
    )
