"""Request error rates by portal, region and time window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    unix_micros,
    when,
)

from tablon.functions.numbers import percentage, safe_divide
from tablon.functions.status import (
    WORST_TIER,
    error_tier,
    is_error,
    is_handled_error,
    classify_status,
)
from tablon.functions.utc import period_number, period_start
from tablon.operators.groups import join_group_values
from tablon.operators.ordered import OrderedGroups
from tablon.operators.running import last_preceding
from tablon.sinks.versioned import publish
from tablon.sources.requests import count_requests_by_status
from tablon.sources.tables import read_table, read_tables

WINDOW_MINUTES = 15
EPOCH_HOURS = 8


def request_count_aggregates(weight: Column | int = 1) -> list[Column]:
    """Return the ``requests`` and ``errors`` aggregates, counting each row as ``weight`` distinct requests."""
    return [
        F.sum(lit(weight)).alias("requests"),
        F.sum(when(is_error(), weight).otherwise(0)).alias("errors"),
    ]


def error_rate_columns() -> dict[str, Column]:
    """Derive ``error_pct`` and ``tier`` from the columns of :func:`request_count_aggregates`."""
    return {
        "error_pct": percentage("errors", "requests"),
        "tier": error_tier("errors", "requests"),
    }


def count_outcomes_by_portal(request_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count requests and runs per portal and status, with the outcome category and share of the portal's requests."""
    per_run = (
        count_requests_by_status(request_log, "run_id")
        .groupBy("run_id", "status")
        .agg(F.sum("requests").alias("requests"))
    )
    counts = (
        per_run.join(runs.select("run_id", "portal"), "run_id", "left")
        .groupBy("portal", "status")
        .agg(F.sum("requests").alias("requests"), count("*").alias("runs"))
    )
    # Window partitions stay small: each portal has one row per HTTP status.
    share = safe_divide(
        "requests", F.sum("requests").over(Window.partitionBy("portal"))
    )
    outcome_cols = [
        classify_status().alias("outcome"),
        is_handled_error().alias("handled"),
    ]
    return counts.select(
        "portal", "status", *outcome_cols, "requests", "runs", share.alias("share")
    )


def compute_error_rates_by_region(request_log: DataFrame) -> DataFrame:
    """Compute each region's error percentage, tier and last error timestamp across all runs."""
    return (
        count_requests_by_status(request_log, "run_id", "region")
        .groupBy("region")
        .agg(
            count_distinct("run_id").alias("runs"),
            *request_count_aggregates(col("requests")),
            F.max(when(is_error(), col("last_fetched"))).alias("last_error_at"),
        )
        .withColumns(error_rate_columns())
        .select(
            "region", "runs", "requests", "errors", "error_pct", "tier", "last_error_at"
        )
    )


def compute_health_windows(
    request_log: DataFrame, runs: DataFrame, duration: timedelta
) -> DataFrame:
    """Compute per-window and cumulative error rates over tumbling windows aligned to each run's start.

    ``tier`` uses the cumulative rate. Runs start in the worst tier, so the first window never sets ``tier_rise``.
    """
    window_start = period_start("fetched_at", "started_at", duration).alias(
        "window_start"
    )
    window_counts = (
        count_requests_by_status(
            _join_run_start(request_log, runs), "run_id", window_start
        )
        .groupBy("run_id", "window_start")
        .agg(*request_count_aggregates(col("requests")))
    )
    # Window partition size is bounded by the run's duration, regardless of its request count.
    run_window = Window.partitionBy("run_id").orderBy("window_start")
    return (
        window_counts.withColumn("error_pct", percentage("errors", "requests"))
        .withColumns(
            {
                f"cum_{name}": F.sum(name).over(run_window)
                for name in ("requests", "errors")
            }
        )
        .withColumn("cum_error_pct", percentage("cum_errors", "cum_requests"))
        .withColumn("tier", error_tier("cum_errors", "cum_requests"))
        .withColumn(
            "tier_rise", col("tier") > lag("tier", 1, WORST_TIER).over(run_window)
        )
    )


def summarize_epochs(
    request_log: DataFrame, runs: DataFrame, duration: timedelta
) -> DataFrame:
    """Summarize requests, errors, places and the longest pause per epoch (the period between scheduled restarts)."""
    epoch_no = period_number("fetched_at", "started_at", duration).cast("int")
    epoch_start = period_start("fetched_at", "started_at", duration)
    pause_us = when(
        col("previous_at") >= epoch_start,
        unix_micros("fetched_at") - unix_micros("previous_at"),
    )

    def aggregate_epochs(requests: DataFrame) -> DataFrame:
        return requests.groupBy(
            "run_id", epoch_no.alias("epoch_no"), epoch_start.alias("epoch_start")
        ).agg(
            *request_count_aggregates(),
            count_distinct("region").alias("places"),
            (F.max(pause_us) / 1_000_000).alias("longest_pause_s"),
        )

    order_cols = ["fetched_at", "request_id"]
    return (
        OrderedGroups.of(
            request_log.select("run_id", *order_cols, "status", "region"),
            ["run_id"],
            order_cols,
        )
        .transform(lambda requests: _join_run_start(requests, runs))
        .distinct()
        .with_running(previous_at=last_preceding(col("fetched_at")))
        .transform(aggregate_epochs)
        .rows()
    )


def _join_run_start(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the run's ``started_at`` to each request, dropping requests with no matching run."""
    return join_group_values(
        requests, runs.select("run_id", "started_at"), ["run_id"], "inner"
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each portal's requests by status and flag the errors that the fetcher handles."""
    return count_outcomes_by_portal(
        *read_tables(spark, data_dir, "request_log", "crawl_runs")
    )


def place_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request error rate and tier for each searched place."""
    return compute_error_rates_by_region(read_table(spark, data_dir, "request_log"))


def monitor_crawl_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Publish each run's cumulative error rate and tier per window (15 minutes by default) as ``crawl_health``."""
    request_log, runs = read_tables(spark, data_dir, "request_log", "crawl_runs")
    return publish(
        compute_health_windows(request_log, runs, timedelta(minutes=window_minutes)),
        output,
        "crawl_health",
    )


def run_epochs(
    spark: SparkSession, data_dir: str, epoch_hours: int = EPOCH_HOURS
) -> DataFrame:
    """Summarize each run by epoch, the period between scheduled restarts (8 hours by default)."""
    return summarize_epochs(
        *read_tables(spark, data_dir, "request_log", "crawl_runs"),
        timedelta(hours=epoch_hours),
    )
