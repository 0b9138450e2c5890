"""Detect listing changes between consecutive crawls of a region and prioritize regions for recrawling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, when

from tablon.functions.numbers import safe_divide
from tablon.functions.utc import days_between
from tablon.operators.ordered import OrderedGroups
from tablon.operators.running import last_preceding
from tablon.scratch import materialize
from tablon.sources.requests import CRAWL_KEYS
from tablon.sources.responses import extract_listing_observations
from tablon.sources.tables import read_documents


def extract_crawl_prices(responses: DataFrame) -> DataFrame:
    """Return the minimum price and earliest fetch time per crawl and listing.

    The result is materialized so that response bodies are parsed only once.
    """
    return materialize(
        extract_listing_observations(responses, ["price"])
        .groupBy(*CRAWL_KEYS, "id")
        .agg(F.min("price").alias("price"), F.min("fetched_at").alias("fetched_at"))
    )


def detect_listing_changes(prices: DataFrame) -> DataFrame:
    """Return the listings that are ``new``, ``gone`` or ``repriced`` since the region's previous crawl.

    ``prices`` is the output of :func:`extract_crawl_prices`.
    """
    crawl_pairs = (
        OrderedGroups.of(
            _get_crawl_start_times(prices), ["region"], ["began_at", "run_id"]
        )
        .with_running(previous_run_id=last_preceding(col("run_id")))
        .rows()
        .dropna(subset="previous_run_id")
        .withColumn("seen_in", explode(array("run_id", "previous_run_id")))
    )
    in_current = col("seen_in") == col("run_id")
    in_previous = col("seen_in") == col("previous_run_id")
    old_price, new_price = (
        F.min(when(in_crawl, col("price"))) for in_crawl in (in_previous, in_current)
    )
    change = (
        when(~bool_or(in_previous), "new")
        .when(~bool_or(in_current), "gone")
        .when(old_price != new_price, "repriced")
    )
    return (
        prices.withColumnRenamed("run_id", "seen_in")
        .join(crawl_pairs, ["region", "seen_in"])
        .groupBy("region", "run_id", "id", "previous_run_id")
        .agg(
            change.alias("change"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
        .filter(col("change").isNotNull())
    )


def expected_changes(prices: DataFrame) -> DataFrame:
    """Compute each region's listing change rate and the expected number of changes since its last crawl.

    Elapsed time is measured up to the latest crawl across all regions. A region crawled only once has no rate yet.
    """
    start_times = _get_crawl_start_times(prices)
    change_counts = (
        detect_listing_changes(prices)
        .groupBy("region")
        .agg(count("*").alias("changes"))
    )
    return (
        start_times.groupBy("region")
        .agg(
            count("*").alias("crawls"),
            F.min("began_at").alias("first_crawled"),
            F.max("began_at").alias("last_crawled"),
        )
        .join(change_counts, "region", "left")
        .fillna({"changes": 0})
        .withColumn(
            "changes_per_day",
            safe_divide("changes", days_between("first_crawled", "last_crawled")),
        )
        .withColumn(
            "idle_days",
            days_between("last_crawled", start_times.agg(F.max("began_at")).scalar()),
        )
        .withColumn("expected_changes", col("changes_per_day") * col("idle_days"))
    )


def _get_crawl_start_times(prices: DataFrame) -> DataFrame:
    return prices.groupBy(*CRAWL_KEYS).agg(F.min("fetched_at").alias("began_at"))


def crawl_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings added, removed or repriced between consecutive crawls of each region."""
    return detect_listing_changes(
        extract_crawl_prices(read_documents(spark, data_dir, "search_responses"))
    )


def recrawl_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many changes a recrawl of each region would find, to prioritize regions in the next run."""
    return expected_changes(
        extract_crawl_prices(read_documents(spark, data_dir, "search_responses"))
    )
