"""Crawl stop conditions: the end of pagination or too many consecutive failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tablon.functions.status import is_error
from tablon.operators.ordered import OrderedGroups
from tablon.operators.partitioning import repartition_small_input
from tablon.operators.running import last_preceding, count_consecutive
from tablon.sources.requests import CRAWL_KEYS, PAGE_ORDER
from tablon.sources.responses import parse_responses
from tablon.sources.tables import read_table

MAX_CONSECUTIVE_FAILURES = 5

_PAGE_COLUMNS = ("request_id", *CRAWL_KEYS, "page_no")


def compute_paging_flags(responses: DataFrame) -> DataFrame:
    """Return each response's raw and effective has-next flags, and whether it is at or before the pagination cutoff.

    Missing flags are forward-filled within each crawl, defaulting to true.
    """
    crawls = (
        OrderedGroups.of(responses, CRAWL_KEYS, PAGE_ORDER)
        .transform(
            lambda df: parse_responses(repartition_small_input(df)).select(
                *_PAGE_COLUMNS, "own_flag"
            )
        )
        .distinct()
        .with_running(earlier_flag=last_preceding(col("own_flag")))
    )
    has_next = coalesce("own_flag", "earlier_flag", lit(True))
    return _mark_crawl_cutoff(crawls, ~col("own_flag")).select(
        *_PAGE_COLUMNS, "own_flag", has_next.alias("has_next"), "kept"
    )


def count_consecutive_failures(
    request_log: DataFrame, limit: int = MAX_CONSECUTIVE_FAILURES
) -> DataFrame:
    """Count consecutive failures at each request and mark the cutoff where the count first exceeds ``limit``."""
    crawls = _group_crawls_with_failure_counts(
        request_log.select(*_PAGE_COLUMNS, "status")
    )
    return _mark_crawl_cutoff(crawls, col("failure_run") > limit).select(
        *_PAGE_COLUMNS, col("failure_run").cast("int"), "stops", "kept"
    )


def filter_followed_pages(
    parsed_responses: DataFrame, limit: int = MAX_CONSECUTIVE_FAILURES
) -> DataFrame:
    """Drop responses after a crawl's last page or the failure that exceeds ``limit``, whichever comes first."""
    crawls = _group_crawls_with_failure_counts(
        parsed_responses.select(*_PAGE_COLUMNS, "status", "own_flag")
    )
    after_cutoff = _mark_crawl_cutoff(
        crawls, ~col("own_flag") | (col("failure_run") > limit)
    ).filter(~col("kept"))
    return parsed_responses.join(after_cutoff, "request_id", "left_anti")


def _group_crawls_with_failure_counts(requests: DataFrame) -> OrderedGroups:
    """Deduplicate each crawl's requests and add ``failure_run``, the running count of consecutive failures."""
    return (
        OrderedGroups.of(requests, CRAWL_KEYS, PAGE_ORDER)
        .distinct()
        .with_running(failure_run=count_consecutive(is_error()))
    )


def _mark_crawl_cutoff(crawls: OrderedGroups, stop_condition: Column) -> DataFrame:
    """Set ``stops`` on each crawl's first page matching ``stop_condition``, and ``kept`` up to and including it."""
    sort_key = struct(*PAGE_ORDER)
    cutoff = col("ending")
    pages = crawls.with_aggregate(
        "ending", F.min(when(stop_condition, sort_key))
    ).rows()
    return pages.withColumns(
        {
            "stops": sort_key.eqNullSafe(cutoff),
            "kept": cutoff.isNull() | (sort_key <= cutoff),
        }
    )


def paging_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify responses past their crawl's pagination cutoff."""
    return compute_paging_flags(read_table(spark, data_dir, "search_responses"))


def failure_runs(
    spark: SparkSession, data_dir: str, limit: int = MAX_CONSECUTIVE_FAILURES
) -> DataFrame:
    """Count consecutive failures within each crawl and flag the request at which the crawl must stop."""
    return count_consecutive_failures(read_table(spark, data_dir, "request_log"), limit)
