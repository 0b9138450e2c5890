"""Streaming jobs that track the failures and progress of each crawl.

A late row is inserted in page order and can affect the result for every later page, so a crawl's full history
must be retained. It is kept in a table rather than as a single state store value, which would put a large
crawl on one task. Crawls are summarised in *segments* (the ``stretch`` column) of a fixed number of pages. A
micro-batch recomputes only the affected segments, and crawl state is aggregated from the segment summaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    least,
    lit,
    max_by,
    sort_array,
    when,
)

from tablon.functions.numbers import floor_div
from tablon.functions.status import is_error, is_ok
from tablon.operators.groups import join_group_values
from tablon.operators.ordered import OrderedGroups
from tablon.operators.running import count_preceding, count_consecutive
from tablon.plans.crawl.paging import MAX_CONSECUTIVE_FAILURES
from tablon.scratch import cached, materialize, resolve_output_folder
from tablon.sinks.versioned import RUN_BUCKETS, VersionedTable, open_upsert_table
from tablon.sources.requests import CRAWL_KEYS, PAGE_ORDER
from tablon.sources.responses import parse_responses
from tablon.streaming.runner import run_stream, read_stream

PAGES_PER_SEGMENT = 10_000

_SEGMENT_KEYS = (*CRAWL_KEYS, "stretch")
_CRAWL_SCHEMA = "run_id bigint, region string"
_PAGE_SCHEMA = f"{_CRAWL_SCHEMA}, stretch bigint, page_no int, request_id bigint"
_FAILURES_SCHEMA = "requests bigint, current_run int, longest_run int, stop_page int"
_PROGRESS_SCHEMA = "responses bigint, good_pages bigint, last_page int"


class CrawlHistory:
    """Store all ingested pages and a summary of each segment, computed by ``summarise``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        page_schema: str,
        summary_schema: str,
        summarise: Callable[[DataFrame], DataFrame],
    ):
        self._pages = VersionedTable(
            spark,
            f"{output_dir}/pages",
            f"{_PAGE_SCHEMA}, {page_schema}",
            buckets=RUN_BUCKETS,
        )
        self._stretches = open_upsert_table(
            spark,
            f"{output_dir}/stretches",
            f"{_CRAWL_SCHEMA}, stretch bigint, {summary_schema}",
            _SEGMENT_KEYS,
            RUN_BUCKETS,
        )
        self._summarise = summarise

    def update(self, pages: DataFrame, label: str) -> DataFrame:
        """Ingest a micro-batch and return all segment summaries of the affected crawls."""
        pages = materialize(
            pages.withColumn("stretch", floor_div(col("page_no"), PAGES_PER_SEGMENT))
        )
        self._pages.add(pages, label)
        affected_segments = pages.select(*_SEGMENT_KEYS).distinct()
        self._stretches.add(
            self._summarise(
                _read_matching_rows(self._pages, affected_segments, _SEGMENT_KEYS)
            ),
            label,
        )
        return _read_matching_rows(self._stretches, affected_segments, CRAWL_KEYS)


def _read_matching_rows(
    table: VersionedTable, affected_segments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_group_values(
        table.read_near(affected_segments),
        affected_segments.select(*keys),
        keys,
        "left_semi",
    )


def summarise_failures_by_segment(
    requests: DataFrame, limit: int = MAX_CONSECUTIVE_FAILURES
) -> DataFrame:
    """Summarise the failure streaks in each segment, treating it as an independent crawl.

    The leading streak (``opening_run``) may continue one from the previous segment, so its first few pages are kept.
    """
    failure_streak = col("failure_run").cast("int")
    page_no = col("page_no")
    in_leading_streak = failure_streak > col("position")

    def summarise(running_counts: DataFrame) -> DataFrame:
        return running_counts.groupBy(*_SEGMENT_KEYS).agg(
            count("*").alias("requests"),
            max_by(failure_streak, "position").alias("current_run"),
            F.max(failure_streak).alias("longest_run"),
            F.min(when(failure_streak > limit, page_no)).alias("stop_page"),
            count_if(in_leading_streak).cast("int").alias("opening_run"),
            collect_list(
                when(in_leading_streak & (col("position") <= limit), page_no)
            ).alias("opening_pages"),
        )

    segments = OrderedGroups.of(requests, _SEGMENT_KEYS, PAGE_ORDER).distinct()
    return (
        segments.with_running(
            position=count_preceding(), failure_run=count_consecutive(is_error())
        )
        .transform(summarise)
        .rows()
    )


def summarise_failures_by_crawl(
    segments: DataFrame, limit: int = MAX_CONSECUTIVE_FAILURES
) -> DataFrame:
    """Return each crawl's distinct request count, current and longest failure streaks, and stop page."""
    requests = col("requests")
    current_streak = col("current_run")
    carried_streak = col("carried")
    all_failed = current_streak == requests
    merged_streak = carried_streak + col("opening_run")
    merged_stop_page = get(
        sort_array("opening_pages"), (limit - carried_streak).cast("int")
    )

    def over_preceding_segments(aggregate: Column) -> Column:
        window = (
            Window.partitionBy(*CRAWL_KEYS)
            .orderBy("stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(aggregate.over(window), lit(0))

    last_success_position = when(
        ~all_failed, col("requests_before") + requests - current_streak
    )
    return (
        segments.withColumn("requests_before", over_preceding_segments(F.sum(requests)))
        .withColumn(
            "carried",
            col("requests_before")
            - over_preceding_segments(F.max(last_success_position)),
        )
        .groupBy(*CRAWL_KEYS)
        .agg(
            F.sum(requests).alias("requests"),
            max_by(when(all_failed, merged_streak).otherwise(current_streak), "stretch")
            .cast("int")
            .alias("current_run"),
            F.max(greatest("longest_run", merged_streak))
            .cast("int")
            .alias("longest_run"),
            F.min(least("stop_page", merged_stop_page)).alias("stop_page"),
        )
    )


def progress_by_stretch(responses: DataFrame) -> DataFrame:
    """Count each segment's distinct responses and valid pages, and find the earliest page flagged as the last.

    ``needed_pages`` counts the valid pages from page 1 through ``last_page``, with no upper bound if that is null.
    """
    page_no = col("page_no")
    segments = responses.groupBy(*_SEGMENT_KEYS).agg(
        count_distinct("request_id").alias("responses"),
        collect_set(when(col("good"), page_no)).alias("good"),
        F.min(when(~col("own_flag"), page_no)).alias("last_page"),
    )
    needed_pages = F.filter(
        "good", lambda page: page.between(1, coalesce("last_page", page))
    )
    return segments.withColumns(
        {"good_pages": array_size("good"), "needed_pages": array_size(needed_pages)}
    ).drop("good")


def summarise_progress_by_crawl(segments: DataFrame) -> DataFrame:
    """Aggregate progress per crawl. A crawl is complete when all pages through its earliest ``last_page`` are valid."""
    last_page = col("last_page")
    is_needed = col("stretch") <= floor_div(last_page, PAGES_PER_SEGMENT)
    return (
        segments.withColumn(
            "last_page", F.min(last_page).over(Window.partitionBy(*CRAWL_KEYS))
        )
        .groupBy(*CRAWL_KEYS)
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("good_pages").alias("good_pages"),
            F.min(last_page).alias("last_page"),
            (F.sum(when(is_needed, col("needed_pages"))) >= F.min(last_page))
            .eqNullSafe(True)
            .alias("complete"),
        )
    )


def read_stop_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the crawls with an active stop alert, and their ``stop_page``, from the job's output directory."""
    return _alerts_table(spark, output).read().filter(col("stop_page").isNotNull())


def _alerts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open the alerts table. Upserting a null ``stop_page`` clears a crawl's alert."""
    return open_upsert_table(
        spark,
        f"{output_dir}/alerts",
        f"{_CRAWL_SCHEMA}, stop_page int",
        CRAWL_KEYS,
        RUN_BUCKETS,
    )


def stream_failure_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    limit: int = MAX_CONSECUTIVE_FAILURES,
) -> DataFrame:
    """Track failure streaks in ``crawls`` and keep one row in ``alerts`` per crawl with a streak over ``limit``."""
    output_dir = resolve_output_folder(spark, output)
    summary_schema = f"{_FAILURES_SCHEMA}, opening_run int, opening_pages array<int>"
    history = CrawlHistory(
        spark,
        output_dir,
        "status int",
        summary_schema,
        lambda pages: summarise_failures_by_segment(pages, limit),
    )
    crawls = open_upsert_table(
        spark,
        f"{output_dir}/crawls",
        f"{_CRAWL_SCHEMA}, {_FAILURES_SCHEMA}",
        CRAWL_KEYS,
    )
    alerts = _alerts_table(spark, output_dir)

    def write_batch(requests: DataFrame, label: str) -> None:
        with cached(
            summarise_failures_by_crawl(history.update(requests, label), limit)
        ) as states:
            crawls.add(states, label)
            existing_alerts = alerts.read_near(states).withColumnRenamed(
                "stop_page", "alerted_page"
            )
            joined = states.join(existing_alerts, list(CRAWL_KEYS), "left")
            changed = joined.filter(~col("stop_page").eqNullSafe(col("alerted_page")))
            alerts.add(changed.select(*CRAWL_KEYS, "stop_page"), label)

    request_log = read_stream(spark, data_dir, "request_log", files_per_batch)
    run_stream(
        request_log.select(*CRAWL_KEYS, *PAGE_ORDER, "status"),
        write_batch,
        output_dir,
        interval,
    )
    return crawls.read()


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track in ``progress`` which crawls are fully ingested and ready for downstream jobs."""
    output_dir = resolve_output_folder(spark, output)
    summary_schema = f"{_PROGRESS_SCHEMA}, needed_pages int"
    history = CrawlHistory(
        spark,
        output_dir,
        "good boolean, own_flag boolean",
        summary_schema,
        progress_by_stretch,
    )
    progress = open_upsert_table(
        spark,
        f"{output_dir}/progress",
        f"{_CRAWL_SCHEMA}, {_PROGRESS_SCHEMA}, complete boolean",
        CRAWL_KEYS,
    )

    def write_batch(responses: DataFrame, label: str) -> None:
        progress.add(
            summarise_progress_by_crawl(history.update(responses, label)), label
        )

    is_valid = (is_ok() & col("reason").isNull()).alias("good")
    parsed = parse_responses(
        read_stream(spark, data_dir, "search_responses", files_per_batch)
    )
    run_stream(
        parsed.select(*CRAWL_KEYS, *PAGE_ORDER, is_valid, "own_flag"),
        write_batch,
        output_dir,
        interval,
    )
    return progress.read()
