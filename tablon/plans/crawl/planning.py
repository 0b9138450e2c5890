"""Request planning for the next run and detection of pages missing from past crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tablon.functions.bitmaps import (
    block_index,
    block_numbers,
    is_bit_set,
    bitmap_word_agg,
)
from tablon.functions.numbers import floor_div, safe_divide
from tablon.functions.status import is_ok
from tablon.functions.text import parse_place_name, place_slug
from tablon.operators.groups import join_group_values, get_latest_per_key
from tablon.operators.partitioning import repartition_for_fan_out
from tablon.scratch import materialize
from tablon.sinks.versioned import publish
from tablon.sources.places import read_place_list
from tablon.sources.requests import CRAWL_KEYS
from tablon.sources.tables import read_table

PAGE_SIZE = 50
SEARCH_URL = "https://portal.example/api/search"


def group_places_by_slug(places: DataFrame) -> DataFrame:
    """Return each line's slug, with the line count and first line number for that slug."""
    slugs = places.select("line_no", place_slug("line").alias("slug"))
    slug_stats = slugs.groupBy("slug").agg(
        count("*").alias("same_slug_lines"), F.min("line_no").alias("first_line_no")
    )
    return join_group_values(slugs, slug_stats, ["slug"])


def request_plan(
    places: DataFrame,
    request_log: DataFrame,
    page_size: int = PAGE_SIZE,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Build a URL for every result page of each place, based on the latest item total reported by the portal."""
    reported_totals = request_log.filter(is_ok() & col("total_items").isNotNull())
    order_cols = ["fetched_at", "request_id"]
    totals = get_latest_per_key(
        reported_totals.select("region", *order_cols, "total_items"),
        ["region"],
        order_cols,
    )
    parsed_places = places.select(
        "line_no",
        parse_place_name("line").alias("region"),
        place_slug("line").alias("slug"),
    )
    url = concat(
        lit(f"{search_url}?query="),
        "slug",
        lit(f"&items_per_grid={page_size}&items_offset="),
        "item_offset",
    )
    pages = _explode_pages(
        _plan_page_blocks(
            join_group_values(parsed_places, totals, ["region"]), page_size, "line_no"
        ),
        page_size,
    )
    return pages.select("line_no", "page_no", "item_offset", "slug", url.alias("url"))


def find_missing_pages(request_log: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Find page offsets below each crawl's reported total that never returned HTTP 200, with the crawl's coverage."""
    successes = request_log.filter(is_ok()).withColumn(
        "index", floor_div(col("item_offset"), page_size)
    )
    success_bitmaps = (
        successes.filter(col("item_offset") % page_size == 0)
        .groupBy(*CRAWL_KEYS, block_index("index"))
        .agg(bitmap_word_agg("index").alias("answered"))
    )
    failed_attempts = (
        request_log.filter(~is_ok())
        .groupBy(*CRAWL_KEYS, "item_offset")
        .agg(
            count_distinct("request_id").alias("attempts"),
            max_by("status", struct("fetched_at", "request_id")).alias("last_status"),
        )
    )
    totals = request_log.groupBy(*CRAWL_KEYS).agg(
        F.max(when(is_ok(), col("total_items"))).alias("total_items")
    )
    missing = materialize(
        _explode_pages(
            _plan_page_blocks(totals, page_size, *CRAWL_KEYS).join(
                success_bitmaps, [*CRAWL_KEYS, "block"], "left"
            ),
            page_size,
        )
        .filter(~is_bit_set("answered", "index"))
        .join(failed_attempts, [*CRAWL_KEYS, "item_offset"], "left")
        .select(*CRAWL_KEYS, "item_offset", "attempts", "last_status", "planned_pages")
        .fillna({"attempts": 0})
    )
    page_count = F.max("planned_pages")
    coverage = missing.groupBy(*CRAWL_KEYS).agg(
        safe_divide(page_count - count("*"), page_count).alias("coverage")
    )
    return join_group_values(missing, coverage, CRAWL_KEYS)


def _plan_page_blocks(totals: DataFrame, page_size: int, *keys: str) -> DataFrame:
    """Derive ``planned_pages`` (at least 1) from ``total_items`` and return one row per block of pages.

    Splitting into blocks prevents an extreme total from producing a huge page array or a skewed task.
    """
    page_counts = totals.withColumn(
        "planned_pages", greatest(ceil(col("total_items") / page_size), lit(1))
    )
    blocks = page_counts.withColumn(
        "block", explode(sequence(lit(0), block_index(col("planned_pages") - 1)))
    )
    return repartition_for_fan_out(blocks, *keys, "block")


def _explode_pages(blocks: DataFrame, page_size: int) -> DataFrame:
    """Explode blocks into one row per planned page, with ``index`` (zero-based), ``page_no`` and ``item_offset``."""
    pages = blocks.withColumn(
        "index", explode(block_numbers(col("block"), col("planned_pages") - 1))
    )
    index = col("index").cast("int")
    return pages.withColumns({"page_no": index + 1, "item_offset": index * page_size})


def place_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's query slug and identify lines that would produce duplicate searches."""
    return group_places_by_slug(read_table(spark, data_dir, "places"))


def plan_place_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    place_list: str | None = None,
    page_size: int = PAGE_SIZE,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Plan the page requests for the next run and publish them as ``request_plan``.

    ``place_list`` is the path to a text file that overrides the ``places`` table. No requests are sent.
    """
    places = (
        read_place_list(spark, place_list)
        if place_list
        else read_table(spark, data_dir, "places")
    )
    plan = request_plan(
        places, read_table(spark, data_dir, "request_log"), page_size, search_url
    )
    return publish(plan, output, "request_plan")


def missing_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """List the pages needed to backfill each crawl and publish them as ``pages_to_fetch``.

    The fetcher skips failed pages and does not retry them.
    """
    return publish(
        find_missing_pages(read_table(spark, data_dir, "request_log"), page_size),
        output,
        "pages_to_fetch",
    )
