"""The request log. Rows that share a ``request_id`` are exact duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count

from tablon.functions.bitmaps import block_index, bitmap_word_agg

# A crawl is the sequence of pages that one run requested for one place.
CRAWL_KEYS = ("run_id", "region")
PAGE_ORDER = ("page_no", "request_id")


def count_requests_by_status(request_log: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate by ``keys`` and ``status`` into additive counts of distinct ``requests``, plus ``last_fetched``."""
    return request_log.groupBy(*keys, "status", block_index("request_id")).agg(
        bit_count(bitmap_word_agg("request_id")).alias("requests"),
        F.max("fetched_at").alias("last_fetched"),
    )
