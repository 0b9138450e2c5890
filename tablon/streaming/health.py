"""Streaming job that monitors error rates in the request log.

Lateness is measured per row as ``landed_at - fetched_at``, so it does not depend on micro-batch boundaries.
Requests are tracked in bitmaps, one bit each. Setting a bit is idempotent, so out-of-order and duplicate files
are safe, and the stream needs neither a watermark nor a state store.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tablon.functions.bitmaps import block_index, bitmap_word_agg
from tablon.functions.numbers import floor_div
from tablon.plans.crawl.health import (
    WINDOW_MINUTES,
    error_rate_columns,
    request_count_aggregates,
)
from tablon.scratch import materialize, resolve_output_folder
from tablon.sinks.versioned import RUN_BUCKETS, VersionedTable, open_upsert_table
from tablon.sources.tables import SCHEMAS
from tablon.streaming.runner import run_stream, read_stream

LATENESS_LIMIT = timedelta(hours=24)

_WINDOW_SECONDS = WINDOW_MINUTES * 60
_WINDOW_KEYS = ["run_id", "window_start"]
_REQUEST_BITMAP_SCHEMA = (
    "run_id bigint, window_start timestamp, status int, block bigint, word bigint"
)
_HEALTH_SCHEMA = "run_id bigint, window_start timestamp, requests bigint, errors bigint, error_pct double, tier int"


def is_too_late() -> Column:
    """Return whether a request landed more than :data:`LATENESS_LIMIT` after it was fetched."""
    return unix_micros("landed_at") - unix_micros(
        "fetched_at"
    ) > LATENESS_LIMIT // timedelta(microseconds=1)


def build_request_bitmaps(request_log: DataFrame) -> DataFrame:
    """Build a bitmap ``word`` of request IDs per run, fetch-time window, status and ID block."""
    window_start = timestamp_seconds(
        floor_div(unix_seconds("fetched_at"), _WINDOW_SECONDS) * _WINDOW_SECONDS
    )
    grouped = request_log.groupBy(
        "run_id",
        window_start.alias("window_start"),
        "status",
        block_index("request_id"),
    )
    return grouped.agg(bitmap_word_agg("request_id").alias("word"))


def compute_window_health(counted: DataFrame) -> DataFrame:
    """Compute the request count, error count, error percentage and tier per run and window from request bitmaps."""
    return (
        counted.groupBy(_WINDOW_KEYS)
        .agg(*request_count_aggregates(bit_count("word")))
        .withColumns(error_rate_columns())
    )


def _merge_bitmaps(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*_WINDOW_KEYS, "status", "block").agg(
        bit_or("word").alias("word")
    )


def stream_health_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert error rates per run and 15-minute UTC window into ``health``.

    Requests that land more than 24 hours late are routed to ``too_late``.
    """
    output_dir = resolve_output_folder(spark, output)
    bitmaps = VersionedTable(
        spark,
        f"{output_dir}/counted",
        _REQUEST_BITMAP_SCHEMA,
        merge=_merge_bitmaps,
        buckets=RUN_BUCKETS,
    )
    health = open_upsert_table(
        spark, f"{output_dir}/health", _HEALTH_SCHEMA, _WINDOW_KEYS
    )
    late_requests = open_upsert_table(
        spark, f"{output_dir}/too_late", SCHEMAS["request_log"], ["request_id"]
    )

    def write_batch(requests: DataFrame, label: str) -> None:
        late_requests.add(requests.filter(is_too_late()).distinct(), label)
        updates = materialize(build_request_bitmaps(requests.filter(~is_too_late())))
        bitmaps.add(updates, label)
        health.add(
            compute_window_health(
                bitmaps.read_near(updates).join(updates, _WINDOW_KEYS, "left_semi")
            ),
            label,
        )

    run_stream(
        read_stream(spark, data_dir, "request_log", files_per_batch),
        write_batch,
        output_dir,
        interval,
    )
    return health.read()
