"""Reconcile the request log with landed responses to find responses that were fetched but never stored.

Either side can arrive arbitrarily late, which a stream-stream outer join does not support, so the streams are
unioned and aggregated instead. State can never be evicted, so it is limited to three bits per request:
whether it was ``logged``, was ``answered`` with status 200, and has ``landed``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bitwise_not, col, explode, when

from tablon.functions.bitmaps import (
    block_index,
    block_numbers,
    is_bit_set,
    bitmap_word_agg,
)
from tablon.functions.status import is_ok
from tablon.operators.groups import join_group_values
from tablon.scratch import resolve_output_folder
from tablon.sinks.versioned import VersionedTable, open_upsert_table
from tablon.streaming.runner import run_stateful_stream, read_stream

_BITMAPS_SCHEMA = (
    "run_id bigint, block bigint, logged bigint, answered bigint, landed bigint"
)


def request_marks(request_log: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the ``logged``, ``answered`` and ``landed`` bitmaps per run and request ID block."""
    request_id = col("request_id")
    logged = request_log.select(
        "run_id", block_index(request_id), request_id.alias("logged"), "status"
    )
    landed = responses.select(
        "run_id", block_index(request_id), request_id.alias("landed")
    )
    return (
        logged.unionByName(landed, allowMissingColumns=True)
        .withColumn("answered", when(is_ok(), col("logged")))
        .groupBy("run_id", "block")
        .agg(
            *[
                bitmap_word_agg(name).alias(name)
                for name in ("logged", "answered", "landed")
            ]
        )
    )


def reconcile_by_run(bitmaps: DataFrame) -> DataFrame:
    """Count matched and unmatched requests per run, excluding runs with no stored responses."""

    def count_set_bits(word: Column) -> Column:
        return F.sum(bit_count(word))

    return (
        bitmaps.groupBy("run_id")
        .agg(
            count_set_bits(col("logged").bitwiseAND(col("landed"))).alias("matched"),
            count_set_bits(_bitwise_and_not("logged", "landed")).alias("not_landed"),
            count_set_bits(_bitwise_and_not("landed", "logged")).alias("not_logged"),
            count_set_bits(_bitwise_and_not("answered", "landed")).alias("lost_pages"),
        )
        .filter(col("matched") + col("not_logged") > 0)
    )


def read_lost_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``run_id`` and ``request_id`` of each request counted in ``lost_pages`` from the job's output."""
    bitmaps = _bitmaps_table(spark, output).read()
    return (
        join_group_values(bitmaps, reconcile_by_run(bitmaps), ["run_id"], "left_semi")
        .withColumn("lost", _bitwise_and_not("answered", "landed"))
        .filter(col("lost") != 0)
        .withColumn("request_id", explode(block_numbers(col("block"))))
        .filter(is_bit_set("lost", "request_id"))
        .select("run_id", "request_id")
    )


def _bitwise_and_not(left: str, right: str) -> Column:
    return col(left).bitwiseAND(bitwise_not(right))


def _bitmaps_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return open_upsert_table(
        spark, f"{output_dir}/request_marks", _BITMAPS_SCHEMA, ["run_id", "block"]
    )


def stream_response_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track which logged requests have a landed response, and count unmatched records on each side per run."""
    output_dir = resolve_output_folder(spark, output)
    bitmaps = _bitmaps_table(spark, output_dir)
    request_log = read_stream(spark, data_dir, "request_log", files_per_batch)
    responses = read_stream(spark, data_dir, "search_responses", files_per_batch)
    run_stateful_stream(
        request_marks(request_log, responses),
        bitmaps.add,
        output_dir,
        interval,
        output_mode="update",
    )
    return reconcile_by_run(bitmaps.read())
