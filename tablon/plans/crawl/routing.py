"""Routing of each run's requests to output partitions by outcome."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, when

from tablon.functions.status import NOT_FOUND, is_error, is_ok
from tablon.functions.text import lookup_value
from tablon.functions.utc import format_utc
from tablon.operators.partitioning import coalesce_small_files
from tablon.scratch import resolve_output_folder
from tablon.sinks.run_files import (
    RunFiles,
    RunLedger,
    compute_run_digests,
    build_request_bitmaps,
    add_run_name,
)
from tablon.sources.tables import read_tables

# Folder prefix shown in reports for each request kind.
FOLDERS = {
    "results": "results/",
    "notfound": "results/notfound/",
    "captcha": "results/captcha/",
}


def classify_request() -> Column:
    """Classify a request as ``results``, ``notfound``, ``captcha`` (any other error) or null (no content)."""
    return (
        when(is_ok(), "results")
        .when(col("status") == NOT_FOUND, "notfound")
        .when(is_error(), "captcha")
    )


def route_requests(request_log: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Write the requests of changed runs, partitioned by ``kind`` and run ``name``, and return all stored requests."""
    ledger = RunLedger(request_log.sparkSession, output)
    requests = request_log.withColumn("kind", classify_request()).filter(
        col("kind").isNotNull()
    )
    files = RunFiles(
        ledger,
        "requests",
        f"{requests.schema.toDDL()}, name string",
        folders=["kind", "name", "run_id"],
    )
    request_bitmaps = add_run_name(build_request_bitmaps(requests), runs, "items")
    with ledger.revise(
        compute_run_digests(request_bitmaps, "block", "word", "name")
    ) as revision:
        if revision.runs:
            files.write(
                add_run_name(revision.select(requests).distinct(), runs, "items"),
                revision,
            )
    return files.read()


def route_run_outputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each run's requests to results, not found or captcha, and count the requests per folder.

    The reported folder ``results/captcha/items2024-05-01_09-30-00`` maps to the partition
    ``kind=captcha/name=items2024-05-01_09-30-00`` in each revision of ``requests``. Runs that started in the same
    second share that partition, each with its own ``run_id`` subpartition.
    """
    request_log, runs = read_tables(spark, data_dir, "request_log", "crawl_runs")
    return (
        coalesce_small_files(
            route_requests(request_log, runs, resolve_output_folder(spark, output))
        )
        .groupBy(
            "run_id",
            "kind",
            concat(lookup_value(FOLDERS, "kind"), "name").alias("folder"),
        )
        .agg(
            count("*").alias("requests"),
            format_utc(F.min("fetched_at")).alias("first_fetched"),
            format_utc(F.max("fetched_at")).alias("last_fetched"),
        )
    )
