"""Main job: export each run's landed search pages to CSV result files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftright

from tablon.operators.partitioning import repartition_small_input
from tablon.plans.crawl.paging import MAX_CONSECUTIVE_FAILURES, filter_followed_pages
from tablon.scratch import cached, resolve_output_folder
from tablon.sinks.excel_csv import EXCEL_CSV_OPTIONS, to_csv_record, write_records
from tablon.sinks.run_files import (
    RUN_PARTITION_COLUMNS,
    RunFiles,
    RunLedger,
    compute_run_digests,
    build_request_bitmaps,
    add_run_name,
)
from tablon.sources.listing_fields import FIELD_NAMES, FIELDS, HEADINGS
from tablon.sources.renamed import parse_renamed_responses
from tablon.sources.responses import (
    QUARANTINE_SCHEMA,
    element_schema,
    explode_elements,
    parse_responses,
    select_quarantined_responses,
    format_result_cell,
)
from tablon.sources.tables import read_tables

_LINE_SCHEMA = ", ".join(
    ["run_id bigint", *(f"`{heading}` string" for heading in HEADINGS)]
)
_LINE_KEY = ("request_id", "item_no")
# Each output file holds the listings from up to 2 ** 12 consecutive requests of a run.
_REQUEST_BITS_PER_FILE = 12


def parse_exact_keys(responses: DataFrame) -> DataFrame:
    """Parse all 27 fields from the responses by exact JSON key name."""
    return parse_responses(responses, element_schema(FIELD_NAMES))


def export_listings(
    responses: DataFrame,
    runs: DataFrame,
    output: str,
    limit: int = MAX_CONSECUTIVE_FAILURES,
    parse: Callable[[DataFrame], DataFrame] = parse_exact_keys,
) -> DataFrame:
    """Write listings from the followed pages to ``results`` and quarantine unparseable bodies in ``unreadable``.

    Only runs with a new response or a changed start time are parsed and written. Rows in each file are ordered
    by request and position on the page, and rows from duplicate responses are written only once.
    Returns ``run_id`` and the 27 fields for every row in the current result files.
    """
    ledger = RunLedger(responses.sparkSession, output)
    results = RunFiles(
        ledger, "results", _LINE_SCHEMA, RUN_PARTITION_COLUMNS, "csv", EXCEL_CSV_OPTIONS
    )
    request_bitmaps = add_run_name(build_request_bitmaps(responses), runs, "items")
    with ledger.revise(
        compute_run_digests(request_bitmaps, "block", "word", "name", lit(limit))
    ) as revision:
        if revision.runs:
            with cached(
                parse(repartition_small_input(revision.select(responses)))
            ) as parsed:
                RunFiles(ledger, "unreadable", QUARANTINE_SCHEMA).write(
                    select_quarantined_responses(parsed).distinct(), revision
                )
                records = explode_elements(
                    add_run_name(filter_followed_pages(parsed, limit), runs, "items")
                ).select(
                    *RUN_PARTITION_COLUMNS,
                    *_LINE_KEY,
                    shiftright("request_id", _REQUEST_BITS_PER_FILE).alias("portion"),
                    to_csv_record(
                        [format_result_cell(field) for field in FIELDS]
                    ).alias("record"),
                )
                write_records(
                    records,
                    results.path_of(revision),
                    HEADINGS,
                    RUN_PARTITION_COLUMNS,
                    _LINE_KEY,
                )
    return results.read().toDF("run_id", *FIELD_NAMES).fillna("")


def harvest_listings_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = MAX_CONSECUTIVE_FAILURES,
) -> DataFrame:
    """Export each run's listings as CSV, following pagination until it ends or hits the consecutive failure limit.

    A listing returned for multiple search locations appears in multiple rows.
    """
    responses, runs = read_tables(spark, data_dir, "search_responses", "crawl_runs")
    return export_listings(responses, runs, resolve_output_folder(spark, output), limit)


def harvest_renamed_listings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = MAX_CONSECUTIVE_FAILURES,
) -> DataFrame:
    """Export each run's listings as CSV from responses whose JSON keys the portal has renamed.

    Pagination flags, containers and fields are all resolved by substring matching on their keys.
    """
    responses, runs = read_tables(spark, data_dir, "renamed_responses", "crawl_runs")
    return export_listings(
        responses,
        runs,
        resolve_output_folder(spark, output),
        limit,
        parse_renamed_responses,
    )
