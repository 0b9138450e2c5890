"""Streaming job that flattens search responses into listings."""

from pyspark.sql import DataFrame, SparkSession

from tablon.functions.status import is_ok
from tablon.scratch import resolve_output_folder
from tablon.sinks.versioned import VersionedTable
from tablon.sources.responses import (
    QUARANTINE_SCHEMA,
    parse_distinct_responses,
    element_schema,
    listings_schema,
    select_quarantined_responses,
    extract_typed_listings,
)
from tablon.streaming.runner import run_stateful_stream, read_stream

LIVE_FIELDS = (
    "id",
    "city",
    "neighborhood",
    "room_type_category",
    "bedrooms",
    "beds",
    "lat",
    "lng",
    "rate_type",
    "price",
    "price_with_fee",
)


def stream_listings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each response's listings to ``listings``, or its body to ``quarantine`` if it cannot be parsed.

    Duplicates are dropped however late they arrive, so the state store retains every request ID, but no other data.
    """
    output_dir = resolve_output_folder(spark, output)
    listings = VersionedTable(
        spark, f"{output_dir}/listings", listings_schema(LIVE_FIELDS)
    )
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)

    def write_batch(parsed: DataFrame, label: str) -> None:
        listings.add(extract_typed_listings(parsed, LIVE_FIELDS), label)
        quarantine.add(select_quarantined_responses(parsed), label)

    responses = read_stream(
        spark, data_dir, "search_responses", files_per_batch
    ).filter(is_ok())
    run_stateful_stream(
        parse_distinct_responses(responses, element_schema(LIVE_FIELDS)),
        write_batch,
        output_dir,
        interval,
    )
    return listings.read()
