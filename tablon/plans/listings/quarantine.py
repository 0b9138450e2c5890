"""Quarantine successful responses that cannot be flattened."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from tablon.functions.status import is_ok
from tablon.sinks.versioned import publish
from tablon.sources.responses import parse_responses, select_quarantined_responses
from tablon.sources.tables import read_documents


def find_unreadable_bodies(responses: DataFrame) -> DataFrame:
    """Return the distinct HTTP 200 responses whose body is classified as ``empty``, ``malformed`` or ``no_tabs``."""
    return select_quarantined_responses(
        parse_responses(responses.filter(is_ok()))
    ).distinct()


def unreadable_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``unreadable_responses`` partitioned by reason, and return its rows with body length instead of body."""
    quarantined = find_unreadable_bodies(
        read_documents(spark, data_dir, "search_responses")
    )
    published = publish(
        quarantined, output, "unreadable_responses", partition_by=["reason"]
    )
    return published.withColumn("body_chars", coalesce(length("body"), lit(0))).drop(
        "body"
    )
