"""Maintain one current row per holiday listing, merged from result files and search responses."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tablon.functions.cells import null_if_placeholder
from tablon.operators.increments import filter_new_rows
from tablon.scratch import resolve_output_folder
from tablon.sinks.versioned import VersionedTable
from tablon.sources.exports import cast_export_field
from tablon.sources.listing_fields import get_fields_by_name
from tablon.sources.responses import (
    parse_distinct_responses,
    element_schema,
    extract_typed_listings,
)
from tablon.sources.tables import read_documents, read_table

_TEXT_FIELDS = ("city", "room_type_category", "rate_type")
_VALUE_FIELDS = (*_TEXT_FIELDS, "price")
_FIELDS = ("id", *_VALUE_FIELDS)

# Tie-breaker for observations with the same timestamp: the higher origin takes precedence.
_RESULT_LINE, _RESPONSE = 0, 1

_SCHEMA = (
    "id string, first_seen timestamp, sightings bigint, "
    "recency struct<seen_at: timestamp, origin: int, source_id: bigint, item_no: int>, "
    "city string, room_type_category string, rate_type string, price double"
)


class CurrentListings:
    """The current listings table, with a log of the result lines and responses already merged into it.

    Each row stores the full recency key of its latest observation, so merges are order-independent.
    A merge writes only the listings in its input and is committed once its source ids are logged. Merges are
    therefore atomic and idempotent: an interrupted merge leaves the table unchanged, and a repeat writes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._merged = VersionedTable(
            spark, f"{folder}/merged_sources", "origin int, source_id bigint"
        )
        self._table = VersionedTable(
            spark,
            f"{folder}/current_listings",
            _SCHEMA,
            merge=_merge_listing_states,
            confirmed_by=self._merged,
        )

    def merge_exports(self, exports: DataFrame) -> None:
        """Upsert listings from result file lines that have not been merged yet."""
        new_exports = self._unmerged(exports, _RESULT_LINE, "line_id")
        typed_columns = [
            cast_export_field(field).alias(field.name)
            for field in get_fields_by_name(_FIELDS)
        ]
        lines = new_exports.select("line_id", "written_at", *typed_columns).distinct()
        observations = lines.withColumn(
            "recency", _recency_key("written_at", _RESULT_LINE, "line_id", lit(0))
        )
        self._commit(observations, _RESULT_LINE, new_exports.select("line_id"))

    def merge_responses(self, responses: DataFrame) -> None:
        """Upsert listings from search responses that have not been merged yet."""
        new_responses = self._unmerged(responses, _RESPONSE, "request_id")
        observations = (
            extract_typed_listings(
                parse_distinct_responses(new_responses, element_schema(_FIELDS)),
                _FIELDS,
            )
            .withColumns(
                {name: null_if_placeholder(col(name)) for name in ("id", *_TEXT_FIELDS)}
            )
            .withColumn(
                "recency",
                _recency_key("fetched_at", _RESPONSE, "request_id", col("item_no")),
            )
        )
        self._commit(observations, _RESPONSE, new_responses.select("request_id"))

    def read(self) -> DataFrame:
        """Return each listing's first and last seen timestamps, observation count and latest values."""
        last_seen = col("recency.seen_at").alias("last_seen")
        return self._table.read().select(
            "id", "first_seen", last_seen, "sightings", *_VALUE_FIELDS
        )

    def _unmerged(self, df: DataFrame, origin: int, source_id_col: str) -> DataFrame:
        merged = (
            self._merged.read()
            .filter(col("origin") == origin)
            .select(col("source_id").alias(source_id_col))
        )
        return filter_new_rows(df, merged, source_id_col)

    def _commit(
        self, observations: DataFrame, origin: int, source_ids: DataFrame
    ) -> None:
        if source_ids.isEmpty():
            return
        initial_states = observations.filter(col("id").isNotNull()).select(
            "id",
            col("recency.seen_at").alias("first_seen"),
            expr("1L AS sightings"),
            "recency",
            *_VALUE_FIELDS,
        )
        merge_id = uuid.uuid4().hex
        self._table.add(_merge_listing_states(initial_states), merge_id)
        self._merged.add(
            source_ids.toDF("source_id").distinct().withColumn("origin", lit(origin)),
            merge_id,
        )


def _merge_listing_states(states: DataFrame) -> DataFrame:
    merged = states.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
        F.max(struct("recency", *_VALUE_FIELDS)).alias("latest"),
    )
    return merged.select("id", "first_seen", "sightings", "latest.*")


def _recency_key(
    seen_at_col: str, origin: int, source_id_col: str, item_no: Column
) -> Column:
    return struct(
        col(seen_at_col).alias("seen_at"),
        lit(origin).alias("origin"),
        col(source_id_col).alias("source_id"),
        item_no.alias("item_no"),
    )


def upsert_current_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the historical result files and then the search responses into the ``current_listings`` table."""
    table = CurrentListings(spark, resolve_output_folder(spark, output))
    table.merge_exports(read_table(spark, data_dir, "listing_exports"))
    table.merge_responses(read_documents(spark, data_dir, "search_responses"))
    return table.read()
