"""Handle schema drift caused by the portal renaming its JSON keys.

Substring matching finds renamed fields but allows false positives: ``cancellation_policy`` matches
``lat``. These jobs apply substring matching, audit it, and profile the keys present in the data.
Nearly all objects share a few key layouts, so the audits aggregate by layout and inspect each one once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    count,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    posexplode,
    reverse,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

from tablon.functions.json import empty_strings, json_type, mark_numbers, value_text
from tablon.functions.loose_keys import LISTING_KEYS, OWNER_KEYS, QUOTE_KEYS
from tablon.functions.status import is_ok
from tablon.sources.responses import explode_elements, parse_responses
from tablon.sources.tables import read_documents

# Parsing an object as a map preserves all keys in document order, including duplicates.
_JSON_OBJECT_TYPE = MapType(StringType(), StringType())
_LISTING_SCHEMA = StructType().add("listing", _JSON_OBJECT_TYPE)


def extract_listing_fields_by_pattern(responses: DataFrame) -> DataFrame:
    """Return one row per listing element and one column per pattern, holding the last matching key's value."""
    extracted = _extract_elements(
        responses,
        _LISTING_SCHEMA,
        lambda element: LISTING_KEYS.pick(element["listing"]),
    )
    field_columns = [
        col("element")[index].alias(name)
        for index, name in enumerate(LISTING_KEYS.names)
    ]
    return extracted.select("request_id", "item_no", *field_columns)


def extract_quote_fields_by_pattern(responses: DataFrame) -> DataFrame:
    """Extract quote and owner fields as in :func:`extract_listing_fields_by_pattern`, flattening rates to amounts."""

    def extract_fields(element: Column) -> Column:
        return concat(
            QUOTE_KEYS.pick(element["pricing_quote"]),
            OWNER_KEYS.pick(element["listing"]["user"]),
        )

    def parse_amount(rate_column: str) -> Column:
        return value_text(
            from_json(mark_numbers(col(rate_column)), "amount string")["amount"]
        )

    schema = (
        StructType()
        .add("pricing_quote", _JSON_OBJECT_TYPE)
        .add("listing", StructType().add("user", _JSON_OBJECT_TYPE))
    )
    names = [*QUOTE_KEYS.names, *(f"user_{name}" for name in OWNER_KEYS.names)]
    return (
        _extract_elements(responses, schema, extract_fields)
        .select(
            "request_id",
            "item_no",
            *[col("element")[index].alias(name) for index, name in enumerate(names)],
        )
        .withColumns(
            {
                rate_column: parse_amount(rate_column)
                for rate_column in ("rate", "rate_with_service_fee")
            }
        )
    )


def count_key_conflicts(responses: DataFrame) -> DataFrame:
    """Count how often a pattern resolves to an inexact match, and how often that key shadows an exact match."""
    layouts = _summarize_layouts(
        responses,
        _LISTING_SCHEMA,
        lambda element: reverse(map_keys(element["listing"])),
    )
    pattern = col("pattern")
    element_count = col("elements")
    is_last_match = (
        array_position(transform("layout", LISTING_KEYS.pattern_of), pattern)
        == col("index") + 1
    )
    return (
        layouts.select("*", posexplode("layout").alias("index", "winning_key"))
        .withColumn("pattern", LISTING_KEYS.pattern_of(col("winning_key")))
        .filter((pattern != col("winning_key")) & is_last_match)
        .groupBy("pattern", "winning_key")
        .agg(
            F.sum(element_count).alias("elements"),
            F.sum(
                when(array_contains("layout", pattern), element_count).otherwise(0)
            ).alias("shadowed"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def profile_json_keys(responses: DataFrame) -> DataFrame:
    """Return the element count and first and last seen timestamps per parent object, key and JSON type."""

    def to_layout(parent: str, members: Column) -> Column:
        keys = map_keys(members)
        types = transform(map_values(members), json_type)
        return struct(
            lit(parent).alias("parent"),
            reverse(keys).alias("keys"),
            reverse(types).alias("types"),
        )

    stripped = responses.withColumn("body", empty_strings(col("body")))
    schema = (
        StructType()
        .add("listing", _JSON_OBJECT_TYPE)
        .add("pricing_quote", _JSON_OBJECT_TYPE)
    )
    is_last_occurrence = array_position("keys", col("key_name")) == col("index") + 1
    return (
        _summarize_layouts(
            stripped,
            schema,
            lambda element: array(
                *[to_layout(name, element[name]) for name in schema.names]
            ),
        )
        .select("*", inline("layout"))
        .select("*", posexplode("keys").alias("index", "key_name"))
        .filter(is_last_occurrence)
        .groupBy("parent", "key_name", get("types", col("index")).alias("json_type"))
        .agg(
            F.sum("elements").alias("elements"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _extract_elements(
    responses: DataFrame, schema: StructType, extract_fn: Callable[[Column], Column]
) -> DataFrame:
    """Deduplicate successful responses and return one row per element, with ``extract_fn``'s result as ``element``."""
    parsed = parse_responses(responses.filter(is_ok()), schema)
    extracted = parsed.select(
        "request_id", "fetched_at", transform("elements", extract_fn).alias("elements")
    )
    return explode_elements(extracted.dropDuplicates(["request_id"]))


def _summarize_layouts(
    responses: DataFrame, schema: StructType, layout_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct ``layout`` with its element count and first and last seen timestamps."""
    return (
        _extract_elements(responses, schema, layout_fn)
        .groupBy(col("element").alias("layout"))
        .agg(
            count("*").alias("elements"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def loose_key_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing fields using substring matching to tolerate renamed keys."""
    return extract_listing_fields_by_pattern(
        read_documents(spark, data_dir, "search_responses")
    )


def loose_key_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's price and owner fields using substring matching to tolerate renamed keys."""
    return extract_quote_fields_by_pattern(
        read_documents(spark, data_dir, "search_responses")
    )


def loose_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where substring matching would populate a field from the wrong key."""
    return count_key_conflicts(read_documents(spark, data_dir, "search_responses"))


def listing_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types that the portal sends, including when each first appeared."""
    return profile_json_keys(read_documents(spark, data_dir, "search_responses"))
