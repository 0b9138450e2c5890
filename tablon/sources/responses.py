"""Parse raw search responses into listing rows.

Listings are nested under ``explore_tabs[].sections[].listings[]``. Bodies make up most of the data volume, so
they are parsed in the scan stage, for only the fields a job needs, and only the parsed result is shuffled.
All functions also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    posexplode,
    replace,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from tablon.functions.cells import to_decimal_comma
from tablon.functions.json import is_blank, json_number, mark_numbers, value_text
from tablon.functions.status import is_ok
from tablon.operators.documents import parse_json_object
from tablon.sources.listing_fields import (
    COORDINATES,
    LISTING_URL_PREFIX,
    SOURCE_NAME,
    ListingField,
    get_fields_by_name,
)

LINEAGE_COLUMNS = ("request_id", "item_no", "run_id", "region", "fetched_at")
QUARANTINE_SCHEMA = "request_id bigint, run_id bigint, region string, page_no int, reason string, body string"


def listings_schema(field_names: Sequence[str]) -> str:
    """Return the DDL schema that :func:`extract_typed_listings` produces for the given fields."""
    fields_ddl = ", ".join(
        f"{field.name} {field.data_type}" for field in get_fields_by_name(field_names)
    )
    return f"request_id bigint, item_no int, run_id bigint, region string, fetched_at timestamp, {fields_ddl}"


def element_schema(field_names: Sequence[str]) -> StructType:
    """Build the schema of a listings element, pruned to the given fields, with every leaf typed as a string."""
    schema = StructType()
    for field in get_fields_by_name(field_names):
        if field.path:
            *parents, leaf = field.path.split(".")
            struct = schema
            for parent in parents:
                if parent not in struct.names:
                    struct.add(parent, StructType())
                struct = struct[parent].dataType
            struct.add(leaf, StringType())
    return schema


def parse_responses(
    responses: DataFrame, element_type: StructType | None = None
) -> DataFrame:
    """Parse each body into the columns below. Only responses with status 200 are parsed.

    * ``own_flag``: the last ``has_next_page`` across the tabs, or null if there is none.
    * ``reason``: why parsing failed (``empty``, ``malformed`` or ``no_tabs``), otherwise null.
    * ``body``: the raw body, kept only when ``reason`` is set.
    * ``elements``: all listings elements in document order, including nulls. Added only if ``element_type``
      is given. Read their values with :func:`tablon.functions.json.value_text`.
    """
    tab_schema = StructType().add(
        "pagination_metadata", StructType().add("has_next_page", BooleanType())
    )
    if element_type is not None:
        tab_schema.add(
            "sections", ArrayType(StructType().add("listings", ArrayType(element_type)))
        )
    body = col("body")
    tabs = col("document.explore_tabs")
    text = body if element_type is None else mark_numbers(body)
    parsed_df = parse_json_object(
        responses,
        when(is_ok(), text),
        StructType().add("explore_tabs", ArrayType(tab_schema)),
    )

    parse_failed = is_ok() & tabs.isNull()
    reason = (
        when(col("valid_json"), "no_tabs")
        .when(is_blank(body), "empty")
        .otherwise("malformed")
    )
    columns = {
        "own_flag": try_element_at(
            array_compact(tabs["pagination_metadata"]["has_next_page"]), lit(-1)
        ),
        "reason": when(parse_failed, reason),
        "body": when(parse_failed, body),
    }
    if element_type is not None:
        sections = flatten(array_compact(tabs["sections"]))
        columns["elements"] = flatten(array_compact(sections["listings"]))
    return parsed_df.withColumns(columns).drop("document", "valid_json")


def parse_distinct_responses(
    responses: DataFrame, element_type: StructType | None = None
) -> DataFrame:
    """Like :func:`parse_responses`, but deduplicated by ``request_id``."""
    return parse_responses(responses, element_type).dropDuplicates(["request_id"])


def select_quarantined_responses(parsed_df: DataFrame) -> DataFrame:
    """Select the responses that failed to parse, with their failure reason and raw body."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "request_id", "run_id", "region", "page_no", "reason", "body"
    )


def explode_elements(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per listings ``element``, with a 1-based ``item_no``."""
    exploded_df = parsed_df.select(
        "*", posexplode("elements").alias("item_no", "element")
    )
    return exploded_df.withColumn("item_no", col("item_no") + 1).drop("elements")


def extract_typed_listings(
    parsed_df: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Extract the lineage columns and given typed fields of each element. An invalid number nulls only that field."""

    def cast_field(field: ListingField) -> Column:
        return (
            _field_text(field)
            if field.data_type == "string"
            else json_number(_field_text(field), field.data_type)
        )

    return explode_elements(parsed_df).select(
        *LINEAGE_COLUMNS,
        *[
            cast_field(field).alias(field.name)
            for field in get_fields_by_name(field_names)
        ],
    )


def extract_listing_observations(
    responses: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Parse responses and apply :func:`extract_typed_listings`, keeping only elements with an id.

    Responses are not deduplicated, which avoids a shuffle.
    """
    parsed_df = parse_responses(
        responses.filter(is_ok()), element_schema(["id", *field_names])
    )
    return extract_typed_listings(parsed_df, ["id", *field_names]).filter(
        col("id").isNotNull()
    )


def format_result_cell(field: ListingField) -> Column:
    """Format a field of ``element`` for a result file. Missing values become empty strings."""
    text = _field_text(field)
    if field.name in COORDINATES:
        text = to_decimal_comma(text)
    return coalesce(text, lit(""))


def _field_text(field: ListingField) -> Column:
    if field.name == "source":
        return lit(SOURCE_NAME)
    if field.name == "url":
        return concat_ws(
            "", lit(LISTING_URL_PREFIX), value_text(col("element.listing.id")), lit("?")
        )
    text = value_text(col(f"element.{field.path}"))
    if field.name == "owner_pic":
        return replace(text, lit("profile_x_medium"), lit("profile_x_large"))
    return text
