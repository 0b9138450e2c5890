"""Parse search responses with schema drift, where any key may have gained a prefix or suffix.

No fixed schema fits these bodies: a value's meaning depends on its JSON type and on the order of keys that are not
known in advance. Spark's parser would have to read each nesting level twice, so each body is instead decoded once in
an Arrow UDF and normalized to the output schema of :func:`tablon.sources.responses.parse_responses`.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from tablon.functions.json import WHITE_SPACE
from tablon.functions.loose_keys import (
    AMOUNT_KEYS,
    LISTING_KEYS,
    OWNER_KEYS,
    QUOTE_KEYS,
    KeyPatterns,
)
from tablon.functions.status import is_ok
from tablon.shipping import ship_library
from tablon.sources.listing_fields import FIELD_NAMES
from tablon.sources.responses import element_schema

_ELEMENT_KEYS = KeyPatterns(("listing", "pricing_quote"), whole=())
# Maps each nested object's canonical name to the patterns for its keys.
_INNER_KEYS = {
    "listing": KeyPatterns(
        (*LISTING_KEYS.names, "user"), whole=(*LISTING_KEYS.whole, "user")
    ),
    "user": OWNER_KEYS,
    "pricing_quote": QUOTE_KEYS,
    "rate": AMOUNT_KEYS,
    "rate_with_service_fee": AMOUNT_KEYS,
}
# A decoded body takes far more memory than its text, so flush a chunk once it reaches either limit.
_BODIES_PER_PIECE = 1024
_CHARACTERS_PER_PIECE = 1 << 20


def parse_renamed_responses(responses: DataFrame) -> DataFrame:
    """Parse each body with status 200 into ``own_flag``, ``reason`` and ``elements``, using canonical key names.

    All matching containers are read, and each field takes the last value mapped to it. A duplicate key keeps its
    first position and its last value. Pagination ends if the last pagination flag is false, null, 0 or empty.
    """
    ship_library(responses.sparkSession)
    parse_udf = arrow_udf(read_bodies, _content_schema())
    parsed_df = responses.withColumn(
        "content", parse_udf(when(is_ok(), make_valid_utf8("body")))
    )
    reason = when(is_ok(), col("content.reason"))
    content_columns = {name: col("content")[name] for name in ("own_flag", "elements")}
    error_columns = {"reason": reason, "body": when(reason.isNotNull(), col("body"))}
    return parsed_df.withColumns(content_columns | error_columns).drop("content")


def read_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse bodies in order, yielding chunks whose size is bounded regardless of the input batch size."""
    arrow_type = to_arrow_type(_content_schema())
    for bodies in batches:
        chunk, char_count = [], 0
        for row_number, body in enumerate(bodies, 1):
            text = body.as_py() or ""
            chunk.append(_parse_body(text))
            char_count += len(text)
            if (
                row_number == len(bodies)
                or len(chunk) == _BODIES_PER_PIECE
                or char_count >= _CHARACTERS_PER_PIECE
            ):
                yield pa.array(chunk, arrow_type)
                chunk, char_count = [], 0


def _content_schema() -> StructType:
    base_schema = (
        StructType().add("own_flag", BooleanType()).add("reason", StringType())
    )
    return base_schema.add("elements", ArrayType(element_schema(FIELD_NAMES)))


def _parse_body(body: str) -> dict:
    try:
        document = json.loads(body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return {"reason": "malformed" if body.strip(WHITE_SPACE) else "empty"}
    tabs = document.get("explore_tabs") if isinstance(document, dict) else None
    if not isinstance(tabs, list):
        return {"reason": "no_tabs"}
    next_page_flags = _find_matching_values(
        _find_matching_values(tabs, "pagination_metadata", dict),
        "has_next_page",
        object,
    )
    sections = [
        section
        for array in _find_matching_values(tabs, "sections", list)
        for section in array
    ]
    elements = [
        element
        for array in _find_matching_values(sections, "listings", list)
        for element in array
    ]
    return {
        "own_flag": bool(next_page_flags[-1]) if next_page_flags else None,
        "elements": [
            _normalize_keys(element, _ELEMENT_KEYS, {}) for element in elements
        ],
    }


def _find_matching_values(parents: list, pattern: str, json_type: type) -> list:
    items = (item for parent in parents for item in _iter_object_items(parent))
    return [
        value for key, value in items if pattern in key and isinstance(value, json_type)
    ]


def _normalize_keys(parent: object, patterns: KeyPatterns, normalized: dict) -> dict:
    for key, value in _iter_object_items(parent):
        canonical_name = patterns.name_of(key)
        if canonical_name in _INNER_KEYS:
            _normalize_keys(
                value,
                _INNER_KEYS[canonical_name],
                normalized.setdefault(canonical_name, {}),
            )
        elif canonical_name:
            normalized[canonical_name] = _as_text(value)
    return normalized


def _iter_object_items(value: object) -> Iterator[tuple[str, object]]:
    return iter(value.items() if isinstance(value, dict) else ())


def _as_text(value: object) -> bytes | None:
    """Encode a value as UTF-8 text. Unpaired surrogates cannot be encoded and become ``?``, as in Spark's parser."""
    if value is None:
        return None
    text = (
        value
        if isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )
    return text.encode(errors="replace")


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
