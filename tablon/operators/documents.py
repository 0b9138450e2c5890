"""JSON parsing with strict syntax validation and lenient type handling.

On its own ``from_json`` does the opposite: it accepts trailing garbage and the parsable prefix of
truncated input, yet drops a whole array if one element has the wrong type. Here the input is wrapped in
an array that ends in a *sentinel*, which the parser only reaches if the entire input is valid. Most
records match their schema and are parsed once; the rest are reparsed one nesting level at a time, so
that a type mismatch nulls only the affected value.

A duplicate key keeps its last value, and a string field accepts any value, as JSON text if necessary.
Maps in a schema must have string values.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    call_function,
    coalesce,
    concat,
    explode,
    expr,
    from_json,
    get,
    length,
    lit,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablon.functions.binding import let
from tablon.functions.json import WHITE_SPACE, empty_strings, is_blank

# Randomized per process, so that input cannot close the envelope and open another, or forge the sentinel.
_ENVELOPE_KEY, _SEAL_KEY = (
    f"{name}_{secrets.token_hex(8)}" for name in ("values", "seal")
)
_SENTINEL = f'{{"{_SEAL_KEY}":true}}'
_CORRUPT_RECORD_COLUMN = "tablon_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_json_object(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Add a ``valid_json`` flag and the parsed ``document``, which is null unless ``text`` is a valid JSON object."""
    is_valid = array_size("_values").eqNullSafe(1)
    parsed_df = _add_column_without_inlining(df, "_values", _parse_values(text, schema))
    return parsed_df.withColumns(
        {"valid_json": is_valid, "document": when(is_valid, get("_values", 0))}
    ).drop("_values")


def parse_json_array(
    df: DataFrame, text: Column, element_schema: StructType
) -> DataFrame:
    """Parse a JSON array into ``elements``, which is null unless ``text`` is a valid array. Non-object elements become null."""

    def parse_elements(inner: Column) -> Column:
        return when(is_blank(inner), array()).otherwise(
            _parse_values(inner, element_schema)
        )

    def parse_array(array_text: Column) -> Column:
        inner = array_text.substr(lit(2), length(array_text) - 2)
        return when(
            array_text.startswith("[") & array_text.endswith("]"),
            let(inner, parse_elements),
        )

    return _add_column_without_inlining(
        df, "elements", let(btrim(text, lit(WHITE_SPACE)), parse_array)
    )


def _add_column_without_inlining(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, which stops the optimizer from inlining its expression into each filter on it."""
    return df.withColumn(name, explode(array(value)))


def _parse_values(text: Column, schema: StructType) -> Column:
    """Parse comma-separated JSON values into an array of structs, or null if the text is malformed."""
    schema_with_sentinel = StructType(
        [*schema.fields, StructField(_SEAL_KEY, BooleanType())]
    )
    raw_values, shapes = (
        _parse_with_sentinel(source, StringType())
        for source in (text, empty_strings(text))
    )
    lenient_cast = expr(
        f"(text, shape) -> {_build_cast_sql(schema_with_sentinel, 'text', 'shape')}"
    )
    return coalesce(
        _parse_with_sentinel(text, schema_with_sentinel),
        call_function("zip_with", raw_values, shapes, lenient_cast),
    )


def _parse_with_sentinel(text: Column, value_type: StructType | StringType) -> Column:
    """Parse comma-separated JSON values, returning null unless all are valid and match ``value_type``."""

    def strip_sentinel(parsed: Column) -> Column:
        values = parsed[_ENVELOPE_KEY]
        last = try_element_at(values, lit(-1))
        ends_with_sentinel = (
            last[_SEAL_KEY] if isinstance(value_type, StructType) else last == _SENTINEL
        )
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull() & ends_with_sentinel,
            F.slice(values, 1, array_size(values) - 1),
        )

    envelope_schema = (
        StructType()
        .add(_ENVELOPE_KEY, ArrayType(value_type))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped_json = concat(lit(f'{{"{_ENVELOPE_KEY}":['), text, lit(f",{_SENTINEL}]}}"))
    return let(
        from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS), strip_sentinel
    )


def _build_cast_sql(data_type: DataType, text: str, shape: str) -> str:
    """Build SQL that casts the string field ``text`` to ``data_type``, or to null if it holds another JSON type.

    ``shape`` is the same field with its strings emptied, which distinguishes an object from a string that looks like one.
    """
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return f"CASE {shape} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case MapType():
            opening_bracket = "{"
            value_sql = f"from_json({text}, 'map<string, string>')"
        case ArrayType():
            arrays_sql = ", ".join(
                f"from_json({source}, 'array<string>')" for source in (text, shape)
            )
            element_sql = _build_cast_sql(data_type.elementType, "text", "shape")
            opening_bracket = "["
            value_sql = f"zip_with({arrays_sql}, (text, shape) -> {element_sql})"
        case StructType():
            string_schema = ", ".join(f"`{name}` string" for name in data_type.names)
            arrays_sql = ", ".join(
                f"array(from_json({source}, '{string_schema}'))"
                for source in (text, shape)
            )
            fields_sql = ", ".join(
                f"'{field.name}', {_build_cast_sql(field.dataType, f'text.`{field.name}`', f'shape.`{field.name}`')}"
                for field in data_type
            )
            opening_bracket = "{"
            value_sql = f"zip_with({arrays_sql}, (text, shape) -> named_struct({fields_sql}))[0]"
        case _:
            return f"try_cast({shape} AS {data_type.simpleString()})"
    return f"CASE WHEN startswith({shape}, '{opening_bracket}') THEN {value_sql} END"
