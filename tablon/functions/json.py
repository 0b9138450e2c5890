"""Number parsing and type detection for JSON values read as strings by :mod:`tablon.operators.documents`."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    expr,
    regexp_replace,
    split,
    when,
)

WHITE_SPACE = " \t\r\n"

_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"\A{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'

# Matches numbers that Java would format in scientific notation, or that already have an exponent.
_EXTREME_NUMBER = rf"(?:{_INTEGER}(?:\.[0-9]++)?[eE][+-]?[0-9]++|-?0\.000[0-9]*+|-?[1-9][0-9]{{6,}}+\.[0-9]++)(?=\s*+[,\]}}])"
_UP_TO_EXTREME_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING}|(?!{_EXTREME_NUMBER})[0-9.eE+-]++)*+)({_EXTREME_NUMBER})'
# Randomly generated per process to avoid collisions with document content.
_NUMBER_MARKER = secrets.token_hex(8)
_FORMAT_NUMBERS_SQL = f"""(piece, place) -> CASE
    WHEN place % 2 = 0 THEN piece
    WHEN double(piece) = 0 OR abs(double(piece)) >= 1e-7 AND abs(double(piece)) < 1e20
        THEN format_number(double(piece), '0.0{"#" * 24}')
    ELSE piece
END"""


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or contains only JSON whitespace."""
    return text.isNull() | ~text.rlike(f"[^{WHITE_SPACE}]")


def json_number(text: Column, data_type: str = "double") -> Column:
    """Parse a string field as a number, whether or not the JSON quoted it. An ``int`` must be integral and in range."""
    number = when(text.rlike(_NUMBER), text.try_cast("double"))
    if data_type == "int":
        return when(number % 1 == 0, number.try_cast("int"))
    return number


def mark_numbers(text: Column) -> Column:
    """Preprocess JSON text for :func:`value_text` without changing whether it is valid.

    When read as a string field, the number ``0.0005`` becomes ``5.0E-4``, the same as the string ``"5.0E-4"``.
    Such numbers are therefore converted to marked strings first. Most documents have none, so a cheap check skips them.
    """
    marked = regexp_replace(
        text, _UP_TO_EXTREME_NUMBER, f'$1"<{_NUMBER_MARKER}$2{_NUMBER_MARKER}>"'
    )
    return when(
        text.rlike(rf"[:,\[]\s*+(?=[0-9-]){_EXTREME_NUMBER}"), marked
    ).otherwise(text)


def value_text(value: Column) -> Column:
    """Format a string field parsed after :func:`mark_numbers`. Strings are unchanged; other values become JSON text.

    Numbers with a decimal point or exponent use the shortest plain decimal form of their double, even when nested.
    Nonzero numbers with a magnitude below 1e-7 or at least 1e20 keep their original notation.
    """
    parts = split(value, f'"?<{_NUMBER_MARKER}|{_NUMBER_MARKER}>"?')
    formatted = array_join(
        call_function("transform", parts, expr(_FORMAT_NUMBERS_SQL)), ""
    )
    return when(value.contains(f"<{_NUMBER_MARKER}"), formatted).otherwise(value)


def empty_strings(text: Column) -> Column:
    """Replace every JSON string value with an empty string. Keys are preserved, and invalid JSON stays invalid.

    This lets :func:`json_type` distinguish ``"7"`` from ``7``, which are otherwise identical when read as strings.
    """
    return regexp_replace(text, _UP_TO_STRING_VALUE, '$1""')


def json_type(value: Column) -> Column:
    """Return the JSON type of a string field parsed from the output of :func:`empty_strings`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
