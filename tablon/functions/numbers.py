"""Arithmetic helpers shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    col,
    lit,
    pmod,
    try_divide,
    when,
)

EPSILON = 1e-6


def positive_or_null(col_name: str) -> Column:
    """Return the column value if positive, otherwise null. Zero and negative prices are placeholders."""
    return when(col(col_name) > 0, col(col_name))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid the rounding of decimal division. Return null if the denominator is zero."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(_as_double(part) * 100, total)


def array_mean(numbers: Column | str) -> Column:
    """Return the mean of an array of doubles, or null if the array is empty."""
    return safe_divide(
        aggregate(numbers, lit(0.0), lambda acc, x: acc + x), array_size(numbers)
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division rounding towards negative infinity, exact over the full bigint range."""
    return call_function(
        "div", dividend.cast("bigint") - pmod(dividend, lit(divisor)), lit(divisor)
    )


def snap_to_zero(value: Column) -> Column:
    """Set fitted values within ``EPSILON`` of zero to zero, removing floating-point noise."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
