"""Parsing and formatting for the string-typed cells of result files."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

# Strings that represent missing values in result files.
NULL_PLACEHOLDERS = ("", "None")

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def is_missing(cell: Column) -> Column:
    """Return whether the cell is null or a null placeholder. Never returns null."""
    return cell.isNull() | cell.isin(*NULL_PLACEHOLDERS)


def null_if_placeholder(cell: Column) -> Column:
    """Replace null placeholders with null, leaving other values unchanged."""
    return when(~cell.isin(*NULL_PLACEHOLDERS), cell)


def cell_number(cell: Column, data_type: str = "double") -> Column:
    """Parse a cell as a number. Return null unless it uses plain decimal notation and fits ``data_type``."""
    return when(
        cell.rlike(INTEGER_PATTERN if data_type == "int" else DECIMAL_PATTERN),
        cell.try_cast(data_type),
    )


def to_decimal_comma(text: Column) -> Column:
    """Format a coordinate with a decimal comma for Spanish-locale spreadsheets."""
    return replace(text, lit("."), lit(","))


def to_decimal_point(text: Column) -> Column:
    """Replace decimal commas with points, reversing :func:`to_decimal_comma`."""
    return replace(text, lit(","), lit("."))
