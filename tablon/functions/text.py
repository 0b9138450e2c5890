"""Text helpers for name normalization, place slugs, amenity parsing and review tokenization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    try_element_at,
)

# Unicode whitespace plus the four ASCII separator control characters.
PLACE_SEPARATOR = r"[\p{IsWhite_Space}\x1c-\x1f]"


def folded(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive comparison of brands, cities and asset references."""
    return lower(trim(text))


def normalize_name(text: Column | str) -> Column:
    """Normalize a name with :func:`folded`, returning null if the result is empty."""
    return nullif(folded(text), lit(""))


def lookup_value(mapping: Mapping[str, object], key: Column | str) -> Column:
    """Look up a key in a small static mapping, returning null if it is absent."""
    return try_element_at(
        create_map(*[lit(part) for entry in mapping.items() for part in entry]), key
    )


def parse_place_name(line: Column | str) -> Column:
    """Remove CR and LF from a place list line so that it matches the name in the request log."""
    return translate(line, "\r\n", "")


def place_slug(line: Column | str) -> Column:
    """Build the URL query slug for a place list line.

    Each whitespace character becomes an encoded comma and space, ``ñ`` is percent-encoded and acute
    accents are stripped from lowercase vowels. All other characters, including uppercase letters, are unchanged.
    """
    encoded = regexp_replace(parse_place_name(line), PLACE_SEPARATOR, "%2C%20")
    return translate(replace(encoded, lit("ñ"), lit("%C3%B1")), "áéíóú", "aeiou")


def first_token(text: Column | str) -> Column:
    """Return the first token delimited by Unicode whitespace, lowercased, or null if there is none."""
    return nullif(lower(regexp_extract(text, r"\P{IsWhite_Space}+", 0)), lit(""))


def terms(text: Column | str, min_length: int = 4) -> Column:
    """Tokenize text into lowercase terms of at least ``min_length`` letters, preserving order."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}+"), 0)


def parse_amenities(cell: Column | str = "preview_amenities") -> Column:
    """Parse distinct lowercase amenities from a cell like ``Wifi · Cocina`` or ``['Wifi', 'Cocina']``."""
    parts = split(translate(coalesce(cell, lit("")), "[]'", ""), "[,·]")
    return array_remove(array_distinct(transform(parts, folded)), "")


def to_single_line(text: Column | str) -> Column:
    """Replace each CR and LF with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))
