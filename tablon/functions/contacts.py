"""Phone number normalization and pseudonymization for contact matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    sha2,
    substring,
    transform,
    when,
)

from tablon.functions.text import folded

CONTACT_DIGITS = 9

# There are only a billion possible contacts, so hashed keys can be brute-forced unless the salt is secret.
# This salt is for demos only; every job that generates keys accepts a ``salt`` parameter.
DEMO_SALT = "demo:"


def contact(phone: Column | str = "phone") -> Column:
    """Normalize a phone number to its last nine ASCII digits, or null if it has fewer than nine."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(
        length(digits) >= CONTACT_DIGITS,
        substring(digits, -CONTACT_DIGITS, CONTACT_DIGITS),
    )


def hash_identifier(identifier: Column | str, salt: str) -> Column:
    """Return the salted SHA-256 hex digest of an identifier, or null for null input."""
    return sha2(concat(lit(salt), identifier), 256)


def normalize_assets(known_assets: Column | str) -> Column:
    """Trim and lowercase a customer's asset references for comparison."""
    return transform(known_assets, folded)


def is_unknown_asset(asset_col: str, known_assets_col: str) -> Column:
    """Return whether a normalized asset reference is absent from a normalized array. True if either is null."""
    return ~coalesce(array_contains(known_assets_col, col(asset_col)), lit(False))
