"""Substring matching of JSON object keys, to tolerate schema drift when the portal renames a field."""

import functools
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    get,
    lit,
    map_keys,
    map_values,
    reverse,
    size,
    transform,
    when,
)

from tablon.functions.binding import let
from tablon.functions.json import value_text


@dataclass(frozen=True)
class KeyPatterns:
    """Field name patterns in order of precedence. A key matches the first entry in ``names`` that it contains.

    Patterns in ``whole`` require an exact match because they are substrings of too many other keys.
    """

    names: tuple[str, ...]
    whole: tuple[str, ...]

    def pattern_of(self, key: Column) -> Column:
        """Return the pattern matching a key, or null. Exact matches are common and cheap, so they are checked first."""
        substring_matches = [
            when(key.contains(name), name)
            for name in self.names
            if name not in self.whole
        ]
        return coalesce(when(key.isin(*self.names), key), *substring_matches)

    @functools.lru_cache(maxsize=65_536)
    def name_of(self, key: str) -> str | None:
        """Return the pattern matching a key, or ``None``. Python equivalent of :meth:`pattern_of`."""
        return next(
            (
                name
                for name in self.names
                if (key == name if name in self.whole else name in key)
            ),
            None,
        )

    def pick(self, members: Column) -> Column:
        """Return an array containing the value of the last matching map key for each pattern.

        A duplicate key takes the position of its first occurrence and the value of its last.
        """

        def extract(keys: Column, patterns: Column) -> Column:
            def get_value(pattern: Column) -> Column:
                key = get(keys, array_position(patterns, pattern).cast("int") - 1)
                reverse_position = array_position(reverse(map_keys(members)), key).cast(
                    "int"
                )
                return get(map_values(members), size(members) - reverse_position)

            return transform(transform(lit(list(self.names)), get_value), value_text)

        reversed_keys = reverse(array_distinct(map_keys(members)))
        return let(
            reversed_keys,
            lambda keys: let(
                transform(keys, self.pattern_of), lambda x: extract(keys, x)
            ),
        )


# Field patterns for listing, owner, price quote and rate objects.
LISTING_KEYS = KeyPatterns(
    (
        "bathrooms",
        "bathroom_label",
        "bedrooms",
        "beds",
        "id",
        "lat",
        "lng",
        "localized_city",
        "localized_neighborhood",
        "public_address",
        "guest_label",
        "person_capacity",
        "preview_amenities",
        "room_and_property_type",
        "room_type_category",
        "room_type",
        "space_type",
        "host_thumbnail_url",
    ),
    whole=("id",),
)
OWNER_KEYS = KeyPatterns(("first_name", "id"), whole=("id",))
QUOTE_KEYS = KeyPatterns(
    (
        "rate_type",
        "weekly_price_factor",
        "monthly_price_factor",
        "rate",
        "rate_with_service_fee",
    ),
    whole=("rate",),
)
AMOUNT_KEYS = KeyPatterns(("amount",), whole=("amount",))
