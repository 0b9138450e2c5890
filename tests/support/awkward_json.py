"""Synthetic random JSON test data with duplicate keys, type mismatches and malformed syntax."""

import json
from collections.abc import Callable
from random import Random

WRONG_TYPE_VALUES = (
    "null",
    "7",
    "-5e-4",
    "true",
    '"5.0E-4"',
    '""',
    "[]",
    "{}",
    '[1,"a"]',
    '{"id":3}',
    '"{\\"id\\":4}"',
)
TEXTS = (
    "Sol",
    " Sol ",
    "None",
    "",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\rlf\r\n",
    "ñ😀",
    "#1",
    "back\\slash\\",
    '"',
)
QUOTED_NUMBERS = ('"4"', '"1.5E7"', '"4.5"', '"04"', '" 4"', '"1e2"', '"NaN"')
NUMBERS = (
    "1",
    "2",
    "2.0",
    "2.5",
    "0",
    "-3.75",
    "0.0005",
    "12345678.5",
    "1e3",
    "1.50",
    *QUOTED_NUMBERS,
)
MALFORMED_BODIES = (
    None,
    "",
    " \t\r\n",
    "<html>busy</html>",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    '{"explore_tabs":{}}',
)

_LISTING_TEXTS = (
    "bathroom_label",
    "localized_city",
    "localized_neighborhood",
    "public_address",
    "guest_label",
    "space_type",
    "preview_amenities",
    "room_and_property_type",
    "room_type_category",
    "room_type",
    "cancellation_policy",
)
_LISTING_NUMBERS = (
    "bathrooms",
    "bedrooms",
    "beds",
    "lat",
    "lng",
    "person_capacity",
    "extra_beds",
    "room_type_id",
)


class EdgeCaseJsonGenerator:
    """Generate mostly valid response bodies and advert documents. With ``renames``, some keys get a prefix or suffix."""

    def __init__(self, random: Random, renames: bool = False):
        self.random = random
        self._key_forms = (
            ["{}"] * 20 + ["v2_{}", "{}_\\u0065n", "{}_listing_sections"]
            if renames
            else None
        )

    def response_body(self) -> str | None:
        if self.random.random() < 0.1:
            return self.random.choice(MALFORMED_BODIES)
        return self._perhaps_damaged(
            self._object(explore_tabs=lambda: self._array(self._tab, 2))
        )

    def advert_document(self, damage: bool) -> str:
        def generate_transaction() -> str:
            return self._object(
                operation=self._one_of('"BUY"', '"RENT"'), price=self._one_of(*NUMBERS)
            )

        other_fields = (
            "promotionId",
            "subtypeId",
            "isNew",
            "features",
            "date",
            "description",
            "detail",
            "advertiser",
        )
        document = self._object(
            id=self._one_of('"A1"', '"A2"', "3"),
            typeId=self._one_of('"FLAT"', '"HOUSE"', '"NAVE"', '"LAND"', '"flat"'),
            transactions=lambda: self._array(generate_transaction, 3),
            address=lambda: self._object(city=self._text),
            **dict.fromkeys(other_fields, self._text),
        )
        return (
            self._perhaps_damaged(self._perhaps_wrong(lambda: document))
            if damage
            else document
        )

    def _tab(self) -> str:
        return self._object(
            pagination_metadata=lambda: self._object(
                has_next_page=self._one_of(*["true"] * 6, "false", '"false"')
            ),
            sections=lambda: self._array(
                lambda: self._object(listings=lambda: self._array(self._element, 4)), 2
            ),
        )

    def _element(self) -> str:
        def generate_listing() -> str:
            return self._object(
                id=lambda: self.random.choice(["{}", '"{}"']).format(
                    self.random.randrange(150)
                ),
                host_thumbnail_url=self._one_of(
                    '"p/profile_x_medium/profile_x_medium"', '"p/other"'
                ),
                user=lambda: self._object(first_name=self._text, id=generate_number),
                **dict.fromkeys(_LISTING_TEXTS, self._text),
                **dict.fromkeys(_LISTING_NUMBERS, generate_number),
            )

        def generate_quote() -> str:
            return self._object(
                rate_type=self._text,
                **dict.fromkeys(
                    ["rate", "rate_with_service_fee"],
                    lambda: self._object(amount=generate_number),
                ),
                **dict.fromkeys(
                    ["weekly_price_factor", "monthly_price_factor"], generate_number
                ),
            )

        generate_number = self._one_of(*NUMBERS)
        return self._object(listing=generate_listing, pricing_quote=generate_quote)

    def _object(self, **members: Callable[[], str]) -> str:
        if self._key_forms:
            keys_with_duplicate = [*members, self.random.choice(list(members))]
            members = {
                self.random.choice(self._key_forms).format(key): members[key]
                for key in keys_with_duplicate
            }
        keys = [
            key
            for key in members
            for _ in range(self.random.choices([0, 1, 2], [1, 40, 2])[0])
        ]
        self.random.shuffle(keys)
        separator = self.random.choice([",", ", ", ",\r\n\t"])
        return (
            "{"
            + separator.join(
                f'"{key}":{self._perhaps_wrong(members[key])}' for key in keys
            )
            + "}"
        )

    def _array(self, generate_element: Callable[[], str], max_length: int) -> str:
        return (
            "["
            + ",".join(
                self._perhaps_wrong(generate_element)
                for _ in range(self.random.randint(1, max_length))
            )
            + "]"
        )

    def _text(self) -> str:
        return json.dumps(
            self.random.choice(TEXTS), ensure_ascii=self.random.random() < 0.5
        )

    def _one_of(self, *choices: str) -> Callable[[], str]:
        return lambda: self.random.choice(choices)

    def _perhaps_wrong(self, generate_value: Callable[[], str]) -> str:
        return (
            self.random.choice(WRONG_TYPE_VALUES)
            if self.random.random() < 0.04
            else generate_value()
        )

    def _perhaps_damaged(self, text: str) -> str:
        mutations = (
            text[:-1],
            text[: len(text) // 2],
            text + " x",
            text + "]}",
            f"{text},{text}",
            text.replace('"', "'"),
            text[:-1] + ",}",
            text[:-1] + ',"more":NaN}',
            text[:-1] + ',"more":"raw\nbreak"}',
            text[:-1] + ',"more":01}',
            f"[{text}]",
            f"\n {text} ",
        )
        return self.random.choice(mutations) if self.random.random() < 0.15 else text
