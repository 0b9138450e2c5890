"""Example-based tests for scalar column functions."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, from_json

from tablon.functions.cells import cell_number
from tablon.functions.contacts import contact
from tablon.functions.domains import STREET_TYPES, parse_street_type
from tablon.functions.html import extract_first_text, extract_tags
from tablon.functions.json import empty_strings, json_number, mark_numbers, value_text
from tablon.functions.numbers import floor_div
from tablon.functions.status import error_tier, is_handled_error
from tablon.functions.text import first_token, place_slug, terms
from tablon.functions.utc import run_stamp


@pytest.fixture
def check(spark):
    """Return a helper asserting that a function of the ``value`` column maps each ``examples`` key to its value."""

    def assert_outputs(column_func, examples: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in examples], f"value {data_type}"
        )
        outputs = [
            row[0] for row in input_df.select(column_func(col("value"))).collect()
        ]
        assert dict(zip(examples, outputs)) == examples

    return assert_outputs


def test_place_slug(check):
    check(
        place_slug,
        {
            "Peña  Ñu\r\n": "Pe%C3%B1a%2C%20%2C%20Ñu",
            "áéíóúÁü": "aeiouÁü",
            "": "",
            " a": "%2C%20a",
        },
    )


def test_place_slug_whitespace_matches_python_isspace(check):
    characters = [
        chr(code_point)
        for code_point in range(0xD800)
        if chr(code_point) not in "\r\nñáéíóú"
    ]
    check(
        place_slug,
        {
            "".join(characters): "".join(
                "%2C%20" if char.isspace() else char for char in characters
            )
        },
    )


def test_parse_street_type_recognizes_all_spellings(check):
    examples = {
        f" {spelling.upper()} Mayor": name
        for name in STREET_TYPES
        for spelling in STREET_TYPES[name]
    }
    assert (len(examples), len(STREET_TYPES)) == (25, 9)
    check(
        lambda address: parse_street_type(first_token(address)),
        examples | {"c/Mayor": None, "": None, None: None},
    )


def test_contact(check):
    # These phone numbers are fake.
    check(
        contact,
        {
            "+34 000-11-22-33": "000112233",
            "000112233": "000112233",
            "00011223": None,
            "000 ** ** 33": None,
        },
    )


def test_terms(check):
    check(
        terms,
        {
            "Muy LIMPIO,limpio": ["limpio", "limpio"],
            "baño2baño😀sí": ["baño", "baño"],
            "": [],
            None: None,
        },
    )


def test_cell_number(check):
    check(
        cell_number,
        {
            "-1.50": -1.5,
            "007": 7.0,
            "1.": None,
            "+1": None,
            "1e3": None,
            "1\n": None,
            "NaN": None,
        },
    )


def test_json_number(check):
    check(
        json_number,
        {
            "-1.5e2": -150.0,
            "0": 0.0,
            "01": None,
            " 1": None,
            "1d": None,
            "Infinity": None,
        },
    )
    check(
        lambda text: json_number(text, "int"),
        {"4": 4, "4.0": 4, "4.5": None, "3000000000": None, "1e999": None},
    )


def test_marked_numbers_use_decimal_notation_except_for_extreme_values(check):
    examples = {"[5e-4]": "0.0005", "[-1.25E7]": "-12500000.0", '["1.25E7"]': "1.25E7"}
    examples |= {"[1e999]": "1e999", "[01e3]": None}
    check(
        lambda text: value_text(from_json(mark_numbers(text), "array<string>")[0]),
        examples,
    )


def test_empty_strings(check):
    check(
        empty_strings,
        {
            '{"a" : "b\\":", "c": ["d", 1]}': '{"a" : "", "c": ["", 1]}',
            '["a", "b': '["", "b',
        },
    )


def test_floor_div_is_exact_and_rounds_down(check):
    check(
        lambda number: floor_div(number, 10),
        {-1: -1, -10: -1, 19: 1, 2**63 - 1: (2**63 - 1) // 10},
        "bigint",
    )


def test_error_tier_upper_bounds_are_exclusive(spark):
    counts_df = spark.createDataFrame(
        [(1, 10_001), (1, 10_000), (4, 10_001), (4, 10_000)],
        "errors long, requests long",
    )
    assert [
        row[0] for row in counts_df.select(error_tier("errors", "requests")).collect()
    ] == [1, 2, 2, 3]


def test_is_handled_error(check):
    examples = {
        400: True,
        404: False,
        417: True,
        418: False,
        429: False,
        502: False,
        505: True,
        None: False,
    }
    check(lambda _: is_handled_error("value"), examples, "int")


def test_run_stamp_uses_utc_and_truncates_fractional_seconds(check):
    check(
        run_stamp,
        {
            datetime(
                1969, 12, 31, 23, 59, 59, 999_999, timezone.utc
            ): "1969-12-31_23-59-59"
        },
        "timestamp",
    )


def test_extract_first_text_with_descendant_selector(check):
    examples = {
        '<div><h3>no</h3></div><div class="x price"><div></div><h3>12 &euro;</h3></div>': "12 €",
        '<div class="price"></div><h3>no</h3>': None,
        '<div class="price"><a title="<h3>no</h3>"><H3 id=a>1<!-- c --> < 2<b>no</b>': "1 < 2",
        '<div class="price">' + "<p>filler</p>" * 50_000 + "<h3>last</h3>": "last",
    }
    check(
        lambda page: extract_first_text(
            extract_tags(page, ["div.price h3"]), "div.price h3"
        ),
        examples,
    )


@pytest.mark.parametrize("selector", ["", "div > p", "#main", "a b c"])
def test_extract_tags_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError, match="unsupported selector"):
        extract_tags("html", [selector])
