"""Tests that every job reading listings preserves strings and formats numbers consistently across columns."""

import pytest

from tablon.jobs import JOBS
from tests.support.rows import append_input_rows, make_request, collect_sorted_tuples

FORMATTING_CASES = {
    '"1.5E7"': "1.5E7",
    '"5.0\\u0045-4"': "5.0E-4",
    '"a:1e3,"': "a:1e3,",
    "1.5E7": "15000000.0",
    "0.0005": "0.0005",
    "-12345678.50": "-12345678.5",
    "1e3": "1000.0",
    "1.50": "1.5",
    "90071992547409931": "90071992547409931",
    '[ 5e-4, "5.0E-4", {"a" : 1E1} ]': '[0.0005,"5.0E-4",{"a":10.0}]',
}


@pytest.fixture(scope="module")
def spelled_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("spelled")
    element_template = (
        '{"listing":{"id":?,"localized_city":?,"beds":?,"user":{"id":?}},'
        '"pricing_quote":{"rate_type":?,"rate":{"amount":?}}}'
    )
    elements = ",".join(
        element_template.replace("?", value) for value in FORMATTING_CASES
    )
    body = f'{{"explore_tabs":[{{"sections":[{{"listings":[{elements}]}}]}}]}}'
    for table_name in ("search_responses", "renamed_responses"):
        append_input_rows(input_dir, table_name, [make_request(1, body=body)])
    for table_name in ("crawl_runs", "listing_exports"):
        append_input_rows(input_dir, table_name, [])
    return str(input_dir)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("harvest_listings_csv", ["id", "city", "beds", "owner_id", "price"]),
        ("harvest_renamed_listings", ["id", "city", "beds", "owner_id", "price"]),
        ("load_listings_table", ["id", "city", "owner_id", "rate_type"]),
        ("stream_listings", ["id", "city"]),
        ("upsert_current_listings", ["id", "city"]),
        ("loose_key_listings", ["id", "localized_city", "beds"]),
        ("loose_key_quotes", ["user_id", "rate_type", "rate"]),
    ],
)
def test_values_are_formatted_by_json_type(spark, spelled_dir, job, columns):
    expected = [(text,) * len(columns) for text in sorted(FORMATTING_CASES.values())]
    assert collect_sorted_tuples(JOBS[job](spark, spelled_dir), *columns) == expected
