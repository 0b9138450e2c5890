"""Test customer screening, quotes and the exclusion of PII from output. People and phone numbers are synthetic."""

import hashlib
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tablon.jobs import JOBS
from tablon.plans.customers.acquisition import acquisition_leads, customer_prescreen
from tablon.plans.customers.churn import find_known_assets_for_sale
from tablon.plans.customers.quotes import (
    Tariff,
    build_insurance_quotes,
    photo_adjusted_quote,
)
from tests.support.brute_force import contact, read_latest_observations
from tests.support.expected import expected_rows
from tests.support.rows import (
    after_start,
    read_input_rows,
    rows_of,
    create_df,
    collect_sorted_tuples,
)

PII_COLUMNS = {"phone", "contact", "full_name", "owner_name", "owner_id", "owner_pic"}


def contact_keys(rows: list[dict]) -> Counter:
    contacts = filter(None, (contact(row["phone"]) for row in rows))
    return Counter(
        hashlib.sha256(f"demo:{digits}".encode()).hexdigest() for digits in contacts
    )


def test_prescreen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    customer_keys = contact_keys(read_input_rows(data_dir, "crm_customers"))
    rows = collect_sorted_tuples(customer_prescreen(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        contact_keys(read_latest_observations(data_dir, "property_adverts")).items()
    )
    assert all(is_flagged for key, _, is_flagged in rows if key in customer_keys)
    non_customer_flags = [
        is_flagged for key, _, is_flagged in rows if key not in customer_keys
    ]
    assert sum(non_customer_flags) <= max(0.02 * len(non_customer_flags), 5)


def test_different_salts_produce_disjoint_keys(spark, awkward_dir):
    keys_a, keys_b = (
        set(
            collect_sorted_tuples(
                acquisition_leads(spark, awkward_dir, salt), "contact_key"
            )
        )
        for salt in "ab"
    )
    assert len(keys_a) == len(keys_b) > 0
    assert not keys_a & keys_b


@pytest.mark.parametrize(
    "job",
    [
        "approx_portal_overlap",
        "customer_prescreen",
        "declaration_gaps",
        "photo_adjusted_quote",
        "pseudonymous_listings",
        "retention_offers",
        "stream_retention_alerts",
    ],
)
def test_output_files_contain_no_pii(spark, awkward_dir, tmp_path, job):
    JOBS[job](spark, awkward_dir, output=str(tmp_path))
    output_rows = [
        row
        for path in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert output_rows
    assert not PII_COLUMNS & {column for row in output_rows for column in row}
    pii_values = {
        contact(row["phone"]) or row["full_name"]
        for row in read_input_rows(awkward_dir, "crm_customers")
    }
    assert not pii_values & {value for row in output_rows for value in row.values()}


def test_only_photos_unique_to_dwelling_lower_premium(spark):
    base_advert = {
        "seen_at": after_start(),
        "phone": "000000001",
        "unit_type": "FLAT",
        "area_m2": 100,
        "built_year": 2024,
    }
    adverts = [
        {**base_advert, "advert_id": 1, "photos": None},
        {**base_advert, "advert_id": 2, "photos": ["stock.jpg"]},
        {
            **base_advert,
            "advert_id": 3,
            "photos": ["stock.jpg", "a.jpg", "a.jpg", None],
        },
        {**base_advert, "advert_id": 4, "photos": ["b.jpg"], "asset_ref": "twice"},
        {
            **base_advert,
            "advert_id": 5,
            "photos": ["b.jpg", "c.jpg", "d.jpg"],
            "asset_ref": "TWICE",
        },
        {**base_advert, "advert_id": 6, "asset_ref": "insured"},
    ]
    customers = [
        {
            "customer_id": 1,
            "sector": "insurer",
            "phone": "+34 000 000 001",
            "known_assets": ["Insured"],
        }
    ]
    tariff = Tariff(
        rebuild_cost_m2={"FLAT": 1000.0},
        yearly_rate=0.001,
        unseen_loading=0.2,
        photos_to_see_all=2,
    )
    observations_df = create_df(spark, "property_adverts", adverts)
    quotes_df = build_insurance_quotes(
        create_df(spark, "crm_customers", customers), observations_df, tariff
    )
    assert collect_sorted_tuples(
        quotes_df, "advert_id", "own_photos", "yearly_premium"
    ) == [
        (1, 0, Decimal(120)),
        (2, 0, Decimal(120)),
        (3, 1, Decimal(110)),
        (5, 3, Decimal(100)),
    ]


def test_quotes_are_for_unrecorded_homes_only(spark, data_dir):
    unknown_assets = expected_rows("unknown_assets", data_dir)
    home_keys = {
        (row["customer_id"], row["advert_id"])
        for row in unknown_assets
        if row["kind"] in ("FLAT", "HOUSE")
    }
    quotes = rows_of(photo_adjusted_quote(spark, data_dir))
    assert quotes
    assert all((row["customer_id"], row["advert_id"]) in home_keys for row in quotes)
    assert all(row["yearly_premium"] >= Tariff().least_premium for row in quotes)


def test_expired_advert_triggers_no_churn_warning(spark):
    last_seen_offsets = {"today": 0, "a month ago": -30, "ended": -31}
    observations = [
        {"advert_id": days, "seen_at": after_start(days=days), "asset_ref": ref}
        for ref, days in last_seen_offsets.items()
    ]
    customers_df = create_df(
        spark,
        "crm_customers",
        [{"customer_id": 1, "known_assets": list(last_seen_offsets)}],
    )
    advert_dfs = create_df(spark, "property_adverts", []), create_df(
        spark, "used_adverts", observations
    )
    assert collect_sorted_tuples(
        find_known_assets_for_sale(customers_df, *advert_dfs), "asset"
    ) == [("a month ago",), ("today",)]
