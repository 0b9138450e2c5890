"""Test that sketch-based estimates stay within their documented error bounds."""

import itertools
import math
from collections import Counter, defaultdict
from operator import itemgetter

from pyspark.sql.functions import format_string, lit

from tablon.plans.market import estimates
from tests.support.brute_force import cell, contact, group_by
from tests.support.rows import read_input_rows, collect_sorted_tuples


def read_all_observations(data_dir: str) -> list[dict]:
    return read_input_rows(data_dir, "property_adverts") + read_input_rows(
        data_dir, "used_adverts"
    )


def is_close(estimate: int, exact: int, tolerance: float) -> bool:
    return abs(estimate - exact) <= max(tolerance, 3)


def test_distinct_listings_and_owners(spark, data_dir):
    groups = defaultdict(list)
    for listing in read_input_rows(data_dir, "listing_exports"):
        city = cell(listing["city"])
        month = listing["written_at"].date().replace(day=1)
        for group_key in [(0, city, month), (1, city, None), (2, None, None)]:
            groups[group_key].append(listing)
    rows = collect_sorted_tuples(estimates.approx_distinct_listings(spark, data_dir))
    assert Counter(row[:3] for row in rows) == Counter(list(groups))
    for row in rows:
        for estimate, column in zip(row[3:], ["id", "owner_id"]):
            exact = len({cell(listing[column]) for listing in groups[row[:3]]} - {None})
            assert is_close(estimate, exact, 0.05 * exact) if exact else estimate == 0


def test_price_quartiles(spark, data_dir):
    distinct_rows = {
        (row["advert_id"], row["seen_at"]): row
        for row in read_input_rows(data_dir, "property_adverts")
    }.values()
    valid_rows = [
        row
        for row in distinct_rows
        if (row["price"] or 0) > 0 and (row["area_m2"] or 0) > 0
    ]
    markets = group_by(valid_rows, itemgetter("city", "operation", "unit_type"))
    rows = collect_sorted_tuples(estimates.approx_price_quartiles(spark, data_dir))
    assert {row[:3]: row[3] for row in rows} == {
        market: len(adverts) for market, adverts in markets.items()
    }
    for row in rows:
        prices_per_m2 = [
            float(advert["price"]) / advert["area_m2"] for advert in markets[row[:3]]
        ]
        for estimate, probability in zip(row[4:], [0.25, 0.5, 0.75]):
            assert estimate in prices_per_m2
            assert sum(price < estimate for price in prices_per_m2) <= (
                probability + 0.01
            ) * len(prices_per_m2)
            assert sum(price <= estimate for price in prices_per_m2) >= (
                probability - 0.01
            ) * len(prices_per_m2)


def test_heavy_hitter_advertisers(spark, data_dir):
    counts = Counter(
        row["advertiser_id"]
        for row in read_all_observations(data_dir)
        if row["advertiser_id"] is not None
    )
    assert_heavy_hitters_found(
        collect_sorted_tuples(estimates.approx_heavy_advertisers(spark, data_dir)),
        counts,
    )


def test_heavy_hitter_advertisers_above_sketch_capacity(spark):
    counts = Counter(
        {-1: 100_000, -2: 2000, -3: 1599} | dict.fromkeys(range(296_401), 1)
    )
    frequent_dfs = [spark.range(counts[key]).select(lit(key)) for key in (-1, -2, -3)]
    observations_df = (
        frequent_dfs[0]
        .union(frequent_dfs[1])
        .union(spark.range(296_401))
        .union(frequent_dfs[2])
        .toDF("advertiser_id")
    )
    assert_heavy_hitters_found(
        collect_sorted_tuples(
            estimates.find_frequent_advertisers(observations_df.repartition(5))
        ),
        counts,
    )


def assert_heavy_hitters_found(rows: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {row[0] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.005 * total
    }
    for advertiser_id, estimate, total_rows in rows:
        assert counts[advertiser_id] >= 0.004 * total
        assert abs(estimate - counts[advertiser_id]) <= 0.001 * total
        assert total_rows == total


def test_portal_overlap(spark, data_dir):
    rows_with_contacts = [
        row for row in read_all_observations(data_dir) if contact(row["phone"])
    ]
    rows_by_portal = group_by(rows_with_contacts, itemgetter("portal"))
    contacts = {
        portal: {contact(row["phone"]) for row in rows}
        for portal, rows in rows_by_portal.items()
    }
    rows = collect_sorted_tuples(estimates.approx_portal_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(
        itertools.combinations(sorted(contacts), 2)
    )
    for portal_a, portal_b, size_a, size_b, shared_count in rows:
        a, b = contacts[portal_a], contacts[portal_b]
        assert is_close(size_a, len(a), 0.05 * len(a)) and is_close(
            size_b, len(b), 0.05 * len(b)
        )
        assert is_close(shared_count, len(a & b), 0.03 * len(a | b))
        assert 0 <= shared_count <= min(size_a, size_b)


def test_portal_overlap_above_sketch_capacity(spark):
    def create_observations_df(portal: str, start: int, count: int):
        return spark.range(start, start + count).select(
            lit(portal), format_string("%09d", "id")
        )

    observations_df = (
        create_observations_df("a", 0, 200_000)
        .union(create_observations_df("b", 150_000, 100_000))
        .toDF("portal", "phone")
    )
    ((_, _, size_a, size_b, shared_count),) = collect_sorted_tuples(
        estimates.estimate_shared_contacts(
            estimates.build_contact_sketches(observations_df, "salt")
        )
    )
    assert math.isclose(size_a, 200_000, rel_tol=0.05) and math.isclose(
        size_b, 100_000, rel_tol=0.05
    )
    assert is_close(shared_count, 50_000, 0.03 * 250_000)
