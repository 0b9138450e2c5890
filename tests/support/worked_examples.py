"""Small edge-case inputs for each job, with hand-computed expected results. Phone numbers are fake."""

from datetime import date
from typing import NamedTuple

from tests.support.rows import Rows, after_start, make_request


class Example(NamedTuple):
    """A job's input ``tables`` and its expected ``rows`` for the selected ``columns``, in any order."""

    tables: dict[str, Rows]
    columns: str
    rows: list[tuple]


def rows(columns: str, *values: tuple, **shared_values) -> Rows:
    """Build rows from value tuples. By default, IDs increment from 1 and all timestamps are equal."""
    id_columns = (
        "advert_id",
        "line_id",
        "line_no",
        "review_id",
        "customer_id",
        "declaration_id",
        "seq",
        "receipt_id",
    )
    timestamps = dict.fromkeys(
        ("seen_at", "written_at", "posted_at", "filed_at", "sent_at", "started_at"),
        after_start(),
    )
    return [
        make_request(i)
        | dict.fromkeys(id_columns, i)
        | {"id": str(i)}
        | timestamps
        | shared_values
        | dict(zip(columns.split(), row))
        for i, row in enumerate(values, 1)
    ]


def date_after_start(days: int) -> date:
    return after_start(days=days).date()


def month(number: int) -> date:
    return date(2024, number, 1)


ONE = "000000001"
TWO = "000000002"
THREE = "000000003"

PLACES = {
    "places": rows("line", ("Ñoñá  é\r\n",), ("Ñoña\t\x1ce",), ("",)),
    "request_log": rows(
        "region status total_items",
        ("", 200, 500),
        ("", 200, 100),
        ("", 200, None),
        ("", 503, 999),
    ),
}
SLUG = "Ño%C3%B1a%2C%20%2C%20e"
ERRORS = {"request_log": rows("status", (400,), (302,), *[(None,)] * 7, (200,))}
RUN = {
    "crawl_runs": rows("portal", ("p",)),
    "request_log": 2
    * rows(
        "status fetched_at total_items run_id",
        (399, after_start(seconds=-1)),
        (200, after_start(), 151),
        (404, after_start(minutes=15)),
        (403, after_start(hours=8)),
        (None, after_start(hours=9), None, 2),
    ),
}
OUTBOX = {
    "crawl_runs": [],
    "advert_outbox": rows(
        "advert_json advert_bytes", (None, b"\xff"), *[("1",)] * 100, (None, b"2")
    ),
    "delivery_receipts": rows(
        "batch_no status rejected_ids",
        (0, 200),
        (0, 500),
        (1, 200, ["a", "b"]),
        (2, 200),
    ),
}
PRICE_HISTORY = {
    "property_adverts": rows(
        "seen_at price city",
        *[
            (after_start(days=day), price, "A")
            for day, price in enumerate([100, 0, 100, 150])
        ],
        (after_start(days=4), 100, None),
        advert_id=1,
    )
}
FLATS = {
    "property_adverts": rows(
        "operation area_m2 price published_on lat",
        ("BUY", 10, 1000, date(2024, 1, 31), 10.0),
        ("BUY", 20, 4000, date(2024, 1, 1), 10.008997),
        ("BUY", 0, -5, date(2024, 3, 1), 10.0),
        ("RENT", 10, 5, None, 10.0),
        city="A",
        unit_type="FLAT",
        advertiser_id=1,
        lng=0.0,
    )
}
CARS = {
    "used_adverts": rows(
        "brand made_year price seen_at",
        (" A", 2024, 1000, after_start()),
        ("a", 2024, 1000, after_start(days=90)),
        ("a", 2024, 1000, after_start(days=181)),
        ("A ", 2023, 500, after_start(days=151)),
        ("a", 1983, 100, after_start(days=150)),
        ("b", 2024, 0, after_start()),
        model="m",
    )
}
RENTALS = {
    "listing_exports": rows(
        "id price price_with_fee weekly_factor owner_id preview_amenities lat",
        ("a", "999"),
        ("a", "100", "110", "0.5", "o", "['Wifi', ' wifi']", "0,29"),
        ("b", "300", "0", "1.5", "o", "None", "0.29"),
        ("c", "1e2", None, None, "p", "Wifi", "-0,001"),
        ("None", "5"),
        city="A",
        room_type_category="entire_home",
        rate_type="nightly",
        bedrooms="2.0",
        lng="0",
    ),
    "property_adverts": rows(
        "city rooms",
        (" a", 2),
        ("a", 3),
        operation="RENT",
        unit_type="HOUSE",
        price=700,
    ),
}
PEOPLE = {
    "crm_customers": rows(
        "phone sector city known_assets",
        (f"+34 {ONE}", "transport", "B ", [None, " X"]),
        (TWO, "insurer"),
        ("3",),
    ),
    "property_adverts": rows(
        "phone asset_ref advertiser_id",
        ("000-000-001", "x", 1),
        (ONE, None, 2),
        (TWO, "x", 2),
        (THREE, None, 4),
        operation="RENT",
        unit_type="FLAT",
        city="A",
        price=100,
        published_on=date_after_start(0),
    ),
    "used_adverts": rows(
        "phone vertical advertiser_id",
        (THREE, "Vehicle"),
        (TWO, "vehicle", 3),
        ("3", "goods", 5),
    ),
    "tax_declarations": rows(
        "phone taxpayer_id amount",
        (ONE, 1, 1),
        (ONE, 1, 2160),
        (TWO, 2, 1321),
        tax_year=2024,
        income_kind="RENT",
    ),
}
REVIEWS = {
    "reviews": rows(
        "establishment_id score text posted_at",
        (1, 1, "SUCIO, sucio2mal"),
        (1, 2, "sucio caro"),
        (1, 6, None),
        (2, 1, "sucio", after_start(days=-100)),
        (2, 2, "", after_start(days=-10)),
        (3, 5, "año"),
    )
}

EXAMPLES = {
    "place_slugs": Example(
        PLACES,
        "slug same_slug_lines first_line_no",
        [(SLUG, 2, 1), (SLUG, 2, 1), ("", 1, 3)],
    ),
    "plan_place_requests": Example(
        PLACES,
        "line_no page_no item_offset",
        [(1, 1, 0), (2, 1, 0), (3, 1, 0), (3, 2, 50)],
    ),
    "failure_runs": Example(
        ERRORS,
        "failure_run stops kept",
        [
            *[(streak, False, True) for streak in (1, 0, 1, 2, 3, 4, 5)],
            (6, True, True),
            (7, False, False),
            (0, False, False),
        ],
    ),
    "stream_failure_runs": Example(
        ERRORS, "requests current_run longest_run stop_page", [(10, 0, 7, 8)]
    ),
    "missing_pages": Example(
        RUN,
        "run_id item_offset attempts last_status coverage",
        [
            (1, 0, 1, 399, 0.25),
            (1, 100, 1, 404, 0.25),
            (1, 150, 1, 403, 0.25),
            (2, 0, 0, None, 0.0),
        ],
    ),
    "monitor_crawl_health": Example(
        RUN,
        "cum_requests cum_errors tier tier_rise",
        [(1, 0, 1, False), (2, 0, 1, False), (3, 1, 3, True), (4, 2, 3, False)],
    ),
    "place_error_rates": Example(
        RUN,
        "runs requests error_pct last_error_at",
        [(2, 5, 60.0, after_start(hours=9))],
    ),
    "response_outcomes": Example(
        RUN,
        "portal outcome handled share",
        [
            ("p", "empty", False, 0.25),
            ("p", "rows", False, 0.25),
            ("p", "error", False, 0.25),
            ("p", "error", True, 0.25),
            (None, "error", False, 1.0),
        ],
    ),
    "run_epochs": Example(
        RUN,
        "epoch_no requests longest_pause_s",
        [(-1, 1, None), (0, 2, 900.0), (1, 1, None)],
    ),
    "route_run_outputs": Example(
        RUN,
        "run_id kind requests",
        [(1, "results", 1), (1, "notfound", 1), (1, "captcha", 1), (2, "captcha", 1)],
    ),
    "deliver_advert_batches": Example(
        OUTBOX, "adverts first_seq failed", [(100, 2, True), (1, 102, False)]
    ),
    "delivery_efficiency": Example(
        OUTBOX,
        "adverts attempts delivered_batches rejected inserted",
        [(101, 3, 1, 1, 0)],
    ),
    "advert_domain_check": Example(
        {
            "property_adverts": rows(
                "operation unit_type", ("BUY", "  "), (" rent", "FLAT\t")
            )
        },
        "verdict code",
        [("valid", "BUY"), ("missing", None), ("fixable", "RENT"), ("unknown", None)],
    ),
    "street_types": Example(
        {
            "property_adverts": rows(
                "address", (" AVDA. Sol",), ("c/Sol",), ("Cálle 1",), (" ",)
            )
        },
        "token street_type",
        [("avda.", "AVENIDA"), ("c/sol", None), ("cálle", None), (None, None)],
    ),
    "advert_price_history": Example(
        PRICE_HISTORY,
        "sightings valid_to change_pct",
        [
            (2, after_start(days=3), None),
            (1, after_start(days=4), 50.0),
            (1, None, -100 / 3),
        ],
    ),
    "stream_current_adverts": Example(
        PRICE_HISTORY,
        "first_seen last_seen city",
        [(after_start(), after_start(days=4), None)],
    ),
    "daily_active_supply": Example(
        PRICE_HISTORY,
        "city day opened closed",
        [
            (None, date_after_start(day), int(day == 0), int(day == 4))
            for day in range(5)
        ],
    ),
    "same_dwelling_groups": Example(
        {
            "property_adverts": rows(
                "lat area_m2 asset_ref",
                (10.0, 50, " "),
                (10.000269, 52, "r"),
                (10.00054, 52, ""),
                (10.0, 47),
                (0.0, 50, " R"),
                lng=0.0,
                unit_type="FLAT",
            )
        },
        "advert_id group_id",
        [(1, 1), (2, 1), (3, 3), (4, 4), (5, 1)],
    ),
    "property_comparables": Example(
        FLATS,
        "advert_id median_m2 q3_m2 estimate",
        [(1, 100.0, 200.0, 1000.0), (2, 100.0, 200.0, 2000.0), (4, 0.5, 0.5, 5.0)],
    ),
    "nearest_comparables": Example(
        FLATS, "farthest_m estimate", [(1000, 2000.0), (1000, 2000.0), (None, None)]
    ),
    "valuation_linear": Example(
        FLATS, "slope intercept r2", [(300.0, -2000.0, 1.0), (None, None, None)]
    ),
    "rental_yields": Example(
        FLATS, "sale_adverts rent_adverts gross_yield_pct", [(2, 1, 6.0)]
    ),
    "market_by_month": Example(
        FLATS,
        "month change change_pct",
        [(month(1), None, None), (month(2), -2, -100.0), (month(3), 1, None)],
    ),
    "kpi_rollup": Example(
        FLATS,
        "adverts advertisers priced mean_price",
        [*[(3, 1, 2, 2500.0), (1, 1, 1, 5.0)] * 3, (4, 1, 3, 5005 / 3)],
    ),
    "depreciation_slopes": Example(
        CARS, "adverts euros_per_year yearly_retention", [(4, -500.0, 0.5)]
    ),
    "depreciation_curves": Example(
        CARS, "age adverts retained", [(0, 3, 1.0), (1, 1, 0.5)]
    ),
    "launch_price_check": Example(
        CARS, "advert_id market_adverts", [(1, 0), (2, 1), (3, 0), (4, 0), (5, 0)]
    ),
    "used_item_appraisal": Example(
        CARS,
        "basis ratio",
        [*[("model", ratio) for ratio in (1.0, 1.0, 1.0, 0.5, 0.1)], ("none", None)],
    ),
    "time_on_market": Example(
        CARS, "days at_risk ended running survival", [(0, 6, 4, 2, 1 / 3)]
    ),
    "used_supply_demand": Example(
        {
            "used_adverts": rows(
                "seen_at view_count",
                *[
                    (after_start(days=days), views)
                    for days, views in [(0, 10), (1, -1), (31, 15), (32, 4)]
                ],
                advert_id=1,
            )
        },
        "month new_adverts views",
        [(month(5), 1, 10), (month(6), 0, 9)],
    ),
    # A cut of exactly 10% is a deep cut, an unpriced observation is skipped, and the last view counter has reset.
    "price_cut_response": Example(
        {
            "used_adverts": rows(
                "seen_at price view_count",
                (after_start(), 100, 10),
                (after_start(days=1), 0, 12),
                (after_start(days=2), 91, 16),
                (after_start(days=3), 90, 21),
                (after_start(days=5), 101, 41),
                (after_start(days=9), 50, 2),
                advert_id=1,
            )
        },
        "price_move days views views_per_day",
        [
            ("unchanged", 2.0, 6, 3.0),
            ("cut", 1.0, 5, 5.0),
            ("deep_cut", 2.0, 20, 10.0),
            ("raised", 4.0, 2, 0.5),
        ],
    ),
    # Listing "a" is 1,000 m from "b" and 1,001 m from "c". Listing "d" has more bedrooms.
    "holiday_let_comparables": Example(
        {
            "listing_exports": rows(
                "id price lat bedrooms",
                ("a", "100", "10", "1"),
                ("b", "50", "10,008997", "1"),
                ("c", "300", "10.009002", "1"),
                ("d", "70", "10", "2"),
                room_type_category="entire_home",
                rate_type="nightly",
                lng="0",
            )
        },
        "id comparable_ids farthest_m estimate ratio",
        [
            ("a", ["b"], 1000, 50.0, 2.0),
            ("b", ["c", "a"], 1000, 200.0, 0.25),
            ("c", ["b"], 1, 50.0, 6.0),
            ("d", [], None, None, None),
        ],
    ),
    "amenity_premiums": Example(
        RENTALS, "amenity listings price_ratio", [("wifi", 1, 1 / 3)]
    ),
    "stay_costs": Example(
        RENTALS, "listings week_cost month_cost fee_ratio", [(2, 1225.0, 6000.0, 1.1)]
    ),
    "owner_concentration": Example(
        RENTALS, "owners multi_share concentration", [(2, 2 / 3, 5 / 9)]
    ),
    "holiday_vs_long_let": Example(
        RENTALS, "city listings rentals break_even_nights", [("a", 2, 1, 7.0)]
    ),
    "listing_price_map": Example(
        RENTALS, "cell_y listings median_price", [(29, 2, 100.0), (-1, 1, None)]
    ),
    "pseudonymous_listings": Example(
        RENTALS, "id price", [("a", 100.0), ("b", 300.0), ("c", None)]
    ),
    "reload_listing_exports": Example(
        RENTALS,
        "id bad_cells",
        [("a", []), ("a", []), ("b", []), ("c", ["price"]), (None, [])],
    ),
    "export_field_completeness": Example(
        {"listing_exports": rows("city", (" ",), ("None",), ("",), ("none",), id=None)},
        "filled_pct",
        [(50.0,), *[(0.0,)] * 26],
    ),
    "listing_hotspots": Example(
        {
            "listing_exports": rows(
                "lat lng", *[("1", "1"), ("1,005", "0,995")] * 5, *[("1,01", "1")] * 4
            )
        },
        "cell_y cell_x squares listings",
        [(200, 200, 2, 10)],
    ),
    "combine_verticals": Example(
        RENTALS
        | PRICE_HISTORY
        | {
            "used_adverts": rows("vertical", ("goods",)),
            "reviews": 2 * rows("score", (9,)),
        },
        "item_id vertical score",
        [("1", "property", None), ("1", "goods", None), ("1", "review", 9)]
        + [(listing_id, "holiday_let", None) for listing_id in "abc"],
    ),
    "unknown_assets": Example(
        PEOPLE,
        "customer_id source advert_id",
        [(1, "property", 2), (2, "property", 3), (2, "used", 2)],
    ),
    "retention_offers": Example(
        PEOPLE,
        "advert_id offer photo_count",
        [(2, "travel_promotion", 0), (3, "home_insurance", 0)],
    ),
    "stream_retention_alerts": Example(
        PEOPLE, "customer_id advert_id sector", [(2, 2, "insurer")]
    ),
    "travel_offer_routes": Example(
        PEOPLE, "home_city asset_city customers adverts", [("b", "a", 1, 2)]
    ),
    "acquisition_leads": Example(PEOPLE, "rentals vehicles goods", [(1, 0, 1)]),
    "top_leads_by_city": Example(PEOPLE, "lead_rank rentals", [(1, 2), (2, 1)]),
    "declaration_gaps": Example(PEOPLE, "finding", [("over",), ("undeclared",)]),
    "advertiser_identity_groups": Example(
        PEOPLE,
        "advertiser_id group_id group_contacts",
        [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 1), (5, 5, 0)],
    ),
    "advertiser_profiles": Example(
        PEOPLE,
        "property_adverts kinds mean_price",
        [(1, 1, 100.0), (2, 1, 100.0), (1, 1, 100.0), *[(0, 0, None)] * 2],
    ),
    "review_summary": Example(
        REVIEWS, "reviews mean_score peer_rank", [(3, 1.5, 2), (2, 1.5, 2), (1, 5.0, 1)]
    ),
    "review_score_trend": Example(
        REVIEWS,
        "month reviews prior_mean",
        [
            (month(5), 2, None),
            (month(1), 1, None),
            (month(4), 1, 1.0),
            (month(5), 1, None),
        ],
    ),
    "review_top_terms": Example(
        REVIEWS,
        "term_rank term mentions reviews",
        [(1, "sucio", 3, 2), (2, "caro", 1, 1), (1, "sucio", 1, 1)],
    ),
    "complaint_terms": Example(
        REVIEWS, "term bad_reviews good_reviews lift", [("sucio", 3, 0, 2.0)]
    ),
}
