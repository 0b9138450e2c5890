"""Test the harvest result files as downstream consumers read them."""

import csv
import io

import pyarrow as pa
import pyarrow.parquet as pq

from tablon.plans.listings.exports import reload_listing_exports
from tablon.plans.listings.harvest import harvest_listings_csv, harvest_renamed_listings
from tablon.plans.listings.keys import loose_key_listings
from tablon.sources.renamed import read_bodies
from tests.support import brute_force
from tests.support.layouts import COLUMNS, HEADINGS
from tests.support.rows import (
    after_start,
    assert_same_rows,
    append_input_rows,
    make_response,
    rows_of,
    collect_sorted_tuples,
)

EDGE_CASE_TEXTS = (
    ' say "hi", twice ',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    "#1",
    "ñ😀",
    '"',
    "\t",
)


def test_csv_files_use_excel_dialect_with_single_header(spark, awkward_dir, tmp_path):
    harvest_listings_csv(spark, awkward_dir, str(tmp_path))
    actual_rows = []
    for path in (tmp_path / "results").rglob("*.csv"):
        text = path.read_bytes().decode("utf-8")
        header, *rows = csv.reader(io.StringIO(text, newline=""))
        assert tuple(header) == HEADINGS
        assert text == "".join(
            format_excel_csv_line(cells) for cells in [header, *rows]
        )
        run_id = int(path.parents[1].name.removeprefix("run_id="))
        actual_rows += [
            {"run_id": run_id, **dict(zip(COLUMNS, cells))} for cells in rows
        ]
    assert_same_rows(actual_rows, brute_force.harvest_listings_csv(awkward_dir))


def format_excel_csv_line(cells: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, dialect="excel").writerow(cells)
    return buffer.getvalue()


def test_rerun_does_not_duplicate_listings_or_quarantined_responses(
    spark, awkward_dir, tmp_path
):
    harvest_listings_csv(spark, awkward_dir, str(tmp_path))
    rerun_df = harvest_listings_csv(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rows_of(rerun_df), brute_force.harvest_listings_csv(awkward_dir))
    quarantined_ids = pq.read_table(tmp_path / "unreadable")["request_id"].to_pylist()
    assert sorted(quarantined_ids) == sorted(
        row["request_id"] for row in brute_force.unreadable_responses(awkward_dir)
    )


def test_crawl_stops_at_last_page_or_sixth_consecutive_error(spark, tmp_path):
    responses = [
        make_response(1, [{"id": "last"}], has_next=False),
        make_response(2, [{"id": "beyond"}]),
        *[make_response(i, run_id=2, status=503) for i in range(10, 15)],
        make_response(15, [{"id": "after five"}], run_id=2),
        *[make_response(i, run_id=2, status=None) for i in range(16, 22)],
        make_response(22, [{"id": "after six"}], run_id=2),
    ]
    append_input_rows(tmp_path, "search_responses", responses)
    append_input_rows(
        tmp_path, "crawl_runs", [{"run_id": 1, "started_at": after_start()}]
    )
    listings_df = harvest_listings_csv(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted_tuples(listings_df, "run_id", "id") == [
        (1, "last"),
        (2, "after five"),
    ]
    assert {path.parts[-3:-1] for path in tmp_path.rglob("*.csv")} == {
        ("run_id=1", "name=items2024-05-01_09-30-00"),
        ("run_id=2", "name=itemsunknown"),
    }


def test_result_files_reload_as_typed_rows(spark, tmp_path):
    listings = [
        {"id": i, "localized_city": text, "lat": -0.5}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    append_input_rows(tmp_path, "search_responses", [make_response(1, listings)])
    append_input_rows(
        tmp_path, "crawl_runs", [{"run_id": 1, "started_at": after_start()}]
    )
    harvest_listings_csv(spark, str(tmp_path), str(tmp_path))
    typed_df = reload_listing_exports(
        spark, str(tmp_path), result_files=f"{tmp_path}/results"
    )
    assert collect_sorted_tuples(
        typed_df, "id", "city", "lat", "run_id", "written_at"
    ) == [
        (str(i), text, -0.5, 1, after_start()) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_loads_externally_written_csv_files(spark, tmp_path):
    with (tmp_path / "items2024-05-01_09-30-00.csv").open(
        "w", encoding="utf-8", newline=""
    ) as file:
        writer = csv.DictWriter(file, HEADINGS, dialect="excel")
        writer.writeheader()
        writer.writerows(
            {"CIUDAD": text, "CAMAS": "dos", "URL": "end"} for text in EDGE_CASE_TEXTS
        )
    typed_df = reload_listing_exports(spark, str(tmp_path), result_files=str(tmp_path))
    assert collect_sorted_tuples(
        typed_df, "line_id", "written_at", "city", "url", "bad_cells"
    ) == [
        (line_id, after_start(), text, "end", ["beds"])
        for line_id, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]


def test_resolves_renamed_containers_fields_and_flags(spark, tmp_path):
    first_page = """{"explore_tabs": [{"top_sections": [{"all_listings_v2": [null, {
        "listing": {"id": 1, "beds": 1, "extra_beds": 2, "beds": 3, "lat": 1.5, "user": {"id": 5, "first_name": "A"}},
        "my_listing": {"listing_id": 9, "cancellation_policy": "v.1", "user": {"first_name_en": null}, "Beds": 4},
        "pricing_quote": {"rate": {"amount": 10}, "base_rate": {"amount": 11}, "xrate_with_service_fee": 12}
    }], "listings": {"id": 2}}], "pagination_metadata": {"has_next_page": false, "x_has_next_page": "no"}}]}"""
    last_page = '{"explore_tabs": [{"sections": [{"listings": [7]}], "a_pagination_metadata": {"has_next_page": 0}}]}'
    append_input_rows(
        tmp_path,
        "renamed_responses",
        [
            make_response(i, body=body)
            for i, body in enumerate([first_page, "{", last_page, first_page])
        ],
    )
    append_input_rows(tmp_path, "crawl_runs", [])
    listings_df = harvest_renamed_listings(spark, str(tmp_path), f"{tmp_path}/out")
    rows = collect_sorted_tuples(
        listings_df,
        "id",
        "beds",
        "lat",
        "owner_id",
        "owner_name",
        "price",
        "price_with_fee",
    )
    assert rows == [("",) * 7, ("",) * 7, ("1", "2", "v,1", "5", "", "10", "")]
    assert pq.read_table(tmp_path / "out/unreadable")["body"].to_pylist() == ["{"]


def test_duplicate_json_key_keeps_first_position_and_last_value(spark, tmp_path):
    element = '{"listing": {"beds": 1, "extra_beds": 2, "beds": 3, "lat": 1, "lat": 2}}'
    body = f'{{"explore_tabs": [{{"sections": [{{"listings": [{element}]}}]}}]}}'
    append_input_rows(tmp_path, "search_responses", [make_response(1, body=body)])
    assert collect_sorted_tuples(
        loose_key_listings(spark, str(tmp_path)), "beds", "lat"
    ) == [("2", "2")]


def test_decodes_large_batch_of_renamed_bodies_with_bounded_memory():
    bodies = pa.array(
        [
            make_response(i, [{"id": i, "localized_city": "x" * 4000}])["body"]
            for i in range(5000)
        ]
    )
    baseline_bytes = pa.total_allocated_bytes()
    ids = []
    for chunk in read_bodies(iter([bodies])):
        assert pa.total_allocated_bytes() - baseline_bytes < bodies.nbytes / 4
        ids += [
            content["elements"][0]["listing"]["id"] for content in chunk.to_pylist()
        ]
    assert ids == [str(i) for i in range(5000)]


def test_renamed_bodies_keep_run_ids_across_chunks(spark, tmp_path):
    padding = "x" * 400_000
    responses = [
        make_response(i, [{"id": i, "notes": padding}], run_id=i) for i in range(60)
    ]
    append_input_rows(tmp_path, "renamed_responses", responses)
    append_input_rows(tmp_path, "crawl_runs", [])
    listings_df = harvest_renamed_listings(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_tuples(listings_df, "run_id", "id") == [
        (i, str(i)) for i in range(60)
    ]
