"""Tests for the stored listing tables under reloads, crashes and late-arriving data."""

from tablon.plans.listings.coverage import minimal_place_cover
from tablon.plans.listings.current import CurrentListings
from tablon.plans.listings.load import IncrementalLoader, RunLoader
from tablon.plans.listings.quarantine import unreadable_responses
from tablon.sinks.versioned import read_published
from tablon.sources.tables import read_table, read_tables
from tests.support import brute_force
from tests.support.crashes import crash_at_write
from tests.support.rows import (
    assert_same_rows,
    read_input_rows,
    make_response,
    rows_of,
    create_df,
    collect_sorted_tuples,
)


def test_reload_overwrites_only_the_reloaded_runs(spark, tmp_path):
    loader = RunLoader(spark, str(tmp_path))
    valid_responses = [
        make_response(run_id, [{"id": "old"}], run_id=run_id) for run_id in (1, 2, 3)
    ]
    # The truncated bodies are synthetic test data.
    malformed_responses = [
        make_response(run_id + 10, run_id=run_id, body="{") for run_id in (1, 2)
    ]
    loader.load(
        create_df(spark, "search_responses", valid_responses + malformed_responses)
    )
    loader.load(
        create_df(
            spark,
            "search_responses",
            [make_response(1, [{"id": "new"}]), make_response(3, run_id=3, status=500)],
        )
    )
    assert collect_sorted_tuples(loader.listings(), "run_id", "id") == [
        (1, "new"),
        (2, "old"),
    ]
    assert collect_sorted_tuples(loader.quarantine(), "request_id", "reason") == [
        (12, "malformed")
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(*loader.listings().inputFiles()), "id"
    ) == [("new",), ("old",)]


def test_incremental_load_recovers_from_crash_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, "search_responses")
    loader = IncrementalLoader(spark, str(tmp_path))
    loader.load(responses_df.filter("request_id < 700"))
    progress_before_crash = rows_of(loader.progress())
    with crash_at_write("processed"):
        loader.load(responses_df)
    assert_same_rows(rows_of(loader.progress()), progress_before_crash)

    for _ in range(2):
        IncrementalLoader(spark, str(tmp_path)).load(responses_df)
    assert_same_rows(
        rows_of(loader.progress()), brute_force.load_new_responses(awkward_dir)
    )
    expected_quarantine = sorted(
        (row["request_id"], row["reason"])
        for row in brute_force.unreadable_responses(awkward_dir)
    )
    assert (
        collect_sorted_tuples(loader.quarantine.read(), "request_id", "reason")
        == expected_quarantine
    )
    assert_same_rows(
        rows_of(loader.listings.read().select("request_id", "item_no", "id")),
        [
            brute_force.only(row, "request_id", "item_no", "id")
            for row in brute_force.load_listings_table(awkward_dir)
        ],
    )


def test_merges_are_order_independent_and_recover_from_crash(
    spark, awkward_dir, tmp_path
):
    exports_df, responses_df = read_tables(
        spark, awkward_dir, "listing_exports", "search_responses"
    )
    current = CurrentListings(spark, str(tmp_path))
    current.merge_responses(responses_df.filter("request_id >= 800"))
    rows_before_crash = rows_of(current.read())
    with crash_at_write("merged_sources"):
        current.merge_exports(exports_df)
    assert_same_rows(rows_of(current.read()), rows_before_crash)

    current.merge_exports(exports_df)
    current.merge_responses(responses_df)
    current.merge_exports(exports_df)
    assert_same_rows(
        rows_of(current.read()), brute_force.upsert_current_listings(awkward_dir)
    )


def test_quarantine_preserves_raw_bodies_and_partitions_by_reason(
    spark, awkward_dir, tmp_path
):
    unreadable_responses(spark, awkward_dir, str(tmp_path))
    bodies = {
        row["request_id"]: row["body"]
        for row in read_input_rows(awkward_dir, "search_responses")
    }
    expected_ids = sorted(
        row["request_id"] for row in brute_force.unreadable_responses(awkward_dir)
    )
    quarantine_df = read_published(spark, str(tmp_path), "unreadable_responses")
    assert collect_sorted_tuples(quarantine_df, "request_id", "body") == [
        (request_id, bodies[request_id]) for request_id in expected_ids
    ]
    assert {path.name for path in tmp_path.rglob("reason=*")} == {
        "reason=empty",
        "reason=malformed",
        "reason=no_tabs",
    }


def test_place_cover_includes_all_listings_without_redundant_places(spark, data_dir):
    ids_by_region = brute_force.listing_ids_by_region(data_dir)
    rows = rows_of(minimal_place_cover(spark, data_dir))
    searched_regions = {
        row["region"] for row in read_input_rows(data_dir, "search_responses")
    }
    assert sorted(row["region"] for row in rows) == sorted(searched_regions)
    assert brute_force.is_irredundant_cover(
        [row["region"] for row in rows if row["chosen"]], ids_by_region
    )
    for row in rows:
        listing_ids = ids_by_region.get(row["region"], set())
        exclusive_ids = listing_ids.difference(
            *[ids for region, ids in ids_by_region.items() if region != row["region"]]
        )
        assert (row["listings"], row["exclusive_listings"]) == (
            len(listing_ids),
            len(exclusive_ids),
        )
