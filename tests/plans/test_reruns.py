"""Tests that reruns return and store the same results as a fresh run after late data, and write nothing without it."""

from pathlib import Path

import pytest

from tablon.plans.crawl.routing import route_run_outputs
from tablon.plans.delivery.batches import (
    ErrorFiles,
    deliver_advert_batches,
    replay_failed_batches,
)
from tablon.plans.listings.current import upsert_current_listings
from tablon.plans.listings.exports import reload_listing_exports
from tablon.plans.listings.harvest import (
    export_listings,
    harvest_listings_csv,
    harvest_renamed_listings,
)
from tablon.sinks.run_files import RunLedger
from tablon.sources.tables import read_tables
from tests.support.crashes import crash_at_write
from tests.support.rows import (
    after_start,
    append_input_rows,
    make_request,
    make_response,
    collect_sorted_tuples,
)
from tests.support.tasks import tasks_per_stage

LATE_RUN = [{"run_id": 1, "started_at": after_start()}]


def list_paths(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


@pytest.mark.parametrize(
    ("job", "responses"),
    [
        (harvest_listings_csv, "search_responses"),
        (harvest_renamed_listings, "renamed_responses"),
    ],
)
def test_harvest_handles_late_arriving_run_and_last_page(
    spark, tmp_path, job, responses
):
    def run_job():
        return job(spark, str(tmp_path), f"{tmp_path}/out")

    other_run_response = make_response(9, [{"id": "other"}], run_id=2)
    append_input_rows(
        tmp_path,
        responses,
        [
            make_response(1, [{"id": "one"}]),
            make_response(3, [{"id": "three"}]),
            other_run_response,
        ],
    )
    append_input_rows(tmp_path, "crawl_runs", [])
    run_job()
    append_input_rows(tmp_path, "crawl_runs", LATE_RUN)
    assert collect_sorted_tuples(run_job(), "id") == [("one",), ("other",), ("three",)]
    append_input_rows(
        tmp_path, responses, [make_response(2, [{"id": "two"}], has_next=False)]
    )
    with crash_at_write("revisions"):
        run_job()
    result_df = run_job()
    assert collect_sorted_tuples(result_df, "id") == [("one",), ("other",), ("two",)]
    partition_names = {Path(file).parent.name for file in result_df.inputFiles()}
    assert partition_names == {"name=items2024-05-01_09-30-00", "name=itemsunknown"}
    assert len(list(tmp_path.glob("out/results/*/run_id=2"))) == 1
    assert len(RunLedger(spark, f"{tmp_path}/out").superseded("results")) == 3
    assert (
        reload_listing_exports(
            spark, str(tmp_path), result_files=f"{tmp_path}/out/results"
        ).count()
        == 3
    )


def test_harvest_skips_parsing_and_writes_without_new_data(
    spark, awkward_dir, tmp_path
):
    row_count = harvest_listings_csv(spark, awkward_dir, str(tmp_path)).count()
    paths_before_rerun = list_paths(tmp_path)
    tables = read_tables(spark, awkward_dir, "search_responses", "crawl_runs")
    assert (
        export_listings(*tables, str(tmp_path), parse=pytest.fail).count() == row_count
    )
    assert list_paths(tmp_path) == paths_before_rerun


def test_requests_are_rerouted_when_their_run_arrives_late(spark, tmp_path):
    append_input_rows(
        tmp_path,
        "request_log",
        [make_request(1), make_request(2, run_id=2, status=404)],
    )
    for runs, run_timestamp in [([], "unknown"), (LATE_RUN, "2024-05-01_09-30-00")]:
        append_input_rows(tmp_path, "crawl_runs", runs)
        routed_df = route_run_outputs(spark, str(tmp_path), f"{tmp_path}/out")
        expected = [
            (f"results/items{run_timestamp}", 1),
            ("results/notfound/itemsunknown", 1),
        ]
        assert collect_sorted_tuples(routed_df, "folder", "requests") == expected


def test_routing_partitions_output_by_run_without_one_task_per_run(spark, tmp_path):
    run_ids = range(1100)
    append_input_rows(
        tmp_path,
        "request_log",
        [make_request(run_id, run_id=run_id) for run_id in run_ids] * 2,
    )
    append_input_rows(
        tmp_path,
        "crawl_runs",
        [
            {"run_id": run_id, "started_at": after_start(seconds=run_id // 2)}
            for run_id in run_ids
        ],
    )
    with tasks_per_stage(spark) as task_counts:
        routed_rows = collect_sorted_tuples(
            route_run_outputs(spark, str(tmp_path), f"{tmp_path}/out"),
            "run_id",
            "requests",
        )
    assert routed_rows == [(run_id, 1) for run_id in run_ids]
    assert len(
        list(
            tmp_path.glob(
                "out/requests/*/kind=results/name=items2024-*/run_id=*/*.parquet"
            )
        )
    ) == len(run_ids)
    assert max(task_counts) < len(run_ids) / 2


def test_error_line_is_not_duplicated_by_late_run_and_is_removed_after_delivery(
    spark, tmp_path
):
    append_input_rows(
        tmp_path, "advert_outbox", [{"seq": 1, "run_id": 1, "advert_json": "{}"}]
    )
    receipt = {
        "receipt_id": 1,
        "run_id": 1,
        "batch_no": 0,
        "sent_at": after_start(),
        "status": 200,
    }
    for runs, receipts, expected_count in [
        ([], [], 1),
        (LATE_RUN, [], 1),
        ([], [receipt], 0),
    ]:
        append_input_rows(tmp_path, "crawl_runs", runs)
        append_input_rows(tmp_path, "delivery_receipts", receipts)
        deliver_advert_batches(spark, str(tmp_path), f"{tmp_path}/out")
        assert (
            collect_sorted_tuples(ErrorFiles(spark, f"{tmp_path}/out").read())
            == [(1, 0, "[{}]")] * expected_count
        )


def test_batch_with_appended_rows_is_replayed_once_without_crawl_runs(spark, tmp_path):
    append_input_rows(tmp_path, "delivery_receipts", [])
    for seqs in ([1, 2], [3]):
        append_input_rows(
            tmp_path,
            "advert_outbox",
            [
                {"seq": seq, "run_id": 1, "advert_json": f'{{"id":{seq}}}'}
                for seq in seqs
            ],
        )
        replayed_df = replay_failed_batches(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_tuples(replayed_df, "batch_no", "position", "advert_key") == [
        (0, 1, "1"),
        (0, 2, "2"),
        (0, 3, "3"),
    ]


def test_upsert_writes_only_incoming_listings(spark, tmp_path):
    append_input_rows(
        tmp_path,
        "listing_exports",
        [{"line_id": i, "written_at": after_start(), "id": str(i)} for i in range(50)],
    )
    append_input_rows(tmp_path, "search_responses", [make_response(1, [{"id": 7}])])
    upsert_current_listings(spark, str(tmp_path), f"{tmp_path}/out")
    paths_before_rerun = list_paths(tmp_path)
    current_df = upsert_current_listings(spark, str(tmp_path), f"{tmp_path}/out")
    assert list_paths(tmp_path) == paths_before_rerun
    assert (
        current_df.count(),
        spark.read.parquet(*current_df.inputFiles()).count(),
    ) == (50, 51)
