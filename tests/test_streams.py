"""Test that streaming results are independent of micro-batch boundaries, restarts and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from random import Random

import pytest

from tablon.jobs import JOBS
from tablon.sinks.versioned import VersionedTable, read_published
from tablon.streaming.adverts import stream_current_adverts
from tablon.streaming.batches import stream_advert_batches
from tablon.streaming.crawls import (
    PAGES_PER_SEGMENT,
    read_stop_alerts,
    stream_crawl_progress,
    stream_failure_runs,
)
from tablon.streaming.health import stream_health_windows
from tablon.streaming.listings import stream_listings
from tablon.streaming.reconciliation import (
    read_lost_requests,
    stream_response_reconciliation,
)
from tests.support import brute_force
from tests.support.crashes import crash_at_write
from tests.support.expected import expected_rows
from tests.support.rows import (
    after_start,
    assert_same_rows,
    append_input_rows,
    read_input_rows,
    make_request,
    make_response,
    rows_of,
    collect_sorted_tuples,
)

# Maps each job to its streaming input tables and the last table it writes in a micro-batch.
STREAMS = {
    "stream_listings": (["search_responses"], "quarantine"),
    "stream_health_windows": (["request_log"], "health"),
    "stream_failure_runs": (["request_log"], "alerts"),
    "stream_crawl_progress": (["search_responses"], "progress"),
    "stream_response_reconciliation": (
        ["request_log", "search_responses"],
        "request_marks",
    ),
    "stream_current_adverts": (["property_adverts"], "current_adverts"),
    "stream_retention_alerts": (["used_adverts"], "alerts"),
}


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


@pytest.mark.parametrize("job", STREAMS)
def test_results_are_unaffected_by_batching_restarts_and_crashes(
    spark, awkward_dir, tmp_path, job
):
    input_names, last_table = STREAMS[job]
    input_tables = {name: read_input_rows(awkward_dir, name) for name in input_names}
    append_input_rows(
        tmp_path, "crm_customers", read_input_rows(awkward_dir, "crm_customers")
    )

    def append_and_run(*chunk_indices: int):
        for name, rows in input_tables.items():
            for chunk_index in chunk_indices:
                append_input_rows(tmp_path, name, split_into_thirds(rows)[chunk_index])
        return JOBS[job](spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1)

    append_and_run(0)
    with crash_at_write(last_table):
        append_and_run(1)
    with crash_at_write(last_table, after_it=True):
        append_and_run()
    assert_same_rows(rows_of(append_and_run(2)), expected_rows(job, awkward_dir))


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    append_input_rows(
        tmp_path,
        "property_adverts",
        [{"advert_id": 1, "seen_at": after_start(), "city": "before"}],
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_current_adverts, spark, str(tmp_path), interval="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_input_rows(
                tmp_path,
                "property_adverts",
                [{"advert_id": 1, "seen_at": after_start(days=1), "city": "after"}],
            )
            while (
                query.isActive
                and sum(progress.numInputRows for progress in query.recentProgress) < 2
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert collect_sorted_tuples(future.result(), "first_seen", "city") == [
        (after_start(), "after")
    ]


def test_alert_is_retracted_when_late_success_splits_failure_streak(spark, tmp_path):
    steps = [
        (
            [make_request(request_id, status=503) for request_id in (1, 2, 3, 5, 6, 7)],
            [(7,)],
        ),
        ([make_request(4)], []),
        (
            [make_request(request_id, status=None) for request_id in (8, 9, 10, 10)],
            [(10,)],
        ),
    ]
    for requests, expected_alerts in steps:
        append_input_rows(tmp_path, "request_log", requests)
        stream_failure_runs(spark, str(tmp_path), f"{tmp_path}/out")
        assert (
            collect_sorted_tuples(
                read_stop_alerts(spark, f"{tmp_path}/out"), "stop_page"
            )
            == expected_alerts
        )


def test_failure_streaks_span_page_segments(spark, tmp_path):
    rng = Random(1)
    for first_id in (0, 600):
        requests = [
            make_request(
                request_id,
                run_id=request_id % 60,
                page_no=rng.randrange(8 * PAGES_PER_SEGMENT),
                status=rng.choice([200, 503, 503, None]),
            )
            for request_id in range(first_id, first_id + 600)
        ]
        append_input_rows(tmp_path, "request_log", requests)
        crawls_df = stream_failure_runs(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(
        rows_of(crawls_df), expected_rows("stream_failure_runs", str(tmp_path))
    )


def test_crawl_is_complete_once_last_missing_page_arrives(spark, tmp_path):
    last_page = PAGES_PER_SEGMENT + 2
    responses_after_last_page = [
        make_response(last_page + 1),
        make_response(3 * PAGES_PER_SEGMENT, has_next=False),
    ]
    responses_with_gap = [
        make_response(page_no, has_next=page_no < last_page)
        for page_no in range(last_page + 1)
        if page_no != 2
    ]
    for responses, expected_complete in [
        (responses_with_gap + responses_after_last_page, False),
        ([make_response(2)], True),
    ]:
        append_input_rows(tmp_path, "search_responses", responses)
        progress_df = stream_crawl_progress(spark, str(tmp_path), f"{tmp_path}/out")
        assert collect_sorted_tuples(progress_df, "last_page", "complete") == [
            (last_page, expected_complete)
        ]


def test_malformed_body_is_quarantined_without_failing_listings_stream(spark, tmp_path):
    # The error page is synthetic test data.
    append_input_rows(
        tmp_path,
        "search_responses",
        [make_response(1, body="<html>busy"), make_response(2, [{"id": 7}])],
    )
    assert collect_sorted_tuples(
        stream_listings(spark, str(tmp_path), f"{tmp_path}/out"), "id"
    ) == [("7",)]
    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/out", "quarantine"), "request_id", "body"
    ) == [(1, "<html>busy")]


def test_requests_over_one_day_late_are_stored_separately(spark, tmp_path):
    boundary_request = make_request(1, landed_at=after_start(days=1))
    late_request = make_request(2, landed_at=after_start(days=1, microseconds=1))
    append_input_rows(
        tmp_path, "request_log", [boundary_request, late_request, late_request]
    )
    assert collect_sorted_tuples(
        stream_health_windows(spark, str(tmp_path), f"{tmp_path}/out"), "requests"
    ) == [(1,)]
    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/out", "too_late"), "request_id"
    ) == [(2,)]


def test_backfilled_requests_are_counted_and_deduplicated(spark, tmp_path):
    recent_request = make_request(
        3, fetched_at=after_start(days=300), landed_at=after_start(days=300)
    )
    for requests in (
        [make_request(1), recent_request],
        [make_request(1), make_request(2, status=500)],
    ):
        append_input_rows(tmp_path, "request_log", requests)
        health_df = stream_health_windows(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_tuples(health_df, "window_start", "requests", "errors") == [
        (after_start(), 2, 1),
        (after_start(days=300), 1, 0),
    ]


@pytest.mark.parametrize("job", [stream_health_windows, stream_failure_runs])
def test_batch_with_one_very_old_row_reads_only_affected_buckets(
    spark, tmp_path, monkeypatch, job
):
    append_input_rows(
        tmp_path,
        "request_log",
        [
            make_request(request_id, run_id=request_id // 6, status=503)
            for request_id in range(4000)
        ],
    )
    job(spark, str(tmp_path), f"{tmp_path}/out")
    original_read_near = VersionedTable.read_near
    buckets_read = set()

    def read_near_spy(table, rows):
        stored_df = original_read_near(table, rows)
        buckets_read.update(file.split("/")[-2] for file in stored_df.inputFiles())
        return stored_df

    monkeypatch.setattr(VersionedTable, "read_near", read_near_spy)
    append_input_rows(
        tmp_path,
        "request_log",
        [make_request(5000, run_id=0), make_request(5001, run_id=666)],
    )
    assert (
        job(spark, str(tmp_path), f"{tmp_path}/out")
        .groupBy()
        .sum("requests")
        .first()[0]
        == 4002
    )
    assert len(buckets_read) == 2


def test_lost_requests_can_be_listed(spark, tmp_path):
    lost_ids = [-(2**63), -65, -1, 0, 31, 63, 64, 2**63 - 1]
    lost_requests = [
        make_request(1) | {"request_id": request_id} for request_id in lost_ids
    ]
    append_input_rows(
        tmp_path,
        "request_log",
        [
            *lost_requests,
            make_request(5),
            make_request(6, status=500),
            make_request(7, run_id=2),
        ],
    )
    append_input_rows(
        tmp_path, "search_responses", [make_response(5), make_response(8)]
    )
    assert collect_sorted_tuples(
        stream_response_reconciliation(spark, str(tmp_path), f"{tmp_path}/out")
    ) == [(1, 1, 9, 1, 8)]
    assert collect_sorted_tuples(read_lost_requests(spark, f"{tmp_path}/out")) == [
        (1, request_id) for request_id in lost_ids
    ]


def test_each_advert_is_batched_exactly_once_across_crashes(
    spark, awkward_dir, tmp_path
):
    def run(close: bool):
        return rows_of(
            stream_advert_batches(
                spark, str(tmp_path), f"{tmp_path}/out", batch_size=30, close=close
            )
        )

    first_chunk, second_chunk, third_chunk = split_into_thirds(
        sorted(
            read_input_rows(awkward_dir, "advert_outbox"), key=itemgetter("queued_at")
        )
    )
    append_input_rows(tmp_path, "advert_outbox", first_chunk)
    initial_batches = run(close=False)
    assert {batch["adverts"] for batch in initial_batches} == {30}
    append_input_rows(tmp_path, "advert_outbox", second_chunk)
    with crash_at_write("waiting"):
        run(close=False)
    append_input_rows(tmp_path, "advert_outbox", third_chunk)
    with crash_at_write("waiting", number=3):
        run(close=True)
    batches = run(close=True)
    assert_same_rows(run(close=True), batches)
    assert all(batch in batches for batch in initial_batches)

    outbox_by_run = brute_force.group_by(
        brute_force.read_outbox(awkward_dir), itemgetter("run_id")
    )
    for run_id, rows in outbox_by_run.items():
        text_by_seq = {
            row["seq"]: row["text"] for row in rows if row["text"] is not None
        }
        run_batches = sorted(
            (batch for batch in batches if batch["run_id"] == run_id),
            key=itemgetter("batch_no"),
        )
        assert [batch["batch_no"] for batch in run_batches] == list(
            range(len(run_batches))
        )
        assert [batch["adverts"] for batch in run_batches] == [
            min(30, remaining) for remaining in range(len(text_by_seq), 0, -30)
        ]
        assert sorted(seq for batch in run_batches for seq in batch["seqs"]) == sorted(
            text_by_seq
        )
        for batch in run_batches:
            assert (
                batch["payload"]
                == f"[{','.join(text_by_seq[seq] for seq in sorted(batch['seqs']))}]"
            )
