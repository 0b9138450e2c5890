"""Test the file inputs and side outputs of the crawl jobs."""

from tablon.plans.crawl.planning import plan_place_requests
from tablon.plans.crawl.routing import route_requests
from tablon.sinks.versioned import read_published
from tests.support.rows import (
    after_start,
    append_input_rows,
    make_request,
    create_df,
    collect_sorted_tuples,
)


def test_builds_and_publishes_request_plan_from_text_file(spark, tmp_path):
    places_path = tmp_path / "places.txt"
    places_path.write_bytes("Peña Alta\r\n\r\nSol".encode())
    append_input_rows(
        tmp_path, "request_log", [make_request(1, region="Peña Alta", total_items=101)]
    )
    plan_place_requests(spark, str(tmp_path), f"{tmp_path}/out", str(places_path))
    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/out", "request_plan"),
        "line_no",
        "item_offset",
        "slug",
    ) == [
        *[(1, offset, "Pe%C3%B1a%2C%20Alta") for offset in (0, 50, 100)],
        (2, 0, ""),
        (3, 0, "Sol"),
    ]


def test_plans_every_page_for_very_large_total(spark, tmp_path):
    append_input_rows(tmp_path, "places", [{"line_no": 1, "line": "Sol"}])
    append_input_rows(tmp_path, "request_log", [make_request(1, total_items=1_234_567)])
    offsets = collect_sorted_tuples(
        plan_place_requests(spark, str(tmp_path)), "item_offset"
    )
    assert offsets == [(offset,) for offset in range(0, 1_234_567, 50)]


def test_routing_is_idempotent_and_preserves_other_runs(spark, tmp_path):
    runs_df = create_df(
        spark,
        "crawl_runs",
        [{"run_id": run_id, "started_at": after_start()} for run_id in (1, 2)],
    )
    first_run = [
        make_request(1),
        make_request(1),
        make_request(2, status=404),
        make_request(3, status=302),
    ]
    for requests in (
        first_run,
        [make_request(4, run_id=2), make_request(5, run_id=3, status=None)],
        first_run,
    ):
        routed_df = route_requests(
            create_df(spark, "request_log", requests), runs_df, str(tmp_path)
        )
    assert collect_sorted_tuples(routed_df, "request_id", "kind", "name") == [
        (1, "results", "items2024-05-01_09-30-00"),
        (2, "notfound", "items2024-05-01_09-30-00"),
        (4, "results", "items2024-05-01_09-30-00"),
        (5, "captcha", "itemsunknown"),
    ]
    partition_dirs = tmp_path.glob(
        "requests/*/kind=results/name=items2024-05-01_09-30-00/*"
    )
    assert sorted(path.name for path in partition_dirs) == ["run_id=1", "run_id=2"]
