"""Tests for importing the fetcher's results folder. All files, including the malformed lines, are synthetic."""

import csv

from tablon.plans.listings.takeover import ImportedFolder, import_results_folder
from tests.support.layouts import HEADINGS
from tests.support.rows import after_start, append_input_rows, collect_sorted_tuples
from tests.support.tasks import tasks_per_stage

RESULTS = "results/items2024-05-01_09-30-00.csv"
ERRORS = "results/notfound/jsonError2024-05-01_09-30-01.csv"
TEXTS = (' say "hi", twice ', "two\nlines", "cr\rlf\r\n", "back\\", "ñ😀", '"', "")


def test_import_reports_every_file_and_reloads_appended_file_without_duplicates(
    spark, tmp_path
):
    def append_results(ids: list[str]):
        with (fetcher_dir / RESULTS).open("a", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, HEADINGS, dialect="excel")
            if file.tell() == 0:
                writer.writeheader()
            writer.writerows(
                {"ID": listing_id, "CIUDAD": text}
                for listing_id, text in zip(ids, TEXTS)
            )

    def run_import():
        return collect_sorted_tuples(
            import_results_folder(
                spark, str(tmp_path), f"{tmp_path}/out", str(fetcher_dir)
            )
        )

    fetcher_dir = tmp_path / "fetcher"
    (fetcher_dir / "results/notfound").mkdir(parents=True)
    append_results(["1", "1", "", "None", "2", "3", "4"])
    (fetcher_dir / ERRORS).write_text(
        '[{"id":"a"},null,{"id":7},{"id":"a"},{"id":""}]\n[]\n[{"id":\n', "utf-8"
    )
    (fetcher_dir / "results/items empty.csv").touch()
    (fetcher_dir / "results/notfound/jsonError old+1.csv").write_text(
        "[1]\r\n", "utf-8"
    )
    start_times = [after_start(), after_start(seconds=1), after_start(seconds=1.5)]
    append_input_rows(
        tmp_path,
        "crawl_runs",
        [
            {"run_id": run_id, "started_at": started_at}
            for run_id, started_at in enumerate(start_times)
        ],
    )
    assert run_import() == [
        ("results/items empty.csv", "items", None, 0, 0, 0, 0),
        (RESULTS, "items", 0, 7, 0, 7, 5),
        ("results/notfound/jsonError old+1.csv", "jsonError", None, 1, 0, 1, 0),
        (ERRORS, "jsonError", None, 3, 1, 5, 2),
    ]
    imported = ImportedFolder(spark, f"{tmp_path}/out")
    assert collect_sorted_tuples(
        imported.listings.read(), "path", "run_id", "city"
    ) == [(RESULTS, 0, text) for text in sorted(TEXTS)]
    assert collect_sorted_tuples(imported.unreadable.read(), "path", "line") == [
        (ERRORS, '[{"id":')
    ]

    advert_files_before_rerun = set(imported.adverts.read().inputFiles())
    append_results(["9"])
    assert run_import()[1] == (RESULTS, "items", 0, 8, 0, 8, 6)
    assert set(imported.adverts.read().inputFiles()) == advert_files_before_rerun


def test_small_files_are_batched_compacted_and_replaced_individually(spark, tmp_path):
    def run_import():
        return collect_sorted_tuples(
            import_results_folder(spark, str(tmp_path), f"{tmp_path}/out")
            .groupBy("loaded")
            .count()
        )

    errors_dir = tmp_path / "results/notfound"
    errors_dir.mkdir(parents=True)
    for i in range(1100):
        (errors_dir / f"jsonError{i}.csv").write_text(f'[{{"id":{i}}}]\n', "utf-8")
    append_input_rows(tmp_path, "crawl_runs", [])
    with tasks_per_stage(spark) as task_counts:
        assert run_import() == [(1, 1100)]
    assert max(task_counts) < 1100
    assert (
        len(ImportedFolder(spark, f"{tmp_path}/out").adverts.read().inputFiles()) <= 8
    )

    (errors_dir / "jsonError0.csv").write_text('[{"id":0}]\n[{"id":"late"}]\n', "utf-8")
    (errors_dir / "jsonError1.csv").write_text("", "utf-8")
    assert run_import() == [(0, 1), (1, 1098), (2, 1)]
