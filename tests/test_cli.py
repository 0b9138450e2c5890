"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tablon import cli
from tablon.jobs import JOBS
from tablon.sinks.versioned import read_published
from tests.support.rows import collect_sorted_tuples


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_job_parameters_are_accepted_as_cli_options(
    spark, run, awkward_dir, tmp_path, capsys
):
    run("review_top_terms", awkward_dir, "--top", 2, "--save", tmp_path)
    assert "term_rank" in capsys.readouterr().out
    assert set(
        collect_sorted_tuples(
            read_published(spark, str(tmp_path), "review_top_terms"), "term_rank"
        )
    ) == {(1,), (2,)}


def test_job_that_writes_files_requires_output_option(run, awkward_dir, capsys):
    with pytest.raises(SystemExit):
        run("harvest_listings_csv", awkward_dir)
    assert "--output" in capsys.readouterr().err


def test_boolean_flag_can_be_disabled():
    options = cli.build_parser().parse_args(
        ["stream_advert_batches", "in", "--output", "out", "--no-close"]
    )
    assert (options.close, options.batch_size) == (False, 100)


def test_help_and_readme_list_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    help_text = cli.build_parser().format_help()
    assert [
        job for job in JOBS if f"`{job}`" not in readme or job not in help_text
    ] == []
