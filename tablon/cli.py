"""Command-line interface. Each job is exposed as a subcommand, with its keyword parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tablon.jobs import JOBS
from tablon.session import build_session
from tablon.sinks.versioned import publish

Jobs = Mapping[str, Callable[..., DataFrame]]

OPTION_HELP = {
    "area_gap_m2": "greatest difference in area between adverts for one dwelling",
    "batch_size": "adverts per batch",
    "cells_per_degree": "fineness of the grid",
    "close": "write the waiting adverts as last, shorter batches",
    "comparables": "number of neighbours to value from",
    "complete_pct": "percentage of the announced listings that makes a crawl complete",
    "deep_cut_pct": "percentage off the first price from which a cut is deep",
    "ended_after_days": "days unseen after which an advert has ended",
    "epoch_hours": "hours between a run's planned restarts",
    "fetcher_folder": "folder that holds the fetcher's own results folder",
    "files_per_batch": "most input files per micro-batch",
    "interval": "keep running and look for new files this often, such as '1 minute'",
    "least_evidence": "priced adverts that a group needs to be a basis",
    "least_listings": "listings that make a grid square dense",
    "limit": "errors in a row that a crawl survives",
    "market_days": "days before a launch that make its market",
    "output": "folder for what the job writes",
    "page_size": "listings per page",
    "place_list": "text file with one place per line, in place of the places table",
    "prior_months": "months that each month is compared with",
    "radius_m": "greatest distance in metres",
    "result_files": "CSV file or folder, in place of the listing_exports table",
    "salt": "secret that is hashed together with each phone or owner id",
    "search_url": "address of the portal's search",
    "sector": "sector whose customers are no leads",
    "segments": "most segments to form",
    "top": "ranks to report per group",
    "topics": "number of topics",
    "tolerance_pct": "percentage by which a declaration may differ from the adverts",
    "window_minutes": "minutes between ratings",
}


def build_parser(
    jobs: Jobs = JOBS, option_help: Mapping[str, str] = OPTION_HELP
) -> argparse.ArgumentParser:
    """Build the argument parser for ``tablon JOB DATA_DIR [options]``."""
    parser = argparse.ArgumentParser(
        prog="tablon", description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "data_dir", help="folder that holds each input table as NAME.parquet"
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the returned rows as a table named after the job",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter, option_help[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    options = vars(build_parser(jobs, option_help).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tablon").setLevel(logging.INFO)
    job_name, save_dir, rows_to_show = (
        options.pop(key) for key in ("job", "save", "show")
    )
    result_df = jobs[job_name](build_session(), **options)
    if save_dir:
        result_df = publish(result_df, save_dir, job_name)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=40)


def _add_option(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    type_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value_type}
    )
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **type_kwargs,
        # Without an output folder, a job writes to temporary storage that is deleted on exit.
        required=parameter.name == "output",
        default=parameter.default,
        help=help_text
        + ("" if parameter.default is None else " (default: %(default)s)"),
    )
