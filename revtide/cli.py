"""Command-line interface. See ``python -m revtide --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from revtide.errors import RevtideError
from revtide.months import DEFAULT_CALENDAR, Calendar
from revtide.plans.extracts import load_extracts
from revtide.plans.layers import LAYERS, LayeredBuild
from revtide.plans.model import RevenueModel
from revtide.plans.run import run_model
from revtide.queries import get_query_catalog
from revtide.session import create_session
from revtide.sources.csv_files import write_export
from revtide.streaming.launch import JOBS, StreamLauncher

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50
_EXTRACTS_HELP = (
    "folder of users.csv, subscriptions.csv and billing_orders.csv or orders.csv"
)
_MONTHS_HELP = "first and last month to report, such as 2023-01:2026-06"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("revtide").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except RevtideError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="revtide", description="Recurring-revenue analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default Spark's own configuration decides"
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run",
        help="load the CSV extracts, export the three results and check the balance",
    )
    run.set_defaults(command=_run_command)
    run.add_argument("extracts", help=_EXTRACTS_HELP)
    run.add_argument("output", help="folder for the exports")
    calendar_group = run.add_mutually_exclusive_group()
    calendar_group.add_argument(
        "--months", type=_calendar, default=DEFAULT_CALENDAR, help=_MONTHS_HELP
    )
    calendar_group.add_argument(
        "--all-months",
        action="store_true",
        help="take the calendar from the subscriptions",
    )
    run.add_argument(
        "--strict", action="store_true", help="fail if a month does not balance"
    )

    load = subparsers.add_parser(
        "load", help="store the CSV extracts as typed Parquet tables"
    )
    load.set_defaults(command=_load_command)
    load.add_argument("extracts", help=_EXTRACTS_HELP)
    load.add_argument("tables", help="folder for the tables")

    build = subparsers.add_parser(
        "build", help="store the model's layers as tables, resuming a stopped build"
    )
    build.set_defaults(command=_build_command)
    build.add_argument("tables", help="folder of the raw Parquet tables")
    build.add_argument("output", help="folder of the build")
    build.add_argument(
        "--months", type=_calendar, default=DEFAULT_CALENDAR, help=_MONTHS_HELP
    )
    build.add_argument(
        "--through", choices=LAYERS, default=LAYERS[-1], help="the last layer to build"
    )

    query = subparsers.add_parser("query", help="run one of the ready-made queries")
    query.set_defaults(command=_query_command)
    query.add_argument(
        "name", choices=get_query_catalog(), metavar="name", help="see 'revtide list'"
    )
    query.add_argument("tables", help="folder of the raw Parquet tables")
    query.add_argument("--months", type=_calendar, help=_MONTHS_HELP)
    query.add_argument("--output", help="folder for whatever the query stores")
    query.add_argument(
        "--csv",
        help="export the whole result as CSV/<name> instead of showing its first rows",
    )

    stream = subparsers.add_parser(
        "stream", help="bring a streaming job's tables up to date with arriving files"
    )
    stream.set_defaults(command=_stream_command)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument("tables", help="folder of the raw Parquet tables")
    stream.add_argument(
        "arrivals",
        help="folder with a subfolder of arriving Parquet files for each raw table",
    )
    stream.add_argument("output", help="folder for the jobs' tables and checkpoints")
    stream.add_argument(
        "--months", type=_calendar, default=DEFAULT_CALENDAR, help=_MONTHS_HELP
    )
    stream.add_argument(
        "--every", help="keep running and take a batch this often, such as '5 minutes'"
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_command
    )
    return parser


def _calendar(months: str) -> Calendar:
    first, _, last = months.partition(":")
    try:
        return Calendar(first, last)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_command(arguments: argparse.Namespace) -> None:
    calendar = None if arguments.all_months else arguments.months
    spark = create_session(arguments.master)
    run_model(
        spark, arguments.extracts, arguments.output, calendar, arguments.strict
    ).show(truncate=False)


def _load_command(arguments: argparse.Namespace) -> None:
    load_extracts(
        create_session(arguments.master), arguments.extracts, arguments.tables
    )


def _build_command(arguments: argparse.Namespace) -> None:
    model = RevenueModel.read(
        create_session(arguments.master), arguments.tables, arguments.months
    )
    build = LayeredBuild(model, arguments.output)
    build.run(arguments.through)
    build.report().show(truncate=False)


def _query_command(arguments: argparse.Namespace) -> None:
    query = get_query_catalog()[arguments.name]
    options = {}
    for flag, parameter in (("output", "output_folder"), ("months", "calendar")):
        if value := getattr(arguments, flag):
            if parameter not in inspect.signature(query).parameters:
                raise RevtideError(f"--{flag} does not apply to {arguments.name}")
            options[parameter] = value
    result = query(create_session(arguments.master), arguments.tables, **options)
    if arguments.csv:
        write_export(result, f"{arguments.csv}/{arguments.name}")
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _stream_command(arguments: argparse.Namespace) -> None:
    folders = arguments.tables, arguments.arrivals, arguments.output
    launcher = StreamLauncher(
        create_session(arguments.master), *folders, arguments.months, arguments.every
    )
    getattr(launcher, arguments.job)().awaitTermination()


def _list_command(_: argparse.Namespace) -> None:
    for name, query in get_query_catalog().items():
        print(f"{name:28} {inspect.getdoc(query)}")
