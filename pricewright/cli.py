"""The command line. `pricewright.commands` holds what the commands do."""

import json
import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pricewright import commands
from pricewright.errors import PricewrightError
from pricewright.plans.catalog import QUERIES
from pricewright.session import build_session

_STATE_HELP = "folder of the saved models and the run log"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print its outcome as a line of JSON. Returns the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    try:
        outcome = options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except PricewrightError as error:
        print(f"pricewright: {error}", file=sys.stderr)
        return 1
    print(json.dumps(outcome))
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pricewright", description="Train price models and apply them on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def command(
        action: Callable, *add_options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = subparsers.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(command=action)
        for add in add_options:
            add(own)
        return own

    train = command(
        commands.train, _input_options, _state_option, _run_options, _refusal_option
    )
    train.add_argument(
        "--accept-unconverged",
        action="store_true",
        help="make a fit live even if it did not converge",
    )
    search = command(commands.search, _input_options, _state_option, _run_options)
    search.add_argument(
        "--folds", type=int, default=5, help="number of folds (default 5)"
    )
    score = command(commands.score, _input_options, _state_option, _refusal_option)
    score.add_argument(
        "--output", required=True, help="folder for the predictions and the quarantine"
    )
    check = command(commands.check, _export_options, _state_option)
    check.add_argument(
        "--output", required=True, help="new folder for the report, as CSV"
    )
    command(commands.stream, _stream_options)
    command(commands.models, _state_option)
    promote = command(commands.promote, _state_option)
    promote.add_argument(
        "--version", type=int, required=True, help="number of a saved version"
    )
    command(commands.query, _query_options)
    return parser


def _state_option(parser: ArgumentParser) -> None:
    parser.add_argument("--state", required=True, help=_STATE_HELP)


def _export_options(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="file or folder of raw rows")
    parser.add_argument(
        "--multi-line", action="store_true", help="let quoted CSV fields span lines"
    )


def _input_options(parser: ArgumentParser) -> None:
    _export_options(parser)
    parser.add_argument(
        "--format", default="csv", help="csv (default), parquet or another Spark format"
    )


def _refusal_option(parser: ArgumentParser) -> None:
    choices = ["quarantine", "stop", "skip"]
    parser.add_argument(
        "--on-refusal",
        choices=choices,
        default=choices[0],
        help="what to do with unusable rows",
    )


def _run_options(parser: ArgumentParser) -> None:
    parser.add_argument("--config", help="TOML file; see configs/")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="such as regressor.alpha=10",
    )
    parser.add_argument(
        "--run-id",
        help="id of the run in the log; a retry under the same id is logged once",
    )
    parser.add_argument("--commit", help="version of the code, kept in the log")


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAM_JOBS)
    parser.add_argument(
        "--input",
        required=True,
        help="watched folder: CSV for 'exports', otherwise Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the job's table and its checkpoint"
    )
    parser.add_argument(
        "--state", help=f"{_STATE_HELP}; not needed for 'adverts' and 'refit'"
    )
    parser.add_argument("--sales", help="for 'sales': watched folder of sale reports")
    parser.add_argument(
        "--training", help="for 'refit': Parquet table of the initial training rows"
    )
    ending = parser.add_mutually_exclusive_group()
    ending.add_argument(
        "--every",
        help="keep polling at this interval, such as '1 minute', instead of catching up",
    )
    ending.add_argument(
        "--snapshot",
        help="new folder to which the result is written as Parquet after catching up",
    )


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
