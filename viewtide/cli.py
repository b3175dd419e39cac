"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from viewtide.functions.times import as_instant
from viewtide.jobs import JOBS
from viewtide.maintenance import compact_table, show_table
from viewtide.session import build_session

COMMANDS = {**JOBS, "show_table": show_table, "compact_table": compact_table}

OPTION_HELP = {
    "out_dir": "where tables and progress are kept; default: a new folder on shared storage",
    "brokers": "Kafka's bootstrap servers; default: a log of Parquet files",
    "every": "keep running, with a batch this often, as in '1 minute'",
    "start": "where in the topic to begin: earliest (default), latest or an ISO 8601 time",
    "lateness": "how long to wait for late rows; default: %(default)s",
    "now": "an ISO 8601 time; default: the current time",
}


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="viewtide", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input datasets"
        )
        _add_job_options(subparser, job)
        _add_output_options(subparser)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Parse the command-line arguments and run the selected job from ``jobs``."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("viewtide").setLevel(logging.INFO)
    job = jobs[args.job]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_options(job)
    }
    try:
        result = job(build_session(), args.data_dir, **options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"viewtide {args.job}: {error}") from error
    if args.save:
        writer = result.write.format(args.format).mode(
            "append" if args.append else "error"
        )
        writer.options(**dict(pair.split("=", 1) for pair in args.option)).save(
            args.save
        )
    elif args.show:
        result.show(args.show, truncate=40 if len(result.columns) > 1 else False)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    _spark, _data_dir, *options = inspect.signature(job).parameters.values()
    return options


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    output = parser.add_argument_group("what to do with the result")
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print this many rows"
    )
    output.add_argument("--save", metavar="PATH", help="write it there instead")
    output.add_argument(
        "--format", default="parquet", help="a file format or Spark connector"
    )
    output.add_argument("--append", action="store_true", help="allow PATH to exist")
    output.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of the format",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_options(job):
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
            continue
        param_type = parameter.annotation
        help_text = OPTION_HELP.get(parameter.name, "default: %(default)s")
        kwargs = {"default": parameter.default, "help": help_text}
        if parameter.name == "now":
            kwargs |= {"default": datetime.now(timezone.utc), "type": as_instant}
        if typing.get_origin(param_type) is Sequence:
            (param_type,) = typing.get_args(param_type)
            kwargs["nargs"] = "*"
        if param_type is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        elif param_type in (int, float):
            kwargs["type"] = param_type
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
