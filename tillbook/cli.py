"""Command-line interface: `python -m tillbook <job> --source <folder> [--target <folder>] ...`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import all_jobs, is_streaming
from tillbook.session import build_session
from tillbook.settings import Settings
from tillbook.sources.tables import Sources
from tillbook.storage.published import PublishedTable
from tillbook.streaming.sinks import Pace


def settings_file(path: str) -> Settings:
    """Load business settings from a JSON file."""
    try:
        return Settings.from_json(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def minutes(text: str) -> timedelta:
    """Parse a whole number of minutes into a timedelta."""
    return timedelta(minutes=int(text))


# Maps the type of a job parameter's default value to its argparse converter and metavar.
_ARGUMENT_PARSERS = {
    Settings: (settings_file, "FILE"),
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (minutes, "MINUTES"),
    int: (int, "N"),
    float: (float, "X"),
    str: (str, "NAME"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Payment and revenue analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, metavar="FOLDER", help="where to read"
        )
        subparser.add_argument(
            "--target",
            required=is_streaming(job),
            metavar="FOLDER",
            help="where to publish",
        )
        if is_streaming(job):
            subparser.add_argument(
                "--interval", help='keep running, with a batch every "1 minute"'
            )
            subparser.add_argument("--files-per-batch", type=int, metavar="N")
        _add_job_options(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result.

    If a target is given and the job writes no output itself, publish the result under its name.
    """
    job = args.job
    source = args.source
    target = args.target
    parameters = inspect.signature(job).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    if is_streaming(job):
        trigger = Pace(args.interval, args.files_per_batch)
        return job(Sources(spark, source), target, trigger, **options).wait()
    if "target_dir" in parameters:
        return job(spark, source, target, **options)
    result = job(spark, source, **options)
    if target:
        return PublishedTable(spark, f"{target}/{job.__name__}").publish(result).read()
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    run(build_session(f"tillbook {args.job.__name__}"), args).show(50, truncate=40)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is False:
            parser.add_argument(flag, action="store_true")
        elif type(default) in _ARGUMENT_PARSERS:
            parse, metavar = _ARGUMENT_PARSERS[type(default)]
            help_text = (
                "business settings as JSON"
                if name == "settings"
                else f"default: {default}"
            )
            parser.add_argument(
                flag, type=parse, default=default, metavar=metavar, help=help_text
            )
