"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming
from tallyhouse.plans.common import UserIds
from tallyhouse.plans.users.devices import DateRange
from tallyhouse.session import build_session, temporary_stages

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def date_range(text: str) -> DateRange:
    """Parse a ``FIRST..LAST`` date range. Either bound may be omitted."""
    start, end = (date.fromisoformat(day) if day else None for day in text.split(".."))
    return start, end


def _argument_options(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if param_type == UserIds | None:
        return {"type": int, "nargs": "+", "metavar": "ID"}
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    options_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Sequence[DateRange]: {
            "type": date_range,
            "nargs": "+",
            "metavar": "FIRST..LAST",
        },
    }
    options = options_by_type.get(param_type, {"type": param_type})
    if parameter.default is parameter.empty:
        return options | {"required": True}
    help_text = (
        None
        if isinstance(parameter.default, (NoneType, tuple))
        else f"default: {parameter.default}"
    )
    return options | {"default": parameter.default, "help": help_text}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a warehouse job or report."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argument_options(parameter)
            )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, a few rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session()
    with temporary_stages(spark):
        result = job(spark, **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=60)
