"""Command-line interface with one subcommand per job. Each job parameter becomes an option."""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tallybridge.errors import ConfigurationError
from tallybridge.jobs import JOBS
from tallybridge.session import build_session
from tallybridge.sources.tables import DataFolders
from tallybridge.storage.folders import staging


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., DataFrame]] = JOBS
) -> int:
    """Run one job, then save its result or show the first rows. Return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, result_dir, result_format = map(
        options.pop, ("job", "master", "result_dir", "result_format")
    )
    with staging():
        try:
            result_df = job(build_session(master), **options)
        except ConfigurationError as error:
            print(f"tallybridge: {error}", file=sys.stderr)
            return 2
        if result_dir:
            result_df.write.save(result_dir, result_format)
        else:
            result_df.show(truncate=40)
    return 0


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the `job`, its arguments, and the options common to all jobs."""
    parser = argparse.ArgumentParser(
        prog="tallybridge", description="Run one of the data-exchange jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_command(subparsers, job)
    return parser


def _add_command(subparsers: Any, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        if parameter.name == "run_time":
            default = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=default,
            help=None if default in (None, (), "") else f"default: {default}",
            **(
                {"nargs": "+", "action": _Folders}
                if parameter.name == "data_dir"
                else _get_argument_options(parameter.annotation)
            ),
        )
    subparser.add_argument(
        "--result-dir",
        help="write the result to this new folder instead of showing its first rows",
    )
    subparser.add_argument(
        "--result-format", choices=("parquet", "json"), default="parquet"
    )
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a parameter with the given type annotation."""
    if isinstance(annotation, UnionType):
        annotation = next(
            member_type
            for member_type in get_args(annotation)
            if member_type is not NoneType
        )
    origin = get_origin(annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Literal:
        return {"choices": get_args(annotation)}
    if origin is Sequence:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    if origin is Mapping or dataclasses.is_dataclass(annotation):
        return {"nargs": "+", "action": _Assignments, "metavar": "NAME=VALUE"}
    return {
        "type": {datetime: utc_time, date: date.fromisoformat, timedelta: seconds}.get(
            annotation, annotation
        )
    }


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


class _Folders(argparse.Action):
    """Collect one or more data directories into a `DataFolders`."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, DataFolders(*values))


class _Assignments(argparse.Action):
    """Apply NAME=VALUE overrides to an option's default, which is a mapping or a dataclass."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        current = getattr(namespace, self.dest) or {}
        try:
            overrides = dict(value.split("=", 1) for value in values)
            updated = (
                {**current, **overrides}
                if isinstance(current, Mapping)
                else dataclasses.replace(current, **overrides)
            )
        except (TypeError, ValueError):
            raise argparse.ArgumentError(
                self, f"expected NAME=VALUE with known names, not {values}"
            ) from None
        setattr(namespace, self.dest, updated)
