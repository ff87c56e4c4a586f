"""Command-line interface. Each job is a subcommand with options derived from its signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from curbside.plans.registry import discover_jobs
from curbside.session import build_session
from curbside.sources.tables import Table

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run a job, show its result and optionally save it. Return 1 if a row matches `--fail-if`."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    options = vars(build_parser(jobs).parse_args(argv))
    job, save_path, num_rows, fail_if = (
        options.pop(name) for name in ("job", "save", "show", "fail_if")
    )
    spark = build_session()
    result_df = job(spark, **options)
    if save_path:
        result_df = Table(spark, save_path).replace(result_df)
    result_df.show(num_rows, truncate=60)
    return int(bool(fail_if) and not result_df.where(fail_if).isEmpty())


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs in `curbside.plans`."""
    parser = argparse.ArgumentParser(prog="curbside", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", help="store the result as a table in this folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument(
            "--fail-if", help="exit with 1 if a row meets this SQL condition"
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        param_type, kwargs = parameter.annotation, {}
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if typing.get_origin(param_type) is Sequence:
            param_type = typing.get_args(param_type)[0]
            kwargs = {"nargs": "*"}
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is inspect.Parameter.empty:
            subparser.add_argument(parameter.name, type=_PARSERS[param_type])
        elif param_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif param_type in _PARSERS:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
            subparser.add_argument(flag, type=_PARSERS[param_type], **kwargs)
