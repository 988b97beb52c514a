"""Run one job: ``python -m transitloom JOB TABLES [options]``."""

import argparse
import collections.abc
import datetime
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence

from transitloom.jobs import JOBS
from transitloom.session import build_session
from transitloom.workspace import staging_scope


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="transitloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("tables", help="folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_options(parameter),
            )
        subparser.add_argument(
            "--save",
            help="new folder for the returned rows, as Parquet; default: print some",
        )
        subparser.add_argument(
            "--master", help="Spark master URL; default: that of spark-submit, or local"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named on the command line and clean up its staging tables afterwards."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    spark = build_session(options.pop("master"))
    with staging_scope(spark):
        result_df = job(spark, **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(truncate=60)


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` keyword arguments for the parameter's type annotation."""
    if typing.get_origin(parameter.annotation) is collections.abc.Sequence:
        return {"nargs": "+"}
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if value_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            datetime.date.fromisoformat if value_type is datetime.date else value_type
        )
    }
