"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from nextpick.plans import (
    comparisons,
    factor_training,
    ingest,
    movie_features,
    movie_hybrid,
    movie_search,
    movie_taste,
    neighborhoods,
    play_stats,
    stored_factors,
    updates,
)
from nextpick.runtime import STARTUP_SETTINGS
from nextpick.sources.store import publish_table
from nextpick.sources.tables import Locations
from nextpick.streaming import plays, serving

JOB_MODULES = (
    ingest,
    play_stats,
    neighborhoods,
    factor_training,
    stored_factors,
    comparisons,
    movie_features,
    movie_taste,
    movie_hybrid,
    movie_search,
    updates,
    plays,
    serving,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

# Register every public function defined in these modules as a job.
JOBS: Jobs = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("nextpick", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=job)
        _add_common_options(subparser)
        for parameter in _get_job_options(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(
                        subparser, f"{parameter.name}_{field.name}", field.type, default
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", metavar="FOLDER", help="the folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="publish here instead of showing rows"
    )
    for flag, metavar, help_text in [
        ("--parquet", "TABLE=PATH", "read one table from another path"),
        ("--text", "TABLE=PATH", "read one table from delimited files"),
        ("--published", "TABLE=FOLDER", "read one table from another job's output"),
        ("--conf", "KEY=VALUE", "a Spark setting"),
    ]:
        parser.add_argument(
            flag,
            action="append",
            default=[],
            type=_assignment,
            metavar=metavar,
            help=help_text,
        )


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: object, default: object
) -> None:
    if isinstance(arg_type, UnionType):
        arg_type, _ = get_args(arg_type)
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(arg_type) is Literal:
        kwargs = {"choices": get_args(arg_type)}
    elif get_origin(arg_type) is Sequence:
        kwargs = {"nargs": "+", "type": get_args(arg_type)[0]}
    else:
        kwargs = {"type": arg_type, "metavar": arg_type.__name__.upper()}
    help_text = None if default is None else "default: %(default)s"
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _get_option_value(parameter: inspect.Parameter, args: dict[str, object]) -> object:
    if not is_dataclass(parameter.default):
        return args[parameter.name]
    names = (field.name for field in fields(parameter.default))
    return type(parameter.default)(
        **{name: args[f"{parameter.name}_{name}"] for name in names}
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. Jobs that don't publish their own output use the ``result`` table."""
    job = args.function
    overrides = map(dict, (args.parquet, args.text, args.published))
    source = Locations(args.input, *overrides)
    options = {
        option.name: _get_option_value(option, vars(args))
        for option in _get_job_options(job)
    }
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, args.output, **options)
    result_df = job(spark, source, **options)
    return (
        result_df
        if args.output is None
        else publish_table(result_df, args.output, "result")
    )


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("nextpick").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"nextpick {args.job}")
    with builder.config(map=STARTUP_SETTINGS | dict(args.conf)).getOrCreate() as spark:
        result_df = run(spark, args)
        if args.output is None:
            result_df.show(truncate=60)
