"""Run a report or job on a folder of academic records, or query the records with SQL."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from gradeloom import sql_access
from gradeloom.plans import all_plans
from gradeloom.session import build_session
from gradeloom.sources.records import Records

_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# The Python API has defaults for these for trial runs. Require them so production runs can't silently use a default.
_ALWAYS_REQUIRED = {"out_dir", "run_date", "run_dates"}


def sql(
    spark: SparkSession, data_dir: str, *, statement: str, stored: bool = False
) -> DataFrame:
    """Run a Spark SQL query over the tables, report views and table functions."""
    sql_access.register(Records(spark, data_dir), stored=stored)
    return spark.sql(statement)


def _add_parameter_flag(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI flag for a plan's keyword parameter, skipping types that can't be parsed from a string."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        flag_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        flag_kwargs = {"type": _PARSERS[get_args(param_type)[0]], "nargs": "+"}
    elif param_type in _PARSERS:
        flag_kwargs = {"type": _PARSERS[param_type]}
    else:
        return
    if parameter.name in _ALWAYS_REQUIRED or parameter.default is parameter.empty:
        flag_kwargs["required"] = True
    else:
        flag_kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    subparser.add_argument("--" + parameter.name.replace("_", "-"), **flag_kwargs)


def _add_subcommand(subparsers, name: str, plan: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(plan)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(plan=plan)
    subparser.add_argument("data_dir", help="the folder that holds the records")
    for parameter in inspect.signature(plan).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_parameter_flag(subparser, parameter)
    output_group = subparser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many rows (default: 20)",
    )
    output_group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan, exposing the plan's keyword parameters as flags."""
    parser = argparse.ArgumentParser(prog="gradeloom", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, plan in (all_plans() | {"sql": sql}).items():
        _add_subcommand(subparsers, name, plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    plan = options.pop("plan")
    num_rows = options.pop("show")
    output_path = options.pop("save")
    result = plan(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
