"""Command-line interface with one subcommand per job and options derived from its parameters."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from decimal import Decimal
from inspect import getdoc, signature
from typing import get_args, get_type_hints

from prorrata.plans.catalog import JOBS
from prorrata.session import build_session

# Keyword arguments passed to `add_argument` for each supported parameter type.
ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat},
    bool: {"action": BooleanOptionalAction},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job and print its result or save it as Parquet."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("prorrata").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    job = jobs[args.job]
    result = job(spark, args.data_dir, **_build_kwargs(job, args))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = ArgumentParser(
        prog="prorrata", description="Accounts of co-owned buildings on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(job), description=getdoc(job)
        )
        subparser.add_argument("data_dir", help="folder that holds the tables")
        _add_options(subparser, job)
        common = subparser.add_argument_group("for every job")
        common.add_argument(
            "--save", metavar="FOLDER", help="write the result as new Parquet"
        )
        common.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        common.add_argument(
            "--master", help="Spark master, if not started by spark-submit"
        )
        common.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    return parser


def _add_options(
    parser: ArgumentParser, target: Callable, defaults: object = None
) -> None:
    for name, param_type, declared_default in _iter_cli_parameters(target):
        default = getattr(defaults, name) if defaults else declared_default
        if is_dataclass(param_type):
            _add_options(parser, param_type, default)
        else:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=default,
                help=f"default: {default}",
                **ARGPARSE_KWARGS_BY_TYPE[param_type],
            )


def _build_kwargs(target: Callable, args: Namespace) -> dict[str, object]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, args))
            if is_dataclass(param_type)
            else getattr(args, name)
        )
        for name, param_type, _ in _iter_cli_parameters(target)
    }


def _iter_cli_parameters(target: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each parameter that can be set through CLI options."""
    hints = get_type_hints(target)
    for name, parameter in signature(target).parameters.items():
        type_args = get_args(hints[name])
        param_type = type_args[0] if type(None) in type_args else hints[name]
        if name != "data_dir" and (
            param_type in ARGPARSE_KWARGS_BY_TYPE or is_dataclass(param_type)
        ):
            yield name, param_type, parameter.default
