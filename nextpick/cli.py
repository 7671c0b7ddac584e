"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from nextpick.plans import (
    articles,
    audits,
    chains,
    comparisons,
    datasets,
    estimates,
    examples,
    film_history,
    films,
    merges,
    predictions,
    training,
)
from nextpick.runtime import build_session, log
from nextpick.streaming import jobs as streams

JOB_MODULES = (
    datasets,
    examples,
    audits,
    training,
    chains,
    predictions,
    comparisons,
    films,
    articles,
    estimates,
    merges,
    film_history,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="nextpick", description="Runs one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, *_ = typing.get_args(type_hints[parameter.name]) or [
                type_hints[parameter.name]
            ]
            arg_options = (
                {"action": "store_true"} if arg_type is bool else {"type": arg_type}
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
    return parser


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, and show or write its result."""
    options = vars(build_parser(modules).parse_args(arguments))
    job = discover_jobs(modules)[options.pop("job")]
    master = options.pop("master")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)
