"""Command-line interface: ``python -m almoner <job> --source <tables> [--output <folder>]``.

Each job parameter, and each field of its config dataclasses, is exposed as an option of the same name.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from almoner.errors import InputError
from almoner.plans import (
    backtest,
    estimates,
    evaluation,
    features,
    history,
    intake,
    letters,
    mailing,
    sampling,
    targeting,
    training,
    upkeep,
)
from almoner.runtime.session import build_session
from almoner.sources.database import Database
from almoner.sources.outputs import EXPORT_FORMATS, export_table
from almoner.sources.tables import Catalog, Source
from almoner.streaming import contacts, payments, responses

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    targeting,
    features,
    intake,
    history,
    sampling,
    training,
    backtest,
    evaluation,
    mailing,
    letters,
    estimates,
    upkeep,
    payments,
    contacts,
    responses,
)
PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}

# Database credentials are read from the environment so they never appear on the command line.
CREDENTIAL_ENV_VARS = {"user": "ALMONER_DB_USER", "password": "ALMONER_DB_PASSWORD"}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name: the public functions in ``modules`` whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the requested job from ``modules`` and return the exit code."""
    jobs = discover_jobs(modules)
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = jobs[args.job]
    job_kwargs = {
        param.name: _resolve_parameter_value(param, args)
        for param in _get_config_parameters(job)
    }
    job_writes_output = "output" in inspect.signature(job).parameters
    if job_writes_output:
        job_kwargs["output"] = args.output
    try:
        result = job(
            build_session(args.local_cores), _resolve_source(args), **job_kwargs
        )
    except InputError as error:
        log.error("%s", error)
        return 1
    if args.output and (args.export or not job_writes_output):
        export_table(
            result, args.output, f"{args.job}_result", args.export or "parquet"
        )
    else:
        result.show()
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="almoner", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        _add_common_arguments(subparser)
        for param in _get_config_parameters(job):
            _add_parameter_arguments(subparser, param)
    return parser


def _add_common_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--source",
        required=True,
        help="a folder of <table>.parquet, catalog:<namespace> or a jdbc: address",
    )
    add(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "ACTUAL"),
        help="a table's name there",
    )
    add(
        "--output",
        help="folder for the job's tables; without it the first rows are shown",
    )
    add(
        "--export",
        choices=EXPORT_FORMATS,
        help="also write the job's result to the output folder in this format",
    )
    add("--local-cores", type=int, help="run on this machine with that many cores")


def _get_config_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return the configurable parameters of a job, or of a config dataclass such as ``Appeal``."""
    params = inspect.signature(target).parameters.values()
    return [
        param for param in params if param.name not in ("spark", "source", "output")
    ]


def _add_parameter_arguments(parser, param: inspect.Parameter) -> None:
    """Add a single option for a plain parameter, or an argument group for a config dataclass."""
    param_type = param.annotation
    if is_dataclass(param_type):
        group = parser.add_argument_group(param.name, inspect.getdoc(param_type))
        for field in _get_config_parameters(param_type):
            _add_parameter_arguments(group, field)
        return
    required = param.default is param.empty
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        type=PARSERS[(get_args(param_type) or [param_type])[0]],
        nargs="+" if get_origin(param_type) in (tuple, Sequence) else None,
        required=required,
        default=param.default,
        help=None if required else "default: %(default)s",
    )


def _resolve_parameter_value(
    param: inspect.Parameter, args: argparse.Namespace
) -> object:
    if is_dataclass(param.annotation):
        return param.annotation(
            **{
                field.name: _resolve_parameter_value(field, args)
                for field in _get_config_parameters(param.annotation)
            }
        )
    value = getattr(args, param.name)
    return tuple(value) if isinstance(value, list) else value


def _resolve_source(args: argparse.Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        credentials = {
            option: os.environ[env_var]
            for option, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return Database(args.source, credentials, dict(args.table))
    if args.source.startswith("catalog:"):
        return Catalog(args.source.removeprefix("catalog:"), dict(args.table))
    return args.source
