"""The ``shelfrank`` CLI. Each job's options are generated from its keyword-only parameters."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from pathlib import Path
from types import ModuleType
from typing import get_origin

from shelfrank.jobs import (
    database,
    events,
    models,
    preferences,
    purchases,
    ratings,
    streams,
    upkeep,
)
from shelfrank.plans import clicks, evaluation, serving, training
from shelfrank.plans import jobs as job_queries
from shelfrank.plans import preferences as preference_queries
from shelfrank.plans import purchases as purchase_queries
from shelfrank.plans import upkeep as upkeep_queries
from shelfrank.session import build_session


def _find_functions_by_signature(
    arg_names: list[str], *modules: ModuleType
) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == arg_names
    }


JOBS = _find_functions_by_signature(
    ["spark", "source", "output"],
    *(database, purchases, events, preferences, ratings, models, upkeep, streams),
)
QUERIES = _find_functions_by_signature(
    ["spark", "data_dir"],
    *(purchase_queries, clicks, preference_queries, serving, evaluation),
    *(training, upkeep_queries, job_queries),
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    try:
        _run_command(parser.parse_args(argv))
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"shelfrank: {error}\n")


def _run_command(args: argparse.Namespace) -> None:
    spark = build_session(f"shelfrank {args.command}")
    if args.command != "query":
        job = JOBS[args.command.replace("-", "_")]
        job(spark, args.source, args.output, **get_job_options(job, args))
        print(f"wrote {args.output}")
    elif args.output:
        QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)
        print(f"wrote {args.output}")
    else:
        QUERIES[args.name](spark, args.data_dir).show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfrank", description="Product recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        job_parser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=description
        )
        job_parser.add_argument("source", help="the input")
        job_parser.add_argument("output", help="the folder to write to")
        for param in _get_keyword_only_params(job):
            _add_option(job_parser, param)

    query_parser = subparsers.add_parser(
        "query", help="Show or store the result of a named query."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "data_dir", help="the folder of the shop's Parquet tables"
    )
    query_parser.add_argument("--output", help="a new folder for the whole result")
    return parser


def get_job_options(job: Callable, args: argparse.Namespace) -> dict:
    """Build the job's keyword arguments, reassembling dataclass arguments from their per-field CLI options."""
    arg_values = vars(args)
    return {
        param.name: (
            replace(
                param.default,
                **{f.name: arg_values[f.name] for f in fields(param.default)},
            )
            if is_dataclass(param.default)
            else arg_values[param.name]
        )
        for param in _get_keyword_only_params(job)
    }


def _get_keyword_only_params(job: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    if is_dataclass(param.default):
        for field in fields(param.default):
            _add_optional(parser, field.name, getattr(param.default, field.name))
    elif get_origin(param.annotation) is Mapping:
        # Read mappings from a file to keep passwords out of the process list and shell history.
        json_file_kwargs = {
            "type": lambda path: json.loads(Path(path).read_text()),
            "metavar": "JSON_FILE",
        }
        parser.add_argument(_to_flag(param.name), required=True, **json_file_kwargs)
    elif param.default is param.empty:
        parser.add_argument(_to_flag(param.name), required=True, type=param.annotation)
    else:
        _add_optional(parser, param.name, param.default)


def _add_optional(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": type(default)}
    parser.add_argument(
        _to_flag(name), default=default, help=f"default: {default!r}", **kwargs
    )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
