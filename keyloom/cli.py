"""The command line: list the jobs and reports, launch a job, or show a report."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from typing import Any, get_args

from pyspark.sql import DataFrame

from keyloom import jobs
from keyloom.errors import KeyloomError
from keyloom.session import build_session
from keyloom.workspace import Workspace


def _discover_job_functions() -> dict[str, Callable]:
    module_infos = pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_entry_points() -> dict[str, Callable]:
    """Return the entry points that run a job in a workspace, keyed by name."""
    return {
        name: job
        for name, job in _discover_job_functions().items()
        if getattr(job, "is_entry_point", False)
    }


def reports() -> dict[str, Callable]:
    """Return the report functions, which take ``(spark, data_dir)``, keyed by name."""
    funcs = _discover_job_functions().items()
    return {
        name: report
        for name, report in funcs
        if list(inspect.signature(report).parameters)[:1] == ["spark"]
    }


def _job(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name) if ":" in name else get_entry_points()[name]
    except (ImportError, AttributeError, KeyError) as error:
        raise argparse.ArgumentTypeError(f"no such job: {error}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs and reports")
    run_parser = subparsers.add_parser("run", help="launch a job and keep its outputs")
    run_parser.add_argument(
        "job", type=_job, help="a listed job, or module:function for one of your own"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder for the outputs of all environments"
    )
    run_parser.add_argument(
        "--env", default="local", help="environment (default: local)"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option, as text or JSON",
    )
    report_parser = subparsers.add_parser("report", help="compute a report")
    report_parser.add_argument("name", choices=reports(), metavar="REPORT")
    report_parser.add_argument(
        "--to", help="new folder to write the whole result to, as Parquet"
    )
    for subparser in (run_parser, report_parser):
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
    return parser


def _parse_options(job: Callable, settings: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` settings. String options skip JSON parsing, so a key such as ``1`` stays a string."""
    signature = inspect.signature(job, eval_str=True)
    options = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        annotation = (
            signature.parameters[name].annotation
            if name in signature.parameters
            else None
        )
        is_string = annotation in (str, str | None) or value in get_args(annotation)
        options[name] = value if is_string else json.loads(value)
    signature.bind(None, **options)
    return options


def _print_jobs_and_reports() -> None:
    for title, functions in (("Jobs", get_entry_points()), ("Reports", reports())):
        print(f"{title}:")
        for name, function in sorted(functions.items()):
            options = (
                list(inspect.signature(function).parameters)[1:]
                if title == "Jobs"
                else []
            )
            print(" ", name, *(f"[{option}]" for option in options))
            print("     ", inspect.getdoc(function).splitlines()[0].replace("``", ""))


def _launch(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    try:
        options = _parse_options(args.job, args.set)
    except (TypeError, json.JSONDecodeError) as error:
        parser.error(f"options of {args.job.__name__}: {error}")
    result = args.job(
        Workspace(build_session(args.master), args.data, args.output, args.env),
        **options,
    )
    if isinstance(result, DataFrame):
        result.show()


def _run_report(args: argparse.Namespace) -> None:
    result = reports()[args.name](build_session(args.master), args.data)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("keyloom").setLevel(logging.INFO)
    try:
        match args.command:
            case "list":
                _print_jobs_and_reports()
            case "run":
                _launch(parser, args)
            case "report":
                _run_report(args)
    except KeyloomError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
