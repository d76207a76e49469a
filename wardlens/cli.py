"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from wardlens import plans
from wardlens.errors import WardlensError
from wardlens.session import start_session

Job = Callable[..., DataFrame]

# Exit with a non-zero status by default so that schedulers detect a failed quality gate.
_COMMAND_DEFAULTS = {"gated-refresh": {"fail_on_error": True}}


def find_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Return the jobs in `modules` (default: all of `wardlens.plans`), keyed by command name."""
    modules = modules or [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    """Check for a DataFrame return type and no positional parameters but spark, source, output."""
    signature = inspect.signature(function)
    positional = {
        p.name for p in signature.parameters.values() if p.kind != p.KEYWORD_ONLY
    }
    return signature.return_annotation is DataFrame and positional <= {
        "spark",
        "source",
        "output",
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Claims analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.set_defaults(job=job, **_COMMAND_DEFAULTS.get(name, {}))
        command.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet table"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "source":
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            flag, metavar="FOLDER", help="folder with NAME.parquet or NAME.csv"
        )
        source_group.add_argument(
            "--table",
            nargs=2,
            action="append",
            metavar=("NAME", "PATH"),
            help="one table's path",
        )
    elif parameter.annotation is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        command.add_argument(flag, required=True)
    else:
        arg_type = {int: int, int | None: int, float: float}.get(
            parameter.annotation, str
        )
        help_text = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        command.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> int:
    """Run one job. Return 0 on success or 1 on a `WardlensError`, such as a failed quality gate."""
    options = vars(build_parser(modules).parse_args(argv))
    job, save_path, show_rows, master = (
        options.pop(name) for name in ("job", "save", "show", "master")
    )
    if tables := options.pop("table", None):
        options["source"] = dict(tables)
    spark = start_session(master)
    try:
        result_df = job(spark, **options)
    except WardlensError as error:
        print(f"wardlens: {error}", file=sys.stderr)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if show_rows:
        result_df.show(show_rows, truncate=40)
    return 0
