"""The command line: run a quality profile, or one of the ready-made queries."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mediatally import queries
from mediatally.plans.profiles import load_profile
from mediatally.plans.qa import run_qa
from mediatally.session import build_session


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith(("_sql", ".agency"))
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid input exits with an error message instead of a stack trace."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mediatally").setLevel(logging.INFO)
    try:
        options.run(options)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(2, f"mediatally: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mediatally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")

    qa = subparsers.add_parser("qa", help="write the quality report of a profile")
    qa.add_argument("profile", help="a TOML file")
    qa.add_argument(
        "--output", required=True, help="the folder below which the report is written"
    )
    qa.add_argument(
        "--run-date",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="by default today",
    )
    qa.set_defaults(run=_run_qa)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument("name")
    query.add_argument(
        "--tables", required=True, help="a folder with one <table>.parquet per table"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _run_qa(options: argparse.Namespace) -> None:
    profile = load_profile(options.profile)
    print(run_qa(build_session(), profile, options.run_date, options.output).path)


def _run_query(options: argparse.Namespace) -> None:
    if (query := get_builtin_queries().get(options.name)) is None:
        raise ValueError(
            f"there is no query {options.name!r}; 'mediatally list' shows them all"
        )
    result_df = query(build_session(), options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_builtin_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
