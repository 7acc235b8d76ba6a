"""Command-line interface. See ``python -m cotejo --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cotejo import jobs, learning, plans, streaming
from cotejo import vocabulary as words
from cotejo.errors import InputError
from cotejo.jobs.backlog import Backlog
from cotejo.jobs.validation import (
    Validation,
    validate_against_gold,
    validate_against_silver,
)
from cotejo.layout import Layout
from cotejo.session import build_session
from cotejo.sources.lakehouse import Lakehouse
from cotejo.storage import scratch_scope

log = logging.getLogger(__name__)

EXIT_FAILED_RUNS = 1
EXIT_BAD_INPUT = 2
_MAX_DISPLAY_ROWS = 50
# Job parameters that set an output path. Without one, jobs write to scratch space, which is deleted after the run.
_PATH_OPTIONS = frozenset(
    {"folder", "output", "path", "verdicts_path", "working_folder"}
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``(spark, source)``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (jobs, plans, streaming, learning)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _describe(query: Callable[..., DataFrame]) -> str:
    options = list(inspect.signature(query).parameters)[2:]
    return f"{query.__name__}({', '.join(options)})\n    {inspect.getdoc(query).splitlines()[0]}"


def _option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--layout", help="TOML file that names the tables (default: the annual returns)"
    )
    input_args.add_argument(
        "--tables", help="folder of Parquet tables (default: the catalog)"
    )
    output_args = argparse.ArgumentParser(add_help=False, parents=[input_args])
    output_args.add_argument(
        "--output", required=True, help="folder for the results; what it holds is kept"
    )
    validation_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    validation_args.add_argument(
        "--execution", help="the execution to validate (default: all)"
    )

    parser = argparse.ArgumentParser(
        prog="cotejo", description="Reconcile JSON documents with gold and silver."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "gold", parents=[validation_args], help="validate the documents against gold"
    )
    silver = commands.add_parser(
        "silver",
        parents=[validation_args],
        help="validate documents and gold against silver",
    )
    silver.add_argument(
        "--csv", action="store_true", help="save the reports as CSV files too"
    )
    backlog = commands.add_parser(
        "backlog",
        parents=[output_args],
        help="validate the executions not yet on record",
    )
    backlog.add_argument(
        "--group-size",
        type=int,
        default=100,
        help="executions per pass (default: %(default)s)",
    )
    query = commands.add_parser(
        "query", parents=[input_args], help="run any query or job by name"
    )
    query.add_argument(
        "name",
        choices=available_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    query.add_argument(
        "--output",
        help="new Parquet table for the result (default: show its first rows)",
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    commands.add_parser("list", help="list the queries and jobs with their parameters")
    return parser


def _report_runs(runs: DataFrame) -> int:
    runs.orderBy(runs["status"].desc(), "id_ejecucion").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return (
        0
        if runs.filter(runs["status"] == words.RUN_FAILED).isEmpty()
        else EXIT_FAILED_RUNS
    )


def _report_validation(validation: Validation) -> int:
    log.info(
        "saved %d reports; side outputs are in %s",
        len(validation.report_files),
        validation.side_output_folder,
    )
    validation.side_outputs["totals"].orderBy("id_ejecucion", "layer").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return _report_runs(validation.side_outputs["runs"])


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    layout = Layout.from_toml(args.layout) if args.layout else Layout()
    lake = Lakehouse(spark, replace(layout, folder=args.tables or layout.folder))
    if args.command == "gold":
        return _report_validation(
            validate_against_gold(lake, args.output, args.execution)
        )
    if args.command == "silver":
        return _report_validation(
            validate_against_silver(lake, args.output, args.execution, args.csv)
        )
    if args.command == "backlog":
        backlog = Backlog(lake, args.output)
        backlog.work_off(args.group_size)
        return _report_runs(backlog.summary())
    query = available_queries()[args.name]
    options = dict(args.set)
    for missing_option in _PATH_OPTIONS.intersection(
        inspect.signature(query).parameters
    ).difference(options):
        raise InputError(
            f"{args.name} stores its results, so it needs --set {missing_option}=<folder>"
        )
    result = query(spark, lake.layout, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if any execution failed and 2 if the input is invalid."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(map(_describe, available_queries().values()))))
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cotejo").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope():
            return _run(spark, args)
    except InputError as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
