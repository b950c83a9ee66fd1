"""Command-line interface: ``tallymill job|report|stream|table ...``.

Each command's arguments are derived from its function's signature, so the two stay in sync. The exit status is
0 on success, 1 on a runtime failure and 2 on a usage error.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from typing import Any, Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallymill import catalog
from tallymill.errors import JobError
from tallymill.session import build_session
from tallymill.sources.publish import publish_table, require_output_absent
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming.runner import read_stream

logger = logging.getLogger("tallymill")

# Inputs that streaming queries read as static DataFrames rather than as streams.
_STATIC_INPUTS = ("movies", "department_lines")
_MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    runner = arguments.pop("run")
    function = arguments.pop("function")
    try:
        runner(build_session(f"tallymill {function.__name__}"), function, arguments)
    except (JobError, PySparkException, Py4JJavaError) as error:
        logger.error("%s failed: %s", function.__name__, error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Analytics over line files, on Apache Spark."
    )
    groups = parser.add_subparsers(required=True, metavar="KIND")

    def add_group(
        name: str, summary: str, functions: Sequence[Callable], runner: Callable
    ):
        subparsers = groups.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        return {
            function: _add_command(subparsers, function, runner)
            for function in functions
        }

    add_group(
        "job", "process files into files or stored tables", catalog.JOBS, _run_job
    )
    for report, command in add_group(
        "report", "compute a report from tables", catalog.REPORTS, _run_report
    ).items():
        if not _has_output_param(report):
            command.add_argument(
                "--output",
                help="new folder for the report as Parquet (default: show its start)",
            )
    for command in add_group(
        "stream", "keep tables current as files arrive", catalog.STREAMS, _run_stream
    ).values():
        command.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        command.add_argument(
            "--raw",
            action="store_true",
            help="lines arrive as text files, not as Parquet",
        )
    add_group("table", "look at a stored table", (show, history, unused), _run_plain)
    return parser


def show(spark: SparkSession, table: str, rows: int = _MAX_DISPLAY_ROWS) -> None:
    """Print a preview of a stored table's current rows."""
    StoredTable(spark, table).read().show(rows, truncate=False)


def history(spark: SparkSession, table: str) -> None:
    """Print one JSON line per commit, with the files or batch it applied and the lines it quarantined."""
    for entry in StoredTable(spark, table).history():
        print(
            json.dumps(
                {
                    key: getattr(entry, key)
                    for key in ("version", "change", "notes", "rejected")
                }
            )
        )


def unused(spark: SparkSession, table: str) -> None:
    """Print the table's unreferenced directories, which are safe to delete while no job is running on it."""
    for path in StoredTable(spark, table).unused_paths():
        print(path)


def _add_command(
    subparsers, function: Callable, runner: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        function.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
    )
    command.set_defaults(function=function, run=runner)
    hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        hint = hints[name]
        default = parameter.default
        option = "--" + name.replace("_", "-")
        nargs = "+" if typing.get_origin(hint) is Sequence else None
        choices = typing.get_args(hint) if typing.get_origin(hint) is Literal else None
        if hint is SparkSession:
            continue
        if default is parameter.empty:
            command.add_argument(name, nargs=nargs, choices=choices)
        elif hint is bool:
            command.add_argument(option, action="store_true")
        else:
            sample_value = default[0] if nargs else default
            command.add_argument(
                option,
                default=default,
                nargs=nargs,
                type=str if sample_value is None else type(sample_value),
                choices=choices,
                help=None if default is None else "default: %(default)r",
            )
    return command


def _has_output_param(report: Callable) -> bool:
    return "output" in inspect.signature(report).parameters


def _run_plain(
    spark: SparkSession, function: Callable, arguments: dict[str, Any]
) -> None:
    function(spark, **arguments)


def _run_job(spark: SparkSession, job: Callable, arguments: dict[str, Any]) -> None:
    print(json.dumps(job(spark, **arguments).counters))


def _run_report(
    spark: SparkSession, report: Callable, arguments: dict[str, Any]
) -> None:
    output = arguments.pop("output")
    if output is None:
        report(spark, **arguments).show(_MAX_DISPLAY_ROWS, truncate=False)
        return
    require_output_absent(spark, output)
    if _has_output_param(report):
        report(spark, **arguments, output=output)
    else:
        publish_table(report(spark, **arguments), output)


def _run_stream(
    spark: SparkSession, stream: Callable, arguments: dict[str, Any]
) -> None:
    files_per_batch = arguments.pop("files_per_batch")
    raw = arguments.pop("raw")
    for table in arguments.keys() & SCHEMAS.keys():
        if table in _STATIC_INPUTS:
            arguments[table] = spark.read.schema(SCHEMAS[table]).parquet(
                arguments[table]
            )
        else:
            arguments[table] = read_stream(
                spark, arguments[table], table, files_per_batch, raw
            )
    stream(**arguments).awaitTermination()
