"""Jobs that load, validate and export data between files and tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import SparkSession

from tallymill.functions.columns import ColumnNames
from tallymill.jobs.result import JobResult
from tallymill.operators.aggregates import count_by_key, sum_by_key
from tallymill.sources.formats import (
    DEPARTMENTS,
    EMPLOYEES,
    MOVIES,
    RATINGS,
    REJECT,
    WORD_COUNTS,
    RecordFormat,
)
from tallymill.sources.publish import publish_table
from tallymill.sources.sinks import sink_key_value
from tallymill.sources.storage import Storage, escape_glob, require_unique_file_names
from tallymill.sources.stored import StoredTable
from tallymill.sources.text import (
    build_file_manifest,
    build_folder_inventory,
    scan_lines,
    scan_lines_with_offsets,
    scan_numbered_lines,
)

_FORMATS = {
    fmt.name: fmt for fmt in (WORD_COUNTS, EMPLOYEES, DEPARTMENTS, MOVIES, RATINGS)
}


def check_files(
    spark: SparkSession,
    kind: Literal["counts", "employees", "departments", "movies", "ratings"],
    source: ColumnNames,
    output: str,
) -> JobResult:
    """Validate input files before loading and write a report of line counts by file and status.

    The counters hold the totals across all files by status: 'ok', 'blank', 'header', 'bad_shape' or 'bad_value'.
    """
    lines = scan_lines(spark, source).withColumn("status", _FORMATS[kind].status())
    report = publish_table(
        count_by_key(lines, ["file_name", "status"], "n_lines"), output
    )
    return JobResult(report, dict(sum_by_key(report, "status", "n_lines").collect()))


def tabulate_lines(spark: SparkSession, source: ColumnNames, output: str) -> JobResult:
    """Convert raw files to a Parquet table of numbered lines, the input format for reports."""
    require_unique_file_names(Storage(spark).input_files(source))
    return JobResult(
        publish_table(
            scan_numbered_lines(spark, source).withColumnRenamed("line_pos", "line_no"),
            output,
        )
    )


def ingest_files(spark: SparkSession, source: ColumnNames, table: str) -> JobResult:
    """Load raw text files into a stored table, one row per line, overwriting existing rows."""
    stored_table = StoredTable(spark, table)
    with stored_table.changing() as txn:
        txn.replace(scan_lines(spark, source))
    return JobResult(stored_table.read())


def load_exported_text(spark: SparkSession, folder: str, table: str) -> JobResult:
    """Load text exported by other systems into a stored table, with each line's path, number and byte offset.

    Supports subfolders, compressed or empty files, byte-order marks and any line ending.
    Existing rows are overwritten.
    """
    stored_table = StoredTable(spark, table)
    with stored_table.changing() as txn:
        lines = scan_lines_with_offsets(spark, escape_glob(folder), root=folder)
        txn.replace(lines.withColumnRenamed("file_name", "path"))
    return JobResult(stored_table.read())


def load_movies(
    spark: SparkSession, source: ColumnNames, table: str, strict: bool = False
) -> JobResult:
    """Load quoted movie CSV files into a stored table, overwriting existing rows."""
    return load_records(spark, source, table, MOVIES, strict)


def load_ratings(
    spark: SparkSession, source: ColumnNames, table: str, strict: bool = False
) -> JobResult:
    """Load rating CSV files into a typed stored table, overwriting existing rows."""
    return load_records(spark, source, table, RATINGS, strict)


def load_employees(
    spark: SparkSession, source: ColumnNames, table: str, strict: bool = False
) -> JobResult:
    """Load employee files into a stored table, overwriting existing rows. Invalid dates become null."""
    return load_records(spark, source, table, EMPLOYEES, strict)


def load_records(
    spark: SparkSession,
    source: ColumnNames,
    table: str,
    record_format: RecordFormat,
    strict: bool = False,
) -> JobResult:
    """Load files in the given record format. Readers see the previous version until the load commits."""
    stored_table = StoredTable(spark, table)
    with stored_table.changing(strict) as txn:
        parsed = txn.quarantine.parse(scan_lines(spark, source), record_format)
        txn.load(parsed.select(*record_format.columns, REJECT), record_format.name)
    return JobResult(stored_table.read(), txn.quarantine.counters)


def list_files(spark: SparkSession, folders: Sequence[str], output: str) -> JobResult:
    """Write a Parquet manifest of the files in ``folders``, with their sizes and line counts."""
    return JobResult(publish_table(build_file_manifest(spark, folders), output))


def take_inventory(spark: SparkSession, root: str, output: str) -> JobResult:
    """Write a Parquet inventory of all files and folders under ``root`` to help detect empty or failed deliveries."""
    return JobResult(publish_table(build_folder_inventory(spark, root), output))


def export_table(
    spark: SparkSession,
    table: str,
    output: str,
    sep: str = "\t",
    many_files: bool = False,
) -> JobResult:
    """Export a stored table or Parquet dataset as delimited text, sorted by all columns from left to right."""
    stored_table = StoredTable(spark, table)
    df = stored_table.read() if stored_table.latest() else spark.read.parquet(table)
    sink_key_value(
        df, output, df.columns, sep, single_file=not many_files, order_by=df.columns
    )
    return JobResult(scan_lines(spark, output))
