"""Exactly-once file ingestion into stored tables.

A file is identified by its name within its dataset. Names and content digests are committed in the same log entry
as the rows, so a redelivered file is skipped regardless of its directory, and different content under a known name
is rejected. ``<table>/delivered`` maps each name to its log entry, so ingestion never scans the whole log.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallymill.errors import BadInput, OutputExists
from tallymill.functions.columns import ColumnNames
from tallymill.jobs.result import JobResult
from tallymill.sources.positions import compute_content_digests
from tallymill.sources.storage import FileEntry, escape_glob, require_unique_file_names
from tallymill.sources.stored import TableTransaction, StoredTable
from tallymill.sources.text import scan_lines


def initialize_table(df: DataFrame, table: str, keys: Sequence[str]) -> JobResult:
    """Write a table's initial rows. Raise ``OutputExists`` if it is already initialized."""
    target = StoredTable(df.sparkSession, table)
    with target.changing() as txn:
        if txn.stored is not None:
            raise OutputExists(f"The table at {table} has already begun")
        txn.replace(df, keys)
    return JobResult(target.read())


def ingest_new_files(
    spark: SparkSession,
    paths: ColumnNames,
    table: str,
    dataset: str,
    merge: Callable[[DataFrame, TableTransaction], None],
    strict: bool = False,
) -> JobResult:
    """Call ``merge`` with the lines of the files at ``paths`` that the table has not yet ingested.

    With no new files this is a no-op, except that an uninitialized table is created empty.
    """
    target = StoredTable(spark, table)
    with target.changing(strict) as txn:
        input_files = target.storage.input_files(paths)
        require_unique_file_names(input_files)
        digests = compute_content_digests(spark, input_files)
        new_files = _find_unprocessed_files(
            target, txn.version, dataset, input_files, digests
        )
        if new_files or txn.stored is None:
            txn.notes["files"] = {
                dataset: {file.name: digests[file.path] for file in new_files}
            }
            merge(
                scan_lines(
                    spark,
                    [escape_glob(file.path) for file in new_files],
                    with_position=True,
                ),
                txn,
            )
            for file in new_files:
                target.storage.make_folder(
                    f"{_pointer_dir(target, dataset, file.name)}/{txn.version}"
                )
    counters = {
        "files_applied": len(new_files),
        "files_skipped": len(input_files) - len(new_files),
    }
    return JobResult(target.read(), counters | txn.quarantine.counters)


def _pointer_dir(table: StoredTable, dataset: str, file_name: str) -> str:
    """Return the directory whose entries are named after the table versions that attempted to ingest a file."""
    return f"{table.path}/delivered/{dataset}/{hashlib.sha256(file_name.encode()).hexdigest()}"


def _find_unprocessed_files(
    table: StoredTable,
    next_version: int,
    dataset: str,
    input_files: list[FileEntry],
    digests: dict[str, str],
) -> list[FileEntry]:
    """Return files not yet ingested. Aborted runs can leave stale pointers, so the log is the source of truth."""

    @cache
    def get_committed_digests(version: int) -> dict[str, str]:
        return (
            table.entry(version).notes.get("files", {}).get(dataset, {})
            if version < next_version
            else {}
        )

    new_files = []
    for file in input_files:
        pointers = table.storage.children(_pointer_dir(table, dataset, file.name))
        known_digests = {
            get_committed_digests(int(pointer.name)).get(file.name)
            for pointer in pointers
        } - {None}
        if not known_digests:
            new_files.append(file)
        elif digests[file.path] not in known_digests:
            raise BadInput(
                f"{file.path} differs from an earlier file of that name; deliver it under a new name"
            )
    return new_files
