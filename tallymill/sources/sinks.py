"""Sinks that write delimited text, without a header or quoting, to one or many files."""

from __future__ import annotations

import os
import re
import shutil
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallymill.functions.columns import ColumnOrName, with_tiebreaker
from tallymill.functions.fields import join_fields
from tallymill.sources.publish import publishing
from tallymill.sources.storage import SUCCESS_MARKER, FileEntry, TempFolder, Storage

SINGLE_FILE_NAME = "part-00000.txt"

_LOCAL_FS_SCHEME = "file:"


def sink_key_value(
    df: DataFrame,
    output: str,
    columns: Sequence[str],
    sep: str = "\t",
    single_file: bool = False,
    order_by: Sequence[ColumnOrName] = (),
) -> None:
    """Publish ``columns`` as delimited text in a new directory.

    With ``order_by``, the output is globally sorted when its files are read in name order.
    """
    ordered_df = df.orderBy(with_tiebreaker(order_by)) if order_by else df
    with publishing(df.sparkSession, output) as staging_path:
        write_lines(ordered_df, staging_path, columns, sep, single_file)


def write_lines(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    sep: str = "\t",
    single_file: bool = False,
) -> None:
    """Write delimited lines to a staging directory, preserving the row order of ``df``."""
    lines_df = df.select(join_fields(columns, sep).alias("line"))
    if single_file:
        write_single_file(lines_df, folder, SINGLE_FILE_NAME)
        Storage(df.sparkSession).make_empty_file(f"{folder}/{SUCCESS_MARKER}")
    else:
        _write_parts(lines_df, folder)


def write_single_file(lines_df: DataFrame, folder: str, file_name: str) -> None:
    """Write the single-column ``lines_df`` to one file of any size, preserving row order.

    Lines are sorted and formatted in parallel. If the file system can concatenate part files, they are also written
    in parallel; otherwise (e.g. on an object store) they are shuffled to a single task that writes the file.
    """
    storage = Storage(lines_df.sparkSession)
    if not can_concat_parts(storage, folder):
        indexed_df = lines_df.withColumn("_place", monotonically_increasing_id())
        lines_df = (
            indexed_df.repartition(1).sortWithinPartitions("_place").drop("_place")
        )
    with TempFolder(storage, folder, "parts") as parts_dir:
        _write_parts(lines_df, parts_dir.path, maxRecordsPerFile=0)
        concat_parts(
            storage, {f"{folder}/{file_name}": storage.children(parts_dir.path)}
        )


def can_concat_parts(storage: Storage, folder: str) -> bool:
    """Return whether ``concat_parts`` can concatenate multiple files on the file system of ``folder``."""
    return storage.can_link_blocks(folder) or storage.qualify(folder).startswith(
        _LOCAL_FS_SCHEME
    )


def concat_parts(
    storage: Storage, parts_by_target: Mapping[str, Sequence[FileEntry]]
) -> None:
    """Concatenate the part files of an ordered write into their target files.

    On HDFS this uses native block concatenation. On a mounted file system, one task per part copies it to its
    byte range in the target.
    """
    copy_tasks = []
    for target, parts in parts_by_target.items():
        parts = sorted((part for part in parts if part.size), key=_part_sort_key)
        if not parts:
            storage.make_empty_file(target)
        elif len(parts) == 1:
            storage.rename(parts[0].path, target)
        elif storage.can_link_blocks(target):
            storage.link_blocks(parts[0].path, [part.path for part in parts[1:]])
            storage.rename(parts[0].path, target)
        else:
            offsets = accumulate((part.size for part in parts), initial=0)
            copy_tasks += [
                (part.path, storage.qualify(target), offset)
                for part, offset in zip(parts, offsets)
            ]
    if copy_tasks:
        storage.spark.sparkContext.parallelize(copy_tasks, len(copy_tasks)).foreach(
            _copy_part
        )


def _write_parts(lines_df: DataFrame, folder: str, **options) -> None:
    lines_df.write.mode("append").options(compression="none", **options).text(folder)


def _part_sort_key(part: FileEntry) -> tuple[str, int, int]:
    """Parse the directory, task number and file number from a path such as 'out/part-00012-<job id>-c003.txt'."""
    folder, task_no, file_no = re.fullmatch(
        r"(.*)/part-(\d+)-[^/]*[-.]c(\d+)\.txt", part.path
    ).groups()
    return folder, int(task_no), int(file_no)


def _copy_part(placement: tuple[str, str, int]) -> None:
    """Copy a part file to its offset in the target file. The write is idempotent, so task retries are safe."""
    part_path, target, offset = placement
    fd = os.open(target.removeprefix(_LOCAL_FS_SCHEME), os.O_WRONLY | os.O_CREAT, 0o666)
    with open(fd, "wb") as sink, open(
        part_path.removeprefix(_LOCAL_FS_SCHEME), "rb"
    ) as source:
        sink.seek(offset)
        shutil.copyfileobj(source, sink, 16 << 20)
