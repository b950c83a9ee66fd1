"""Readers for line-delimited UTF-8 text files.

``paths`` accepts one or more files, directories or glob patterns. Directories are read recursively and hidden
files are skipped, as in ``Storage.input_files``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count_if,
    element_at,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from tallymill.functions.columns import ColumnOrName, ColumnNames, as_column, as_list
from tallymill.functions.fields import split_key_value
from tallymill.functions.numbers import or_zero
from tallymill.sources.formats import RecordFormat
from tallymill.sources.positions import read_lines_with_offsets, read_numbered_lines
from tallymill.sources.storage import FileEntry, Storage, escape_glob

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "size_bytes": pa.int64()}
)


def scan_lines(
    spark: SparkSession,
    paths: ColumnNames,
    with_position: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Read every line, including blanks, as ``file_name`` and ``line``. With ``root``, names are relative paths.

    ``with_position`` adds a ``position`` that sorts lines by file name, directory and order within the file. It
    requires no shuffle but is only a sort key; use ``scan_numbered_lines`` for actual line numbers.
    """
    lines_df = spark.read.text(as_list(paths), recursiveFileLookup=True)
    columns = [
        (
            relative_file_path(spark, root, "_metadata.file_path").alias("file_name")
            if root
            else scanned_file_name()
        )
    ]
    if with_position:
        file_names = [uri.rpartition("/")[2] for uri in lines_df.inputFiles()]
        tiebreaker_cols = (
            ["_metadata.file_path"] if len(set(file_names)) < len(file_names) else []
        )
        row_id = monotonically_increasing_id().alias("row")
        columns.append(
            struct(
                *columns, *tiebreaker_cols, "_metadata.file_block_start", row_id
            ).alias("position")
        )
    return lines_df.select(*columns, col("value").alias("line"))


def scan_key_value(
    spark: SparkSession, paths: ColumnNames, sep: str = "\t"
) -> DataFrame:
    """Split each line on the first separator into ``key_text`` and ``value_text``, leaving both unmodified."""
    key, value = split_key_value("line", sep)
    return scan_lines(spark, paths).select(
        "file_name", key.alias("key_text"), value.alias("value_text")
    )


def scan_delimited(
    spark: SparkSession,
    paths: ColumnNames,
    record_format: RecordFormat,
    strict: bool = False,
) -> DataFrame:
    """Parse delimited files into typed records. Malformed lines are dropped, or fail the scan if ``strict`` is set.

    Jobs that must account for every line should use a ``Quarantine`` instead.
    """
    return record_format.records(scan_lines(spark, paths), strict).select(
        *record_format.columns
    )


def scan_numbered_lines(spark: SparkSession, paths: ColumnNames) -> DataFrame:
    """Read lines like ``scan_lines``, adding the 1-based line number per file as ``line_pos`` without shuffling them."""
    file_name = _decode_uri_part(substring_index("uri", "/", -1)).alias("file_name")
    return read_numbered_lines(spark, paths).select(file_name, "line_pos", "line")


def scan_lines_with_offsets(
    spark: SparkSession, paths: ColumnNames, root: str | None = None
) -> DataFrame:
    """Read lines like ``scan_lines``, adding the 1-based line number per file (``line_pos``) and ``byte_offset``.

    Files of any size are numbered in parallel without shuffling lines; see ``positions.read_lines_with_offsets``.
    """
    file_name = (
        relative_file_path(spark, root, "uri")
        if root
        else _decode_uri_part(substring_index("uri", "/", -1))
    )
    return read_lines_with_offsets(spark, paths).select(
        file_name.alias("file_name"), "line_pos", "byte_offset", "line"
    )


def build_file_manifest(spark: SparkSession, directories: ColumnNames) -> DataFrame:
    """List all files, including empty ones, with ``dataset`` (directory name), ``file_name``, size and line count."""
    files_df = _with_line_counts(
        spark, Storage(spark).input_files(directories), directories
    )
    dataset, file_name = (element_at(split("path", "/"), index) for index in (-2, -1))
    return files_df.select(
        dataset.alias("dataset"), file_name.alias("file_name"), "size_bytes", "n_lines"
    )


def build_folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List all files and directories under ``root`` with ``path``, ``kind`` and recursive file, byte and line totals.

    Empty and hidden entries are included. Scans skip hidden files, so their line count is zero.
    """
    storage = Storage(spark)
    entries_df = _with_line_counts(
        spark, list(storage.walk(root, hidden_too=True)), escape_glob(root)
    )
    segments = split(
        substr("path", lit(len(storage.qualify(root).rstrip("/")) + 2)), "/"
    )
    prefixes = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, size(segments) - i), "/")
    )
    exploded_df = entries_df.select(
        posexplode(prefixes).alias("n_up", "path"), "is_folder", "size_bytes", "n_lines"
    )
    return exploded_df.groupBy("path").agg(
        when(bool_or(col("is_folder") | (col("n_up") > 0)), "folder")
        .otherwise("file")
        .alias("kind"),
        count_if(~col("is_folder")).alias("n_files"),
        *[F.sum(name).alias(name) for name in ("size_bytes", "n_lines")],
    )


def relative_file_path(spark: SparkSession, root: str, uri: ColumnOrName) -> Column:
    """Return the path of a scanned file relative to ``root``."""
    return substr(
        _uri_to_storage_path(uri),
        lit(len(Storage(spark).qualify(root).rstrip("/")) + 2),
    )


def scanned_file_name() -> Column:
    """Return the base name of each row's source file as ``file_name``."""
    return _decode_uri_part("_metadata.file_name").alias("file_name")


def _with_line_counts(
    spark: SparkSession, entries: list[FileEntry], paths: ColumnNames
) -> DataFrame:
    """Convert ``entries`` to a DataFrame and add ``n_lines`` by scanning ``paths``."""
    rows = [
        {"path": entry.path, "is_folder": entry.is_folder, "size_bytes": entry.size}
        for entry in entries
    ]
    counts_df = (
        spark.read.text(as_list(paths), recursiveFileLookup=True)
        .groupBy("_metadata.file_path")
        .count()
    )
    counts_df = counts_df.select(
        _uri_to_storage_path("file_path").alias("path"), "count"
    )
    entries_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, _LISTING_SCHEMA)
    ).join(counts_df, "path", "left")
    return entries_df.withColumn("n_lines", or_zero("count"))


def _uri_to_storage_path(uri: ColumnOrName) -> Column:
    """Normalize a scanned file's URI to the path format used by ``Storage``."""
    return _decode_uri_part(replace(uri, lit(":///"), lit(":/")))


def _decode_uri_part(uri_part: ColumnOrName) -> Column:
    """Percent-decode part of a file URI reported by Spark, where '%20' is a space but '+' is literal.

    Decoding a row costs as much as reading it, so values without an escape sequence are passed through.
    """
    uri_part = as_column(uri_part)
    decoded = url_decode(replace(uri_part, lit("+"), lit("%2B")))
    return when(uri_part.contains("%"), decoded).otherwise(uri_part)
