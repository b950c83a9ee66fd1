"""Line numbers, byte offsets and content digests for files that are read in parallel splits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import Iterator, Tuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    when,
    xxhash64,
)

from tallymill.functions.arrays import find_run_offsets, parent_indices
from tallymill.functions.columns import ColumnNames, as_list
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.storage import FileEntry, Storage, escape_glob

_BYTE_ORDER_MARK = "\ufeff".encode()
_FIRST_LOOK_BYTES = 1 << 10
_SECOND_LOOK_BYTES = 1 << 16
_MAX_CONCURRENT_FILES = 8
_DIGEST_BASE = 0x9E3779B97F4A7C15
_DIGEST_MODULUS = 1 << 64


@dataclass(frozen=True)
class _TextFileFormat:
    """Whether a file starts with a byte-order mark (BOM), and which record delimiter to read it with."""

    has_mark: bool = False
    record_end: str = "\n"


def read_numbered_lines(spark: SparkSession, paths: ColumnNames) -> DataFrame:
    """Read lines like ``read_lines_with_offsets``, but without ``byte_offset``.

    This is faster because row IDs already number the lines within each split.
    """
    columns = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        "value",
    )
    raw_df = spark.read.text(as_list(paths), recursiveFileLookup=True).select(*columns)
    lines_df = _materialize_lines(raw_df.toDF("uri", "split", "row", "line"))
    running_count = F.sum(count("*")).over(Window.partitionBy("uri").orderBy("split"))
    shifts_df = lines_df.groupBy("uri", "split").agg(
        (running_count - F.max("row")).alias("shift")
    )
    return _join_split_metadata(lines_df, shifts_df).select(
        "uri", (col("row") + col("shift")).alias("line_pos"), "line"
    )


def read_lines_with_offsets(spark: SparkSession, paths: ColumnNames) -> DataFrame:
    """Return (``uri``, ``line_pos``, ``byte_offset``, ``line``) for every line of plain or compressed files.

    Lines end in LF, CRLF or CR and are numbered from 1. The offset is 0 for the first line; otherwise it is the
    number of preceding uncompressed bytes, including line endings and any BOM. Files are scanned once: each task
    numbers the lines of its split as it writes them, and only the per-split totals are shuffled.
    """
    storage = Storage(spark)
    paths_by_format = defaultdict(list)
    file_paths = [file.path for file in storage.input_files(paths) if file.size]
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        for path, fmt in zip(
            file_paths, pool.map(partial(_detect_file_format, storage), file_paths)
        ):
            paths_by_format[fmt].append(escape_glob(path))
    scans = [
        _scan_split_lines(spark, fmt, globs)
        for fmt, globs in (paths_by_format or {_TextFileFormat(): []}).items()
    ]
    lines_df = _materialize_lines(reduce(lambda acc, df: acc.union(df), scans))

    file_window = Window.partitionBy("uri").orderBy("split")
    splits_df = lines_df.groupBy("uri", "split").agg(
        F.max("number").alias("n_lines"), F.max("end").alias("n_bytes")
    )
    splits_df = splits_df.select(
        "uri",
        "split",
        (F.sum("n_lines").over(file_window) - col("n_lines")).alias("lines_before"),
        (F.sum("n_bytes").over(file_window) - col("n_bytes")).alias("bytes_before"),
        F.sum("n_lines").over(Window.partitionBy("uri")).alias("n_in_file"),
    )
    line_pos = col("lines_before") + col("number")
    offset = when(line_pos > 1, col("bytes_before") + col("start")).otherwise(0)
    return (
        _join_split_metadata(lines_df, splits_df)
        .filter(
            ~col("void_if_last")
            | (line_pos < col("n_in_file"))
            | (offset + 1 == col("file_size"))
        )
        .select("uri", line_pos.alias("line_pos"), offset.alias("byte_offset"), "line")
    )


def compute_content_digests(
    spark: SparkSession, files: Sequence[FileEntry]
) -> dict[str, str]:
    """Map each file path to a content digest that is independent of how Spark splits the file.

    The digest combines the file size with a polynomial hash of the line hashes; each task computes its own terms.
    """
    records_df = spark.read.text(
        [escape_glob(file.path) for file in files if file.size], lineSep="\n"
    )
    hashed_df = records_df.select(
        "_metadata.file_path", "_metadata.file_block_start", xxhash64("value")
    )
    partials = hashed_df.mapInArrow(
        _aggregate_split_digests, "uri string, split long, n_lines long, total string"
    ).collect()
    digests: dict[str, int] = defaultdict(int)
    for uri, _, n_lines, digest in sorted(partials):
        digests[unquote(uri)] = _extend_digest(
            digests[unquote(uri)], n_lines, int(digest)
        )
    storage = Storage(spark)
    digests_by_path = {
        storage.qualify(path): digest for path, digest in digests.items()
    }
    return {
        file.path: f"{file.size}-{digests_by_path.get(file.path, 0):016x}"
        for file in files
    }


def _materialize_lines(lines_df: DataFrame) -> DataFrame:
    scratch_path = new_scratch_path(lines_df.sparkSession, "lines")
    lines_df.write.parquet(scratch_path)
    return lines_df.sparkSession.read.schema(lines_df.schema).parquet(scratch_path)


def _join_split_metadata(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Broadcast join per-split metadata onto the lines.

    Broadcasting is safe: there is one row per split, and the driver already holds all splits to plan the scan.
    """
    return lines_df.join(broadcast(splits_df), ["uri", "split"])


def _detect_file_format(storage: Storage, path: str) -> _TextFileFormat:
    """Detect the BOM and record delimiter from the file's first bytes, since Spark's reader exposes neither."""
    head = storage.head(path, _FIRST_LOOK_BYTES)
    if b"\n" not in head:
        head = storage.head(path, _SECOND_LOOK_BYTES)
    is_cr_delimited = (
        len(head) == _SECOND_LOOK_BYTES and b"\r" in head[:-1] and b"\n" not in head
    )
    return _TextFileFormat(
        head.startswith(_BYTE_ORDER_MARK), "\r" if is_cr_delimited else "\n"
    )


def _scan_split_lines(
    spark: SparkSession, fmt: _TextFileFormat, paths: list[str]
) -> DataFrame:
    """Read files of one format, giving each line its ``number``, ``start`` and ``end`` within its ``split``.

    A record may contain the other line ending character, and may start or end with half of a CRLF.
    """
    value = col("value")
    is_lf_delimited = fmt.record_end == "\n"
    other_eol, partial_crlf_regex = (
        ("\r", r"\r\z") if is_lf_delimited else ("\n", r"\A\n")
    )
    record_lines = when(
        value.contains(other_eol),
        split(regexp_replace(value, partial_crlf_regex, ""), other_eol),
    )
    records_df = spark.read.text(paths, lineSep=fmt.record_end).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        "_metadata.file_size",
        (value.endswith("\r") if is_lf_delimited else value.startswith("\n")).alias(
            "has_half"
        ),
        record_lines.otherwise(array(value)).alias("pieces"),
    )
    lines_df = records_df.select("*", posexplode_outer("pieces").alias("piece", "line"))
    is_first = col("piece") == 0
    is_last = col("piece") == size("pieces") - 1
    extra_eol_bytes = (
        col("has_half") & (is_last if is_lf_delimited else is_first)
    ).cast("long")
    n_bytes = octet_length("line") + 1 + extra_eol_bytes

    running_totals_udf = arrow_udf(
        _running_totals, "number long, end long"
    ).asNondeterministic()
    lines_df = lines_df.withColumn(
        "running", running_totals_udf(xxhash64("uri", "split"), n_bytes)
    )
    start = (
        col("running.end")
        - n_bytes
        + (0 if is_lf_delimited else extra_eol_bytes)
        + len(_BYTE_ORDER_MARK) * fmt.has_mark
    )
    # In a CR-delimited file, a trailing LF terminates the last line rather than starting a new one.
    drop_if_last = (
        lit(not is_lf_delimited)
        & is_last
        & (col("line") == "")
        & (~is_first | col("has_half"))
    )
    return lines_df.select(
        "uri",
        "split",
        "file_size",
        "running.*",
        start.alias("start"),
        drop_if_last.alias("void_if_last"),
        "line",
    )


def _running_totals(batches: Iterator[Tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Yield running row and byte counts per split. A split's rows arrive in order but may span several batches."""
    last_split, carry = None, np.zeros(2, np.int64)
    for split_ids, n_bytes in batches:
        bounds = find_run_offsets(split_ids.to_numpy())
        increments = np.stack([np.ones(len(split_ids), np.int64), n_bytes.to_numpy()])
        totals = increments.cumsum(axis=1)
        totals -= (totals - increments)[:, bounds[parent_indices(bounds)]]
        if split_ids[0].as_py() == last_split:
            totals[:, : bounds[1]] += carry[:, None]
        last_split = split_ids[-1].as_py()
        carry = totals[:, -1]
        yield pa.StructArray.from_arrays(list(totals), ["number", "end"])


def _aggregate_split_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partials: dict[tuple[str, int], tuple[int, int]] = {}
    for uris, split_offsets, hashes in (batch.columns for batch in batches):
        bounds = np.union1d(
            find_run_offsets(split_offsets.to_numpy()),
            pc.run_end_encode(uris).run_ends.to_numpy(),
        )
        for start, end in pairwise(bounds.tolist()):
            powers = np.full(end - start, _DIGEST_BASE, np.uint64).cumprod()[::-1]
            chunk_digest = int(
                (hashes.to_numpy()[start:end].view(np.uint64) * powers).sum()
            )
            n_lines, digest = partials.get(
                split_key := (uris[start].as_py(), split_offsets[start].as_py()), (0, 0)
            )
            partials[split_key] = n_lines + end - start, _extend_digest(
                digest, end - start, chunk_digest
            )
    for (uri, split_offset), (n_lines, digest) in partials.items():
        yield pa.record_batch(
            {
                "uri": [uri],
                "split": [split_offset],
                "n_lines": [n_lines],
                "total": [str(digest)],
            }
        )


def _extend_digest(digest: int, n_chunk_lines: int, chunk_digest: int) -> int:
    return (
        digest * pow(_DIGEST_BASE, n_chunk_lines, _DIGEST_MODULUS) + chunk_digest
    ) % _DIGEST_MODULUS
