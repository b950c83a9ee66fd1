"""Atomic publishing of output directories.

A job writes to a hidden staging directory next to its output and renames it as the last step. However a run ends,
the output is either complete or absent, so the same command can safely be rerun.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.errors import OutputExists
from tallymill.functions.columns import ColumnNames
from tallymill.sources.storage import TempFolder, Storage

MANIFEST_FILE = "_receipt.json"


def require_output_absent(spark: SparkSession, output: str) -> None:
    """Fail fast with ``OutputExists`` if ``output`` already exists."""
    if Storage(spark).exists(output):
        raise OutputExists(f"The output folder {output} already exists")


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield an unused staging path, and rename it to ``output`` if the block succeeds."""
    require_output_absent(spark, output)
    storage = Storage(spark)
    with TempFolder(storage, storage.parent(output), "_pending") as staging_dir:
        yield f"{staging_dir.path}/output"
        storage.rename(f"{staging_dir.path}/output", output)


def publish_table(df: DataFrame, output: str) -> DataFrame:
    """Atomically write ``df`` to a new Parquet directory and read it back."""
    spark = df.sparkSession
    with publishing(spark, output) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(output)


def compute_input_digest(spark: SparkSession, inputs: Sequence[ColumnNames]) -> str:
    """Return a digest of input file metadata that changes when any file is added, removed or rewritten."""
    storage = Storage(spark)
    listing = [
        [
            (file.name, file.size, file.modified_at)
            for file in storage.input_files(paths)
        ]
        for paths in inputs
    ]
    return hashlib.sha256(json.dumps(listing).encode()).hexdigest()


def run_stage(
    spark: SparkSession,
    inputs: Sequence[ColumnNames],
    output: str,
    write_fn: Callable[[str], dict[str, int] | None],
) -> dict[str, int]:
    """Run ``write_fn`` and publish its result, unless an earlier run completed ``output`` from the same inputs.

    Returns the counters from ``write_fn``, or from the manifest if the output is reused. Any other data at
    ``output`` raises ``OutputExists``, since it is not safe to either reuse or delete.
    """
    storage = Storage(spark)
    input_digest = compute_input_digest(spark, inputs)
    if storage.exists(output):
        return {
            **_read_completed_manifest(storage, output, input_digest)["counters"],
            "reused_stages": 1,
        }
    with publishing(spark, output) as staging_path:
        counters = write_fn(staging_path) or {}
        manifest = {
            "input": input_digest,
            "files": _get_file_sizes(storage, staging_path),
            "counters": counters,
        }
        storage.write_note(f"{staging_path}/{MANIFEST_FILE}", manifest)
    return counters


def _read_completed_manifest(
    storage: Storage, folder: str, input_digest: str
) -> dict[str, Any]:
    path = f"{folder}/{MANIFEST_FILE}"
    manifest = storage.read_note(path) if storage.exists(path) else None
    if manifest is None or manifest["files"] != _get_file_sizes(storage, folder):
        raise OutputExists(
            f"{folder} exists but is not a finished result; remove it or choose another path"
        )
    if manifest["input"] != input_digest:
        raise OutputExists(
            f"{folder} was made from other input; remove it or choose another path"
        )
    return manifest


def _get_file_sizes(storage: Storage, folder: str) -> dict[str, int]:
    return {file.name: file.size for file in storage.children(folder)}
