"""Structured Streaming helpers: file sources and exactly-once micro-batch writes to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallymill.errors import BadInput, JobError
from tallymill.session import default_settings
from tallymill.sources.scratch import IterationState
from tallymill.sources.stored import TableTransaction, StoredTable
from tallymill.sources.tables import LINE_TABLE_SCHEMA, SCHEMAS
from tallymill.sources.text import scanned_file_name

BATCH_ID_KEY = "batch"

# RocksDB keeps state off-heap, and changelog checkpointing persists only the keys each batch updates.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchStep = Callable[[DataFrame, TableTransaction], None]


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
    raw: bool = False,
) -> DataFrame:
    """Stream the Parquet files in ``input_dir`` using the declared schema of the given input table.

    With ``raw``, read a line table directly from text files instead. ``line_no`` is null in that case.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not raw:
        return reader.schema(SCHEMAS[table_name]).parquet(input_dir)
    if SCHEMAS[table_name] != LINE_TABLE_SCHEMA:
        raise BadInput(
            f"{table_name} is no table of lines, so it cannot arrive as text files"
        )
    line_no = lit(None).cast("long").alias("line_no")
    return reader.text(input_dir).select(
        scanned_file_name(), line_no, col("value").alias("line")
    )


def read_output(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read the current snapshot of a streaming output table under ``output``."""
    return StoredTable(spark, f"{output}/{table_name}").read()


def read_commit_metadata(
    spark: SparkSession, output: str, table_name: str
) -> dict[str, Any]:
    """Return the latest batch's commit metadata for a streaming output table under ``output``."""
    return StoredTable(spark, f"{output}/{table_name}").latest().notes


def start_table_updates(
    stream_df: DataFrame,
    output: str,
    steps: dict[str, BatchStep],
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls every step with each micro-batch and a transaction on the step's table.

    Steps commit in order, each recording the batch ID. When Spark replays a batch after a restart,
    steps that already committed are skipped. A step therefore always sees the batch applied to earlier
    steps' tables, but not to its own or later ones. ``mode`` is the streaming output mode.
    """
    tables = {
        name: StoredTable(stream_df.sparkSession, f"{output}/{name}") for name in steps
    }
    batch_state = IterationState(stream_df.sparkSession, "batch")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mode != "append":
            # Materialize the batch: aggregation state must be computed once and in full, whatever the steps read.
            batch_df = batch_state.save(batch_df)
        for name, step in steps.items():
            _apply_batch_once(tables[name], step, batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, _STATE_SETTINGS):
        return writer.foreachBatch(apply_batch).start()


def _apply_batch_once(
    table: StoredTable, step: BatchStep, batch_df: DataFrame, batch_id: int
) -> None:
    with table.changing() as txn:
        last_id = txn.earlier_notes.get(BATCH_ID_KEY, -1)
        if last_id == batch_id - 1:
            txn.notes[BATCH_ID_KEY] = batch_id
            step(batch_df, txn)
        elif last_id != batch_id:
            raise JobError(
                f"{table.path} is at batch {last_id}, which does not fit its checkpoint's batch {batch_id}"
            )
