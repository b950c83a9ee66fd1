"""Helpers for passing rows to NumPy in size-bounded Arrow batches and for materializing intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
)
from pyspark.sql.types import StructType

from tallymill.functions.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    iter_batch_ranges,
)
from tallymill.session import default_settings
from tallymill.sources.scratch import new_scratch_path, get_checkpoint_dir
from tallymill.sources.storage import TempFolder, Storage

BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Materializing a table truncates its lineage, so upstream shuffle files can be removed without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python just below ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES * 7 // 8))


def iter_batches(column: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``BATCH_BYTES`` from a string or list column, without splitting any value."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    for start, end in iter_batch_ranges(
        lengths_to_offsets(lengths.fill_null(0).to_numpy()), BATCH_BYTES
    ):
        yield column[start:end]


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` using an Arrow UDF, replacing any with the same names.

    ``func`` takes a batch of ``input_col`` values and returns one array per output. Other columns stay in the JVM.
    """
    schema = StructType.fromDDL(output_ddl)

    def process_batch(column: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(func(chunk), schema.names)
            for chunk in iter_batches(column)
        ]
        return pa.concat_arrays(results)

    limit_arrow_batch_size(df.sparkSession)
    # The UDF is deterministic, but marking it nondeterministic stops a downstream filter from evaluating it again.
    result_col = arrow_udf(process_batch, schema).asNondeterministic()(input_col)
    tmp_col = f"_{uuid.uuid4().hex}"
    return (
        df.withColumn(tmp_col, result_col)
        .withColumns({n: col(tmp_col)[n] for n in schema.names})
        .drop(tmp_col)
    )


def map_groups(
    df: DataFrame,
    key: str,
    output_ddl: str,
    func: Callable[[pa.Table, np.ndarray], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Repartition by the integer ``key`` and call ``func`` with batches of complete groups and their offsets.

    The caller must ensure that every group is small.
    """

    def process_groups(batches: list[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        return func(table, find_run_offsets(table[key].to_numpy()))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
            if last_group_start or (buffer and buffer[-1][key][0] != batch[key][0]):
                yield from process_groups([*buffer, batch.slice(0, last_group_start)])
                buffer = []
            buffer.append(batch.slice(last_group_start))
        if buffer:
            yield from process_groups(buffer)

    limit_arrow_batch_size(df.sparkSession)
    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, output_ddl)
    )


def num_splits(total_size: Column, split_size: int) -> Column:
    """Return the number of splits needed to hold ``total_size``, with a minimum of one."""
    return greatest(ceil(total_size / split_size), lit(1)).cast("int")


def explode_split_ids(n_splits: Column | str) -> Column:
    """Return a generator expression that emits one row per zero-based split ID."""
    n_splits = col(n_splits) if isinstance(n_splits, str) else n_splits
    return explode(sequence(lit(0), n_splits - 1))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage, so that it survives executor loss, and read it back."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


class Workspace(TempFolder):
    """Temporary directory on shared storage for one operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(Storage(spark), get_checkpoint_dir(spark), label)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, so that Spark has size statistics and can split skewed join keys."""
        return _write_and_read(df, f"{self.path}/{uuid.uuid4().hex}")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
