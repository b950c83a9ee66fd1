"""Parquet datasets bucketed by key, so that joins and windows on that key avoid a shuffle.

Spark only reads bucketing metadata from the catalog, so a dataset is temporarily registered as an external table
in the session's current database while it is written or opened. Dropping that table leaves the files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.session import default_settings

# Without this, Spark looks for streaming sink metadata under the glob and warns with a stack trace on every read.
_IGNORE_SINK_METADATA_CONF = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


def write_buckets(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
    sort_cols: Sequence[str] = (),
) -> None:
    """Write ``df`` as bucketed Parquet to a new, absolute ``path``.

    Each task writes one file for every bucket it holds, sorted by ``sort_cols`` and then by ``keys``.
    """
    with _listing(df.sparkSession) as table:
        df.write.bucketBy(n_buckets, *keys).sortBy(*sort_cols, *keys).saveAsTable(
            table, format="parquet", path=path
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read ``write_buckets`` output with the same keys and bucket count. ``path`` may match several directories."""
    bucket_spec = f"CLUSTERED BY ({', '.join(f'`{key}`' for key in keys)}) INTO {n_buckets} BUCKETS"
    with _listing(spark) as table, default_settings(spark, _IGNORE_SINK_METADATA_CONF):
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :path",
            {"path": path},
        )
        return spark.table(table)


@contextmanager
def _listing(spark: SparkSession) -> Iterator[str]:
    table = f"tallymill_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
