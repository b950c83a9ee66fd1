"""Schemas and readers for the Parquet input tables used by reports and streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tallymill.session import get_max_partition_bytes
from tallymill.sources.formats import RecordFormat
from tallymill.sources.storage import Storage
from tallymill.sources.stored import StoredTable

LINE_TABLE_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "text_lines": LINE_TABLE_SCHEMA,
    "count_lines": LINE_TABLE_SCHEMA,
    "employee_lines": LINE_TABLE_SCHEMA,
    "department_lines": LINE_TABLE_SCHEMA,
    "movie_lines": LINE_TABLE_SCHEMA,
    "rating_lines": LINE_TABLE_SCHEMA,
    "movies": "movie_id string, title string, genres string",
    "ratings": "user_id string, movie_id string, rating double, rated_at bigint",
    "movie_tags": "user_id string, movie_id string, tag_text string, tagged_at bigint",
    "movie_links": "movie_id string, archive_id string, index_id bigint",
    "documents": "doc_id bigint, text string, lang string, source string",
}

_JOB_MANAGED_TABLES = ("movies", "ratings")


def table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables declared in ``SCHEMAS``.

    For movies and ratings, a stored table written to ``<data_dir>/<name>`` by a load or merge job takes precedence.
    """
    if (
        name in _JOB_MANAGED_TABLES
        and (stored_table := StoredTable(spark, f"{data_dir}/{name}")).latest()
    ):
        return stored_table.read().select(*StructType.fromDDL(SCHEMAS[name]).names)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` or ``text_lines`` with enough partitions for expensive per-row processing.

    A table with fewer full input splits than cores is repartitioned across all cores. Larger tables already
    have enough parallelism and are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores or Storage(spark).size(
        table_path(data_dir, name)
    ) >= n_cores * get_max_partition_bytes(spark):
        return df
    return df.repartition(
        n_cores, *(["doc_id"] if name == "documents" else ["file_name", "line_no"])
    )


def read_records(
    spark: SparkSession, data_dir: str, name: str, record_format: RecordFormat
) -> DataFrame:
    """Parse a line table and return its valid records, with ``file_name`` and ``position`` as in a file scan."""
    return record_format.records(with_line_position(read_table(spark, data_dir, name)))


def with_line_position(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_no`` with a ``position`` sort key that orders rows by file name, then line number."""
    return lines_df.select(
        "file_name", struct("file_name", "line_no").alias("position"), "line"
    )
