"""Tab-separated table exports for consumers that only read plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.sinks import sink_key_value
from tallymill.sources.tables import read_table
from tallymill.sources.text import scan_lines, scan_numbered_lines


def export_catalog_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalog to a single file ordered by movie ID and return its numbered lines."""
    movies = read_table(spark, data_dir, "movies")
    output = output or new_scratch_path(spark, "catalog-lines")
    sink_key_value(
        movies, output, movies.columns, single_file=True, order_by=["movie_id"]
    )
    return scan_numbered_lines(spark, output).select(
        col("line_pos").alias("pos"), "line"
    )


def export_tag_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tags to unordered part files and return their lines."""
    tags = read_table(spark, data_dir, "movie_tags")
    output = output or new_scratch_path(spark, "tag-lines")
    sink_key_value(tags, output, tags.columns)
    return scan_lines(spark, output).select("line")
