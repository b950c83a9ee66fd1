"""Month-based data skipping for stream history tables, so each micro-batch reads only the months it needs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    sequence,
    struct,
    transform,
    when,
)

from tallymill.functions.dates import month_start


def with_month(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``month``, which enables data skipping via Parquet statistics if the table's leading key is time-ordered."""
    return df.withColumn("month", month_start(time_col))


def months_in_range(time_col: str, within_seconds: int = 0) -> Column:
    """Aggregate the distinct months within ``within_seconds`` of any ``time_col`` value, as ISO month-start dates."""
    start = month_start(col(time_col) - within_seconds)
    end = month_start(col(time_col) + within_seconds)
    ranges = collect_set(
        when(col(time_col).isNotNull(), struct(start.alias("first"), end.alias("last")))
    )
    months = transform(
        ranges,
        lambda bounds: sequence(
            bounds["first"], bounds["last"], expr("interval 1 month")
        ),
    )
    return array_distinct(flatten(months)).cast("array<string>")


def filter_history_by_month(
    history_df: DataFrame,
    batch_df: DataFrame,
    time_col: str,
    within_seconds: int = 0,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Filter ``history_df`` to the months within ``within_seconds`` of any ``time_col`` value in ``batch_df``.

    Pass a precomputed ``months_in_range`` result as ``months`` to avoid scanning the batch.
    """
    if months is None:
        months = batch_df.agg(months_in_range(time_col, within_seconds)).first()[0]
    # The list stays small (one entry per calendar month) and must be literal for predicate pushdown.
    return history_df.filter(
        col("month").isin([date.fromisoformat(month) for month in months])
    )
