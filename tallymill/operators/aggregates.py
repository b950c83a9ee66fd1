"""Aggregations by key. All use map-side partial aggregation, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from tallymill.functions.columns import ColumnOrName, ColumnNames, as_list
from tallymill.functions.numbers import to_long_checked, to_wide_decimal


def sum_by_key(
    df: DataFrame, keys: ColumnNames, value_col: str, output_col: str = "total"
) -> DataFrame:
    """Compute the exact integer sum per key. A 64-bit overflow fails the job instead of wrapping."""
    return df.groupBy(*as_list(keys)).agg(
        to_long_checked(F.sum(to_wide_decimal(value_col))).alias(output_col)
    )


def average_by_key(
    df: DataFrame, keys: ColumnNames, value_col: str, output_col: str = "average"
) -> DataFrame:
    """Compute the unrounded mean per key."""
    return df.groupBy(*as_list(keys)).agg(avg(value_col).alias(output_col))


def count_by_key(df: DataFrame, keys: ColumnNames, output_col: str) -> DataFrame:
    """Count the rows per key."""
    return df.groupBy(*as_list(keys)).agg(count("*").alias(output_col))


def last_by_key(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Deduplicate to the last row per key by ``order_by``, breaking ties by the greatest remaining column values."""
    keys = as_list(keys)
    order_cols = [column for column in order_by if isinstance(column, str)]
    other_cols = [name for name in df.columns if name not in keys + order_cols]
    if not order_cols and not other_cols:
        return df.distinct()
    last_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_last")
    )
    return last_rows.select(
        *[
            name if name in keys else col("_last")[name].alias(name)
            for name in df.columns
        ]
    )
