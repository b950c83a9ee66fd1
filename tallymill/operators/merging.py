"""Change detection between an incoming batch and a stored table. ``stored_df`` is None if there is no table yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tallymill.functions.columns import ColumnNames, as_list, sort_key
from tallymill.functions.numbers import to_long_checked, or_zero, to_wide_decimal
from tallymill.operators.joins import prefilter_by_keys
from tallymill.sources.stored import TableTransaction


def read_affected_rows(
    transaction: TableTransaction, batch_df: DataFrame
) -> DataFrame | None:
    """Read the stored rows matching the batch's keys, or all stored rows if the batch is very large.

    A typical batch therefore costs one table scan, without shuffling or sorting the table.
    """
    return transaction.stored_part(
        lambda df, keys: prefilter_by_keys(df, batch_df.select(*keys), bucketed=True)
    )


def with_stored_values(
    batch_df: DataFrame, stored_df: DataFrame | None, keys: ColumnNames
) -> DataFrame:
    """Add a ``stored`` struct with the table's values for each row's key, or null for a new key.

    Both sides must have one row per key. A table bucketed by ``keys`` is scanned but not shuffled, and
    the hint stops Spark from broadcasting it based on its compressed size.
    """
    keys = as_list(keys)
    if stored_df is None:
        return batch_df.withColumn(
            "stored", lit(None).cast(batch_df.drop(*keys).schema)
        )
    stored_values = struct(*stored_df.drop(*keys).columns).alias("stored")
    return batch_df.join(
        stored_df.select(*keys, stored_values).hint("merge"), keys, "left"
    )


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, keys: ColumnNames, numeric_col: str
) -> DataFrame:
    """Return the batch rows that match no stored row on both ``keys`` and ``numeric_col``.

    The numeric column is compared by subtraction to keep it out of the join key. Spark normalizes floating-point
    join keys, so the key would no longer match the table's bucketing and the table would be shuffled.
    """
    keys_match = [col(f"new.{key}") == col(f"known.{key}") for key in as_list(keys)]
    values_match = col(f"new.{numeric_col}") - col(f"known.{numeric_col}") == 0
    return batch_df.alias("new").join(
        stored_df.alias("known").hint("merge"), [*keys_match, values_match], "left_anti"
    )


def filter_newer_than_stored(
    batch_df: DataFrame,
    stored_df: DataFrame | None,
    keys: ColumnNames,
    order_by: Sequence[str],
) -> DataFrame:
    """Apply ``with_stored_values`` and keep the batch rows that have a new key or sort after the stored row."""
    is_newer = sort_key(order_by) > sort_key([f"stored.{name}" for name in order_by])
    return with_stored_values(batch_df, stored_df, keys).filter(
        col("stored").isNull() | is_newer
    )


def add_stored_totals(
    batch_df: DataFrame, stored_df: DataFrame | None, keys: ColumnNames
) -> DataFrame:
    """Add the stored value to each non-key column of the batch. Totals never wrap around on overflow."""
    totals = {}
    for name, dtype in batch_df.drop(*as_list(keys)).dtypes:
        previous = or_zero(f"stored.{name}")
        totals[name] = (
            to_long_checked(to_wide_decimal(name) + previous)
            if dtype == "bigint"
            else col(name) + previous
        )
    return (
        with_stored_values(batch_df, stored_df, keys)
        .withColumns(totals)
        .select(*batch_df.columns)
    )
