"""Skew-aware window operations for groups of any size.

A standard window sends each group to a single task. Here only non-skewed groups are handled that way. Hot groups
are range-partitioned into consecutive slices that are processed in parallel, and each slice is then combined with
an aggregate of the preceding slices. Ordering is ascending with nulls first; negate a number to sort descending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    floor,
    greatest,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from tallymill.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_list,
    sort_key,
)
from tallymill.functions.numbers import or_zero
from tallymill.operators.skew import HotKeys
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import materialize

_SLICE_KEYS = ["_group", "_slice"]


def with_preceding_aggregates(
    df: DataFrame,
    group_by: ColumnNames,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group, excluding the current row.

    With no preceding rows, a sum is 0 and a maximum is null. The maximum of a struct that starts with the
    ``order_by`` columns gives the previous row's values. An empty ``group_by`` treats all rows as one group.
    """
    parts = _compute_preceding_aggregate_parts(
        df, as_list(group_by), order_by, sums or {}, maxima or {}
    )
    return reduce(DataFrame.unionByName, parts)


def with_row_number(
    df: DataFrame,
    group_by: ColumnNames,
    order_by: Sequence[ColumnOrName],
    output_col: str = "pos",
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    return with_preceding_aggregates(
        df, group_by, order_by, sums={output_col: lit(1)}
    ).withColumn(output_col, col(output_col) + 1)


def collect_ordered_blocks(
    df: DataFrame,
    group_by: ColumnNames,
    columns: Sequence[str],
    block_size: int,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Collect each group's rows, ordered by ``columns``, into ``items`` arrays of ``block_size`` structs.

    ``block_no`` starts at 1, and only a group's last block may be shorter. Hot groups are detected in ``df``.
    Pass ``sampled`` to use a cheaper DataFrame with the same groups instead.
    """
    group_by = as_list(group_by)
    parts = _compute_preceding_aggregate_parts(
        df, group_by, columns, sums={"_before": lit(1)}, maxima={}, sampled=sampled
    )
    block_no = (floor(col("_before") / block_size) + 1).alias("block_no")
    # Aggregate before the union so that non-skewed groups avoid a second shuffle.
    blocks = [
        part.groupBy(*group_by, block_no).agg(
            _collect_sorted_structs(columns).alias("items")
        )
        for part in parts
    ]
    return reduce(DataFrame.unionByName, blocks)


def collect_in_order(
    df: DataFrame, group_by: ColumnNames, columns: Sequence[str]
) -> DataFrame:
    """Collect each group's rows, ordered by ``columns``, into a single ``items`` array of structs.

    A hot group is sorted and collected in parallel slices, which are then concatenated. The array must still
    fit in one row, so use ``collect_ordered_blocks`` where groups can reach millions of rows.
    """
    group_by = as_list(group_by)
    items = _collect_sorted_structs(columns).alias("items")
    non_skewed, hot_slices = _slice_hot_groups(df, group_by, columns)
    parts = [] if non_skewed is None else [non_skewed.groupBy(*group_by).agg(items)]
    if hot_slices is not None:
        concatenated_items = flatten(
            _collect_sorted_structs(["_slice", "items"])["items"]
        ).alias("items")
        parts.append(
            hot_slices.groupBy(*group_by, "_slice")
            .agg(items)
            .groupBy(*group_by)
            .agg(concatenated_items)
        )
    return reduce(DataFrame.unionByName, parts)


def collapse_runs(
    df: DataFrame, key: str, position_col: str, value_col: str
) -> DataFrame:
    """Run-length encode ``value_col`` within each key, ordered by the unique ``position_col``.

    Returns one row per run with the key, ``run_no`` (1-based), the value, ``first`` (the run's first position),
    ``next`` (the next run's first position, null for the last run) and ``n_rows``.
    """
    # Each run is emitted by the row that follows it, so append a sentinel row to every key.
    df = df.select(key, lit(False).alias("_closing"), position_col, value_col)
    sentinels = df.select(key).distinct().withColumn("_closing", lit(True))
    order_by = ["_closing", position_col]
    lagged = with_preceding_aggregates(
        materialize(df.unionByName(sentinels, allowMissingColumns=True)),
        key,
        order_by,
        sums={"_n_before": lit(1)},
        maxima={"_previous": struct(position_col, value_col)},
    )
    is_same_run = col("_previous").isNotNull() & col(value_col).eqNullSafe(
        col("_previous")[value_col]
    )
    run_boundaries = materialize(
        lagged.filter(col("_closing") | ~is_same_run).drop("_previous")
    )
    runs = with_preceding_aggregates(
        run_boundaries,
        key,
        order_by,
        sums={"run_no": lit(1)},
        maxima={"_run": struct(position_col, value_col, "_n_before")},
    )
    run = col("_run")
    return runs.filter(run.isNotNull()).select(
        key,
        "run_no",
        run[value_col].alias(value_col),
        run[position_col].alias("first"),
        col(position_col).alias("next"),
        (col("_n_before") - run["_n_before"]).alias("n_rows"),
    )


def _compute_preceding_aggregate_parts(
    df: DataFrame,
    group_by: list[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName],
    maxima: Mapping[str, ColumnOrName],
    sampled: DataFrame | None = None,
) -> list[DataFrame]:
    """Compute ``with_preceding_aggregates`` as up to two DataFrames: non-skewed groups and hot groups."""
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}

    def add_window_aggregates(part: DataFrame, keys: list[str]) -> DataFrame:
        window = _preceding_window(keys, order_by)
        return part.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    non_skewed, hot_slices = _slice_hot_groups(df, group_by, order_by, sampled)
    parts = [] if non_skewed is None else [add_window_aggregates(non_skewed, group_by)]
    if hot_slices is not None:
        slice_window = _preceding_window(["_group"], ["_slice"])
        slice_summaries = hot_slices.groupBy(*_SLICE_KEYS).agg(
            *[value.alias(name) for name, value in aggregates.items()]
        )
        prefix_aggregates = struct(
            *[F.sum(name).over(slice_window).alias(name) for name in sums],
            *[F.max(name).over(slice_window).alias(name) for name in maxima],
        )
        # Safe to broadcast: one row per slice, at most four per shuffle partition regardless of input size.
        slice_prefixes = broadcast(
            slice_summaries.select(*_SLICE_KEYS, prefix_aggregates.alias("_carry"))
        )
        combined = {name: or_zero(name) + or_zero(f"_carry.{name}") for name in sums}
        combined |= {name: greatest(name, f"_carry.{name}") for name in maxima}
        parts.append(
            add_window_aggregates(hot_slices, _SLICE_KEYS)
            .join(slice_prefixes, _SLICE_KEYS)
            .withColumns(combined)
            .drop(*_SLICE_KEYS, "_carry")
        )
    return [part.withColumns({name: or_zero(name) for name in sums}) for part in parts]


def _slice_hot_groups(
    df: DataFrame,
    group_by: list[str],
    order_by: Sequence[ColumnOrName],
    sampled: DataFrame | None = None,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split ``df`` into non-skewed and hot groups, giving the hot rows a ``_slice`` that increases in sort order.

    Slice boundaries come from a random sample, so the sliced rows are materialized: every consumer and every
    retried task must see the same slices.
    """
    non_skewed = None
    if group_by:
        hot_keys = HotKeys(df if sampled is None else sampled, group_by)
        if not hot_keys:
            return df, None
        non_skewed = df.filter(~hot_keys.is_hot)
        df = df.filter(hot_keys.is_hot)
    # The current partition ID is the last range key, so even exact duplicates can be spread across slices.
    hot_slices = (
        df.withColumns(
            {"_group": sort_key(group_by or [lit(0)]), "_slice": spark_partition_id()}
        )
        .repartitionByRange(
            2 * get_shuffle_partitions(df.sparkSession),
            *group_by,
            *map(as_column, order_by),
            "_slice",
        )
        .withColumn("_slice", spark_partition_id())
    )
    return non_skewed, materialize(hot_slices)


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _collect_sorted_structs(columns: Sequence[str]) -> Column:
    return sort_array(collect_list(struct(*columns)))
