"""Sorting and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallymill.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_list,
    with_tiebreaker,
)
from tallymill.operators.aggregates import last_by_key


def sort_by_count(rows: DataFrame, count_col: str, label_col: str) -> DataFrame:
    """Return (count, label) sorted by ascending count, then label. Even identical rows are spread across tasks."""
    return rows.select(count_col, label_col).orderBy(
        with_tiebreaker([count_col, label_col])
    )


def secondary_sort(
    rows: DataFrame, group_by: ColumnNames, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows by group, then by ``order_by`` within each group.

    Rows are range-partitioned on both, so a large group spans adjacent partitions instead of
    overloading one. Use ``windows.collect_ordered_blocks`` to get groups as ordered arrays.
    """
    return rows.orderBy(with_tiebreaker([*as_list(group_by), *order_by]))


def top_k(rows: DataFrame, score: str, tie_break: str, k: int = 30) -> DataFrame:
    """Return the top ``k`` rows by score, with a leading 1-based ``pos``. Ties go to the smaller ``tie_break``.

    Each task keeps only its local top ``k``, avoiding a full sort. The results are merged into one sorted
    partition, where row IDs are consecutive from 0.
    """
    top_df = rows.orderBy(desc(score), asc(tie_break)).limit(k)
    return top_df.select((monotonically_increasing_id() + 1).alias("pos"), "*")


def top_k_distinct_scores(
    rows: DataFrame, score: str, survivor: str, k: int = 30
) -> DataFrame:
    """Return the row with the greatest ``survivor`` value for each of the ``k`` highest distinct scores."""
    return top_k(last_by_key(rows, score, [survivor]), score, survivor, k)


def top_k_per_group(
    rows: DataFrame, group_by: ColumnNames, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``pos`` after the group columns.

    Each task limits every group to ``k`` rows before the shuffle, so no task receives a large group.
    Spark applies this optimization up to a threshold on ``k``; above it, the limit is applied explicitly.
    """
    group_by = as_list(group_by)
    value_cols = [name for name in rows.columns if name not in group_by]
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = _filter_top_k(
            rows.withColumn("_task", spark_partition_id()),
            [*group_by, "_task"],
            order_by,
            k,
        )
    return _filter_top_k(rows, group_by, order_by, k).select(
        *group_by, col("pos").cast("long"), *value_cols
    )


def _filter_top_k(
    rows: DataFrame, group_by: list[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("pos", row_number).filter(col("pos") <= k)
