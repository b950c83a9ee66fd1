"""Small helpers shared by all column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, spark_partition_id, struct

ColumnOrName = Column | str
ColumnNames = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    """Normalize a column or column name to a ``Column``."""
    return col(column) if isinstance(column, str) else column


def as_list(names: ColumnNames) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def sort_key(columns: Sequence[ColumnOrName]) -> Column:
    """Build a composite sort key that orders by ``columns``, each ascending with nulls first."""
    return struct(
        *[as_column(column).alias(f"_{index}") for index, column in enumerate(columns)]
    )


def with_tiebreaker(order_by: Sequence[ColumnOrName]) -> list[Column]:
    """Append the partition id to ``order_by`` to avoid skew in a global sort with many equal keys.

    Spark sends rows with equal sort keys to a single task. Breaking ties by source partition spreads them
    across tasks and keeps the order deterministic when a task is retried.
    """
    return [*map(as_column, order_by), spark_partition_id()]
