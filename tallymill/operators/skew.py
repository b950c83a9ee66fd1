"""In-memory size estimation and hot key detection, used to choose an execution plan for an input.

These statistics only affect how work is distributed across tasks. They never change the results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallymill.functions.columns import ColumnNames, as_list
from tallymill.functions.numbers import or_zero, safe_divide
from tallymill.session import get_min_hot_rows, get_shuffle_partitions

SALT = "_salt"
BYTES_PER_FIELD = 8

_MIN_SAMPLES_PER_HOT_KEY = 100
_SPLITS_PER_TASK = 8
_MIN_PAGE_SIZE = 1024


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate for the in-memory size of ``rows`` in bytes."""
    row_bytes = lit(BYTES_PER_FIELD * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += or_zero(octet_length(col(field.name).cast("string")))
    return or_zero(F.sum(row_bytes))


def estimate_distinct_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory bytes of the distinct ``rows`` without shuffling them."""
    return safe_divide(total_bytes(rows), count("*")) * approx_count_distinct(
        xxhash64(*rows.columns)
    )


def replicate_rows(rows: DataFrame, n_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row ``n_copies`` (at least 1) times, numbering the copies from 1 in ``index_col``.

    A row with many copies is expanded across multiple tasks.
    """
    page_size = greatest(ceil(sqrt(n_copies)), lit(_MIN_PAGE_SIZE))
    pages = rows.withColumn(index_col, explode(sequence(lit(1), n_copies, page_size)))
    pages = pages.repartition(get_shuffle_partitions(rows.sparkSession), *pages.columns)
    return pages.withColumn(
        index_col,
        explode(sequence(index_col, least(n_copies, col(index_col) + page_size - 1))),
    )


def apply_by_key(
    rows: DataFrame,
    key: str,
    n_tasks: int,
    transform: Callable[[DataFrame], DataFrame],
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Apply a ``transform`` that handles each ``key`` independently, using one shuffle for all of its steps.

    Rows with hot keys are not repartitioned, so ``transform`` can partially aggregate them before each shuffle.
    Hot keys are detected in ``rows``. Pass ``sampled`` to use a cheaper DataFrame with the same keys instead.
    """
    if not (hot_keys := HotKeys(rows if sampled is None else sampled, key, n_tasks)):
        return transform(rows.repartition(n_tasks, key))
    return transform(
        rows.filter(~hot_keys.is_hot).repartition(n_tasks, key)
    ).unionByName(transform(rows.filter(hot_keys.is_hot)))


class HotKeys:
    """The values of ``keys`` that each account for more than half of an average task's share of ``rows``.

    Hot keys are detected in one pass over a sample. By definition there are at most two per task, regardless of
    input size. ``n_tasks`` defaults to the number of shuffle partitions. The instance is falsy if no key is hot.
    """

    def __init__(self, rows: DataFrame, keys: ColumnNames, n_tasks: int | None = None):
        spark = rows.sparkSession
        # Cast before hashing so that the other side of a join can use different key types.
        self._fingerprint = xxhash64(
            *[col(key).try_cast(rows.schema[key].dataType) for key in as_list(keys)]
        )
        fraction = min(1.0, _MIN_SAMPLES_PER_HOT_KEY / get_min_hot_rows(spark))
        sample_counts = (
            rows.select(self._fingerprint.alias("key"))
            .sample(fraction, seed=1)
            .groupBy("key")
            .count()
        )
        load_ratio = (
            col("count")
            * (n_tasks or get_shuffle_partitions(spark))
            / sample_counts.agg(F.sum("count")).scalar()
        )
        hot_keys = sample_counts.filter(
            (col("count") >= fraction * get_min_hot_rows(spark)) & (load_ratio > 0.5)
        )

        self._by_pieces: dict[int, list[int]] = defaultdict(list)
        for fingerprint, ratio in hot_keys.select("key", load_ratio).collect():
            self._by_pieces[2 ** math.ceil(math.log2(ratio * _SPLITS_PER_TASK))].append(
                fingerprint
            )

    def __bool__(self) -> bool:
        return bool(self._by_pieces)

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys; never null."""
        return self._n_pieces > 1

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that splits each hot key into buckets, with more buckets for hotter keys.

        The salt is a hash of the row's values and, to separate exact duplicates, its partition ID. Unlike a random
        salt, it stays the same when a retried task receives its rows in a different order.
        """
        hashable_columns = [
            field.name
            for field in rows.schema
            if "map<" not in field.dataType.simpleString()
        ]
        salt = pmod(F.hash(spark_partition_id(), *hashable_columns), self._n_pieces)
        return rows.withColumn(SALT, when(self.is_hot, salt).otherwise(0))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once for every salt value that ``scatter`` can assign to it."""
        return rows.withColumn(SALT, explode(sequence(lit(0), self._n_pieces - 1)))

    @cached_property
    def _n_pieces(self) -> Column:
        cases = [
            when(self._fingerprint.isin(fingerprints), n_buckets)
            for n_buckets, fingerprints in self._by_pieces.items()
        ]
        return coalesce(*cases, lit(1))
