"""Reproducible sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tallymill.functions.columns import ColumnNames
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.ordering import top_k_per_group

_MANTISSA_BITS = 53


def sample_per_group(
    df: DataFrame, group_by: ColumnNames, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group, uniformly without replacement; duplicates count as separate rows.

    Each row gets an arrival time from a hash of its values, and the earliest arrivals are selected. The sample
    therefore depends on the seed and the data, not on row order or partitioning. A row with many duplicates needs
    only its ``sample_size`` earliest arrivals, which are cumulative sums of exponential intervals with increasing means.
    """
    n_copies = col("_n_copies")

    def draw_interval(arrival_index: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(lit(seed), arrival_index, *df.columns), 64 - _MANTISSA_BITS
        )
        return -log((bits + 1) / float(1 << _MANTISSA_BITS)) / (
            n_copies - arrival_index + 1
        )

    arrivals = count_by_key(df, df.columns, "_n_copies").withColumn(
        "_arrival", explode(sequence(lit(1), least(n_copies, lit(sample_size))))
    )
    arrival_time = aggregate(
        sequence(lit(1), "_arrival"), lit(0.0), lambda acc, i: acc + draw_interval(i)
    )
    candidates = arrivals.select(*df.columns, arrival_time.alias("_time"))
    return top_k_per_group(
        candidates, group_by, ["_time", *df.columns], sample_size
    ).select(*df.columns)
