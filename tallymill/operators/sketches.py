"""Fixed-size sketches that can be merged across tasks, files and periods."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallymill.functions.columns import ColumnOrName, as_column

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
_REGISTER_BITS = 14
# A frequent-items sketch that tracks m items has an error of at most 3 / m of the total count.
_TRACKED_PER_ERROR = 3
_MERGE_FAN_IN = 256


def distinct_sketch(value: ColumnOrName) -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of the non-null values, including empty strings."""
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def distinct_estimate(sketches: ColumnOrName) -> Column:
    """Return an aggregate that merges ``distinct_sketch`` sketches and estimates their distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def estimate_frequent_items(
    df: DataFrame, item_col: str, min_share: float
) -> DataFrame:
    """Return the items that make up at least ``min_share`` of the rows, with ``est_cnt`` and the exact ``n_total``.

    Runs in one pass, with memory that depends only on ``min_share``. There are no false negatives, the error is
    at most ``min_share / 4`` of the row count, and no item with a share below ``min_share / 2`` is returned.
    Sketches are merged in a two-level tree, so no task receives a sketch from every other task.
    """
    max_error = min_share / 4
    n_tracked = math.ceil(_TRACKED_PER_ERROR / max_error)
    partial_sketches = (
        df.withColumn("_branch", floor(spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("_branch")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(item_col), lit(n_tracked)
            ).alias("summary"),
            count("*").alias("n_total"),
        )
    )
    # Spark cannot combine zero sketches. Unlike a global aggregate, grouping by a constant avoids that on empty input.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("summary"), lit(n_tracked)).alias(
            "summary"
        ),
        F.sum("n_total").alias("n_total"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("summary"), lit(math.ceil(2 / min_share))
    )
    estimates = merged_sketch.select(
        inline(top_items).alias(item_col, "est_cnt"), "n_total"
    )
    return estimates.filter(col("est_cnt") >= (min_share - max_error) * col("n_total"))
