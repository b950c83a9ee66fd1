"""Joins that stay distributed across many tasks, even when the join keys are skewed.

``join_dimension``, ``salted_join`` and ``many_to_many_join`` return the same result as a plain join and differ
only in how they distribute the work. The others add handling for missing or duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.columns import ColumnOrName, ColumnNames, as_list
from tallymill.functions.fields import normalize_key
from tallymill.operators.aggregates import average_by_key, count_by_key, last_by_key
from tallymill.operators.records import tagged_union
from tallymill.operators.skew import BYTES_PER_FIELD, SALT, HotKeys, total_bytes
from tallymill.session import (
    broadcast_limit,
    get_shuffle_partitions,
    is_skew_join_enabled,
    get_tile_size,
)
from tallymill.sources.scratch import materialize, save_and_measure

# Default lookup value for a key that is missing from the dimension.
NOT_FOUND = "Not Found"


@dataclass(frozen=True)
class Dimension:
    """A materialized dimension with its row count and uncompressed size, for reuse across joins."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, source: DataFrame | Dimension) -> Dimension:
        """Materialize and measure ``source`` if needed, so the statistics describe exactly the rows to be joined."""
        if isinstance(source, Dimension):
            return source
        materialized_df, stats = save_and_measure(
            source, materialize, n_rows=count("*"), n_bytes=total_bytes(source)
        )
        return cls(materialized_df, stats.n_rows, stats.n_bytes)

    def is_small(self, n_extra_fields: int = 0) -> bool:
        """Return whether the data fits the session's broadcast limit with ``n_extra_fields`` more numeric columns."""
        n_bytes = self.n_bytes + self.n_rows * n_extra_fields * BYTES_PER_FIELD
        return n_bytes <= broadcast_limit(self.rows.sparkSession)

    def renamed(self, *columns: str) -> Dimension:
        """Return a copy with the columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame | Dimension,
    on: ColumnNames,
    how: str = "inner",
    strategy: str = "merge",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting the dimension if it is small and salting otherwise.

    A dimension measured as large uses ``strategy``, even if Spark's estimate from its compressed source is small.
    """
    dimension = Dimension.of(dimension)
    if dimension.is_small():
        return facts.join(broadcast(dimension.rows), as_list(on), how)
    return salted_join(facts, dimension.rows, on, how, strategy, sampled)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    strategy: str | None = None,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join with hot keys salted to spread their facts across tasks. Only hot keys' dimension rows are replicated.

    ``strategy`` is a join hint, 'shuffle_hash' or 'merge'; if omitted, Spark chooses. Hot keys are detected
    in the facts, or in ``sampled``, which should hold the same keys and be cheaper to compute.
    """
    on = as_list(on)
    if hot_keys := HotKeys(facts if sampled is None else sampled, on):
        facts = hot_keys.scatter(facts)
        dimension = hot_keys.replicate(dimension)
        on = [*on, SALT]
    return facts.join(
        dimension.hint(strategy) if strategy else dimension, on, how
    ).drop(SALT)


def many_to_many_join(left: DataFrame, right: DataFrame, on: ColumnNames) -> DataFrame:
    """Inner join on keys that can have many rows on both sides. Both inputs are read twice, so materialize them.

    A key's cost is the product of its row counts, which neither sampling nor Spark's skew join handling can
    detect. Each side of a hot key is therefore split into tiles, and each pair of tiles gets its own join key.
    The partition count is fixed to stop Spark from coalescing partitions with small inputs.
    """
    on, spark = as_list(on), left.sparkSession
    n_tiles = [
        ceil(count_if(col("_side") == side) / get_tile_size(spark))
        for side in ("left", "right")
    ]
    tile_counts = (
        tagged_union({"left": left.select(*on), "right": right.select(*on)}, "_side")
        .groupBy(*on)
        .agg(
            struct(n_tiles[0].alias("left"), n_tiles[1].alias("right")).alias(
                "_n_tiles"
            )
        )
    )
    hot_keys = Dimension.of(
        tile_counts.filter(greatest("_n_tiles.left", "_n_tiles.right") > 1)
    )
    join_keys = [*on, "_left", "_right"] if hot_keys.n_rows else on

    def distribute(df: DataFrame, side: str, other_side: str) -> DataFrame:
        if hot_keys.n_rows:
            n_side_tiles, n_other_tiles = (
                greatest(col("_n_tiles")[name], lit(1)) for name in (side, other_side)
            )
            df = (
                join_dimension(df, hot_keys, on, "left")
                .withColumn(f"_{side}", pmod(xxhash64(*df.columns), n_side_tiles))
                .withColumn(
                    f"_{other_side}", explode(sequence(lit(0), n_other_tiles - 1))
                )
                .drop("_n_tiles")
            )
        return df.repartition(get_shuffle_partitions(spark), *join_keys)

    joined_df = distribute(left, "left", "right").join(
        distribute(right, "right", "left").hint("merge"), join_keys
    )
    return joined_df.drop("_left", "_right")


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, bucketed: bool = False, expected_bytes: float = 0
) -> DataFrame:
    """Drop rows that cannot match before a join with few keys, so they are never shuffled or sorted.

    The keys are materialized and measured. If ``df`` is ``bucketed`` by them, each task receives only its own
    partition of keys; otherwise all are broadcast. If that would exceed the session's broadcast limit, ``df`` is
    returned unchanged for the later join to filter. Keys whose ``expected_bytes`` exceed it are not read at all.
    """
    spark = df.sparkSession
    n_partitions, strategy = (
        (get_shuffle_partitions(spark), "shuffle_hash")
        if bucketed
        else (1, "broadcast")
    )
    max_bytes = n_partitions * broadcast_limit(spark)
    if expected_bytes > max_bytes or (lookup := Dimension.of(keys)).n_bytes > max_bytes:
        return df
    return df.join(lookup.rows.hint(strategy), keys.columns, "left_semi")


def broadcast_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: ColumnNames,
    default: str = NOT_FOUND,
    dimension_order: Sequence[str] = (),
) -> DataFrame:
    """Left join facts to the last dimension row per key, filling nulls in its string columns with ``default``.

    The facts are not shuffled unless the dimension is too large to broadcast.
    """
    lookup = Dimension.of(_deduplicate_by_key(dimension, on, dimension_order))
    strategy = "broadcast" if lookup.is_small() else "merge"
    return _join_with_skew_handling(facts, lookup.rows, on, "left", strategy).fillna(
        default, _value_columns(lookup.rows, on)
    )


def repartition_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: ColumnNames,
    fact_id: ColumnNames,
    default: str = "",
    fact_order: Sequence[ColumnOrName] = (),
    dimension_order: Sequence[str] = (),
    broadcast_if_small: bool = False,
) -> DataFrame:
    """Keep the last fact per ``fact_id`` and join key, then left join to a dimension of any size.

    A small dimension uses a hash join. Hash tables cannot spill, so a larger one uses a sort-merge join.
    """
    unique_facts = last_by_key(facts, [*as_list(fact_id), *as_list(on)], fact_order)
    lookup = Dimension.of(_deduplicate_by_key(dimension, on, dimension_order))
    strategy = (
        "merge"
        if not lookup.is_small()
        else "broadcast" if broadcast_if_small else "shuffle_hash"
    )
    return _join_with_skew_handling(
        unique_facts, lookup.rows, on, "left", strategy
    ).fillna(default, _value_columns(lookup.rows, on))


def sort_merge_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    broadcast_if_small: bool = False,
) -> DataFrame:
    """Sort-merge join facts to the dimension keys that occur exactly once, holding neither side in memory.

    Facts are never duplicated. ``find_duplicate_keys`` lists the ambiguous keys that are treated as missing.
    A left join also keeps the unmatched facts, with nulls.
    """
    value_aggs = [any_value(name).alias(name) for name in _value_columns(dimension, on)]
    aggregated_df = dimension.groupBy(*as_list(on)).agg(
        count("*").alias("_n_rows"), *value_aggs
    )
    lookup = Dimension.of(aggregated_df.filter(col("_n_rows") == 1).drop("_n_rows"))
    strategy = "broadcast" if broadcast_if_small and lookup.is_small() else "merge"
    return _join_with_skew_handling(facts, lookup.rows, on, how, strategy)


def find_duplicate_keys(dimension: DataFrame, on: ColumnNames) -> DataFrame:
    """Return the keys that occur more than once in the dimension, with their ``n_rows``."""
    return count_by_key(dimension, on, "n_rows").filter(col("n_rows") > 1)


def unmatched_keys(facts: DataFrame, dimension: DataFrame, on: str) -> DataFrame:
    """Return each fact ``key_value`` missing from the dimension, with its ``n_rows`` and a ``suggested_key``.

    The suggestion is the dimension key that matches after ``normalize_key`` is applied to both. It is null if
    there is no such key, or more than one.
    """
    dimension_keys = dimension.select(col(on).alias("key_value"))
    fact_key_counts = count_by_key(
        facts.select(col(on).alias("key_value")).dropna(), "key_value", "n_rows"
    )
    unmatched_df = materialize(
        fact_key_counts.join(dimension_keys.distinct(), "key_value", "left_anti")
    )
    normalized_key = normalize_key("key_value").alias("_loose")
    unique_match = when(
        F.min("key_value") == F.max("key_value"), F.min("key_value")
    ).alias("suggested_key")
    suggestions = dimension_keys.groupBy(normalized_key).agg(unique_match)
    return join_dimension(
        unmatched_df.select("*", normalized_key), suggestions, "_loose", "left"
    ).drop("_loose")


def join_average(
    dimension: DataFrame,
    facts: DataFrame,
    on: ColumnNames,
    value_col: str,
    output_col: str = "average",
    default: float = 0.0,
    keep_orphans: bool = False,
    dimension_order: Sequence[str] = (),
) -> DataFrame:
    """Return each key's last dimension row with the mean of its facts, or ``default`` if it has none.

    Facts are averaged first, so the join is one-to-one. ``keep_orphans`` includes keys found only in the facts.
    """
    averages = average_by_key(facts, on, value_col, output_col)
    joined_df = _deduplicate_by_key(dimension, on, dimension_order).join(
        averages, on, "full" if keep_orphans else "left"
    )
    return joined_df.withColumn(output_col, coalesce(output_col, lit(default)))


def _join_with_skew_handling(
    facts: DataFrame, dimension: DataFrame, on: ColumnNames, how: str, strategy: str
) -> DataFrame:
    """Join using Spark's shuffle-time skew handling, sampling and salting hot keys only if that is disabled."""
    if strategy == "broadcast" or is_skew_join_enabled(facts.sparkSession):
        return facts.join(dimension.hint(strategy), as_list(on), how)
    return salted_join(facts, dimension, on, how, strategy)


def _deduplicate_by_key(
    dimension: DataFrame, on: ColumnNames, order_by: Sequence[str]
) -> DataFrame:
    return last_by_key(dimension, on, order_by).drop(*order_by)


def _value_columns(dimension: DataFrame, on: ColumnNames) -> list[str]:
    return [name for name in dimension.columns if name not in as_list(on)]
