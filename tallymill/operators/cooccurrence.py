"""Exact co-occurrence counts for item pairs that share many groups, such as movies rated by the same users.

This is the product of a sparse matrix with its transpose. Items are indexed by ascending frequency and partitioned
into blocks, and each pair is counted in the block of its rarer item. A group's items are shuffled once per block,
regardless of how many pairs they form there; pairs are generated, aggregated and filtered within the task. Pairs
of two hot items would skew their block, so they are aggregated map-side instead.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.numbers import or_zero
from tallymill.operators import stripes
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.joins import Dimension, join_dimension
from tallymill.operators.ordering import top_k
from tallymill.operators.skew import replicate_rows
from tallymill.operators.windows import with_row_number, collect_ordered_blocks
from tallymill.session import (
    broadcast_limit,
    get_min_hot_rows,
    get_shuffle_partitions,
    get_tile_size,
)
from tallymill.sources.scratch import materialize

# Capped because each isolated group adds one element to every array in a lookup table.
_MAX_ISOLATED_GROUPS = 16
# Multiplier for the session's tile size. Packed items are much cheaper than rows, so tiles can be larger.
_TILE_FACTOR = 4
_TILE_KEYS = ["group", "block_no"]
_NARROWER_THAN_DOUBLE = ("tinyint", "smallint", "int", "float")


def frequent_pairs(
    df: DataFrame,
    group_col: ColumnOrName,
    item_col: ColumnOrName,
    min_support: int,
    weight: str | None = None,
) -> DataFrame:
    """Find the pairs ``item`` < ``other`` that co-occur in at least ``min_support`` groups.

    ``n_common`` counts the shared groups and ``dot`` is the dot product of the two items' weights. ``df`` must
    have one row per group and item, and is scanned more than once. Weights are multiplied as doubles, but
    narrower types are shuffled without widening.

    Large groups are split into tiles across tasks. The largest are excluded from pair generation: fewer than
    ``min_support`` groups cannot make a pair frequent, so they are only looked up for pairs found in other groups.
    """
    df = df.select(
        as_column(group_col).alias("group"),
        as_column(item_col).alias("name"),
        (col(weight) if weight else lit(1).cast("tinyint")).alias("weight"),
    )
    if dict(df.dtypes)["weight"] not in _NARROWER_THAN_DOUBLE:
        df = df.withColumn("weight", col("weight").cast("double"))
    spark = df.sparkSession
    tile_size = _TILE_FACTOR * get_tile_size(df.sparkSession)
    frequent_items = count_by_key(df, "name", "n").filter(col("n") >= min_support)
    item_counts = Dimension.of(
        with_row_number(frequent_items, [], ["n", "name"], "item")
    )
    item_index = col("item").cast("int" if item_counts.n_rows < 1 << 31 else "long")
    item_lookup = replace(item_counts, rows=item_counts.rows.select(item_index, "name"))
    indexed = _with_item_indices(df, item_lookup).drop("name")
    tiles = materialize(
        collect_ordered_blocks(
            indexed, "group", ["item", "weight"], tile_size, sampled=df
        )
    )

    rows_per_partition = item_counts.rows.agg(
        F.sum("n") / get_shuffle_partitions(spark)
    ).scalar()
    hot_items = item_counts.rows.filter(
        (col("n") >= get_min_hot_rows(spark)) & (col("n") > rows_per_partition / 2)
    )
    min_hot_index = hot_items.agg(F.min("item")).first()[0]

    large_groups = count_by_key(tiles.filter(col("block_no") > 1), "group", "size")
    isolated = Dimension.of(
        top_k(
            large_groups, "size", "group", min(min_support - 1, _MAX_ISOLATED_GROUPS)
        ).drop("size")
    )
    remaining_tiles = (
        tiles.join(broadcast(isolated.rows), "group", "left_anti")
        if isolated.n_rows
        else tiles
    )
    pairs = _count_pairs(remaining_tiles, min_support - isolated.n_rows, min_hot_index)
    if not item_lookup.is_small():
        # Avoid recomputation: the item lookup first scans the pairs for hot keys.
        pairs = materialize(pairs)
    if isolated.n_rows:
        pairs = _add_isolated_groups(
            pairs, tiles.join(broadcast(isolated.rows), "group"), isolated.n_rows
        )
        pairs = pairs.filter(col("n_common") >= min_support)

    name_cols = ["name_item", "name_other"]
    named = with_item_values(pairs, item_lookup, "name")
    return named.select(
        least(*name_cols).alias("item"),
        greatest(*name_cols).alias("other"),
        "n_common",
        "dot",
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return every pair as both (item, other) and (other, item)."""
    swapped = struct(col("other").alias("item"), col("item").alias("other"))
    return pairs.select(
        inline(array(struct("item", "other"), swapped)),
        *pairs.drop("item", "other").columns,
    )


def with_item_values(
    pairs: DataFrame, values: DataFrame | Dimension, prefix: str, how: str = "inner"
) -> DataFrame:
    """Join ``values`` (item, value) to both items of each pair, as ``<prefix>_item`` and ``<prefix>_other``."""
    lookup, joined = Dimension.of(values), pairs
    for side in ("item", "other"):
        joined = join_dimension(
            joined, lookup.renamed(side, f"{prefix}_{side}"), side, how, sampled=pairs
        )
    return joined


def _with_item_indices(df: DataFrame, item_lookup: Dimension) -> DataFrame:
    """Add each row's ``item`` index, starting at 1 for the least frequent item.

    If the lookup table is too large to broadcast, its most frequent items are still broadcast, up to the session's
    limit. Only rows for the remaining items are shuffled.
    """
    max_bytes = broadcast_limit(df.sparkSession)
    item_index = col("item")
    if 0 < max_bytes < item_lookup.n_bytes:
        n_broadcast_rows = item_lookup.n_rows * max_bytes // item_lookup.n_bytes
        top_items = Dimension.of(
            item_lookup.rows.filter(item_index > item_lookup.n_rows - n_broadcast_rows)
        )
        if top_items.is_small():
            joined = join_dimension(df, top_items, "name", "left")
            unmatched = joined.filter(item_index.isNull()).drop("item")
            return joined.filter(item_index.isNotNull()).unionByName(
                join_dimension(unmatched, item_lookup, "name")
            )
    return join_dimension(df, item_lookup, "name")


def _count_pairs(
    tiles: DataFrame, min_support: int, min_hot_index: int | None
) -> DataFrame:
    """Count item index pairs found in at least ``min_support`` groups. Indices >= ``min_hot_index`` are hot."""
    n_blocks, has_split_groups = _plan_blocks(tiles)
    dtypes = dict(tiles.select(inline("items")).dtypes)
    stripe_schema = stripes.STRIPES.format(**dtypes)
    sum_schema = stripes.SUMS.format(**dtypes)
    tile_pairs = tiles.select(
        "items", col("items").alias("partners"), lit(True).alias("is_own_tile")
    )
    if has_split_groups:
        replicated = replicate_rows(
            tiles.filter(col("block_no") > 1), col("block_no") - 1, "earlier_no"
        )
        replicated = replicated.select("group", "earlier_no", "items").toDF(
            *_TILE_KEYS, "partners"
        )
        tile_pairs = tile_pairs.union(
            tiles.join(replicated.hint("merge"), _TILE_KEYS).select(
                "items", "partners", lit(False)
            )
        )

    def unpack_tile_pairs(left_items: Column, right_items: Column) -> DataFrame:
        columns = (
            left_items["item"],
            left_items["weight"],
            right_items["item"],
            right_items["weight"],
            "is_own_tile",
        )
        return tile_pairs.select(*columns).toDF(
            "leads", "lead_weights", "others", "weights", "is_own_tile"
        )

    cold_items = (
        col("items")
        if min_hot_index is None
        else F.filter("items", lambda entry: entry["item"] < min_hot_index)
    )
    pairs = (
        unpack_tile_pairs(cold_items, col("partners"))
        .mapInArrow(partial(stripes.pack_stripes, n_blocks), stripe_schema)
        .repartition(get_shuffle_partitions(tiles.sparkSession), "block")
        .sortWithinPartitions("block")
        .mapInArrow(partial(stripes.add_up_blocks, min_support), sum_schema)
    )
    if min_hot_index is None:
        return pairs
    hot_tiles = unpack_tile_pairs(
        *[
            F.filter(side, lambda entry: entry["item"] >= min_hot_index)
            for side in ("items", "partners")
        ]
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_common", "dot")]
    hot_pairs = (
        hot_tiles.mapInArrow(stripes.add_up_in_place, sum_schema)
        .groupBy("item", "other")
        .agg(*sum_exprs)
    )
    return pairs.union(hot_pairs.filter(col("n_common") >= min_support))


def _plan_blocks(tiles: DataFrame) -> tuple[int, bool]:
    """Return the smallest block count that fits in memory (at least two per task) and whether any group is split."""
    size = F.size("items").cast("double")
    n_tile_pairs = col("block_no")
    n_left_items = when(n_tile_pairs == 1, size).otherwise(
        _TILE_FACTOR * get_tile_size(tiles.sparkSession)
    )
    block_counts = [
        get_shuffle_partitions(tiles.sparkSession) << power for power in range(1, 21)
    ]
    size_exprs = [
        or_zero(F.sum(size * n_tile_pairs * least(n_left_items / n, lit(1))))
        for n in block_counts
    ]
    has_split_groups, *block_sizes = tiles.agg(
        bool_or(n_tile_pairs > 1), *size_exprs
    ).first()
    valid_counts = [
        n
        for n, n_entries in zip(block_counts, block_sizes)
        if n_entries <= stripes.ENTRIES_AT_ONCE / 2
    ]
    return min(valid_counts, default=block_counts[-1]), bool(has_split_groups)


def _add_isolated_groups(
    pairs: DataFrame, tiles: DataFrame, n_groups: int
) -> DataFrame:
    """Add the contributions of the isolated groups, indexed by ``pos``, to each pair's ``n_common`` and ``dot``."""
    weight = col("weight").cast("double")
    group_weights = [F.max(when(col("pos") == i + 1, weight)) for i in range(n_groups)]
    weights = (
        tiles.select("pos", inline("items")).groupBy("item").agg(array(*group_weights))
    )
    products = [
        col("weights_item")[i] * col("weights_other")[i] for i in range(n_groups)
    ]
    return with_item_values(pairs, weights, "weights", "left").select(
        "item",
        "other",
        (
            col("n_common")
            + sum(product.isNotNull().cast("long") for product in products)
        ).alias("n_common"),
        (col("dot") + sum(map(or_zero, products))).alias("dot"),
    )
