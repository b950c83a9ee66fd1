"""Sum aggregation over a bipartite graph of groups and items, for iterative algorithms that reuse the same edges.

Groups are partitioned into blocks and items into shards. Edges are shuffled at most once and stay co-located with
their group's block. An item's values are then sent once to each block that needs them, regardless of how many edges
it has there, and each block returns one partial sum. Sender and receiver use the same order, so messages need no ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tallymill.functions.numbers import or_zero
from tallymill.operators import graph_tiles
from tallymill.operators.graph_tiles import MESSAGE_SCHEMA, GROUP_ROW_SHARD, ResponseFn
from tallymill.operators.skew import HotKeys
from tallymill.session import default_settings, get_min_hot_rows, estimate_task_count
from tallymill.sources.scratch import IterationState, materialize

# The columns that locate an item: its shard and its index within that shard.
ADDRESS = ["_shard", "_place"]

# These bound task memory: a task holds eight bytes per edge of its block, or all messages of one shard.
_EDGES_PER_BLOCK = 1 << 23
_EDGES_PER_SHARD = 1 << 19
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def repartition_by_group(rows: DataFrame, group: str) -> DataFrame:
    """Repartition ``rows`` by ``group`` into partitions small enough to aggregate without spilling.

    Edges aggregated from the result by group and item, and then materialized, are packed without another shuffle.
    The input is returned unchanged if it fits in one block or any group is a hot key.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    n_blocks = _estimate_block_count(spark, n_rows)
    if n_blocks == 1 or HotKeys(rows, group, n_blocks):
        return rows
    return rows.repartition(
        n_blocks * math.ceil(estimate_task_count(spark, n_rows) / n_blocks), group
    )


class PackedGraph:
    """Materialized ``edges`` between ``group`` and ``item`` nodes, partitioned once. Use as a context manager.

    ``items`` has each item's ``ADDRESS``, ``n_edges`` and ``total``, the sum of its edges' ``value``. Methods that
    take items require every item, with its address columns. If ``weighted``, values sent to a group are multiplied by
    the edge's value. To avoid skew, hot groups are spread over all blocks and aggregated with a regular join.
    """

    def __init__(
        self,
        edges: DataFrame,
        group: str,
        item: str,
        value: str | None = None,
        weighted: bool = False,
    ):
        spark = edges.sparkSession
        self.group = group
        self.item = item
        edges = edges.select(group, item, or_zero(value or lit(0)).cast("double")).toDF(
            "group", "item", "value"
        )
        edges = edges.dropna(subset=["group", "item"])
        n_partitions = edges.rdd.getNumPartitions()
        is_misplaced = (
            pmod(F.hash("group"), lit(max(1, n_partitions))) != spark_partition_id()
        )
        n_edges, n_misplaced = (
            edges.select(is_misplaced.alias("stray"))
            .agg(count("*"), count_if("stray"))
            .first()
        )
        self._n_blocks = _estimate_block_count(spark, n_edges)
        self._group_type, item_type = (
            edges.schema[node].dataType.simpleString() for node in ("group", "item")
        )
        self._weight = col("_value") if weighted else lit(1.0)
        n_shards = self._n_blocks * max(
            1, math.ceil(n_edges / self._n_blocks / _EDGES_PER_SHARD)
        )

        block, self._hot_groups = xxhash64("group"), []
        if self._n_blocks > 1 and (hot_keys := HotKeys(edges, "group", self._n_blocks)):
            block = when(hot_keys.is_hot, xxhash64("group", "item")).otherwise(block)
            hot_edges = edges.filter(hot_keys.is_hot).toDF("_group", item, "_value")
            hot_group_stats = hot_edges.groupBy("_group").agg(
                count("*"), F.sum("_value")
            )
            self._hot_groups = list(map(tuple, hot_group_stats.collect()))

        if n_misplaced or self._hot_groups or n_partitions < self._n_blocks:
            block = pmod(block, lit(self._n_blocks)).cast("int")
            edges = edges.repartitionById(self._n_blocks, block)
        else:
            # The edges are already partitioned by group, so any partitions can be coalesced into a block.
            edges, block = edges.coalesce(self._n_blocks), spark_partition_id()
        partition_cols = {"block": block, "shard": pmod(F.hash("item"), lit(n_shards))}
        edges = edges.withColumns(partition_cols).sortWithinPartitions("shard")
        tiles = edges.mapInArrow(
            partial(graph_tiles.pack_block, self._hot_groups, weighted),
            "block int, shard int, groups binary, item_runs binary, weights binary, group_tallies binary, "
            f"item_tallies binary, group_names array<{self._group_type}>, item_names array<{item_type}>",
        )
        tiles = IterationState(spark, "tiles").save(tiles)
        tile_items = tiles.filter(col("shard") != GROUP_ROW_SHARD).select(
            "shard", "block", "item_names", "item_tallies"
        )
        schema = f"shard int, block int, places binary, item {item_type}, place int, n_edges long, total double"
        indexed = (
            self._laid_out(tile_items, "shard")
            .groupBy("shard")
            .applyInArrow(graph_tiles.number_items, schema)
        )
        indexed = IterationState(spark, "routes").save(indexed)

        items = indexed.filter(col("block").isNull()).select(
            "item", "shard", "place", "n_edges", "total"
        )
        self.items = items.toDF(item, *ADDRESS, "n_edges", "total")
        if self._hot_groups:
            addresses = self.items.select(item, *ADDRESS)
            self._hot_edges = materialize(
                hot_edges.join(addresses.hint("merge"), item).drop(item)
            )
        routes = indexed.filter(col("block").isNotNull()).select(
            "shard", "block", "places"
        )
        self._routes = self._laid_out(routes, "shard", "block")
        self._tiles = self._laid_out(
            tiles.drop("item_names", "item_tallies"), "block", "shard"
        )
        self._in_use = ExitStack()

    def __enter__(self) -> PackedGraph:
        with ExitStack() as stack:
            stack.enter_context(
                default_settings(self.items.sparkSession, _SMALL_BATCHES)
            )
            for df in (self._tiles, self._routes):
                stack.callback(df.persist().unpersist)
                df.count()
            self._in_use = stack.pop_all()
        return self

    def __exit__(self, *_) -> None:
        self._in_use.close()

    def from_groups(
        self,
        value_cols: Sequence[str],
        values: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    ) -> DataFrame:
        """Return ``items`` with ``value_cols``: the sums of ``values(n_edges, total)`` over each item's groups."""
        empty_sums = np.zeros((0, len(self._hot_groups)))
        return self._answered(
            self.items,
            value_cols,
            self._tiles,
            lambda n, total, _: values(n, total),
            empty_sums,
        )

    def through_groups(
        self,
        items: DataFrame,
        value_cols: Sequence[str],
        weight_fn: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Sum ``value_cols`` per group, then replace each item's values with the weighted sum over its groups.

        ``weight_fn`` maps the groups' edge counts to their weights.
        """
        hot_sums = np.zeros((len(value_cols), 0))
        if self._hot_groups:
            by_group = {
                row[0]: row[1:]
                for row in self._at_hot_groups(items, value_cols)
                .select("group", *value_cols)
                .collect()
            }
            hot_sums = np.array(
                [by_group[group_id] for group_id, *_ in self._hot_groups]
            ).T
        tiles = self._sent(items, value_cols)
        return self._answered(
            items.drop(*value_cols),
            value_cols,
            tiles,
            lambda n, _, sums: weight_fn(n) * sums,
            hot_sums,
        )

    def at_groups(self, items: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Return each group with its ``n_edges``, its ``total`` and the sums of ``value_cols`` over its items."""
        fields = [
            f"group {self._group_type}, n_edges long, total double",
            *(f"`{name}` double" for name in value_cols),
        ]
        aggregate_fn = partial(
            graph_tiles.list_groups, value_cols, len(self._hot_groups)
        )
        groups = _apply_per_block(
            self._sent(items, value_cols), aggregate_fn, ", ".join(fields)
        )
        if self._hot_groups:
            groups = groups.union(self._at_hot_groups(items, value_cols))
        return groups.withColumnRenamed("group", self.group)

    def _sent(self, items: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Join each tile with the message that holds its items' ``values``."""
        shards = self._laid_out(items.select(*ADDRESS, *value_cols), "_shard").groupBy(
            "_shard"
        )
        messages = shards.cogroup(self._routes.groupBy("shard")).applyInArrow(
            partial(graph_tiles.send, value_cols), MESSAGE_SCHEMA
        )
        return self._tiles.join(
            self._laid_out(messages, "block", "shard").hint("merge"),
            ["block", "shard"],
            "left",
        )

    def _answered(
        self,
        items: DataFrame,
        value_cols: Sequence[str],
        tiles: DataFrame,
        response_fn: ResponseFn,
        hot_sums: np.ndarray,
    ) -> DataFrame:
        responses = _apply_per_block(
            tiles.drop("group_names"),
            partial(graph_tiles.answer_items, response_fn, hot_sums),
            MESSAGE_SCHEMA,
        )
        routed = self._routes.join(
            self._laid_out(responses, "shard", "block").hint("merge"),
            ["shard", "block"],
        )
        shards = (
            self._laid_out(items, "_shard")
            .groupBy("_shard")
            .cogroup(routed.groupBy("shard"))
        )
        fields = [
            items.schema.toNullable().toDDL(),
            *(f"`{name}` double" for name in value_cols),
        ]
        return shards.applyInArrow(
            partial(graph_tiles.receive, value_cols), ", ".join(fields)
        )

    def _at_hot_groups(self, items: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        edges = self._hot_edges.join(
            items.select(*ADDRESS, *value_cols).hint("merge"), ADDRESS
        )
        sums = [F.sum(col(name) * self._weight).alias(name) for name in value_cols]
        edge_stats = count("*").alias("n_edges"), F.sum("_value").alias("total")
        return edges.groupBy(col("_group").alias("group")).agg(*edge_stats, *sums)

    def _laid_out(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition with the first key as the partition id, and sort each partition by ``keys``.

        Each block gets its own task, and co-partitioned tables join without a shuffle.
        """
        return rows.repartitionById(self._n_blocks, keys[0]).sortWithinPartitions(*keys)


def _estimate_block_count(spark: SparkSession, n_edges: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_edges / get_min_hot_rows(spark)),
    )
    return max(1, parallelism, math.ceil(n_edges / _EDGES_PER_BLOCK))


def _apply_per_block(
    tiles: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    # The iterator type hints make Spark stream a block in batches instead of passing it as one table.
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    return tiles.groupBy("block").applyInArrow(process_batches, schema)
