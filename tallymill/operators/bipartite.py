"""Iterative algorithms on bipartite graphs, such as the graph of users and movies."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallymill.errors import JobError
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.joins import Dimension
from tallymill.operators.packed_graph import ADDRESS, PackedGraph
from tallymill.operators.skew import SALT, HotKeys
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import IterationState, save_and_measure


class BipartiteGraph:
    """Edges between ``group`` and ``item`` nodes, pre-partitioned for repeated joins with either side's values.

    Edges are cached, sorted by group and salted for hot groups. Item values (up to ``n_values`` numbers each)
    are broadcast if small enough, and otherwise joined to a second copy of the edges sorted by item. Each
    iteration therefore shuffles only node values, never edges. Pass materialized edges, from which lost
    cache partitions are recomputed, and use the graph as a context manager.
    """

    def __init__(self, edges: DataFrame, group: str, item: str, n_values: int = 2):
        self.edges = edges
        self.group = group
        self.item = item
        items = Dimension.of(count_by_key(edges, item, "n_edges"))
        self.items = items.rows
        self._hot = {
            node_col: HotKeys(edges, node_col)
            for node_col in ([group] if items.is_small(n_values) else [group, item])
        }
        self._by_node = {
            node_col: self._partitioned(node_col).persist() for node_col in self._hot
        }

    def __enter__(self) -> BipartiteGraph:
        for edges in self._by_node.values():
            edges.count()
        return self

    def __exit__(self, *_) -> None:
        for edges in self._by_node.values():
            edges.unpersist()

    def along_edges(self, node_values: DataFrame) -> DataFrame:
        """Inner join the edges with ``node_values``, using its first column as the join key."""
        node_col = node_values.columns[0]
        if node_col not in self._by_node:
            return self._by_node[self.group].join(broadcast(node_values), node_col)
        if hot_keys := self._hot[node_col]:
            return self._by_node[node_col].join(
                hot_keys.replicate(node_values).hint("merge"), [node_col, SALT]
            )
        return self._by_node[node_col].join(node_values.hint("merge"), node_col)

    def _partitioned(self, node_col: str) -> DataFrame:
        hot_keys = self._hot[node_col]
        edges, keys = (
            (hot_keys.scatter(self.edges), [node_col, SALT])
            if hot_keys
            else (self.edges, [node_col])
        )
        return edges.repartition(
            get_shuffle_partitions(edges.sparkSession), *keys
        ).sortWithinPartitions(*keys)


def solve_for_items(
    graph: PackedGraph,
    equations: DataFrame,
    group_weight: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
    max_iter: int = 500,
) -> DataFrame:
    """Solve the following linear system to within ``tolerance`` and add each item's ``x`` to ``equations``:

        diagonal * x - sum over the item's groups of group_weight(size) * (sum of the group's x) = target.

    ``equations`` holds the graph's items with ``diagonal``, ``target`` and ``slack``, a positive lower bound on
    the left-hand side when every x is 1. The error in each x is then at most max(abs(residual) / slack), so
    the stopping criterion guarantees the tolerance. Uses the Chronopoulos-Gear conjugate gradient method,
    which needs one pass over the edges and one checkpoint of item state per iteration. Checkpoints hold
    only the solver state; the IDs and other columns of ``equations`` are saved once.
    """
    checkpoint = IterationState(equations.sparkSession, "solver")
    preconditioned_residual = col("residual") / col("diagonal")
    metric_exprs = {
        "error": F.max(F.abs("residual") / col("slack")),
        "progress": F.sum(preconditioned_residual * col("residual")),
        "curvature": F.sum(preconditioned_residual * col("effect")),
    }
    zero = lit(0.0)
    equations = IterationState(equations.sparkSession, "equations").save(equations)
    constant_cols = [*ADDRESS, "diagonal", "slack"]
    state = equations.select(*constant_cols, col("target").alias("residual"))
    state = state.withColumns({"x": zero, "heading": zero, "heading_effect": zero})
    prev_rho = prev_step_size = None
    for _ in range(max_iter):
        state = graph.through_groups(
            state.withColumn("effect", preconditioned_residual),
            ["effect"],
            group_weight,
        )
        state = state.withColumn("effect", col("residual") - col("effect"))
        state, metrics = save_and_measure(state, checkpoint.save, **metric_exprs)
        if metrics.error is None or metrics.error <= tolerance:
            return equations.join(
                state.select(*ADDRESS, "x").hint("merge"), ADDRESS
            ).select(*equations.columns, "x")

        rho = metrics.progress
        curvature = metrics.curvature
        beta = rho / prev_rho if prev_rho else 0.0
        step_size = rho / (curvature - (beta * rho / prev_step_size if beta else 0.0))
        direction = preconditioned_residual + beta * col("heading")
        direction_matvec = col("effect") + beta * col("heading_effect")
        state = state.select(
            *constant_cols,
            (col("x") + step_size * direction).alias("x"),
            (col("residual") - step_size * direction_matvec).alias("residual"),
            direction.alias("heading"),
            direction_matvec.alias("heading_effect"),
        )
        prev_rho, prev_step_size = rho, step_size
    raise JobError(
        f"The scores were not within {tolerance} of their solution after {max_iter} steps"
    )
