"""PageRank on an undirected bipartite graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.operators.bipartite import solve_for_items
from tallymill.operators.packed_graph import ADDRESS, PackedGraph
from tallymill.sources.scratch import materialize


def item_pagerank(
    edges: DataFrame,
    group_col: str,
    item_col: str,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Compute each item's degree (``n_edges``) and PageRank ``score``, accurate to ``tolerance`` per edge.

    A node's score is ``1 - damping`` plus ``damping`` times the sum of its neighbors' degree-normalized scores.
    Substituting the group equations into the item equations gives a symmetric system in the degree-normalized
    item scores, which converges in about a fifth of the steps that power iteration would need.
    """
    reset_prob = 1 - damping
    edges = materialize(edges.select(group_col, item_col))
    with PackedGraph(edges, group_col, item_col) as graph:
        equations = graph.from_groups(
            ["restarts"], lambda group_size, _: [reset_prob / group_size]
        ).select(
            item_col,
            *ADDRESS,
            col("n_edges").alias("diagonal"),
            (reset_prob + damping * col("restarts")).alias("target"),
            (col("n_edges") * (1 - damping**2)).alias("slack"),
        )
        solution = solve_for_items(
            graph, equations, lambda group_size: damping**2 / group_size, tolerance
        )
    return solution.select(
        item_col,
        col("diagonal").alias("n_edges"),
        (col("x") * col("diagonal")).alias("score"),
    )
