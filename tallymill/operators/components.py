"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.operators.joins import join_dimension, salted_join
from tallymill.session import get_min_hot_rows
from tallymill.sources.scratch import IterationState


def group_by_shared_ids(
    df: DataFrame, node_col: str, id_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign each node a ``group_id``: the smallest node transitively linked to it by shared IDs.

    ``node_col`` must be unique. IDs match only within the same column, and nulls never match. Rows sharing an ID
    are each linked to the smallest node among them, so the edge count is linear in the number of rows.
    """
    id_array = array(*[as_column(column).cast("string") for column in id_cols])
    node_ids = df.select(
        col(node_col).alias("high"), posexplode(id_array).alias("kind", "id")
    ).dropna(subset="id")
    id_stats = node_ids.groupBy("kind", "id").agg(
        F.min("high").alias("low"), count("*").alias("n_holders")
    )
    edges = join_dimension(
        node_ids, id_stats.filter(col("n_holders") > 1), ["kind", "id"]
    )
    roots = connected_components(edges, "high", "low").toDF(node_col, "group_id")
    return (
        df.select(node_col)
        .join(roots, node_col, "left")
        .withColumn("group_id", coalesce("group_id", node_col))
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (``node``, ``root``) for every non-root node, where ``root`` is the smallest node in its component.

    Each iteration roughly halves path lengths, so long chains converge quickly. The edge count never increases.
    """
    endpoints = [
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    ]
    checkpoint = IterationState(edges.sparkSession, "components")
    edges = checkpoint.save(
        edges.select(*endpoints).filter(col("high") != col("low")).distinct()
    )
    while True:
        stats = _detect_paths_and_forks(edges)
        if not stats.has_paths and not stats.has_forks:
            return edges.toDF("node", "root")
        join_fn = (
            salted_join
            if stats.most_edges >= get_min_hot_rows(edges.sparkSession)
            else type(edges).join
        )
        if stats.has_paths:
            edges = checkpoint.save(_compress_paths(edges, join_fn))
        if stats.has_forks:
            edges = checkpoint.save(_merge_forks(edges, join_fn))


def _detect_paths_and_forks(edges: DataFrame) -> Row:
    """Check whether any node has both a larger and a smaller neighbour (a path) or two smaller ones (a fork)."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("leads_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("leads_down").alias("n_down"), count("*").alias("n_edges")
    )
    n_smaller = col("n_down")
    degree = col("n_edges")
    return degrees.agg(
        bool_or((n_smaller > 0) & (n_smaller < degree)).alias("has_paths"),
        bool_or(n_smaller > 1).alias("has_forks"),
        F.max(degree).alias("most_edges"),
    ).first()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _compress_paths(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's lowest neighbour, if smaller (large-star)."""
    joined = join_fn(
        edges, _lowest_neighbours(edges).toDF("low", "lowest"), "low", "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _merge_forks(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Link each node and its other smaller neighbours to its lowest neighbour (small-star)."""
    joined = join_fn(edges, _lowest_neighbours(edges), "high")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()
