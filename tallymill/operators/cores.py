"""The k-core of a bipartite graph, computed by iteratively removing (peeling) low-degree nodes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when, xxhash64

from tallymill.functions.arrays import lengths_to_offsets, concat_ranges
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.joins import join_dimension
from tallymill.session import default_settings
from tallymill.sources.scratch import IterationState, save_and_measure

_DEGREES = ("_group_degree", "_item_degree")
_PEELED = "_peeled"
# Peeling uses a few hundred bytes per edge, so this batch size bounds worker memory regardless of partition size.
_EDGES_AT_ONCE = 1 << 17
_LARGE_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(_EDGES_AT_ONCE)}


def k_core(edges: DataFrame, group: str, item: str, min_edges: int) -> DataFrame:
    """Return the largest subgraph of the materialized ``edges`` in which every node has degree >= ``min_edges``.

    Only edges with an endpoint below twice that degree are candidates for removal. They are peeled to convergence
    without scanning the other edges. Degrees are then recomputed on all remaining edges, which rarely removes more.
    """
    core_checkpoint = IterationState(edges.sparkSession, "core")
    min_degree = least(*_DEGREES)
    peel_checkpoint = IterationState(edges.sparkSession, "peeling")
    while True:
        with_degrees = edges
        for node_col, degree_col in zip((group, item), _DEGREES):
            with_degrees = join_dimension(
                with_degrees,
                count_by_key(edges, node_col, degree_col),
                node_col,
                sampled=edges,
            )
        with_degrees, metrics = save_and_measure(
            with_degrees, core_checkpoint.save, weakest=F.min(min_degree)
        )
        if metrics.weakest is None or metrics.weakest >= min_edges:
            return with_degrees.select(*edges.columns)
        retained = _peel(
            with_degrees.filter(min_degree < 2 * min_edges),
            (group, item),
            min_edges,
            peel_checkpoint,
        )
        edges = (
            with_degrees.filter(min_degree >= 2 * min_edges)
            .unionByName(retained)
            .select(*edges.columns)
        )


def _peel(
    edges: DataFrame, ends: tuple[str, str], min_edges: int, checkpoint: IterationState
) -> DataFrame:
    """Peel each partition locally, subtract the removed edges from the global degrees, and repeat to convergence."""
    # Partition by the lower-degree endpoint, which has few edges and so is never a hot key.
    partition_key = when(
        col(_DEGREES[0]) < col(_DEGREES[1]), xxhash64(ends[0])
    ).otherwise(xxhash64(ends[1]))
    while True:
        flagged = edges.repartition(partition_key).mapInArrow(
            partial(_peel_batches, ends, min_edges),
            f"{edges.schema.toNullable().toDDL()}, {_PEELED} boolean",
        )
        with default_settings(edges.sparkSession, _LARGE_BATCHES):
            flagged, metrics = save_and_measure(
                flagged, checkpoint.save, n_peeled=count_if(_PEELED)
            )
        edges = flagged.filter(~col(_PEELED)).drop(_PEELED)
        if not metrics.n_peeled:
            return edges
        for node_col, degree_col in zip(ends, _DEGREES):
            removed_counts = count_by_key(flagged.filter(_PEELED), node_col, "_lost")
            edges = join_dimension(
                edges, removed_counts, node_col, "left", sampled=flagged
            )
            edges = edges.withColumn(
                degree_col, col(degree_col) - coalesce("_lost", lit(0))
            ).drop("_lost")


def _peel_batches(
    ends: tuple[str, str], min_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag edges to remove in each batch. Edges outside it are assumed to remain, so no core edge is flagged."""
    chunks = (
        batch.slice(start, _EDGES_AT_ONCE)
        for batch in batches
        for start in range(0, len(batch), _EDGES_AT_ONCE)
    )
    for chunk in chunks:
        groups, items = (chunk[name].dictionary_encode() for name in ends)
        nodes = np.stack(
            [
                groups.indices.to_numpy(),
                items.indices.to_numpy() + len(groups.dictionary),
            ]
        )
        degrees = np.zeros(nodes.max() + 1, np.int64)
        degrees[nodes] = np.stack([chunk[name].to_numpy() for name in _DEGREES])
        edges_by_node = np.argsort(nodes.ravel()) % chunk.num_rows
        offsets = lengths_to_offsets(np.bincount(nodes.ravel()))

        is_peeled = np.zeros(chunk.num_rows, bool)
        frontier = np.flatnonzero(degrees < min_edges)
        while len(frontier):
            removed = np.unique(
                edges_by_node[
                    concat_ranges(
                        offsets[frontier], offsets[frontier + 1] - offsets[frontier]
                    )
                ]
            )
            removed = removed[~is_peeled[removed]]
            is_peeled[removed] = True
            affected_nodes, n_removed = np.unique(nodes[:, removed], return_counts=True)
            degrees[affected_nodes] -= n_removed
            frontier = affected_nodes[degrees[affected_nodes] < min_edges]
        yield chunk.append_column(_PEELED, pa.array(is_peeled))
