"""Embeddings that give high cosine similarity to items sharing groups, such as movies rated by the same users."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    covar_pop,
    expr,
    lit,
    posexplode,
    signum,
    sqrt,
    xxhash64,
)

from tallymill.functions.numbers import safe_divide
from tallymill.operators.packed_graph import PackedGraph
from tallymill.sources.scratch import IterationState

_MIN_VARIANCE = 1e-12


def embed_items(
    graph: PackedGraph, vector_cols: Sequence[str], n_iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Return the graph's items with unit-length embeddings in ``vector_cols`` (zero if an item has no distinct signal).

    Vectors are initialized randomly. Each iteration averages item vectors per group, then group vectors per item,
    which is subspace iteration on the item-to-item random walk.
    """
    state = IterationState(graph.items.sparkSession, "embedding")
    means = {col: F.col(col) / F.col("n_edges") for col in vector_cols}
    random_signs = [
        signum(xxhash64(lit(seed), lit(col), graph.item)).alias(col)
        for col in vector_cols
    ]
    vectors = graph.items.select("*", *random_signs)
    for _ in range(n_iterations):
        vectors = state.save(
            graph.through_groups(vectors, vector_cols, np.reciprocal).withColumns(means)
        )
        vectors = l2_normalize(_whiten(vectors, vector_cols), vector_cols)
    return vectors


def l2_normalize(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    """Scale each vector to unit length. Zero vectors are left unchanged."""
    with_scale = vectors.withColumn(
        "_scale", safe_divide(lit(1), sqrt(_dot(vector_cols, vector_cols)))
    )
    return with_scale.withColumns(
        {col: _dot([col], ["_scale"]) for col in vector_cols}
    ).drop("_scale")


def _dot(terms: Sequence[str], weights: Sequence[str]) -> Column:
    """Build a dot product of SQL terms as a single expression string to avoid several Spark calls per term."""
    return expr(
        " + ".join(f"{term} * {weight}" for term, weight in zip(terms, weights))
    )


def _whiten(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    """Center and PCA-whiten the vectors so that repeated averaging does not collapse them to a single point."""
    moments = (
        vectors.select(
            *vector_cols, posexplode(array(*vector_cols)).alias("place", "value")
        )
        .groupBy("place")
        .agg(avg("value"), *[covar_pop("value", col) for col in vector_cols])
        .collect()
    )
    if not moments:
        return vectors
    stats = np.array(sorted(moments))
    variances, eigenvectors = np.linalg.eigh(stats[:, 2:])
    has_variance = variances > _MIN_VARIANCE
    basis = (
        eigenvectors * has_variance / np.sqrt(np.where(has_variance, variances, 1.0))
    )
    centered = [f"({col} - {mean:.17e})" for col, mean in zip(vector_cols, stats[:, 1])]
    weights = [[f"{weight:.17e}" for weight in component] for component in basis.T]
    return vectors.withColumns(
        {col: _dot(centered, component) for col, component in zip(vector_cols, weights)}
    )
