"""Word vectors from co-occurrence counts (Levy, Goldberg and Dagan, TACL 2015) and nearest-neighbour search.

Counts and vectors stay in DataFrames throughout, so vocabulary size is unbounded.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tallymill.models.matrices import (
    as_lists,
    as_matrix,
    gram_matrix,
    map_rows,
    random_vector,
    weighted_sums,
)
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.cooccurrence import with_item_values
from tallymill.operators.joins import Dimension, join_dimension
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.packed_graph import ADDRESS, PackedGraph
from tallymill.operators.text import adjacent_words, word_count
from tallymill.session import shuffles_sized_for, estimate_task_count, get_tile_size
from tallymill.sources.scratch import IterationState, materialize

_NUM_POWER_ITERATIONS = 3
_MIN_VARIANCE_RATIO = 1e-12
# Multiplier for the session's tile size. A vector is shuffled once per tile it is compared with, so use large tiles.
_TILE_FACTOR = 16
_QUERIES_PER_BATCH = 128


def learn_word_vectors(
    docs: DataFrame,
    text_col: str,
    min_count: int,
    window: int = 4,
    dimensions: int = 48,
    seed: int = 0,
) -> DataFrame:
    """Learn a unit-length ``vector`` per ``word`` from positive pointwise mutual information (PPMI).

    A word needs at least ``min_count`` occurrences and a positive PMI with a word that also meets that threshold.
    PPMI is computed for words up to ``window`` positions apart, then projected onto its dominant components
    using subspace iteration.
    """
    ppmi = _build_ppmi_matrix(docs, text_col, min_count, window)
    checkpoint = IterationState(docs.sparkSession, "word-vectors")
    axis_cols = [f"axis_{i}" for i in range(dimensions)]
    with PackedGraph(ppmi, "other", "item", "weight", weighted=True) as graph:
        basis = graph.items.withColumn(
            "vector", random_vector("item", dimensions, seed)
        )
        for iteration in range(_NUM_POWER_ITERATIONS):
            flat_basis = basis.selectExpr(
                *ADDRESS,
                *[f"vector[{i}] AS {name}" for i, name in enumerate(axis_cols)],
            )
            vectors = checkpoint.save(
                graph.at_groups(flat_basis, axis_cols)
                .select("other", array(*axis_cols))
                .toDF("item", "vector")
            )
            if iteration < _NUM_POWER_ITERATIONS - 1:
                basis = _orthonormalize(vectors, dimensions).join(graph.items, "item")
    return materialize(map_rows(vectors, _l2_normalize).toDF("word", "vector"))


def nearest_words(vectors: DataFrame, k: int = 10, n_probes: int = 24) -> DataFrame:
    """Find each ``word``'s ``k`` nearest neighbours by cosine, as ``pos``, ``other_word`` and ``similarity``.

    ``vectors`` must be materialized. The search uses an inverted file (IVF) index, so it may miss neighbours.
    For n words, k-means computes sqrt(n) centroids. Each word is indexed in its two nearest buckets and
    probes its ``n_probes`` nearest buckets.
    """
    spark = vectors.sparkSession
    n_words = vectors.count()
    sample = vectors.orderBy(xxhash64("word")).limit(math.isqrt(n_words))
    centroids = [row.vector for row in sample.collect()]
    if centroids:
        members = vectors.withColumns(
            {"bucket": _nearest_centres(centroids, 1)[0], "weight": lit(1)}
        )
        centroids = [
            row.vector
            for row in sorted(
                weighted_sums(members, "bucket", len(centroids[0])).collect()
            )
        ]

    bucketed = materialize(
        vectors.withColumn("buckets", _nearest_centres(centroids, n_probes))
    )
    probes = bucketed.select(
        "word", "vector", posexplode("buckets").alias("choice", "bucket")
    )
    is_indexed = col("choice") < 2
    tile_size = _TILE_FACTOR * get_tile_size(spark)
    n_tiles = ceil(count("*") / tile_size).alias("n_rows"), ceil(
        count_if(is_indexed) / tile_size
    ).alias("n_columns")
    probes = join_dimension(
        probes,
        probes.groupBy("bucket").agg(*n_tiles).filter(col("n_columns") > 0),
        "bucket",
    )

    def group_by_tile(df: DataFrame, axis: str, other_axis: str):
        other_tile_ids = explode(sequence(lit(0), col(f"n_{other_axis}s") - 1)).alias(
            other_axis
        )
        columns = [
            col(name).alias(f"{axis}_{name}") for name in ("bucket", "word", "vector")
        ]
        tiled = df.select(
            *columns, pmod(xxhash64("word"), f"n_{axis}s").alias(axis), other_tile_ids
        )
        return tiled.groupBy(f"{axis}_bucket", "row", "column")

    tiles = group_by_tile(probes, "row", "column").cogroup(
        group_by_tile(probes.filter(is_indexed), "column", "row")
    )
    candidates = tiles.applyInArrow(
        partial(_top_k_in_tile, k + 1),
        "word string, other_word string, similarity double",
    )
    candidates = candidates.filter("word <> other_word").repartition(
        estimate_task_count(spark, n_words * n_probes * k), "word"
    )
    candidates = candidates.groupBy("word", "other_word").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k_per_group(candidates, "word", [desc("similarity"), "other_word"], k)


def _build_ppmi_matrix(
    docs: DataFrame, text_col: str, min_count: int, window: int
) -> DataFrame:
    """Build the symmetric PPMI matrix as (``item``, ``other``, ``weight``) entries.

    Only the upper triangle is counted, weighted and materialized. The lower triangle is its transpose.
    """
    word_counts = materialize(
        word_count(docs, text_col).filter(col("cnt") >= min_count)
    )
    vocabulary = Dimension.of(word_counts.select("word"))
    with shuffles_sized_for(
        docs.sparkSession, window * (word_counts.agg(F.sum("cnt")).first()[0] or 0)
    ):
        word_cols = "first_word", "second_word"
        pairs = (
            adjacent_words(docs, text_col, window)
            .select(least(*word_cols), greatest(*word_cols))
            .toDF("item", "other")
        )
        # Aggregate first to shuffle fewer rows. If the vocabulary is broadcast, Spark filters before aggregating.
        counts = count_by_key(pairs, ["item", "other"], "cnt")
        counts = counts if vocabulary.is_small() else materialize(counts)
        filtered = counts
        for side in ("item", "other"):
            filtered = join_dimension(
                filtered, vocabulary.renamed(side), side, "left_semi", sampled=counts
            )
        # A word that co-occurs with itself counts twice, once in each direction.
        n_directions = when(col("item") == col("other"), 2.0).otherwise(1.0)
        counts = materialize(
            filtered.select("item", "other", (col("cnt") * n_directions).alias("cnt"))
        )
        marginals = Dimension.of(
            _symmetrize(counts).groupBy("item").agg(F.sum("cnt").alias("n"))
        )
        entries = with_item_values(counts, marginals, "n")
        expected = (
            col("n_item") * col("n_other") / marginals.rows.agg(F.sum("n")).scalar()
        )
        # Discount rare pairs, which can have a high PMI by chance alone.
        weight = log(col("cnt") / expected) * col("cnt") / (col("cnt") + 1)
        return _symmetrize(
            materialize(
                entries.select("item", "other", weight.alias("weight")).filter(
                    col("weight") > 0
                )
            )
        )


def _symmetrize(triangle: DataFrame) -> DataFrame:
    swapped_cols = (
        col("other").alias("item"),
        col("item").alias("other"),
        *triangle.drop("item", "other").columns,
    )
    return triangle.unionByName(
        triangle.filter(col("item") != col("other")).select(*swapped_cols)
    )


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return an orthonormal basis for the column space of ``vectors``."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix(vectors, dimensions))
    is_significant = eigenvalues > _MIN_VARIANCE_RATIO * eigenvalues[-1]
    whitening_matrix = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1.0))
    )
    return map_rows(vectors, lambda rows: rows @ whitening_matrix)


def _nearest_centres(centroids: list[list[float]], n_nearest: int) -> Column:
    def rank_centroids(vectors: pa.Array) -> pa.Array:
        similarities = as_matrix(vectors) @ _l2_normalize(np.array(centroids)).T
        return as_lists(np.argsort(-similarities, axis=1)[:, :n_nearest])

    return arrow_udf(rank_centroids, "array<long>")("vector")


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _top_k_in_tile(n_best: int, askers: pa.Table, members: pa.Table) -> pa.Table:
    query_indices = neighbour_indices = np.zeros(0, np.int64)
    similarities = np.zeros(0)
    if askers.num_rows and (n_best := min(n_best, members.num_rows)):
        queries = as_matrix(askers["row_vector"])
        candidates = as_matrix(members["column_vector"]).T
        results = []
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            scores = (queries[start : start + _QUERIES_PER_BATCH] @ candidates).clip(
                -1, 1
            )
            top_indices = np.argpartition(-scores, n_best - 1)[:, :n_best]
            results.append(
                (
                    top_indices.flatten(),
                    np.take_along_axis(scores, top_indices, 1).ravel(),
                )
            )
        query_indices, (neighbour_indices, similarities) = np.arange(
            len(queries)
        ).repeat(n_best), map(np.concatenate, zip(*results))
    pairs = [
        askers["row_word"].take(query_indices),
        members["column_word"].take(neighbour_indices),
        similarities,
    ]
    return pa.table(pairs, ["word", "other_word", "similarity"])
