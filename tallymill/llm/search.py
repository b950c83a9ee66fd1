"""Exact top-k inner product search using term-at-a-time scoring.

Queries are partitioned into blocks and the corpus into shards, both of bounded size, and each (block, shard) pair
is processed in one task. The task builds an inverted index of the shard, accumulates each query term's weighted
postings into a dense score matrix, and selects the shard's top k with ``np.partition``. A window function merges
the per-shard results. Neither input is broadcast or collected.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tallymill.functions.arrays import find_run_offsets, from_lists, parent_indices
from tallymill.llm.frames import explode_split_ids

_SCORES_PER_BATCH = 1 << 17
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Quantize dense vectors into sparse (``id``, ``terms``, ``weights``) rows.

    ``terms`` and ``weights`` are the indices and values of the nonzero components of ``floor(scale * x)``.
    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    vector = col(vector_col).cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantized = df.filter(is_finite).select(
        col(id_col).cast("long").alias("id"),
        transform(vector, lambda x: floor(x * scale)).alias("steps"),
    )
    return quantized.select(
        "id",
        array_compact(
            transform("steps", lambda weight, place: when(weight != 0, place))
        ).alias("terms"),
        F.filter("steps", lambda weight: weight != 0).alias("weights"),
    )


def top_matches(
    queries: DataFrame, corpus: DataFrame, k: int = 10, terms_per_tile: int = 1 << 19
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as (``query_id``, ``rank``, ``id``, ``score``).

    Both inputs are sparse vectors: an integer ``id``, distinct integer ``terms`` and their integer ``weights``.
    Other columns are ignored. A block or shard holds about ``terms_per_tile`` terms. Ties go to the smaller id.

    Rows with a null id, terms or weights are dropped, and a query never matches rows with its own id. An empty
    vector scores 0 against every vector. Duplicate corpus rows are kept; queries are deduplicated by id, keeping
    the lexicographically greatest vector. Scores are exact if they fit in 64 bits and wrap around on overflow.
    If either input is empty, the result is empty.
    """
    queries = (
        _clean_vectors(queries)
        .groupBy("id")
        .agg(F.max(struct("terms", "weights")).alias("vector"))
    )
    queries = queries.select("id", "vector.*")
    corpus = _clean_vectors(corpus)
    n_blocks = _num_partitions(queries, terms_per_tile)
    n_shards = _num_partitions(corpus, terms_per_tile)

    blocks = queries.select(
        "*",
        pmod(F.hash("id"), n_blocks).alias("block"),
        explode_split_ids(n_shards).alias("shard"),
    )
    shards = corpus.withColumn(
        "shard", pmod(F.hash("id", "weights", spark_partition_id()), n_shards)
    )
    shards = shards.withColumn("block", explode_split_ids(n_blocks))
    tiles = blocks.groupBy("block", "shard").cogroup(shards.groupBy("block", "shard"))
    candidates = tiles.applyInArrow(
        partial(_search_tile, k), "query_id long, id long, score long"
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    dtypes = {"id": "long", "terms": "array<long>", "weights": "array<long>"}
    return vectors.select(
        *[col(name).cast(dtype).alias(name) for name, dtype in dtypes.items()]
    ).dropna()


def _num_partitions(vectors: DataFrame, terms_per_tile: int) -> Column:
    n_terms = vectors.agg(F.sum(size("terms") + 1)).first()[0] or 1
    return lit(math.ceil(n_terms / terms_per_tile))


class _InvertedIndex:
    """Inverted index mapping each position in the sorted ``terms`` to its postings: row indices and weights."""

    def __init__(self, vectors: pa.Table):
        terms, offsets = from_lists(vectors["terms"])
        order = np.argsort(terms, kind="stable")
        self._rows = parent_indices(offsets)[order]
        self._weights = from_lists(vectors["weights"])[0][order]
        self._bounds = find_run_offsets(terms[order])
        self.terms = terms[order[self._bounds[:-1]]]
        self.n_rows = vectors.num_rows

    def __getitem__(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        postings_slice = slice(self._bounds[place], self._bounds[place + 1])
        return self._rows[postings_slice], self._weights[postings_slice]


def _search_tile(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    if not queries.num_rows or not shard.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    shard_index = _InvertedIndex(shard)
    matches = []
    batch_size = max(1, _SCORES_PER_BATCH // len(ids))
    for offset in range(0, queries.num_rows, batch_size):
        query_batch = queries.slice(offset, batch_size)
        query_ids = query_batch["id"].to_numpy()
        scores = _accumulate_scores(_InvertedIndex(query_batch), shard_index)
        query, row = np.nonzero(_top_k_mask(scores, query_ids[:, None] != ids, k))
        matches.append(
            pa.record_batch(
                [query_ids[query], ids[row], scores[query, row]], schema=_MATCHES_SCHEMA
            )
        )
    return pa.Table.from_batches(matches).combine_chunks()


def _accumulate_scores(queries: _InvertedIndex, shard: _InvertedIndex) -> np.ndarray:
    """Compute the inner product of every query with every shard row, one term at a time."""
    scores = np.zeros((queries.n_rows, shard.n_rows), np.int64)
    shard_positions = np.searchsorted(shard.terms, queries.terms)
    for term_idx in np.flatnonzero(
        np.searchsorted(shard.terms, queries.terms, "right") > shard_positions
    ):
        (query_rows, query_weights), (rows, weights) = (
            queries[term_idx],
            shard[shard_positions[term_idx]],
        )
        if 4 * len(rows) < shard.n_rows:
            scores[np.ix_(query_rows, rows)] += np.outer(query_weights, weights)
        else:
            # Densify a long postings list once so that each query's scores are updated in one contiguous pass.
            dense_weights = np.zeros(shard.n_rows, np.int64)
            dense_weights[rows] = weights
            scores[query_rows] += np.outer(query_weights, dense_weights)
    return scores


def _top_k_mask(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` eligible scores without sorting. Ties go to the lower column index."""
    scores = np.where(eligible, scores, np.iinfo(np.int64).min)
    kth = max(0, scores.shape[1] - k)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    above = scores > threshold
    tied = eligible & (scores == threshold)
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
