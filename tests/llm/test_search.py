"""Tests comparing exact top-k search with a brute-force implementation."""

from __future__ import annotations

import math
import random

import pytest

from tallymill.llm.search import quantize, top_matches
from tests.compare import assert_same_rows

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def brute_force(queries, corpus, k):
    for query_id, query_terms, query_weights in queries:
        query_vector = dict(zip(query_terms, query_weights))
        scored = sorted(
            (
                -sum(
                    query_vector.get(term, 0) * weight
                    for term, weight in zip(terms, weights)
                ),
                row_id,
            )
            for row_id, terms, weights in corpus
            if row_id != query_id
        )
        yield from (
            (query_id, rank, row_id, -score)
            for rank, (score, row_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    ("n_terms", "tile_terms"), [(4, 1 << 19), (60, 1 << 19), (12, 40)]
)
def test_matches_brute_force_on_dense_and_sparse_vectors_with_ties(
    spark, n_terms, tile_terms
):
    rng = random.Random(n_terms)
    corpus = []
    for row_id in rng.sample(range(-100, 200), 150):
        terms = [
            term * 10**12 for term in rng.sample(range(n_terms), rng.randint(0, 4))
        ]
        corpus.append((row_id, terms, [rng.choice([-2, -1, 1, 2]) for _ in terms]))
    queries = corpus[:30]
    corpus = corpus + corpus[20:40]
    result_df = top_matches(
        spark.createDataFrame(queries, SPARSE_VECTOR_SCHEMA),
        spark.createDataFrame(corpus, SPARSE_VECTOR_SCHEMA),
        7,
        tile_terms,
    )
    assert_same_rows(result_df, brute_force(queries, corpus, 7))


def test_skips_invalid_vectors_and_returns_all_matches_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, -0.25]),
        (0, [0.5, -0.25]),
        (1, [-0.0001]),
        (2, []),
        (3, [2.0**30, 2.0**-10, 7.0]),
        *[
            (4, None),
            (5, [1.0, None]),
            (6, [math.nan]),
            (7, [-math.inf]),
            (None, [1.0]),
        ],
    ]
    vectors_df = quantize(
        spark.createDataFrame(rows, "score long, terms array<float>"),
        "score",
        "terms",
        1024,
    )
    result_df = top_matches(vectors_df.filter("id IN (0, 4, 5)"), vectors_df)
    assert_same_rows(result_df, [(0, 1, 3, 2**49 - 256), (0, 2, 2, 0), (0, 3, 1, -512)])


def test_single_vector_does_not_match_itself(spark):
    vectors_df = spark.createDataFrame([(1, [0], [1])], SPARSE_VECTOR_SCHEMA)
    assert top_matches(vectors_df, vectors_df).isEmpty()
