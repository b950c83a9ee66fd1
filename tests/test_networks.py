"""Test the iterative reports against direct solutions of their defining equations."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.operators import cores
from tallymill.plans import networks
from tallymill.plans.shared_sql import LATEST_RATINGS_CTES
from tallymill.sources.scratch import save_and_measure
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.fixtures import settings
from tests.made_up import write_tables


@pytest.fixture(params=["small_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    """Return each test dataset, forcing the large-input plans for the edge-case tables."""
    if request.param == "odd_tables":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


def build_incidence_matrix(edges: list[tuple]) -> tuple[list[str], np.ndarray]:
    """Return the movie ids and an incidence matrix with a row per edge and a column per node, movies first."""
    movie_ids = sorted({edge[1] for edge in edges})
    user_ids = sorted({edge[0] for edge in edges})
    matrix = np.zeros((len(edges), len(movie_ids) + len(user_ids)))
    for row, (user_id, movie_id, *_) in zip(matrix, edges):
        row[[movie_ids.index(movie_id), len(movie_ids) + user_ids.index(user_id)]] = 1
    return movie_ids, matrix


def test_bias_adjusted_scores_match_ridge_solution(spark, tables):
    ratings = fetch_sql_rows(tables, f"WITH {LATEST_RATINGS_CTES} FROM latest")
    movie_ids, design = build_incidence_matrix(ratings)
    rating_values = np.array([row[2] for row in ratings])
    mean = rating_values.sum() / max(1, len(rating_values))
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (rating_values - mean),
    )
    expected = zip(
        movie_ids, design.sum(axis=0).astype(int).tolist(), (mean + biases).tolist()
    )
    assert_same_rows(
        networks.bias_adjusted_movie_scores(spark, tables), expected, tolerance=1e-7
    )


def test_pagerank_converges_to_fixed_point(spark, tables):
    movie_ids, incidence = build_incidence_matrix(
        fetch_sql_rows(tables, f"WITH {LATEST_RATINGS_CTES} FROM liked")
    )
    degrees = incidence.sum(axis=0)
    adjacency = incidence.T @ incidence - np.diag(degrees)
    scores = np.linalg.solve(
        np.eye(len(degrees)) - 0.85 * adjacency / degrees, np.full(len(degrees), 0.15)
    )
    expected = zip(movie_ids, degrees.astype(int).tolist(), scores.tolist())
    assert_same_rows(networks.movie_pagerank(spark, tables), expected, tolerance=1e-6)


def compute_expected_k_core(tables: str, min_degree: int) -> list[tuple]:
    ratings, n_before = (
        fetch_sql_rows(tables, f"WITH {LATEST_RATINGS_CTES} FROM latest"),
        None,
    )
    while len(ratings) != n_before:
        users, movies, n_before = (
            Counter(row[0] for row in ratings),
            Counter(row[1] for row in ratings),
            len(ratings),
        )
        ratings = [
            row for row in ratings if min(users[row[0]], movies[row[1]]) >= min_degree
        ]
    return [
        (movie_id, n, sum(row[2] for row in ratings if row[1] == movie_id) / n)
        for movie_id, n in movies.items()
    ]


def test_k_core_matches_reference_implementation(spark, tables):
    assert_same_rows(
        networks.dense_rating_core(spark, tables), compute_expected_k_core(tables, 10)
    )


def test_k_core_removes_entire_dangling_path(spark, tmp_path):
    core_edges = [(user, movie) for user in "ab" for movie in ("m0", "n")]
    path_edges = [
        (f"u{step}", f"m{step + offset}") for step in range(7) for offset in (0, 1)
    ]
    tables = write_tables(
        tmp_path, ratings=[(*edge, 4.0, 1) for edge in core_edges + path_edges]
    )
    assert_same_rows(
        networks.dense_rating_core(spark, tables, min_ratings=2),
        [("m0", 2, 4.0), ("n", 2, 4.0)],
    )


@pytest.mark.parametrize(("length", "in_one_task"), [(200, "true"), (4, "false")])
def test_k_core_prunes_path_in_few_iterations_without_rewriting_core(
    spark, monkeypatch, length, in_one_task
):
    saved_row_counts = []

    def save_and_measure_spy(df, save, **metric_exprs):
        saved_df, metrics = save_and_measure(df, save, **metric_exprs)
        saved_row_counts.append(saved_df.count())
        return saved_df, metrics

    monkeypatch.setattr(cores, "save_and_measure", save_and_measure_spy)
    core_edges = [
        (f"c{user}", f"m{-movie}") for user in range(30) for movie in range(30)
    ]
    path_edges = [
        (f"u{step}", f"m{step + offset}") for step in range(length) for offset in (0, 1)
    ]
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": in_one_task}
    ):
        core_df = cores.k_core(
            spark.createDataFrame(core_edges + path_edges, "user string, movie string"),
            "user",
            "movie",
            2,
        )
    assert_same_rows(core_df, core_edges)
    assert len(saved_row_counts) <= 10 and max(saved_row_counts[1:-1]) <= len(
        path_edges
    )


def test_k_core_peeling_uses_bounded_memory():
    def measure_peak_bytes(n_edges: int) -> int:
        ids = np.arange(n_edges)
        columns = [ids, ids // 2, 1 + ids % 2, np.full(n_edges, 3)]
        batch = pa.record_batch(columns, ["user", "movie", *cores._DEGREES])
        tracemalloc.start()
        try:
            output_batches = cores._peel_batches(("user", "movie"), 2, iter([batch]))
            assert (
                sum(
                    output_batch[cores._PEELED].true_count
                    for output_batch in output_batches
                )
                == n_edges // 2
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1_000_000) < 2 * measure_peak_bytes(200_000)
