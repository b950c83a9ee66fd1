"""Shuffle volume tests for solvers, models and pair reports whose lookup tables are too large to broadcast."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallymill.models.biases import BiasModel, prediction_errors
from tallymill.models.recommender import Recommender
from tallymill.models.segments import genre_profiles
from tallymill.models.word_vectors import learn_word_vectors
from tallymill.operators import packed_graph
from tallymill.operators.bipartite import solve_for_items
from tallymill.operators.cooccurrence import frequent_pairs, with_item_values
from tallymill.plans import networks, predictions, similarity, similarity_sql
from tallymill.plans.ratings import read_valid_ratings, materialize_latest_ratings
from tallymill.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.fixtures import settings
from tests.traffic import (
    N_MOVIES,
    N_RATINGS,
    N_USERS,
    write_random_likes,
    measured_traffic,
)


def test_bias_solver_shuffles_ratings_only_for_initial_partitioning(spark, tmp_path):
    with measured_traffic(spark, tmp_path) as metrics:
        assert (
            len(
                collect_rows(
                    networks.bias_adjusted_movie_scores(
                        spark, write_random_likes(tmp_path)
                    )
                )
            )
            == N_MOVIES
        )
    assert metrics.n_rows < 2.5 * N_RATINGS


def test_packed_sums_are_exact_across_blocks_shards_and_skewed_group(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(packed_graph, "_EDGES_PER_BLOCK", 30)
    monkeypatch.setattr(packed_graph, "_EDGES_PER_SHARD", 10)
    weights = np.random.default_rng(0).integers(1, 9, (25, 50)) * (
        np.random.default_rng(1).random((25, 50)) < 0.08
    )
    weights[0], weights[:, 0] = 2, 3
    edges = [
        (int(group), int(item), float(weights[group, item]))
        for group, item in np.argwhere(weights)
    ]
    sizes = (weights > 0).sum(axis=1)
    sums = weights @ np.arange(50.0)
    edges_df = spark.createDataFrame(edges, "basket long, product long, amount double")
    with packed_graph.PackedGraph(
        edges_df, "basket", "product", "amount", weighted=True
    ) as graph:
        items_df = graph.items.selectExpr("*", "double(product) AS x")
        expected_groups = zip(
            range(25),
            sizes.tolist(),
            weights.sum(axis=1, dtype=float).tolist(),
            sums.tolist(),
        )
        assert_same_rows(graph.at_groups(items_df, ["x"]), expected_groups)
        propagated_df = graph.through_groups(items_df, ["x"], np.reciprocal).select(
            "product", "x"
        )
        assert_same_rows(
            propagated_df, enumerate(((weights > 0).T @ (sums / sizes)).tolist())
        )


def test_recommendation_evaluation_does_not_shuffle_a_vector_per_rating(
    spark, tmp_path
):
    with measured_traffic(spark, tmp_path, broadcast_limit=3000) as metrics:
        rows = collect_rows(
            predictions.recommendation_quality(
                spark, write_random_likes(tmp_path), k=1, min_ratings=1
            )
        )
    assert [row[1] for row in rows] == [N_USERS, N_USERS]
    assert metrics.n_rows < 4 * N_RATINGS


def test_similar_movies_shuffles_ratings_three_times_and_encodes_pairs_compactly(
    spark, tmp_path
):
    tables_dir = write_random_likes(tmp_path)
    with measured_traffic(spark, tmp_path) as metrics:
        rows = collect_rows(similarity.similar_movies(spark, tables_dir))
    assert_same_rows(rows, fetch_sql_rows(tables_dir, similarity_sql.SIMILAR_MOVIES))
    assert metrics.n_rows < 3.75 * N_RATINGS
    assert metrics.n_bytes < 85 * N_RATINGS


def test_rows_of_most_frequent_items_are_indexed_without_shuffle(spark, tmp_path):
    frequent_df = spark.range(20_000).selectExpr(
        "id div 10 AS basket", "id % 10 AS product"
    )
    rare_df = spark.range(2000).selectExpr("id AS basket", "10 + id div 2 AS product")
    with measured_traffic(spark, tmp_path, broadcast_limit=1000) as metrics:
        rows = collect_rows(
            frequent_pairs(frequent_df.union(rare_df), "basket", "product", 2).select(
                "n_common"
            )
        )
    assert Counter(rows) == {(2000,): 45, (2,): 10_000}
    # Input rows are shuffled once by basket, and pairs twice to look up the IDs of both items.
    assert metrics.n_rows < 1.3 * (22_000 + 2 * len(rows))


def test_hot_key_detection_does_not_recompute_lookups(spark, tmp_path):
    pairs_df = spark.range(10_000).selectExpr("id div 100 AS item", "id % 100 AS other")
    values_df = spark.range(100).selectExpr("id", "-id AS value")
    with measured_traffic(spark, tmp_path) as metrics:
        rows = collect_rows(
            with_item_values(pairs_df, values_df, "value").select(
                "item", "other", "value_item", "value_other"
            )
        )
    assert_same_rows(
        rows,
        [(item, other, -item, -other) for item in range(100) for other in range(100)],
    )
    assert metrics.n_rows < 2.25 * len(rows)


def test_co_liked_candidates_are_exploded_aggregated_and_ranked_in_same_partition(
    spark, tmp_path
):
    tables_dir = write_random_likes(tmp_path)
    with measured_traffic(spark, tmp_path) as metrics:
        rows = collect_rows(similarity.co_liked_recommendations(spark, tables_dir))
    assert_same_rows(
        rows, fetch_sql_rows(tables_dir, similarity_sql.CO_LIKED_RECOMMENDATIONS)
    )
    assert metrics.n_rows < 9 * N_RATINGS


def test_each_like_and_its_neighbours_are_shuffled_by_user_as_one_row(spark, tmp_path):
    with measured_traffic(spark, tmp_path) as metrics:
        assert (
            len(
                collect_rows(
                    similarity.co_liked_recommendations(
                        spark, write_random_likes(tmp_path)
                    )
                )
            )
            == 10 * N_USERS
        )
    assert metrics.n_rows < 6 * N_RATINGS


def test_expanding_candidates_for_one_user_does_not_shuffle_other_users_ratings(
    spark, tmp_path
):
    ratings_df = materialize_latest_ratings(spark, write_random_likes(tmp_path))
    movies_df = spark.range(1, 51).selectExpr(
        "concat('m', id) AS movie_id", "array(1d) AS traits", "id + 4096 AS place"
    )
    user_df = spark.createDataFrame(
        [("u0", [1.0], 50)], "user_id string, taste array<double>, n_further long"
    )
    with measured_traffic(spark, tmp_path, broadcast_limit=100) as metrics:
        rows = collect_rows(
            Recommender(ratings_df, user_df, movies_df, rank=1)._further_down(
                user_df, reach=2.0
            )
        )
    rated_movie_ids = {
        row[1] for row in collect_rows(ratings_df.filter("user_id = 'u0'"))
    }
    assert sorted(row[1] for row in rows) == sorted(
        {f"m{i}" for i in range(1, 51)} - rated_movie_ids
    )
    assert metrics.n_rows < N_RATINGS / 10


def test_pagerank_shuffles_likes_only_for_initial_partitioning(spark, tmp_path):
    with measured_traffic(spark, tmp_path) as metrics:
        assert (
            len(
                collect_rows(
                    networks.movie_pagerank(spark, write_random_likes(tmp_path))
                )
            )
            == N_MOVIES
        )
    assert metrics.n_rows < 2.5 * N_RATINGS


def test_pagerank_extracts_and_packs_likes_in_one_shuffle(spark, tmp_path):
    tables_dir = write_random_likes(tmp_path)
    with settings(spark, {"spark.tallymill.rowsPerTask": "3000"}), measured_traffic(
        spark, tmp_path
    ) as metrics:
        rows = collect_rows(networks.movie_pagerank(spark, tables_dir))
    adjacency = np.zeros((N_USERS, N_MOVIES))
    for user_id, movie_id in fetch_sql_rows(
        tables_dir, "SELECT user_id, movie_id FROM ratings"
    ):
        adjacency[int(user_id[1:]), int(movie_id[1:])] = 1
    n_likes, scores = adjacency.sum(axis=0), np.ones(N_MOVIES)
    for _ in range(200):
        scores = 0.15 + 0.85 * adjacency.T @ (
            (0.15 + 0.85 * adjacency @ (scores / n_likes)) / adjacency.sum(axis=1)
        )
    expected = [
        (f"m{movie}", int(n_likes[movie]), float(scores[movie]))
        for movie in range(N_MOVIES)
    ]
    assert_same_rows(rows, expected, tolerance=1e-6)
    assert metrics.n_rows < 1.25 * N_RATINGS


@pytest.mark.parametrize("spread_by", ["basket", "product"])
def test_materialized_edges_are_shuffled_only_if_not_partitioned_by_group(
    spark, tmp_path, spread_by
):
    edges_df = spark.range(30_000).selectExpr("id div 3 AS basket", "id % 7 AS product")
    edges_df = materialize(edges_df.repartition(7, spread_by))
    with measured_traffic(spark, tmp_path) as metrics, packed_graph.PackedGraph(
        edges_df, "basket", "product"
    ) as graph:
        rows = collect_rows(
            graph.at_groups(graph.items.selectExpr("*", "double(product) AS x"), ["x"])
        )
    sums = (np.arange(30_000.0) % 7).reshape(-1, 3).sum(axis=1).tolist()
    assert_same_rows(
        rows, [(basket, 3, 0.0, total) for basket, total in enumerate(sums)]
    )
    assert (metrics.n_rows < 3000) == (spread_by == "basket")


def test_skewed_group_is_not_shuffled_into_one_partition(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "if(id % 4 = 0, id, -1) AS basket"
    )
    partition_ids_df = packed_graph.repartition_by_group(
        skewed_df, "basket"
    ).selectExpr("spark_partition_id()")
    assert list(Counter(collect_rows(partition_ids_df)).values()) == [15_000] * 4


def test_solver_iterations_do_not_shuffle_item_ids(spark, tmp_path):
    long_id_expr = "array_join(transform(sequence(1, 64), n -> sha2(concat(n, '-', id % 200), 256)), '')"
    edges_df = materialize(
        spark.range(600).selectExpr(
            "pmod(hash(id), 150) AS basket", f"{long_id_expr} AS product"
        )
    )
    with packed_graph.PackedGraph(edges_df, "basket", "product") as graph:
        equations_df = graph.items.selectExpr(
            "*", "n_edges + 9 AS diagonal", "double(_place) AS target", "9d AS slack"
        )
        with measured_traffic(spark, tmp_path) as metrics:
            assert (
                len(
                    collect_rows(
                        solve_for_items(graph, equations_df, np.reciprocal, 0.01)
                    )
                )
                == 200
            )
    assert metrics.n_bytes < 1.5 * 200 * 4096


def test_genre_aggregation_scales_partitions_with_exploded_row_count(spark, tmp_path):
    rated_df = materialize_latest_ratings(spark, write_random_likes(tmp_path)).drop(
        "rating"
    )
    catalog = [
        (f"m{movie}", "|".join(f"g{movie}-{i}" for i in range(4)))
        for movie in range(N_MOVIES)
    ]
    movies_df = spark.createDataFrame(catalog, "movie_id string, genres string")
    small_task_conf = {
        "spark.tallymill.rowsPerTask": "3000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, small_task_conf), measured_traffic(spark, tmp_path) as metrics:
        assert Counter(
            collect_rows(genre_profiles(rated_df, movies_df, 5).select("n_movies"))
        ) == {(12,): N_USERS}
    assert metrics.most_passed_on < 15_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_word_pairs_are_aggregated_before_shuffle(spark, tmp_path):
    lines_df = spark.range(500).selectExpr(
        "repeat(if(id % 2 = 0, 'salt pepper ', 'needle thread '), 20) AS line"
    )
    with measured_traffic(spark, tmp_path) as metrics:
        vectors = collect_rows(
            learn_word_vectors(lines_df, "line", min_count=10, dimensions=4)
        )
    assert {row[0] for row in vectors} == {"salt", "pepper", "needle", "thread"}
    assert metrics.n_rows < 2000


def test_user_biases_are_computed_from_packed_ratings(spark, tmp_path):
    ratings_df = materialize_latest_ratings(spark, write_random_likes(tmp_path))
    model = BiasModel.fit(ratings_df, tolerance=0.01)
    with measured_traffic(spark, tmp_path) as metrics:
        user_biases = collect_rows(model.users())
    movie_biases = {row[0]: row[2] for row in collect_rows(model.movies)}
    expected = Counter()
    for user_id, movie_id, rating in collect_rows(ratings_df):
        expected[user_id] += (rating - model.mean - movie_biases[movie_id]) / (
            12 + model.penalty
        )
    assert_same_rows(user_biases, expected.items())
    assert metrics.n_rows < N_RATINGS / 10


def test_prediction_error_has_bounded_shuffle_volume(spark, tmp_path):
    tables_dir = write_random_likes(tmp_path)
    with measured_traffic(spark, tmp_path) as metrics:
        [(n_holdout, *_)] = collect_rows(
            predictions.rating_prediction_error(spark, tables_dir)
        )
    assert [(n_holdout,)] == fetch_sql_rows(
        tables_dir, "SELECT count(*) FROM ratings WHERE rated_at % 5 = 0"
    )
    assert metrics.n_rows < 3 * N_RATINGS


def test_prediction_error_shuffles_all_ratings_once_and_holdout_twice_more(
    spark, tmp_path
):
    tables_dir = write_random_likes(tmp_path)
    with measured_traffic(spark, tmp_path) as metrics:
        rows = collect_rows(predictions.rating_prediction_error(spark, tables_dir))
    ratings_df = read_valid_ratings(spark, tables_dir)
    train_df = ratings_df.filter("rated_at % 5 != 0")
    holdout_df = ratings_df.filter("rated_at % 5 = 0")
    predictions_df = BiasModel.fit(train_df, tolerance=0.01).predict(holdout_df)
    assert_same_rows(rows, collect_rows(prediction_errors(predictions_df, train_df)))
    assert metrics.n_rows < 1.7 * N_RATINGS


def test_user_comparison_shuffles_only_movies_of_candidate_users(spark, tmp_path):
    tables_dir = write_random_likes(tmp_path)
    with measured_traffic(spark, tmp_path) as metrics:
        rows = collect_rows(similarity.similar_users(spark, tables_dir))
    assert_same_rows(rows, fetch_sql_rows(tables_dir, similarity_sql.SIMILAR_USERS))
    assert metrics.n_rows < 6.5 * N_RATINGS
