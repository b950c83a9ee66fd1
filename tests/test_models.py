"""Tests that evaluate trained models on held-out data or synthetic text with known topics."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import islice
from statistics import fmean

import numpy as np
import pytest

from tallymill.models import recommender
from tallymill.models.topics import learn_topics
from tallymill.models.word_vectors import learn_word_vectors, nearest_words
from tallymill.operators.text import word_count
from tallymill.plans import predictions
from tallymill.plans.ratings import materialize_latest_ratings
from tallymill.plans.shared_sql import LATEST_RATINGS_CTES, MOVIE_GENRES_CTE
from tallymill.sources.tables import read_texts
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.made_up import make_line_rows, write_tables


def split_ratings(tables_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Split the latest ratings into training and held-out lists of (user_id, movie_id, rating)."""
    ratings = fetch_sql_rows(tables_dir, f"WITH {LATEST_RATINGS_CTES} FROM latest")
    return [row[:3] for row in ratings if row[3] % 5], [
        row[:3] for row in ratings if not row[3] % 5
    ]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_prediction_rmse_beats_movie_mean_baseline(spark, medium_tables, caplog):
    training, held_out = split_ratings(medium_tables)
    with caplog.at_level("INFO", logger="tallymill"):
        predicted = collect_rows(predictions.predict_ratings(spark, medium_tables))
    assert_same_rows([row[:3] for row in predicted], held_out)
    assert all(0.5 <= row[3] <= 5 for row in predicted)

    means = {
        movie_id: fmean(ratings)
        for movie_id, ratings in group_by_key(row[1:] for row in training).items()
    }
    global_mean = fmean(row[2] for row in training)
    baseline = math.sqrt(
        fmean(
            (means.get(movie_id, global_mean) - rating) ** 2
            for _, movie_id, rating in held_out
        )
    )
    rmse = math.sqrt(fmean((row[3] - row[2]) ** 2 for row in predicted))
    assert rmse <= 0.95 * baseline
    assert caplog.records[-1].args == pytest.approx((len(held_out), rmse, baseline))


def test_held_out_ratings_do_not_leak_into_training(spark, tmp_path):
    training = [("a", "1", 4.0, 1), ("b", "1", 4.0, 2), (None, "1", 1.0, 1)]
    tables_dir = write_tables(
        tmp_path, ratings=[*training, ("a", "2", 1.0, 5), ("new", "1", 0.5, 10)]
    )
    expected_rmse = math.sqrt((3**2 + 3.5**2) / 2)
    assert_same_rows(
        predictions.rating_prediction_error(spark, tables_dir),
        [(2, expected_rmse, expected_rmse)],
    )


def get_validated_recommendations(spark, tables_dir: str) -> dict[str, list[str]]:
    """Return movie IDs per user, asserting each list is complete, excludes rated movies and is sorted by score."""
    training, _ = split_ratings(tables_dir)
    rated = group_by_key(row[:2] for row in training)
    catalog = {row[1] for row in training}
    recs = group_by_key(
        (row[0], row[1:])
        for row in sorted(collect_rows(predictions.recommend_movies(spark, tables_dir)))
    )
    assert recs.keys() == {
        user_id
        for user_id, movie_ids in rated.items()
        if 5 <= len(movie_ids) < len(catalog)
    }
    for user_id, rows in recs.items():
        ranks, movie_ids, scores = map(list, zip(*rows))
        candidates = catalog - set(rated[user_id])
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates & set(movie_ids)) == len(rows)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {user_id: [row[1] for row in rows] for user_id, rows in recs.items()}


def test_recommendations_beat_popularity_baseline_on_hits_and_coverage(
    spark, medium_tables
):
    training, held_out = split_ratings(medium_tables)
    recs = get_validated_recommendations(spark, medium_tables)
    rated = group_by_key(row[:2] for row in training)
    popularity = Counter(row[1] for row in training)
    popular_ids = sorted(
        popularity, key=lambda movie_id: (-popularity[movie_id], movie_id)
    )
    baseline = {
        user: list(
            islice((movie for movie in popular_ids if movie not in rated[user]), 10)
        )
        for user in recs
    }

    def compute_metrics(recs_by_user: dict[str, list[str]]) -> tuple[int, int]:
        hits = sum(
            rating >= 4 and movie_id in recs_by_user.get(user_id, ())
            for user_id, movie_id, rating in held_out
        )
        return hits, len(
            {movie_id for movie_ids in recs_by_user.values() for movie_id in movie_ids}
        )

    (hits, coverage), (baseline_hits, baseline_coverage) = compute_metrics(
        recs
    ), compute_metrics(baseline)
    assert hits >= 1.5 * baseline_hits
    assert coverage >= 2 * baseline_coverage


def test_user_who_rated_most_movies_gets_complete_recommendations(
    spark, odd_tables, as_if_huge
):
    assert "busy" in get_validated_recommendations(spark, odd_tables)


@pytest.mark.parametrize("n_leading", [2, 60, 4096])
def test_top_k_is_exact_for_any_initial_candidate_count(
    spark, odd_tables, monkeypatch, n_leading
):
    monkeypatch.setattr(recommender, "N_LEADING_MOVIES", n_leading)
    model = recommender.Recommender.fit(
        materialize_latest_ratings(spark, odd_tables), rank=3
    )
    rated_pairs = {row[:2] for row in collect_rows(model.ratings)}
    movies = model.movies.collect()
    expected = []
    for user in model.users.collect():
        scores = {
            movie.movie_id: 9 ** max(0.0, float(np.dot(user.taste, movie.traits)))
            / movie.place
            for movie in movies
            if (user.user_id, movie.movie_id) not in rated_pairs
        }
        top_k = Counter(scores).most_common(4)
        expected += [
            (user.user_id, pos, *entry) for pos, entry in enumerate(top_k, start=1)
        ]
    assert_same_rows(model.recommend(k=4, min_ratings=1, reach=9.0), expected)


def test_only_highly_rated_held_out_movies_count_as_hits(spark, tmp_path):
    training = [("a", "1", 4.0, 1), ("b", "1", 4.0, 1), ("c", "2", 4.0, 1)]
    tables_dir = write_tables(
        tmp_path,
        ratings=[*training, ("a", "2", 4.0, 5), ("b", "2", 3.5, 5), ("c", "9", 5.0, 5)],
    )
    metrics_df = predictions.recommendation_quality(spark, tables_dir, min_ratings=1)
    assert_same_rows(metrics_df, [("taste", 3, 2, 1), ("popularity", 3, 2, 1)])


def get_genre_profiles(tables_dir: str) -> dict[str, tuple[int, Counter]]:
    sql = f"""
        WITH {LATEST_RATINGS_CTES}, {MOVIE_GENRES_CTE}
        SELECT user_id, count(DISTINCT movie_id) AS n_movies, list(genre)
        FROM latest JOIN movie_genres USING (movie_id) GROUP BY user_id HAVING n_movies >= 5"""
    return {
        user_id: (n_movies, Counter(genres))
        for user_id, n_movies, genres in fetch_sql_rows(tables_dir, sql)
    }


def test_user_clusters_are_compact_and_non_empty(spark, medium_tables):
    users = get_genre_profiles(medium_tables)
    rows = collect_rows(predictions.user_taste_clusters(spark, medium_tables))
    assert_same_rows(
        [row[:2] for row in rows],
        [(user_id, n_movies) for user_id, (n_movies, _) in users.items()],
    )

    genres = sorted({genre for _, counts in users.values() for genre in counts})
    profiles = np.array(
        [[users[row[0]][1][genre] for genre in genres] for row in rows], dtype=float
    )
    profiles /= profiles.sum(axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    assert set(labels) == set(range(8))
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        sq_distances[np.arange(len(rows)), labels].sum()
        <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_clustering_handles_edge_case_rows(spark, odd_tables, as_if_huge):
    rows = collect_rows(predictions.user_taste_clusters(spark, odd_tables))
    assert_same_rows(
        [row[:2] for row in rows],
        [(user_id, n) for user_id, (n, _) in get_genre_profiles(odd_tables).items()],
    )
    assert {row[2] for row in rows} <= set(range(8))


def test_clustering_separates_users_despite_high_genre_cardinality(spark, tmp_path):
    common_genres = "|".join(f"common{i}" for i in range(300))
    movies = [(f"c{i}", "", common_genres) for i in range(9)]
    movies += [
        (f"{genre_id}-{i}", "", f"rare{genre_id}")
        for genre_id in range(7)
        for i in range(5)
    ]
    ratings = [
        (f"{user}", f"{user % 7}-{i}", 3.0, 1) for user in range(70) for i in range(5)
    ]
    ratings += [("omnivore", f"c{i}", 3.0, 1) for i in range(5)]
    rows = collect_rows(
        predictions.user_taste_clusters(
            spark, write_tables(tmp_path, movies=movies, ratings=ratings)
        )
    )
    assert sorted(Counter(row[2] for row in rows).values()) == [1] + [10] * 7


def test_genre_prediction_beats_majority_class_baseline(spark, medium_tables):
    sql = f"""
        WITH {MOVIE_GENRES_CTE}
        SELECT movie_id, list(genre) FILTER (genre IS NOT NULL) FROM movies LEFT JOIN movie_genres USING (movie_id)
        WHERE movie_id IN (SELECT movie_id FROM movie_tags WHERE tag_text IS NOT NULL) GROUP BY movie_id"""
    genres = dict(fetch_sql_rows(medium_tables, sql))
    held_out = {
        movie_id
        for movie_id, labels in genres.items()
        if labels and movie_id[-1] in "05"
    }
    rows = collect_rows(predictions.predict_genre_from_tags(spark, medium_tables))
    expected = [
        (movie_id, movie_id in held_out)
        for movie_id, labels in genres.items()
        if not labels or movie_id in held_out
    ]
    assert_same_rows([row[:2] for row in rows], expected)

    training_counts = Counter(
        genre
        for movie_id in genres.keys() - held_out
        for genre in genres[movie_id] or []
    )
    baseline = fmean(
        training_counts.most_common(1)[0][0] in genres[movie_id]
        for movie_id in held_out
    )
    assert (
        fmean(
            genre in genres[movie_id]
            for movie_id, is_held_out, genre in rows
            if is_held_out
        )
        >= baseline + 0.2
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        (
            [("1", "", "Saga"), ("2", "", "Saga"), ("3", "", "Farce")],
            ["Farce", "Saga", "Saga"],
        ),
        ([], [None] * 3),
    ],
    ids=["trained", "nothing to learn from"],
)
def test_held_out_genres_do_not_leak_into_training(spark, tmp_path, training, expected):
    movies = [
        *training,
        ("10", "", "Secret"),
        ("15", "", "Secret"),
        ("7", "", None),
        ("8", "", None),
    ]
    tags = {
        "1": "epic",
        "2": " ",
        "3": "silly",
        "10": "SILLY hush",
        "15": "hush",
        "7": "",
        "8": None,
        "99": "epic",
    }
    tables_dir = write_tables(
        tmp_path, movies=movies, movie_tags=[(None, *tag, None) for tag in tags.items()]
    )
    assert_same_rows(
        predictions.predict_genre_from_tags(spark, tables_dir),
        zip(["10", "15", "7"], [True, True, False], expected),
    )


@pytest.fixture(scope="module")
def themed_tables(tmp_path_factory) -> str:
    """Generate files that each sample one of three topics. Topic words and file names start with the topic's letter."""
    rng = random.Random(5)
    files = {"empty.txt": [" "]}
    for i in range(30):
        topic = "xyz"[i % 3]
        vocabulary = [f"{topic}{word_id}" for word_id in range(15)] + ["the"] * 5
        files[f"{topic}-{i}.txt"] = [
            " ".join(rng.choices(vocabulary, k=12)) for _ in range(20)
        ]
    return write_tables(
        tmp_path_factory.mktemp("themed"), text_lines=make_line_rows(files)
    )


def test_topic_model_recovers_ground_truth_topics(spark, themed_tables):
    rows = predictions.text_topics(spark, themed_tables, n_topics=6).collect()
    top_words = group_by_key(
        (row.topic, row.label) for row in rows if row.kind == "word"
    )
    mixtures = group_by_key(
        (row.label, row)
        for row in sorted(rows, key=lambda row: row.pos)
        if row.kind == "file"
    )
    assert len(mixtures) == 31 and all(len(words) == 10 for words in top_words.values())
    assert all(
        sum(row.weight for row in mixture) == pytest.approx(1)
        for mixture in mixtures.values()
    )
    assert [row.weight for row in mixtures.pop("empty.txt")] == pytest.approx(
        [1 / 6] * 6
    )
    for file_name, mixture in mixtures.items():
        assert {word[0] for word in top_words[mixture[0].topic]} == {file_name[0]}


def test_nearest_words_belong_to_same_topic(spark, themed_tables):
    rows = sorted(collect_rows(predictions.similar_words(spark, themed_tables)))
    neighbors_by_word = group_by_key(
        (row[0], row[1:]) for row in rows if row[0] != "the"
    )
    assert len(neighbors_by_word) == 45
    for word, neighbor_rows in neighbors_by_word.items():
        ranks, neighbors, similarities = map(list, zip(*neighbor_rows))
        assert ranks == list(range(1, 11)) and word not in neighbors
        assert {neighbor[0] for neighbor in neighbors} == {word[0]}
        assert similarities == sorted(similarities, reverse=True)


def test_approximate_nearest_neighbor_search_has_high_recall(spark, medium_tables):
    vectors_df = learn_word_vectors(
        read_texts(spark, medium_tables, "text_lines"), "line", min_count=3
    )
    vocab, embeddings = map(np.array, zip(*collect_rows(vectors_df)))
    assert len(vocab) > 1000
    exact_idx = np.argsort(9 * np.eye(len(vocab)) - embeddings @ embeddings.T, axis=1)[
        :, :10
    ]
    ann_pairs = set(
        collect_rows(nearest_words(vectors_df).select("word", "other_word"))
    )
    assert (
        fmean(
            (word, other) in ann_pairs
            for word, others in zip(vocab, vocab[exact_idx])
            for other in others
        )
        >= 0.95
    )


def test_low_frequency_words_are_included_in_vocabulary(spark):
    filler_df = spark.range(1100).selectExpr(
        "'filler' AS key", "repeat('hum ', 1000) AS line"
    )
    lines_df = filler_df.union(spark.range(10).selectExpr("'rare'", "'needle thread'"))
    assert {"needle", "thread"} <= {
        row[0]
        for row in collect_rows(learn_word_vectors(lines_df, "line", 10, window=1))
    }
    topics = learn_topics(
        word_count(lines_df, "line", by=["key"]),
        lines_df.select("key").distinct(),
        n_topics=2,
    )
    assert "needle" in {row.word for row in topics.words.collect()}


@pytest.mark.parametrize("report", [predictions.text_topics, predictions.similar_words])
def test_text_models_handle_edge_case_rows(spark, odd_tables, as_if_huge, report):
    assert all(
        math.isfinite(row[-1]) for row in collect_rows(report(spark, odd_tables))
    )


@pytest.mark.parametrize(
    "report",
    [
        predictions.predict_ratings,
        predictions.recommend_movies,
        predictions.user_taste_clusters,
        predictions.predict_genre_from_tags,
        predictions.text_topics,
        predictions.similar_words,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_tables, report):
    assert collect_rows(report(spark, empty_tables)) == []
