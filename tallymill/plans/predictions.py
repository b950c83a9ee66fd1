"""Reports based on trained models. Models that can be evaluated use a train/test split."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, right, size

from tallymill.functions.movies import genre_list
from tallymill.models.biases import BiasModel, prediction_errors
from tallymill.models.recommender import Recommender, evaluate_recommendations
from tallymill.models.segments import assign_segments, genre_profiles
from tallymill.models.text_classifier import WordClassifier
from tallymill.models.topics import learn_topics
from tallymill.models.word_vectors import learn_word_vectors, nearest_words
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.packed_graph import repartition_by_group
from tallymill.operators.ratings import USER_MOVIE_KEYS, get_latest_ratings
from tallymill.operators.records import tagged_union
from tallymill.operators.text import word_count
from tallymill.plans.ratings import read_valid_ratings
from tallymill.session import shuffles_sized_for
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_table, read_texts

logger = logging.getLogger(__name__)

# Convergence tolerance for the bias terms. A tighter tolerance does not improve predictions.
_OFFSET_TOLERANCE = 0.01


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out rating with its prediction, and log the model and baseline RMSE."""
    predictions, train_df = _predict_held_out_ratings(spark, data_dir)
    predictions = materialize(predictions)
    errors = prediction_errors(predictions, train_df)
    logger.info(
        "On %s held-out ratings the RMSE is %s; movie means give %s", *errors.first()
    )
    return predictions.drop("movie_mean")


def rating_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the test RMSE of the model and of a baseline that predicts each movie's mean."""
    return prediction_errors(*_predict_held_out_ratings(spark, data_dir))


def recommend_movies(
    spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Recommend ``k`` unseen movies, best first, to each user with at least ``min_ratings`` training ratings."""
    train_df, _ = _split_ratings(spark, data_dir)
    return Recommender.fit(train_df).recommend(k, min_ratings)


def recommendation_quality(
    spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Compare the recommender's test-set hits and diversity against a popularity baseline."""
    train_df, test_df = _split_ratings(spark, data_dir)
    model = Recommender.fit(train_df)
    recs_by_method = {
        "taste": model.recommend(k, min_ratings),
        "popularity": model.recommend(k, min_ratings, reach=1.0),
    }
    return tagged_union(
        {
            method: evaluate_recommendations(recs, test_df)
            for method, recs in recs_by_method.items()
        },
        "method",
    )


def user_taste_clusters(
    spark: SparkSession, data_dir: str, n_segments: int = 8, min_movies: int = 5
) -> DataFrame:
    """Cluster users into segments by the genre distribution of the movies they rated."""
    pairs = read_valid_ratings(spark, data_dir).select(*USER_MOVIE_KEYS)
    with shuffles_sized_for(spark, pairs.count()):
        profiles = genre_profiles(
            materialize(pairs.distinct()),
            read_table(spark, data_dir, "movies"),
            min_movies,
        )
        return assign_segments(profiles, n_segments)


def predict_genre_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from tags alone for tagged movies that are unlabeled or held out (IDs ending in 0 or 5)."""
    tags = (
        read_table(spark, data_dir, "movie_tags")
        .select(col("movie_id").alias("key"), "tag_text")
        .dropna()
    )
    movies = (
        read_table(spark, data_dir, "movies")
        .select("movie_id", genre_list("genres"))
        .toDF("key", "labels")
    )
    has_genre = size("labels") > 0
    is_held_out = has_genre & right("key", lit(1)).isin("0", "5")
    tagged_movies = materialize(
        movies.join(tags.select("key").distinct(), "key").withColumn(
            "held_out", is_held_out
        )
    )

    word_counts = materialize(word_count(tags, "tag_text", by=["key"]))
    train_labels = tagged_movies.filter(~col("held_out")).select(
        "key", explode("labels").alias("label")
    )
    predictions = WordClassifier.fit(word_counts, train_labels).predict(
        word_counts, tagged_movies.filter(col("held_out") | ~has_genre)
    )
    return predictions.select(
        col("key").alias("movie_id"), "held_out", col("label").alias("predicted_genre")
    )


def text_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 12, n_words: int = 10
) -> DataFrame:
    """Return each topic's top words (kind 'word') and each text file's topic distribution (kind 'file').

    ``label`` is the word or the file name. ``pos`` ranks the words within a topic, or the topics within a file.
    """
    lines = read_texts(spark, data_dir, "text_lines").withColumnRenamed(
        "file_name", "key"
    )
    files = (
        read_table(spark, data_dir, "text_lines")
        .select(col("file_name").alias("key"))
        .distinct()
    )
    topics = learn_topics(
        word_count(lines, "line", by=["key"]), files, n_topics, n_words
    )
    file_topics = top_k_per_group(
        topics.mixes, "key", [desc("weight"), "topic"], n_topics
    )
    dfs_by_kind = {
        "word": topics.words.withColumnRenamed("word", "label"),
        "file": file_topics.withColumnRenamed("key", "label"),
    }
    return tagged_union(dfs_by_kind, "kind")


def similar_words(
    spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 10
) -> DataFrame:
    """Return the ``k`` nearest words by embedding similarity for each frequent word in the text files."""
    return nearest_words(
        learn_word_vectors(
            read_texts(spark, data_dir, "text_lines"), "line", min_count
        ),
        k,
    )


def _split_ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the latest ratings into train and test sets, holding out the ~20% with ``rated_at`` divisible by 5."""
    ratings = repartition_by_group(read_valid_ratings(spark, data_dir), "user_id")
    ratings = materialize(get_latest_ratings(ratings).drop("n_versions"))
    is_held_out = col("rated_at") % 5 == 0
    return ratings.filter(~is_held_out).drop("rated_at"), ratings.filter(
        is_held_out
    ).drop("rated_at")


def _predict_held_out_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Fit the bias model and return the test set (with ``predicted`` and ``movie_mean``) and the training set."""
    train_df, test_df = _split_ratings(spark, data_dir)
    model = BiasModel.fit(train_df, tolerance=_OFFSET_TOLERANCE, save_users=True)
    return model.predict(test_df, with_movie_mean=True), train_df
