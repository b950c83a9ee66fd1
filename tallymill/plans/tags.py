"""Reports on the free-text tags that users give movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode

from tallymill.functions.words import clean_phrase
from tallymill.operators.ordering import secondary_sort, top_k_per_group
from tallymill.operators.ratings import USER_MOVIE_KEYS, with_genres
from tallymill.operators.temporal import as_of_join
from tallymill.operators.text import word_count
from tallymill.plans.ratings import read_valid_ratings
from tallymill.sources.tables import read_table


def tags_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tags, clustered by movie and sorted oldest first."""
    return secondary_sort(
        read_table(spark, data_dir, "movie_tags"),
        "movie_id",
        ["tagged_at", "user_id", "tag_text"],
    )


def top_tag_words_per_genre(
    spark: SparkSession, data_dir: str, k: int = 30
) -> DataFrame:
    """Return each genre's ``k`` most frequent tag words, with the number of its movies tagged with each."""
    counts = word_count(
        read_table(spark, data_dir, "movie_tags"), "tag_text", by=["movie_id"]
    )
    genre_counts = (
        with_genres(counts, read_table(spark, data_dir, "movies"))
        .withColumn("genre", explode("genres"))
        .groupBy("genre", "word")
        .agg(F.sum("cnt").alias("cnt"), count("*").alias("n_movies"))
    )
    return top_k_per_group(genre_counts, "genre", [desc("cnt"), "word"], k)


def top_tags_per_movie(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` tags per catalog movie by distinct user count, normalizing case and whitespace."""
    tag_counts = (
        read_table(spark, data_dir, "movie_tags")
        .filter(col("user_id").isNotNull())
        .groupBy("movie_id", clean_phrase("tag_text").alias("clean_tag"))
        .agg(count_distinct("user_id").alias("n_users"))
        .filter(col("clean_tag") != "")
    )
    top_tags = top_k_per_group(
        tag_counts, "movie_id", [desc("n_users"), "clean_tag"], k
    )
    with_titles = top_tags.join(read_table(spark, data_dir, "movies"), "movie_id")
    return with_titles.select("movie_id", "pos", "title", "clean_tag", "n_users")


def rating_at_tag_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tag with the user's rating of the movie as of the tag's timestamp, if any."""
    tags = read_table(spark, data_dir, "movie_tags")
    return as_of_join(
        tags,
        read_valid_ratings(spark, data_dir),
        USER_MOVIE_KEYS,
        "tagged_at",
        "rated_at",
    )
