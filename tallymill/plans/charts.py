"""Rankings of the top-rated catalog movies. Unless noted otherwise, ties are broken by ascending movie ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from tallymill.functions.dates import utc_date
from tallymill.functions.movies import genre_list
from tallymill.operators.ordering import top_k, top_k_per_group
from tallymill.operators.ratings import (
    count_and_avg_columns,
    aggregate_rating_totals,
    top_rated,
)
from tallymill.operators.windows import with_row_number
from tallymill.plans.ratings import read_valid_ratings
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_table


def top_rated_movies(
    spark: SparkSession, data_dir: str, k: int = 30, ties: str = "rows"
) -> DataFrame:
    """Return the top ``k`` movies by average rating, with no minimum rating count."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return top_rated(
        movies, read_valid_ratings(spark, data_dir), "movie_id", "rating", k, ties
    )


def top_distinct_averages(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Return the top ``k`` distinct average ratings, keeping the movie with the largest ID for each."""
    return top_rated_movies(spark, data_dir, k, ties="distinct_scores")


def top_rated_weighted(
    spark: SparkSession, data_dir: str, k: int = 30, prior_weight: int = 25
) -> DataFrame:
    """Return the top ``k`` movies by Bayesian average rating.

    Each movie gets ``prior_weight`` pseudo-ratings at the global mean, so movies with few ratings do not dominate.
    """
    totals = aggregate_rating_totals(read_valid_ratings(spark, data_dir), "movie_id")
    rated_movies = materialize(
        read_table(spark, data_dir, "movies").drop("genres").join(totals, "movie_id")
    )
    global_mean = rated_movies.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
    score = (col("rating_sum") + prior_weight * global_mean) / (
        col("n_ratings") + prior_weight
    )
    return top_k(
        rated_movies.select(
            "movie_id", "title", *count_and_avg_columns(), score.alias("score")
        ),
        "score",
        "movie_id",
        k,
    )


def top_rated_per_genre(
    spark: SparkSession, data_dir: str, k: int = 30, min_ratings: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per genre, among those with at least ``min_ratings`` ratings."""
    totals = aggregate_rating_totals(
        read_valid_ratings(spark, data_dir), "movie_id"
    ).filter(col("n_ratings") >= min_ratings)
    candidates = (
        read_table(spark, data_dir, "movies")
        .join(totals, "movie_id")
        .select(
            explode(genre_list("genres")).alias("genre"),
            "movie_id",
            "title",
            *count_and_avg_columns(),
        )
    )
    return top_k_per_group(candidates, "genre", [desc("avg_rating"), "movie_id"], k)


def top_rated_per_year(
    spark: SparkSession, data_dir: str, k: int = 30, min_ratings: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per rating year, with their position in the previous year's full ranking."""
    year = F.year(utc_date("rated_at")).alias("rating_year")
    totals = aggregate_rating_totals(
        read_valid_ratings(spark, data_dir), year, "movie_id"
    )
    candidates = read_table(spark, data_dir, "movies").join(
        totals.filter(col("n_ratings") >= min_ratings), "movie_id"
    )
    candidates = materialize(
        candidates.select("rating_year", "movie_id", "title", *count_and_avg_columns())
    )
    ranked = with_row_number(
        candidates, "rating_year", [-col("avg_rating"), "movie_id"]
    )
    prev_year_window = (
        Window.partitionBy("movie_id").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return (
        ranked.withColumn("prev_pos", F.max("pos").over(prev_year_window))
        .filter(col("pos") <= k)
        .select(
            "rating_year",
            "pos",
            "movie_id",
            "title",
            "n_ratings",
            "avg_rating",
            "prev_pos",
        )
    )
