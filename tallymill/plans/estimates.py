"""Approximate reports based on sketches and samples, for when exact results are too expensive to compute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    explode,
    explode_outer,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    substring,
)

from tallymill.functions.dates import month_start
from tallymill.functions.numbers import or_zero
from tallymill.functions.words import words
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.ratings import with_genres
from tallymill.operators.sampling import sample_per_group
from tallymill.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    estimate_frequent_items,
)
from tallymill.operators.text import tokenize
from tallymill.plans.ratings import read_valid_ratings
from tallymill.sources.publish import publish_table
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.tables import read_table, read_texts

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Limits the relative rank error of percentiles to 1/10,000.
_PERCENTILE_ACCURACY = 10_000


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and approximate distinct word counts per text file, plus an overall row with a null file name."""
    tokens = read_texts(spark, data_dir, "text_lines").select(
        "file_name", explode_outer(words("line")).alias("word")
    )
    file_sketches = tokens.groupBy("file_name").agg(
        count("word").alias("n_words"), distinct_sketch("word").alias("sketch")
    )
    overall = file_sketches.agg(
        or_zero(F.sum("n_words")).alias("n_words"),
        distinct_estimate("sketch").alias("est_distinct"),
    )
    per_file = file_sketches.select(
        "file_name", "n_words", hll_sketch_estimate("sketch").alias("est_distinct")
    )
    return per_file.unionByName(overall, allowMissingColumns=True)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate which words make up at least ``min_share`` of all tokens, without building the full vocabulary."""
    return estimate_frequent_items(
        tokenize(read_texts(spark, data_dir, "text_lines"), "line"), "word", min_share
    )


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, summaries: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct raters per genre by month, by year and overall."""
    monthly_sketches = build_monthly_audience_sketches(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    return estimate_audiences_by_period(
        publish_table(
            monthly_sketches, summaries or new_scratch_path(spark, "audiences")
        )
    )


def build_monthly_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and an HLL ``sketch`` of raters per genre and month. Later summaries can be appended."""
    return (
        with_genres(ratings, movies)
        .select(
            "user_id",
            month_start("rated_at").alias("month"),
            explode("genres").alias("genre"),
        )
        .groupBy("genre", "month")
        .agg(count("*").alias("n_ratings"), distinct_sketch("user_id").alias("sketch"))
    )


def estimate_audiences_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Return rating counts and estimated distinct raters per genre and period ('2021-03', '2021' or 'all')."""
    date_str = col("month").cast("string")
    return (
        monthly_sketches.withColumn(
            "period",
            explode(
                array(substring(date_str, 1, 7), substring(date_str, 1, 4), lit("all"))
            ),
        )
        .groupBy("genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            distinct_estimate("sketch").alias("est_users"),
        )
    )


def approx_rating_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of movie averages, ratings per movie and ratings per user.

    Useful for choosing thresholds and detecting skew.
    """
    ratings = read_valid_ratings(spark, data_dir)
    movie_stats = ratings.groupBy("movie_id").agg(
        avg("rating").alias("movie_average"), count("*").alias("ratings_per_movie")
    )
    user_counts = count_by_key(ratings, "user_id", "ratings_per_user")
    values = movie_stats.unpivot([], movie_stats.columns[1:], "measure", "value").union(
        user_counts.unpivot([], user_counts.columns[1:], "measure", "value")
    )
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    measures = values.groupBy("measure").agg(
        count("*").alias("n_values"), estimates.alias("estimates")
    )
    percentile_rows = inline(arrays_zip(lit(list(percents)), "estimates")).alias(
        "pct", "est_value"
    )
    return measures.select("measure", "n_values", percentile_rows).select(
        "measure", "pct", "n_values", "est_value"
    )


def sample_ratings_per_movie(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a uniform, reproducible sample of at most ``size`` ratings per movie."""
    return sample_per_group(read_valid_ratings(spark, data_dir), "movie_id", size, seed)
