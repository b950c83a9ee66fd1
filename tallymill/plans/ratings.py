"""Reports on the rating log. Unless noted otherwise, reports include all valid ratings without deduplication."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from tallymill.functions.dates import month_start
from tallymill.functions.movies import RATING_SCALE, genre_list, release_decade
from tallymill.operators.aggregates import average_by_key
from tallymill.operators.joins import join_average
from tallymill.operators.ratings import (
    USER_MOVIE_KEYS,
    count_and_avg_columns,
    get_latest_ratings,
    aggregate_rating_totals,
    valid_ratings,
    with_genres,
)
from tallymill.operators.records import tagged_union
from tallymill.operators.windows import collect_in_order, collect_ordered_blocks
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_table

_TIME_ORDER_COLUMNS = ["rated_at", "movie_id", "rating"]


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating log and filter out invalid rows."""
    return valid_ratings(read_table(spark, data_dir, "ratings"))


def materialize_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest ``rating`` per user and movie for repeated reads."""
    return materialize(
        get_latest_ratings(read_valid_ratings(spark, data_dir)).select(
            *USER_MOVIE_KEYS, "rating"
        )
    )


def tagged_union_movie_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union catalog rows (tag 'M') and rating rows (tag 'R') into one unfiltered dataset keyed by movie."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    ratings = read_table(spark, data_dir, "ratings").select("movie_id", "rating")
    return tagged_union({"M": movies, "R": ratings}, "source_tag")


def latest_rating_per_user_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest rating of each movie and the number of times they rated it."""
    return get_latest_ratings(read_valid_ratings(spark, data_dir))


def user_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average rating."""
    return average_by_key(
        read_valid_ratings(spark, data_dir), "user_id", "rating", "avg_rating"
    )


def catalog_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog movie's title and average rating (0.0 if unrated)."""
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return join_average(
        movies, read_valid_ratings(spark, data_dir), "movie_id", "rating", "avg_rating"
    )


def movie_averages_with_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's average rating, including unrated movies and rated IDs missing from the catalog."""
    movies = read_table(spark, data_dir, "movies").withColumn("in_catalog", lit(True))
    joined = movies.join(
        aggregate_rating_totals(read_valid_ratings(spark, data_dir), "movie_id"),
        "movie_id",
        "full",
    )
    return joined.fillna({"in_catalog": False}).select(
        "movie_id", "title", "in_catalog", *count_and_avg_columns()
    )


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into one row of chronologically ordered arrays.

    For arbitrarily large histories, use ``user_rating_history_pages``.
    """
    histories = collect_in_order(
        read_valid_ratings(spark, data_dir), "user_id", _TIME_ORDER_COLUMNS
    )
    return histories.select("user_id", *_history_array_columns())


def user_rating_history_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Return each user's ratings in chronological order, paginated to keep row size bounded."""
    pages = collect_ordered_blocks(
        read_valid_ratings(spark, data_dir), "user_id", _TIME_ORDER_COLUMNS, page_size
    )
    return pages.select(
        "user_id", col("block_no").alias("page_no"), *_history_array_columns()
    )


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating histogram, median and population standard deviation.

    The statistics are derived exactly from the ten histogram counts, which avoids a sort.
    """
    histogram = array(*[count_if(col("rating") == stars) for stars in RATING_SCALE])
    movie_stats = (
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            avg("rating").alias("avg_rating"),
            histogram.alias("star_counts"),
        )
    )
    n_ratings = col("n_ratings")
    counts = [col("star_counts")[i] for i in range(len(RATING_SCALE))]

    def get_rating_at_rank(rank: Column) -> Column:
        return coalesce(
            *[
                when(cum_count >= rank, stars)
                for stars, cum_count in zip(RATING_SCALE, accumulate(counts))
            ]
        )

    median = (
        get_rating_at_rank(ceil(n_ratings / 2))
        + get_rating_at_rank(floor(n_ratings / 2) + 1)
    ) / 2
    sum_squared_deviations = sum(
        count * (stars - col("avg_rating")) ** 2
        for stars, count in zip(RATING_SCALE, counts)
    )
    return movie_stats.select(
        "movie_id",
        "n_ratings",
        "avg_rating",
        median.alias("median_rating"),
        sqrt(sum_squared_deviations / n_ratings).alias("stddev_rating"),
        "star_counts",
    )


def movie_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's monthly and cumulative rating count and average, for every month in which it was rated."""
    month = month_start("rated_at").alias("month_start")
    monthly_totals = aggregate_rating_totals(
        read_valid_ratings(spark, data_dir), "movie_id", month
    )
    running_window = (
        Window.partitionBy("movie_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_count = F.sum("n_ratings").over(running_window)
    running_sum = F.sum("rating_sum").over(running_window)
    return monthly_totals.select(
        "movie_id",
        "month_start",
        *count_and_avg_columns(),
        running_count.alias("cum_ratings"),
        (running_sum / running_count).alias("cum_avg_rating"),
    )


def genre_decade_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie counts, rating counts and average ratings by genre and release decade.

    A null genre or decade marks a total across that dimension, in which each movie is counted once.
    """
    totals = aggregate_rating_totals(read_valid_ratings(spark, data_dir), "movie_id")
    rollup_key = lit(None).cast("string")
    exploded = (
        read_table(spark, data_dir, "movies")
        .join(totals, "movie_id", "left")
        .withColumn("decade", explode(array(release_decade("title"), rollup_key)))
        .withColumn("genre", explode(array_append(genre_list("genres"), rollup_key)))
    )
    # An all-null placeholder row keeps the grand total row when the catalog is empty, without affecting aggregates.
    exploded = exploded.unionByName(
        spark.range(1, numPartitions=1).select(rollup_key.alias("genre")),
        allowMissingColumns=True,
    )
    return (
        exploded.groupBy("genre", "decade")
        .agg(F.count("movie_id").alias("n_movies"), *_rating_total_aggregates())
        .select("genre", "decade", "n_movies", *count_and_avg_columns())
    )


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity counts, average rating, active period and top genre by distinct movies rated."""
    user_movie_stats = (
        read_valid_ratings(spark, data_dir)
        .groupBy(*USER_MOVIE_KEYS)
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
        )
    )
    # Append a null genre to every movie so one aggregation yields both user totals and per-genre counts.
    genres = array_append(coalesce("genres", array()), lit(None).cast("string"))
    user_genre_stats = (
        with_genres(user_movie_stats, read_table(spark, data_dir, "movies"), "left")
        .withColumn("genre", explode(genres))
        .groupBy("user_id", "genre")
        .agg(
            *_rating_total_aggregates(),
            F.count("*").alias("n_movies"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    top_genre = F.min(when(col("genre").isNotNull(), struct(-col("n_movies"), "genre")))
    return user_genre_stats.groupBy("user_id").agg(
        F.max("n_ratings").alias("n_ratings"),
        F.max("n_movies").alias("n_movies"),
        (F.max("rating_sum") / F.max("n_ratings")).alias("avg_rating"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        top_genre["genre"].alias("top_genre"),
    )


def _rating_total_aggregates() -> list[Column]:
    return [
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    ]


def _history_array_columns() -> list[Column]:
    return [
        size("items").cast("long").alias("n_ratings"),
        col("items.movie_id").alias("movie_ids"),
        col("items.rating").alias("stars"),
        col("items.rated_at").alias("rated_ats"),
    ]
