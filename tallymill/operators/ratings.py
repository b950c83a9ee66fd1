"""Validation, deduplication, aggregation and ranking of the rating log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftleft, shiftright, size

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.movies import genre_list, is_valid_rating
from tallymill.functions.numbers import or_zero, safe_divide
from tallymill.operators.joins import join_average, join_dimension
from tallymill.operators.ordering import top_k, top_k_distinct_scores

USER_MOVIE_KEYS = ["user_id", "movie_id"]
MIN_LIKED_RATING = 4.0
TIE_STRATEGIES = {"rows": top_k, "distinct_scores": top_k_distinct_scores}

_RATING_BITS = 4


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with no null required fields and a valid rating. Duplicates are kept."""
    is_complete = (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rated_at").isNotNull()
    )
    return ratings.filter(is_complete & is_valid_rating("rating"))


def get_latest_ratings(valid_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest rating and ``n_versions`` per user and movie. Timestamp ties go to the higher rating.

    The timestamp and half-star count are packed into one integer so Spark can use hash aggregation without a sort.
    """
    latest = F.max(
        shiftleft("rated_at", _RATING_BITS) + (col("rating") * 2).cast("long")
    )
    return valid_df.groupBy(*USER_MOVIE_KEYS, *extra_keys).agg(
        (latest.bitwiseAND((1 << _RATING_BITS) - 1) / 2).alias("rating"),
        shiftright(latest, _RATING_BITS).alias("rated_at"),
        count("*").alias("n_versions"),
    )


def get_liked_pairs(valid_df: DataFrame) -> DataFrame:
    """Return the user-movie pairs whose latest rating is at least ``MIN_LIKED_RATING``."""
    return (
        get_latest_ratings(valid_df)
        .filter(col("rating") >= MIN_LIKED_RATING)
        .select(*USER_MOVIE_KEYS)
    )


def aggregate_rating_totals(valid_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per key. Half-star sums are exact, so totals merge in any order."""
    return valid_df.groupBy(*keys).agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def count_and_avg_columns() -> list[Column]:
    """Build ``n_ratings`` and ``avg_rating`` columns from rating totals; both are zero where the totals are null."""
    return [
        or_zero("n_ratings").alias("n_ratings"),
        safe_divide("rating_sum", "n_ratings").alias("avg_rating"),
    ]


def with_avg_rating(totals: DataFrame, count_col: str = "n_ratings") -> DataFrame:
    """Add ``avg_rating`` to stored totals, keeping ``rating_sum`` for the next incremental update."""
    return totals.withColumn("avg_rating", col("rating_sum") / col(count_col))


def with_genres(df: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``genres`` array of each row's movie. An inner join keeps only known movies with at least one genre."""
    genres = movies.select("movie_id", genre_list("genres").alias("genres"))
    return join_dimension(df, genres.filter(size("genres") > 0), "movie_id", how)


def top_rated(
    items: DataFrame,
    ratings: DataFrame,
    on: str,
    rating_col: str,
    k: int = 30,
    ties: str = "rows",
    item_order: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` items with the highest ``avg_rating``, treating unrated items as 0.0.

    With ``ties='rows'``, tied items each get their own rank, smaller ID first. With 'distinct_scores', each
    average appears once, for the item with the greatest ID.
    """
    averages = join_average(
        items, ratings, on, rating_col, "avg_rating", dimension_order=item_order
    )
    return TIE_STRATEGIES[ties](averages, "avg_rating", on, k)
