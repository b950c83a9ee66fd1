"""Reports on user retention and rating trends over time. Days and months are in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    months_between,
    struct,
)

from tallymill.functions.dates import SECONDS_PER_DAY, month_start, time_bucket
from tallymill.functions.numbers import or_zero
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.ratings import (
    USER_MOVIE_KEYS,
    count_and_avg_columns,
    get_latest_ratings,
    aggregate_rating_totals,
)
from tallymill.operators.windows import with_preceding_aggregates
from tallymill.plans.ratings import read_valid_ratings


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating.

    ``retention`` is ``n_users`` divided by the cohort size. Months with no ratings from the cohort are omitted.
    """
    month = month_start("rated_at").alias("month")
    # Both windows have at most one row per calendar month in each partition, regardless of user activity or cohort size.
    user_months = (
        read_valid_ratings(spark, data_dir).select("user_id", month).distinct()
    )
    cohort_activity = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    cohort_activity = cohort_activity.withColumn(
        "months_later", months_between("month", "cohort_month").cast("int")
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    cohort_counts = count_by_key(
        cohort_activity, ["cohort_month", "months_later"], "n_users"
    )
    return cohort_counts.withColumn("retention", col("n_users") / cohort_size)


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating revisions by old and new value, with the average number of days between the two ratings.

    This shows how much averages over all ratings can differ from averages over the latest ones. A user's ratings
    of a movie are ordered by timestamp, then value. Repeating the previous value does not count as a revision.
    """
    order_by = ["rated_at", "rating"]
    ratings = read_valid_ratings(spark, data_dir)
    with_previous = with_preceding_aggregates(
        ratings, USER_MOVIE_KEYS, order_by, maxima={"previous": struct(*order_by)}
    )
    avg_days = avg(col("rated_at") - col("previous.rated_at")) / SECONDS_PER_DAY
    return (
        with_previous.filter(col("rating") != col("previous.rating"))
        .groupBy(
            col("previous.rating").alias("from_rating"),
            col("rating").alias("to_rating"),
        )
        .agg(count("*").alias("n_revisions"), avg_days.alias("avg_days"))
    )


def rating_surges(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = 3,
    factor: int = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Detect spikes in a movie's daily rating count, such as those caused by a campaign to boost its ranking.

    Only the latest ratings are counted. A day is reported if its count is at least ``min_ratings`` and exceeds
    ``factor`` times the daily mean of the preceding ``lookback_days``. ``n_before`` and ``avg_before`` are the
    rating count and average rating over that lookback window.
    """
    day_no = time_bucket("rated_at", SECONDS_PER_DAY).cast("int").alias("day_no")
    daily_totals = aggregate_rating_totals(
        get_latest_ratings(read_valid_ratings(spark, data_dir)), "movie_id", day_no
    )
    # Each window partition has at most one row per calendar day, regardless of the movie's popularity.
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy("day_no")
        .rangeBetween(-lookback_days, -1)
    )
    n_before = F.sum("n_ratings").over(lookback_window)
    with_baseline = daily_totals.select(
        "movie_id",
        date_from_unix_date("day_no").alias("day"),
        *count_and_avg_columns(),
        or_zero(n_before).alias("n_before"),
        (F.sum("rating_sum").over(lookback_window) / n_before).alias("avg_before"),
    )
    n_ratings = col("n_ratings")
    return with_baseline.filter(
        (n_ratings >= min_ratings)
        & (n_ratings * lookback_days > col("n_before") * factor)
    )
