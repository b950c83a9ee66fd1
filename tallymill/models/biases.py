"""Baseline rating model: global mean + user bias + movie bias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, sqrt

from tallymill.functions.movies import RATING_SCALE
from tallymill.functions.numbers import or_zero
from tallymill.operators.bipartite import solve_for_items
from tallymill.operators.joins import Dimension, join_dimension
from tallymill.operators.packed_graph import ADDRESS, PackedGraph

_RATING_MIDPOINT = sum(RATING_SCALE) / len(RATING_SCALE)


@dataclass(frozen=True)
class BiasModel:
    """User and movie biases fitted by least squares with L2 regularization of strength ``penalty``.

    ``movies`` has ``movie_id``, ``n_users``, ``movie_offset`` (the bias) and ``movie_mean`` (the raw mean rating).
    """

    ratings: DataFrame
    penalty: float
    mean: float
    movies: DataFrame
    _users: DataFrame | Dimension

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        penalty: float = 5.0,
        tolerance: float = 1e-7,
        save_users: bool = False,
    ) -> BiasModel:
        """Fit on materialized ratings, one per user and movie. Every bias is within ``tolerance`` of the optimum.

        The optimal user biases have a closed form given the movie biases, so they are eliminated, leaving one
        equation per movie. ``save_users`` materializes them eagerly, which avoids a second shuffle of the packed
        ratings at prediction time.
        """
        ratings = ratings.select("user_id", "movie_id", "rating")
        mean = ratings.agg(coalesce(avg("rating"), lit(_RATING_MIDPOINT))).first()[0]
        residual_sum = col("total") - mean * col("n_edges")
        regularized_count = col("n_edges") + penalty
        with PackedGraph(ratings, "user_id", "movie_id", "rating") as graph:
            rater_sums = graph.from_groups(
                ["leniency", "doubt"],
                lambda n, total: [
                    (total - mean * n) / (n + penalty),
                    penalty / (n + penalty),
                ],
            )
            equations = rater_sums.select(
                "movie_id",
                *ADDRESS,
                col("n_edges").alias("n_users"),
                (col("total") / col("n_edges")).alias("movie_mean"),
                regularized_count.alias("diagonal"),
                (residual_sum - col("leniency")).alias("target"),
                (col("doubt") + penalty).alias("slack"),
            )
            solution = solve_for_items(
                graph, equations, lambda n_rated: 1 / (n_rated + penalty), tolerance
            )
            user_bias = ((residual_sum - col("x")) / regularized_count).alias(
                "user_offset"
            )
            users = graph.at_groups(solution, ["x"]).select("user_id", user_bias)
            if save_users:
                users = Dimension.of(users)
        movies = solution.select(
            "movie_id", "n_users", col("x").alias("movie_offset"), "movie_mean"
        )
        return cls(ratings, penalty, mean, movies, users)

    def users(self) -> DataFrame:
        """Return ``user_id`` and ``user_offset``, aggregated lazily from the packed ratings unless materialized."""
        return self._users.rows if isinstance(self._users, Dimension) else self._users

    def predict(self, pairs: DataFrame, with_movie_mean: bool = False) -> DataFrame:
        """Add a ``predicted`` column, clipped to the rating scale. Unknown users and movies have zero bias.

        ``with_movie_mean`` adds ``movie_mean`` in the same join. It is null for unknown movies.
        """
        extra_cols = ["movie_mean"] if with_movie_mean else []
        movies = self.movies.select("movie_id", "movie_offset", *extra_cols)
        joined = join_dimension(pairs, self._users, "user_id", "left")
        joined = join_dimension(joined, movies, "movie_id", "left", sampled=pairs)
        estimate = self.mean + or_zero("movie_offset") + or_zero("user_offset")
        clipped = least(
            greatest(estimate, lit(min(RATING_SCALE))), lit(max(RATING_SCALE))
        )
        return joined.select(*pairs.columns, clipped.alias("predicted"), *extra_cols)


def prediction_errors(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return a single row with ``n_ratings``, the ``rmse`` of the predictions, and the ``baseline_rmse``.

    The baseline predicts each movie's mean training rating, falling back to the global mean for unseen movies.
    Movie means are joined in unless ``predictions`` already has a ``movie_mean`` column.
    """
    if "movie_mean" not in predictions.columns:
        movie_means = train_df.groupBy("movie_id").agg(
            avg("rating").alias("movie_mean")
        )
        predictions = join_dimension(predictions, movie_means, "movie_id", "left")
    with_baseline = predictions.withColumn(
        "baseline", coalesce("movie_mean", train_df.agg(avg("rating")).scalar())
    )
    return with_baseline.agg(
        count("*").alias("n_ratings"),
        sqrt(avg((col("predicted") - col("rating")) ** 2)).alias("rmse"),
        sqrt(avg((col("baseline") - col("rating")) ** 2)).alias("baseline_rmse"),
    )
