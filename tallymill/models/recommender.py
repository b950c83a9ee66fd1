"""Recommendations from popularity and taste. Each list is the exact best by score, over the whole catalog.

Movies are ranked by their likes. A movie's score for a user is ``reach ** match / place``, where ``place``
is that rank and ``match``, from 0 to 1, is the cosine of the user's taste and the movie's traits. So no movie
further down than ``reach`` times the place of another can beat it, and finding the best takes work in
proportion to the ratings and not to users times movies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    greatest,
    least,
    lit,
    posexplode,
)

from tallymill.functions.numbers import or_zero
from tallymill.models.embedding import embed_items, l2_normalize
from tallymill.operators.joins import join_dimension, prefilter_by_keys, salted_join
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.packed_graph import PackedGraph
from tallymill.operators.ratings import MIN_LIKED_RATING, USER_MOVIE_KEYS
from tallymill.operators.skew import replicate_rows
from tallymill.operators.windows import with_row_number
from tallymill.sources.scratch import materialize

N_LEADING_MOVIES = 4096

_USERS_PER_BLOCK = 64
_LISTS = "user_id string, pos bigint, movie_id string, score double"


@dataclass(frozen=True)
class Recommender:
    """``users`` holds ``n_rated`` and a ``taste``, and ``movies`` a ``place`` and ``traits`` of ``rank`` numbers."""

    ratings: DataFrame
    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def fit(cls, ratings: DataFrame, rank: int = 12, seed: int = 0) -> Recommender:
        """Learn from saved ratings, one per user and movie. A taste is the direction of the rated movies' traits."""
        axes = [f"axis_{number}" for number in range(rank)]
        with PackedGraph(ratings, "user_id", "movie_id") as graph:
            traits = embed_items(graph, axes, seed=seed)
            tastes = l2_normalize(
                graph.at_groups(traits, axes), axes
            ).withColumnRenamed("n_edges", "n_rated")
            users = materialize(
                tastes.select("user_id", "n_rated", array(*axes).alias("taste"))
            )

        likes = ratings.groupBy("movie_id").agg(
            count_if(col("rating") >= MIN_LIKED_RATING).alias("n_likes")
        )
        movies = traits.select("movie_id", array(*axes).alias("traits")).join(
            likes, "movie_id"
        )
        return cls(
            ratings,
            users,
            with_row_number(movies, [], [-col("n_likes"), "movie_id"], "place"),
            rank,
        )

    def recommend(
        self, k: int = 10, min_ratings: int = 5, reach: float = 200.0
    ) -> DataFrame:
        """The ``k`` best unrated movies (``pos``, ``movie_id``, ``score``) of each user with ``min_ratings``.

        Every user is scored against the leading movies. Only a user for whom a movie further down could
        still make the list is scored against those too, and only as far down as that holds.
        """
        leading = self.movies.where(col("place") <= N_LEADING_MOVIES)
        table = leading.toArrow().sort_by("place").to_pandas()
        if table.empty:
            return self.ratings.sparkSession.createDataFrame([], _LISTS)

        rated = join_dimension(
            self.ratings, leading.select("movie_id", "place"), "movie_id"
        )
        users = (
            self.users.where(col("n_rated") >= min_ratings)
            .join(
                rated.groupBy("user_id").agg(
                    collect_list("place").alias("rated_places")
                ),
                "user_id",
                "left",
            )
            .withColumn("rated_places", coalesce("rated_places", array()))
        )
        deepest = least(
            reach * (col("n_rated") + k),
            reach / get("scores", k - 1),
            lit(self.movies.count()),
        ).cast("long")
        lists = materialize(
            _top_k_candidates(users, table, k, reach).withColumn(
                "n_further", deepest - len(table)
            )
        )

        settled = lists.where(col("n_further") <= 0)
        unsettled = lists.where(col("n_further") > 0)
        if unsettled.isEmpty():
            return _entries(settled)
        candidates = (
            _entries(unsettled)
            .drop("pos")
            .unionByName(self._further_down(unsettled, reach))
        )
        return _entries(settled).unionByName(
            top_k_per_group(candidates, "user_id", [desc("score"), "movie_id"], k)
        )

    def _further_down(self, users: DataFrame, reach: float) -> DataFrame:
        """The scores of each user's unrated movies among the ``n_further`` that follow the leading ones."""
        places = replicate_rows(
            users.select("user_id", "taste", "n_further"), col("n_further"), "place"
        )
        pairs = salted_join(
            places.withColumn("place", col("place") + N_LEADING_MOVIES),
            self.movies,
            "place",
        )
        cosine = sum(
            col("taste")[axis] * col("traits")[axis] for axis in range(self.rank)
        )
        score = F.pow(reach, greatest(cosine, lit(0.0))) / col("place")
        rated = prefilter_by_keys(self.ratings, users.select("user_id"))
        return pairs.select(*USER_MOVIE_KEYS, score.alias("score")).join(
            rated, USER_MOVIE_KEYS, "left_anti"
        )


def evaluate_recommendations(lists: DataFrame, held_out: DataFrame) -> DataFrame:
    """One row on recommended lists: their users, distinct movies, and hits (movies the user went on to like)."""
    liked = held_out.where(col("rating") >= MIN_LIKED_RATING)
    movies = lists.join(liked, USER_MOVIE_KEYS, "left").groupBy("movie_id")
    return movies.agg(
        count_if(col("pos") == 1).alias("n_users"), count("rating").alias("n_hits")
    ).agg(
        or_zero(F.sum("n_users")).alias("n_users"),
        count("*").alias("n_movies"),
        or_zero(F.sum("n_hits")).alias("n_hits"),
    )


def _top_k_candidates(
    users: DataFrame, leading: pd.DataFrame, k: int, reach: float
) -> DataFrame:
    """Add the ``movie_ids`` and ``scores`` of each user's best ``k`` among the leading movies, best first."""
    shared = users.sparkSession.sparkContext.broadcast(
        (leading["movie_id"].to_numpy(), np.stack(leading["traits"]))
    )
    k = min(k, len(leading))

    def best_of(
        tastes: np.ndarray, rated_places: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        movie_ids, traits = shared.value
        log_scores = (np.stack(tastes) * np.log(reach)) @ traits.T
        log_scores.clip(min=0, out=log_scores)
        log_scores -= np.log(np.arange(1, len(traits) + 1))
        for row, rated in zip(log_scores, rated_places):
            row[rated - 1] = -np.inf
            best = np.argpartition(row, -k)[-k:]
            best = best[np.argsort(-row[best])][: len(row) - len(rated)]
            yield movie_ids[best], np.exp(row[best])

    def add_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tastes, rated_places = (
                batch["taste"].to_numpy(),
                batch.pop("rated_places").to_numpy(),
            )
            blocks = [
                slice(start, start + _USERS_PER_BLOCK)
                for start in range(0, len(batch), _USERS_PER_BLOCK)
            ]
            lists = [
                entry
                for block in blocks
                for entry in best_of(tastes[block], rated_places[block])
            ]
            yield batch.assign(
                movie_ids=[ids for ids, _ in lists],
                scores=[scores for _, scores in lists],
            )

    kept = users.drop("rated_places").schema.toDDL()
    return users.mapInPandas(
        add_lists, f"{kept}, movie_ids array<string>, scores array<double>"
    )


def _entries(lists: DataFrame) -> DataFrame:
    entries = lists.select(
        "user_id", "scores", posexplode("movie_ids").alias("index", "movie_id")
    )
    pos = (col("index") + 1).cast("long")
    return entries.select(
        "user_id", pos.alias("pos"), "movie_id", get("scores", "index").alias("score")
    )
