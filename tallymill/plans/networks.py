"""Scores and groups computed over the full graph of users, movies and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, nullif

from tallymill.functions.numbers import or_zero, safe_divide
from tallymill.models.biases import BiasModel
from tallymill.models.centrality import item_pagerank
from tallymill.operators.components import group_by_shared_ids
from tallymill.operators.cores import k_core
from tallymill.operators.joins import join_dimension
from tallymill.operators.packed_graph import repartition_by_group
from tallymill.operators.ratings import get_liked_pairs, aggregate_rating_totals
from tallymill.plans.ratings import read_valid_ratings, materialize_latest_ratings
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_table


def bias_adjusted_movie_scores(
    spark: SparkSession, data_dir: str, penalty: float = 5.0
) -> DataFrame:
    """Return each movie's score, adjusted for the bias of the users who rated it.

    The score is the global mean of the latest ratings plus the movie's bias. ``penalty`` is the regularization
    strength, which shrinks the biases of users and movies with few ratings towards zero.
    """
    model = BiasModel.fit(materialize_latest_ratings(spark, data_dir), penalty)
    return model.movies.select(
        "movie_id", "n_users", (col("movie_offset") + model.mean).alias("score")
    )


def movie_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each movie's PageRank in the bipartite graph of users and the movies they like.

    Unlike a plain count, this gives more weight to likes from users who like few other movies.
    """
    ratings = repartition_by_group(read_valid_ratings(spark, data_dir), "user_id")
    scores = item_pagerank(get_liked_pairs(ratings), "user_id", "movie_id", damping)
    return scores.withColumnRenamed("n_edges", "n_likes")


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_ratings: int = 10
) -> DataFrame:
    """Return movie averages over the k-core of the latest ratings.

    The k-core is the largest subset in which every user and movie has at least ``min_ratings`` ratings.
    It excludes low-activity users and rarely rated movies, whose averages are unreliable.
    """
    core = k_core(
        materialize_latest_ratings(spark, data_dir), "user_id", "movie_id", min_ratings
    )
    return core.groupBy("movie_id").agg(
        count("*").alias("n_users"), avg("rating").alias("avg_rating")
    )


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate catalog entries by shared external IDs and aggregate each group's ratings.

    Groups are connected components, so matches are transitive. The group ID is the smallest movie ID in the group.
    """
    external_ids = [nullif("archive_id", lit("")), "index_id"]
    members = materialize(
        group_by_shared_ids(
            read_table(spark, data_dir, "movie_links"), "movie_id", external_ids
        )
    )
    groups = (
        members.join(
            aggregate_rating_totals(read_valid_ratings(spark, data_dir), "movie_id"),
            "movie_id",
            "left",
        )
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            or_zero(F.sum("n_ratings")).alias("group_ratings"),
            safe_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("group_avg"),
        )
    )
    return join_dimension(members, groups, "group_id").select(
        "movie_id", *groups.columns
    )
