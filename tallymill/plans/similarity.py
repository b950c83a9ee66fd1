"""Movie and user similarity reports based on users' latest ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    posexplode,
    sqrt,
    struct,
)

from tallymill.operators.cooccurrence import (
    symmetrize_pairs,
    frequent_pairs,
    with_item_values,
)
from tallymill.operators.joins import Dimension, join_dimension
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.ratings import (
    MIN_LIKED_RATING,
    USER_MOVIE_KEYS,
    get_liked_pairs,
)
from tallymill.operators.rules import mine_association_rules
from tallymill.operators.similar_sets import find_similar_sets
from tallymill.operators.skew import apply_by_key
from tallymill.plans.ratings import read_valid_ratings, materialize_latest_ratings
from tallymill.session import shuffles_sized_for, estimate_task_count
from tallymill.sources.scratch import materialize


def similar_movies(
    spark: SparkSession, data_dir: str, k: int = 10, min_common: int = 5
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by cosine similarity, requiring at least ``min_common`` shared raters."""
    ratings = materialize_latest_ratings(spark, data_dir)
    # Encode ratings as one-byte half-star counts to reduce shuffle size. This scales dot products by exactly 4.
    encoded_ratings = ratings.withColumn(
        "half_stars", (col("rating") * 2).cast("tinyint")
    )
    pairs = frequent_pairs(
        encoded_ratings, "user_id", "movie_id", min_common, weight="half_stars"
    )
    norms = Dimension.of(
        ratings.groupBy("movie_id").agg(sqrt(F.sum(col("rating") * col("rating"))))
    )
    pairs = pairs if norms.is_small() else materialize(pairs)
    similarity = (col("dot") / 4 / (col("length_item") * col("length_other"))).alias(
        "similarity"
    )
    scored = with_item_values(pairs, norms, "length").select(
        "item", "other", "n_common", similarity
    )
    neighbours = symmetrize_pairs(scored).withColumnsRenamed(
        {"item": "movie_id", "other": "other_id"}
    )
    return top_k_per_group(
        neighbours, "movie_id", [F.round("similarity", 9).desc(), "other_id"], k
    )


def co_liked_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    n_neighbours: int = 20,
    min_common: int = 2,
) -> DataFrame:
    """Recommend ``k`` unrated movies per user, based on co-occurrence with the movies the user likes.

    Each liked movie contributes its ``n_neighbours`` most often co-liked movies as candidates. A candidate's
    ``score`` is the number of users who like both movies, summed over the liked movies that contributed it.
    """
    ratings = materialize_latest_ratings(spark, data_dir)
    is_liked = col("rating") >= MIN_LIKED_RATING
    liked, not_liked = (
        ratings.filter(condition).select(*USER_MOVIE_KEYS)
        for condition in (is_liked, ~is_liked)
    )
    n_ratings, n_likes = ratings.agg(count("*"), count_if(is_liked)).first()

    def select_top_unrated(rated_with_neighbours: DataFrame) -> DataFrame:
        # Append the rated movie after its neighbours. Its index has no weight, so a null weight marks it as rated.
        movie_ids = array_append(coalesce("others", array()), col("movie_id"))
        exploded = rated_with_neighbours.select(
            "user_id", "weights", posexplode(movie_ids).alias("place", "movie_id")
        )
        weight = get("weights", "place")
        score = F.sum(weight)
        is_rated = bool_or(weight.isNull())
        candidates = exploded.groupBy(*USER_MOVIE_KEYS).agg(
            score.alias("score"), is_rated.alias("is_rated")
        )
        unrated = candidates.filter(~col("is_rated")).drop("is_rated")
        return top_k_per_group(unrated, "user_id", [desc("score"), "movie_id"], k)

    with shuffles_sized_for(spark, n_ratings):
        pairs = symmetrize_pairs(
            frequent_pairs(liked, "user_id", "movie_id", min_common).drop("dot")
        )
        n_common = (
            col("n_common")
            .cast("int" if n_likes < 1 << 31 else "long")
            .alias("n_common")
        )
        neighbours = (
            top_k_per_group(pairs, "item", [desc("n_common"), "other"], n_neighbours)
            .groupBy(col("item").alias("movie_id"))
            .agg(collect_list(struct("other", n_common)).alias("closest"))
            .select(
                "movie_id",
                col("closest.other").alias("others"),
                col("closest.n_common").alias("weights"),
            )
        )
        # Attach each liked movie's neighbours as arrays, so the shuffle by user moves only one row per rating.
        rated_with_neighbours = join_dimension(
            liked, neighbours, "movie_id", "left"
        ).unionByName(not_liked, allowMissingColumns=True)
        n_tasks = estimate_task_count(spark, n_ratings + n_likes * n_neighbours)
        return materialize(
            apply_by_key(
                rated_with_neighbours,
                "user_id",
                n_tasks,
                select_top_unrated,
                sampled=ratings,
            )
        )


def co_liked_movie_rules(
    spark: SparkSession,
    data_dir: str,
    min_users: int = 10,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules over liked movies, with one or two antecedent movies and one consequent.

    ``confidence`` is the fraction of users liking the antecedent who also like the consequent. ``lift`` is
    ``confidence`` divided by the consequent's support among all users who like any movie.
    """
    liked = materialize(get_liked_pairs(read_valid_ratings(spark, data_dir)))
    rules = mine_association_rules(
        liked, "user_id", "movie_id", min_users, min_confidence
    )
    return rules.withColumnsRenamed(
        {"if_items": "if_movies", "then_item": "then_movie", "n_common": "n_users"}
    )


def similar_users(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.6, min_movies: int = 10
) -> DataFrame:
    """Find pairs of users who rated nearly the same movies, such as duplicate accounts.

    ``jaccard`` is the number of movies that both rated, divided by the number that either rated.
    """
    pairs = find_similar_sets(
        read_valid_ratings(spark, data_dir),
        "user_id",
        "movie_id",
        min_jaccard,
        min_movies,
    )
    return pairs.withColumnsRenamed({"first": "user_a", "second": "user_b"})
