"""User segmentation based on the genre distribution of rated movies."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from tallymill.functions.numbers import or_zero
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.joins import Dimension, join_dimension
from tallymill.operators.ratings import with_genres
from tallymill.operators.windows import with_preceding_aggregates
from tallymill.session import shuffles_sized_for
from tallymill.sources.scratch import materialize

logger = logging.getLogger(__name__)


def genre_profiles(ratings: DataFrame, movies: DataFrame, min_movies: int) -> DataFrame:
    """Compute the genre distribution (``profile``) of each user with ``n_movies`` >= ``min_movies``.

    ``n_movies`` counts only movies with a genre. ``ratings`` must be materialized, with one row per user and movie.
    Profiles have one dimension per genre rated by any user, but are sparse and store only the user's own genres.
    """
    movie_stats = with_genres(
        materialize(count_by_key(ratings, "movie_id", "n_users")), movies
    )
    n_exploded_rows = movie_stats.agg(
        or_zero(F.sum(col("n_users") * F.size("genres")))
    ).first()[0]
    with shuffles_sized_for(ratings.sparkSession, n_exploded_rows):
        user_genres = with_genres(ratings, movies).select(
            "user_id", posexplode("genres").alias("place", "genre")
        )
        count_exprs = count("*").alias("n"), count_if(col("place") == 0).alias(
            "n_movies"
        )
        counts = materialize(user_genres.groupBy("user_id", "genre").agg(*count_exprs))
    genres = Dimension.of(
        with_preceding_aggregates(
            counts.select("genre").distinct(), [], ["genre"], sums={"axis": lit(1)}
        )
    )

    entries = sort_array(collect_list(struct("axis", "n"))).alias("cells")
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_movies")]
    users = (
        join_dimension(counts, genres, "genre")
        .groupBy("user_id")
        .agg(entries, *sum_exprs)
    )
    profile = _sparse_vector(
        genres.n_rows, col("cells.axis"), transform("cells.n", lambda n: n / col("n"))
    )
    return users.filter(col("n_movies") >= min_movies).select(
        "user_id", "n_movies", profile.alias("profile")
    )


def assign_segments(
    profiles: DataFrame, n_segments: int, max_iter: int = 100, seed: int = 0
) -> DataFrame:
    """Replace ``profile`` with its zero-based k-means cluster ID, ``segment``. Warn if k-means does not converge."""
    features = materialize(profiles)
    if features.isEmpty():
        return features.drop("profile").withColumn("segment", lit(0))
    k_means = KMeans(
        k=n_segments,
        maxIter=max_iter,
        tol=1e-3,
        featuresCol="profile",
        predictionCol="segment",
    )
    model = k_means.setSeed(seed).fit(features)
    if model.summary.numIter >= max_iter:
        logger.warning("The segments were still moving after %d steps", max_iter)
    return model.transform(features).drop("profile")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector in the JVM. Spark has no built-in function for this, so parse it from JSON."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
