"""Movie averages and rankings maintained incrementally from a ratings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.dates import week_start
from tallymill.functions.numbers import or_zero
from tallymill.operators.aggregates import last_by_key
from tallymill.operators.joins import Dimension, prefilter_by_keys
from tallymill.operators.merging import (
    add_stored_totals,
    filter_newer_than_stored,
    read_affected_rows,
)
from tallymill.operators.ordering import top_k, top_k_per_group
from tallymill.operators.ratings import (
    USER_MOVIE_KEYS,
    count_and_avg_columns,
    get_latest_ratings,
    aggregate_rating_totals,
    valid_ratings,
    with_avg_rating,
)
from tallymill.sources.scratch import materialize
from tallymill.sources.stored import TableTransaction, StoredTable
from tallymill.streaming.runner import start_table_updates, read_output


def keep_top_rated(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    k: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the 'top_rated' table after each micro-batch with the ``k`` highest-rated movies in a static catalog.

    Each batch upserts into 'totals' only the movies it contains. The top ``k`` are selected in a single scan of
    that table, and only those are joined to the catalog.
    """

    def upsert_totals(updated_totals_df: DataFrame, txn: TableTransaction) -> None:
        catalog_ids_df = prefilter_by_keys(
            movies.select("movie_id"), updated_totals_df.select("movie_id")
        )
        txn.upsert(
            updated_totals_df.join(catalog_ids_df, "movie_id", "left_semi"),
            ["movie_id"],
        )

    def overwrite_top_rated(_: DataFrame, txn: TableTransaction) -> None:
        averages_df = read_output(ratings.sparkSession, output, "totals").select(
            "movie_id", *count_and_avg_columns()
        )
        top_k_dim = Dimension.of(
            top_k(averages_df, "avg_rating", "movie_id", k).drop("pos")
        )
        # Include unrated movies only when fewer than k movies have ratings.
        candidates_df = movies.join(
            broadcast(top_k_dim.rows),
            "movie_id",
            "inner" if top_k_dim.n_rows == k else "left",
        )
        candidates_df = candidates_df.select(
            "movie_id", "title", "n_ratings", "avg_rating"
        ).fillna(0)
        txn.replace(top_k(candidates_df, "avg_rating", "movie_id", k))

    totals_df = aggregate_rating_totals(valid_ratings(ratings), "movie_id")
    return start_table_updates(
        totals_df,
        output,
        {"totals": upsert_totals, "top_rated": overwrite_top_rated},
        interval,
        mode="update",
    )


def keep_weekly_charts(
    ratings: DataFrame, output: str, k: int = 30, interval: str | None = None
) -> StreamingQuery:
    """Maintain each week's ``k`` most-rated movies in 'charts', re-ranking only the weeks affected by a micro-batch.

    Counts never decrease, so a week's new top ``k`` can only come from its previous top ``k`` and the batch's movies.
    """

    def get_weekly_top_k(candidates_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            candidates_df, "week_start", [desc("n_ratings"), "movie_id"], k
        )

    def rerank_affected_weeks(
        updated_totals_df: DataFrame, txn: TableTransaction
    ) -> None:
        rankings_df = get_weekly_top_k(
            updated_totals_df.select("week_start", "movie_id", *count_and_avg_columns())
        )
        if txn.stored is not None:
            existing_df = txn.stored.join(
                updated_totals_df.select("week_start").distinct(),
                "week_start",
                "left_semi",
            )
            candidates_df = rankings_df.unionByName(existing_df).drop("pos")
            rankings_df = get_weekly_top_k(
                last_by_key(candidates_df, ["week_start", "movie_id"], ["n_ratings"])
            )
        txn.upsert(rankings_df, ["week_start"])

    weekly_totals_df = aggregate_rating_totals(
        valid_ratings(ratings), week_start("rated_at").alias("week_start"), "movie_id"
    )
    return start_table_updates(
        weekly_totals_df,
        output,
        {"charts": rerank_affected_weeks},
        interval,
        mode="update",
    )


def keep_current_averages(
    ratings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest rating per user and movie in 'votes', and the per-movie average of those in 'averages'.

    Each rating is stored with the value it replaced, so a movie's totals are updated from deltas without
    reading its other ratings.
    """
    votes_table = StoredTable(ratings.sparkSession, f"{output}/votes")

    def upsert_votes(batch_df: DataFrame, txn: TableTransaction) -> None:
        latest_df = materialize(get_latest_ratings(batch_df).drop("n_versions"))
        updates_df = filter_newer_than_stored(
            latest_df,
            read_affected_rows(txn, latest_df),
            USER_MOVIE_KEYS,
            ["rated_at", "rating"],
        )
        txn.upsert(
            updates_df.select(
                *latest_df.columns, col("stored.rating").alias("replaced")
            ),
            USER_MOVIE_KEYS,
        )

    def upsert_averages(_: DataFrame, txn: TableTransaction) -> None:
        deltas_df = (
            votes_table.last_update()
            .groupBy("movie_id")
            .agg(
                count_if(col("replaced").isNull()).alias("n_users"),
                F.sum(col("rating") - or_zero("replaced")).alias("rating_sum"),
            )
        )
        txn.upsert(
            with_avg_rating(
                add_stored_totals(deltas_df, txn.stored, "movie_id"), "n_users"
            ),
            ["movie_id"],
        )

    return start_table_updates(
        valid_ratings(ratings),
        output,
        {"votes": upsert_votes, "averages": upsert_averages},
        interval,
    )
