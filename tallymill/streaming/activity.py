"""Streaming sessionization and interval joins on user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.aggregates import count_by_key
from tallymill.operators.joins import prefilter_by_keys
from tallymill.operators.merging import read_affected_rows
from tallymill.operators.ratings import USER_MOVIE_KEYS, valid_ratings, with_avg_rating
from tallymill.operators.records import tagged_union
from tallymill.operators.skew import estimate_distinct_bytes, replicate_rows
from tallymill.operators.temporal import SPAN, interval_join, merge_sessions, with_spans
from tallymill.sources.stored import TableTransaction
from tallymill.streaming.history import (
    months_in_range,
    filter_history_by_month,
    with_month,
)
from tallymill.streaming.runner import (
    BATCH_ID_KEY,
    start_table_updates,
    read_commit_metadata,
    read_output,
)


def keep_rating_sessions(
    ratings: DataFrame,
    output: str,
    gap_seconds: int = 1800,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each user's rating sessions in the 'sessions' table. A session ends after ``gap_seconds`` of inactivity.

    New ratings are merged with the user's stored sessions, so a late rating can extend a session or merge two.
    """
    intervals_df = valid_ratings(ratings).select(
        "user_id",
        col("rated_at").alias("start_at"),
        col("rated_at").alias("end_at"),
        lit(1).cast("long").alias("n_ratings"),
        col("rating").alias("rating_sum"),
    )

    def upsert_sessions(batch_df: DataFrame, txn: TableTransaction) -> None:
        users_df = batch_df.select("user_id").distinct()
        if (existing_df := read_affected_rows(txn, users_df)) is not None:
            existing_df = existing_df.join(
                users_df.hint("merge"), "user_id", "left_semi"
            )
        sessions_df = merge_sessions(
            batch_df, "user_id", gap_seconds, ["n_ratings", "rating_sum"], existing_df
        )
        txn.upsert(with_avg_rating(sessions_df), ["user_id"])

    return start_table_updates(
        intervals_df, output, {"sessions": upsert_sessions}, interval
    )


def keep_tag_rating_pairs(
    movie_tags: DataFrame,
    ratings: DataFrame,
    output: str,
    within_seconds: int = 3600,
    interval: str | None = None,
) -> StreamingQuery:
    """Join tags and ratings for the same user and movie within ``within_seconds``, appending matches to 'pairs'.

    A pair is written by the micro-batch in which its second event arrives. Either side can be arbitrarily late,
    so both streams are persisted in the 'seen' table, with duplicates collapsed into one row and a count. Each
    batch joins only the history rows that match its users, movies and time buckets. The table is clustered by
    event type, so each side of the join reads only its own rows.
    """
    streams = {
        "tag": movie_tags.dropna(subset=[*USER_MOVIE_KEYS, "tagged_at"]),
        "rating": valid_ratings(ratings),
    }
    join_keys = [SPAN, *USER_MOVIE_KEYS]
    is_tag = col("side") == "tag"

    def append_history(batch_df: DataFrame, txn: TableTransaction) -> None:
        events_df = count_by_key(batch_df, batch_df.columns, "n_copies").withColumns(
            {
                "time": coalesce("tagged_at", "rated_at"),
                BATCH_ID_KEY: lit(txn.notes[BATCH_ID_KEY]).cast("long"),
            }
        )
        events_df = with_spans(
            events_df,
            "time",
            within_seconds,
            reach=when(is_tag, within_seconds).otherwise(0),
        )
        months = months_in_range("time", within_seconds)
        key_bytes = estimate_distinct_bytes(events_df.select(*join_keys))
        txn.append(
            with_month(events_df, "time"),
            join_keys,
            kinds=["side"],
            months=months,
            key_bytes=key_bytes,
        )

    def append_pairs(_: DataFrame, txn: TableTransaction) -> None:
        history_df = read_output(ratings.sparkSession, output, "seen")
        is_new = col(BATCH_ID_KEY) == txn.notes[BATCH_ID_KEY]
        new_df = history_df.filter(is_new)
        metadata = read_commit_metadata(ratings.sparkSession, output, "seen")
        candidates_df = filter_history_by_month(
            history_df, new_df, "time", within_seconds, metadata.get("months")
        )
        new_keys_df = new_df.select(*join_keys).distinct()
        candidates_df = prefilter_by_keys(
            candidates_df,
            new_keys_df,
            bucketed=True,
            expected_bytes=metadata.get("key_bytes", 0),
        )
        tag_events_df = candidates_df.filter(is_tag).select(
            *join_keys,
            "tag_text",
            "tagged_at",
            col("n_copies").alias("n_tags"),
            is_new.alias("new_tag"),
        )
        rating_events_df = candidates_df.filter(~is_tag).drop("tag_text", "tagged_at")
        pairs_df = interval_join(
            rating_events_df,
            tag_events_df,
            USER_MOVIE_KEYS,
            "rated_at",
            "tagged_at",
            within_seconds,
        )
        pairs_df = replicate_rows(
            pairs_df.filter(is_new | col("new_tag")),
            col("n_copies") * col("n_tags"),
            "copy_no",
        )
        txn.append(pairs_df.select(*movie_tags.columns, "rating", "rated_at"))

    return start_table_updates(
        tagged_union(streams, "side"),
        output,
        {"seen": append_history, "pairs": append_pairs},
        interval,
    )
