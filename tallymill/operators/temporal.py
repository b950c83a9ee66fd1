"""Temporal joins and sessionization. Timestamps are integers, such as epoch seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, sequence, struct

from tallymill.functions.columns import ColumnNames, as_list
from tallymill.functions.dates import time_bucket
from tallymill.operators.joins import prefilter_by_keys
from tallymill.operators.windows import with_preceding_aggregates

SPAN = "span"


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    on: ColumnNames,
    event_time: str,
    state_time: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, or to nulls if there is none.

    Ties on time are broken by taking the greatest state. Both inputs are unioned into one timeline and the state
    is forward-filled, so the cost is linear even when one key has many events and many states.
    """
    on = as_list(on)
    state_columns = [name for name in states.columns if name not in on]
    state = struct(state_time, *[name for name in state_columns if name != state_time])
    states = prefilter_by_keys(
        states.dropna(subset=[*on, state_time]), events.select(*on)
    )
    timeline = events.withColumn("_time", col(event_time)).unionByName(
        states.select(*on, col(state_time).alias("_time"), state.alias("_state")),
        allowMissingColumns=True,
    )
    is_event = col("_state").isNull()
    forward_filled = with_preceding_aggregates(
        timeline, on, ["_time", is_event], maxima={"_latest": "_state"}
    )
    return forward_filled.filter(is_event).select(
        *events.columns, *[f"_latest.{name}" for name in state_columns]
    )


def with_spans(
    df: DataFrame, time_col: str, within: int, reach: int | Column = 0
) -> DataFrame:
    """Explode each row into one row per ``interval_join`` time bucket (``span``) within ``reach`` of its time."""
    first_bucket, last_bucket = (
        time_bucket(col(time_col) + sign * reach, max(2 * within, 1))
        for sign in (-1, 1)
    )
    return df.withColumn(SPAN, explode(sequence(first_bucket, last_bucket)))


def interval_join(
    many: DataFrame,
    few: DataFrame,
    on: ColumnNames,
    many_time: str,
    few_time: str,
    within: int,
) -> DataFrame:
    """Join rows with equal keys whose times differ by at most ``within``.

    The time bucket (``span``) is part of the join key. Each row of ``few`` is replicated to the one or two buckets
    it can match, so a hot key's rows are spread across tasks and compared only with rows close in time. Inputs
    stored with ``span`` and bucketed by span and key are joined without a shuffle.
    """
    if SPAN not in many.columns:
        many = with_spans(many, many_time, within)
        few = with_spans(few, few_time, within, reach=within)
    pairs = many.join(few, [SPAN, *as_list(on)])
    return pairs.filter(F.abs(col(many_time) - col(few_time)) <= within).drop(SPAN)


def merge_sessions(
    intervals: DataFrame,
    key: str,
    max_gap: int,
    sum_columns: Sequence[str],
    existing_sessions: DataFrame | None = None,
) -> DataFrame:
    """Merge each key's intervals (``start_at`` to ``end_at``) at most ``max_gap`` apart, summing ``sum_columns``.

    Intervals that start in the same gap-sized time bucket are merged before the shuffle, so the rows per key are
    bounded by the time range. ``existing_sessions`` must already be separated by that gap.
    """
    aggregates = [
        F.min("start_at").alias("start_at"),
        F.max("end_at").alias("end_at"),
        *[F.sum(name).alias(name) for name in sum_columns],
    ]
    partial_sessions = (
        intervals.groupBy(key, time_bucket("start_at", max_gap + 1).alias("_stretch"))
        .agg(*aggregates)
        .drop("_stretch")
    )
    if existing_sessions is not None:
        partial_sessions = partial_sessions.unionByName(
            existing_sessions.select(*partial_sessions.columns)
        )
    window = Window.partitionBy(key).orderBy("start_at")
    idle_time = col("start_at") - F.max("end_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = partial_sessions.withColumn("_opens", idle_time > max_gap).withColumn(
        "_session",
        count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return sessionized.groupBy(key, "_session").agg(*aggregates).drop("_session")
