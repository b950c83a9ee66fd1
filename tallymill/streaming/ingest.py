"""Streaming ingestion of lines into typed tables. Malformed lines are quarantined per batch and never fail a query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.aggregates import last_by_key
from tallymill.operators.joins import NOT_FOUND, Dimension, join_dimension
from tallymill.operators.merging import filter_new_rows, read_affected_rows
from tallymill.sources.formats import DEPARTMENTS, EMPLOYEES, RATINGS, REJECT
from tallymill.sources.stored import TableTransaction
from tallymill.sources.tables import with_line_position
from tallymill.streaming.history import filter_history_by_month, with_month
from tallymill.streaming.runner import start_table_updates


def keep_named_employees(
    employee_lines: DataFrame,
    department_lines: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append parsed employees to 'employees' with department names from a static lookup ('Not Found' if unmatched)."""
    departments_df = last_by_key(
        DEPARTMENTS.records(with_line_position(department_lines)),
        "dept_no",
        ["position"],
    )
    department_dim = Dimension.of(departments_df.select(*DEPARTMENTS.columns))

    def append_enriched_employees(batch_df: DataFrame, txn: TableTransaction) -> None:
        if txn.stored is None:
            txn.quarantine.screen(department_lines, DEPARTMENTS)
        employees_df = EMPLOYEES.parse(batch_df).drop(
            "birth_date", "last_name", "hire_date"
        )
        enriched_df = join_dimension(
            employees_df, department_dim, "dept_no", "left"
        ).fillna({"dept_name": NOT_FOUND})
        txn.load(enriched_df.drop("dept_no"), EMPLOYEES.name, append=True)

    return start_table_updates(
        employee_lines, output, {"employees": append_enriched_employees}, interval
    )


def keep_distinct_ratings(
    rating_lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append parsed rating lines to 'ratings', deduplicating against the full history."""
    keys = ["rated_at", "user_id", "movie_id"]

    def append_new_ratings(batch_df: DataFrame, txn: TableTransaction) -> None:
        new_df = txn.quarantine.sift(
            RATINGS.parse(batch_df).select(*RATINGS.columns, REJECT).distinct(),
            RATINGS.name,
        )
        if (existing_df := read_affected_rows(txn, new_df)) is not None:
            new_df = filter_new_rows(
                new_df,
                filter_history_by_month(existing_df, new_df, "rated_at"),
                keys,
                "rating",
            )
        txn.append(with_month(new_df.select(*RATINGS.columns), "rated_at"), keys)

    return start_table_updates(
        rating_lines, output, {"ratings": append_new_ratings}, interval
    )
