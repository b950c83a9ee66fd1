"""Jobs that incrementally upsert batches of files into stored tables.

Every ``merge_*`` job reads only new files, once, and writes only the changed rows. Merges are atomic,
idempotent and independent of the order in which batches arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallymill.functions.columns import ColumnNames
from tallymill.jobs.deliveries import ingest_new_files, initialize_table
from tallymill.jobs.employee_joins import read_departments
from tallymill.jobs.result import JobResult
from tallymill.operators.aggregates import last_by_key, sum_by_key
from tallymill.operators.joins import broadcast_lookup_join
from tallymill.operators.merging import (
    add_stored_totals,
    filter_newer_than_stored,
    read_affected_rows,
)
from tallymill.operators.ratings import (
    USER_MOVIE_KEYS,
    get_latest_ratings,
    aggregate_rating_totals,
    valid_ratings,
    with_avg_rating,
)
from tallymill.operators.text import word_count
from tallymill.sources.formats import (
    EMPLOYEES,
    MOVIES,
    RATINGS,
    REJECT,
    WORD_COUNTS,
    RecordFormat,
)
from tallymill.sources.publish import compute_input_digest
from tallymill.sources.stored import TableTransaction
from tallymill.sources.tables import SCHEMAS

_MASTER_FIELDS = ["emp_no", "first_name", "last_name", "gender", "dept_no"]


def merge_count_files(
    spark: SparkSession, counts: ColumnNames, table: str, strict: bool = False
) -> JobResult:
    """Merge precomputed word-count files into a totals table, incrementing ``old_cnt`` and ``cnt``."""

    def merge_batch(lines: DataFrame, txn: TableTransaction) -> None:
        totals = sum_by_key(
            txn.quarantine.parse(lines, WORD_COUNTS), ["word", REJECT], "cnt", "cnt"
        )
        _upsert_word_counts(
            txn.quarantine.sift(totals, WORD_COUNTS.name), txn, origin="old_cnt"
        )

    return ingest_new_files(spark, counts, table, WORD_COUNTS.name, merge_batch, strict)


def merge_text_files(spark: SparkSession, text: ColumnNames, table: str) -> JobResult:
    """Merge word counts from new text files into a totals table, incrementing ``new_cnt`` and ``cnt``."""

    def merge_batch(lines: DataFrame, txn: TableTransaction) -> None:
        _upsert_word_counts(word_count(lines, "line"), txn, origin="new_cnt")

    return ingest_new_files(spark, text, table, "text", merge_batch)


def start_current_ratings(
    spark: SparkSession, rating_log: str, table: str
) -> JobResult:
    """Initialize a table of the latest rating per user and movie from a Parquet rating log."""
    latest = get_latest_ratings(_read_rating_log(spark, rating_log)).drop("n_versions")
    return initialize_table(
        latest.withColumn("outcome", lit("unchanged")), table, USER_MOVIE_KEYS
    )


def merge_current_ratings(
    spark: SparkSession, ratings: ColumnNames, table: str, strict: bool = False
) -> JobResult:
    """Upsert rating files into the current ratings. Late or replayed records never overwrite newer ones.

    ``outcome`` records whether a row was 'inserted', 'updated' or 'unchanged' since the table was initialized.
    """

    def merge_batch(lines: DataFrame, txn: TableTransaction) -> None:
        latest = get_latest_ratings(txn.quarantine.parse(lines, RATINGS), REJECT).drop(
            "n_versions"
        )
        incoming = txn.quarantine.sift(latest, RATINGS.name).withColumn(
            "outcome", lit("inserted")
        )
        updates = filter_newer_than_stored(
            incoming,
            read_affected_rows(txn, incoming),
            USER_MOVIE_KEYS,
            ["rated_at", "rating"],
        )
        outcome = when(col("stored.outcome") != "inserted", "updated").otherwise(
            "inserted"
        )
        txn.upsert(
            updates.withColumn("outcome", outcome).drop("stored"), USER_MOVIE_KEYS
        )

    return ingest_new_files(spark, ratings, table, RATINGS.name, merge_batch, strict)


def start_catalog(spark: SparkSession, catalog: str, table: str) -> JobResult:
    """Initialize a movie catalog from Parquet data, preserving each row's initial values in ``original``."""
    audit_cols = {
        "outcome": lit("unchanged"),
        "last_file": lit(None).cast("string"),
        "original": struct("title", "genres"),
    }
    return initialize_table(
        spark.read.schema(SCHEMAS["movies"]).parquet(catalog).withColumns(audit_cols),
        table,
        ["movie_id"],
    )


def merge_catalog(
    spark: SparkSession, movies: ColumnNames, table: str, strict: bool = False
) -> JobResult:
    """Upsert movie files into the catalog, marking rows 'inserted', 'updated' or 'unchanged' since the initial load."""

    def merge_batch(lines: DataFrame, txn: TableTransaction) -> None:
        incoming = _get_latest_records(lines, txn, MOVIES, MOVIES.columns)
        incoming = incoming.withColumn(
            "original", lit(None).cast("struct<title: string, genres: string>")
        )
        original = col("stored.original")
        outcome = (
            when(original.isNull(), "inserted")
            .when(original == struct("title", "genres"), "unchanged")
            .otherwise("updated")
        )
        updates = filter_newer_than_stored(
            incoming, read_affected_rows(txn, incoming), "movie_id", ["last_file"]
        )
        txn.upsert(
            updates.select(
                *MOVIES.columns, outcome.alias("outcome"), "last_file", original
            ),
            ["movie_id"],
        )

    return ingest_new_files(spark, movies, table, MOVIES.name, merge_batch, strict)


def merge_employees(
    spark: SparkSession,
    employees: ColumnNames,
    departments: ColumnNames,
    table: str,
    strict: bool = False,
) -> JobResult:
    """Upsert employee files into a table of the latest record per employee, enriched with the department name.

    If the department files changed since the last batch, department names are refreshed for all other employees too.
    """

    def merge_batch(lines: DataFrame, txn: TableTransaction) -> None:
        incoming = _get_latest_records(lines, txn, EMPLOYEES, _MASTER_FIELDS)
        updates = filter_newer_than_stored(
            incoming, read_affected_rows(txn, incoming), "emp_no", ["last_file"]
        ).drop("stored")
        updates = updates.withColumn("stored_name", lit(None).cast("string"))

        txn.notes["departments"] = compute_input_digest(spark, [departments])
        if txn.earlier_notes.get("departments") not in (None, txn.notes["departments"]):
            other_employees = txn.stored.join(
                updates.select("emp_no"), "emp_no", "left_anti"
            )
            updates = updates.unionByName(
                other_employees.withColumnRenamed("dept_name", "stored_name")
            )

        dept_lookup = read_departments(spark, departments, txn.quarantine)
        enriched = broadcast_lookup_join(
            updates, dept_lookup, "dept_no", dimension_order=["position"]
        )
        enriched = enriched.filter(~col("dept_name").eqNullSafe(col("stored_name")))
        txn.upsert(
            enriched.select(*_MASTER_FIELDS, "dept_name", "last_file"), ["emp_no"]
        )

    return ingest_new_files(
        spark, employees, table, EMPLOYEES.name, merge_batch, strict
    )


def start_movie_totals(spark: SparkSession, rating_log: str, table: str) -> JobResult:
    """Initialize a table of the rating count, sum and average per movie from a Parquet rating log."""
    totals = aggregate_rating_totals(_read_rating_log(spark, rating_log), "movie_id")
    return initialize_table(
        with_avg_rating(totals.withColumn("n_added", lit(0).cast("long"))),
        table,
        ["movie_id"],
    )


def merge_movie_totals(
    spark: SparkSession, ratings: ColumnNames, table: str, strict: bool = False
) -> JobResult:
    """Incrementally update movie totals and averages from rating files, without rescanning earlier ratings."""

    def merge_batch(lines: DataFrame, txn: TableTransaction) -> None:
        totals = aggregate_rating_totals(
            txn.quarantine.parse(lines, RATINGS), "movie_id", REJECT
        )
        deltas = txn.quarantine.sift(totals, RATINGS.name).withColumn(
            "n_added", col("n_ratings")
        )
        txn.upsert(
            with_avg_rating(
                add_stored_totals(deltas, read_affected_rows(txn, deltas), "movie_id")
            ),
            ["movie_id"],
        )

    return ingest_new_files(spark, ratings, table, RATINGS.name, merge_batch, strict)


def _upsert_word_counts(counts: DataFrame, txn: TableTransaction, origin: str) -> None:
    zero = lit(0).cast("long")
    deltas = counts.select(
        "word", zero.alias("old_cnt"), zero.alias("new_cnt"), "cnt"
    ).withColumn(origin, col("cnt"))
    txn.upsert(
        add_stored_totals(deltas, read_affected_rows(txn, deltas), "word"), ["word"]
    )


def _get_latest_records(
    lines: DataFrame,
    txn: TableTransaction,
    record_format: RecordFormat,
    columns: list[str],
) -> DataFrame:
    """Return the latest record per key (the first of ``columns``), with its source file name as ``last_file``."""
    parsed = txn.quarantine.parse(lines, record_format).select(
        "position", *columns, REJECT
    )
    latest = last_by_key(parsed, [columns[0], REJECT], ["position"])
    latest = latest.select(
        *columns, col("position.file_name").alias("last_file"), REJECT
    )
    return txn.quarantine.sift(latest, record_format.name)


def _read_rating_log(spark: SparkSession, path: str) -> DataFrame:
    return valid_ratings(spark.read.schema(SCHEMAS["ratings"]).parquet(path))
