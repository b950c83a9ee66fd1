"""Data quality checks for input files and referential integrity checks for join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tallymill.functions.dates import SECONDS_PER_DAY
from tallymill.functions.numbers import safe_divide
from tallymill.operators.aggregates import count_by_key, sum_by_key
from tallymill.operators.joins import (
    join_dimension,
    find_duplicate_keys,
    unmatched_keys,
)
from tallymill.operators.records import drop_header_rows, project_fields, tagged_union
from tallymill.operators.windows import with_preceding_aggregates
from tallymill.sources.formats import (
    DEPARTMENTS,
    EMPLOYEES,
    MOVIES,
    RATINGS,
    WORD_COUNTS,
)
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_records, read_table

_FORMATS = {
    "count_lines": WORD_COUNTS,
    "employee_lines": EMPLOYEES,
    "department_lines": DEPARTMENTS,
    "movie_lines": MOVIES,
    "rating_lines": RATINGS,
}


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's lines by status: valid, blank, header, malformed or invalid value."""
    statuses = {
        table: read_table(spark, data_dir, table).select(
            "file_name", record_format.status().alias("status")
        )
        for table, record_format in _FORMATS.items()
    }
    return count_by_key(
        tagged_union(statuses, "dataset"), ["dataset", "file_name", "status"], "n_lines"
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that a load would reject, with its location and reason, to send back to the data provider."""
    rejects = {
        table: _FORMATS[table].rejects(read_table(spark, data_dir, table))
        for table in _FORMATS
    }
    return tagged_union(rejects, "dataset")


def raw_rating_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of all non-header rating lines as unvalidated strings, for inspecting raw input."""
    field_indices = {name: index for index, name in enumerate(RATINGS.columns)}
    fields = project_fields(
        read_table(spark, data_dir, "rating_lines"), "line", field_indices
    )
    return drop_header_rows(fields, "user_id", RATINGS.header)


def department_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which department keys are missing, duplicated, unused or skewed: the cases where employee joins differ."""
    employees = read_records(spark, data_dir, "employee_lines", EMPLOYEES)
    employee_counts = materialize(
        employees.groupBy("dept_no").agg(
            count("*").alias("n_employee_lines"),
            count_distinct("emp_no").alias("n_employees"),
        )
    )
    departments = read_records(spark, data_dir, "department_lines", DEPARTMENTS)
    department_counts = count_by_key(departments, "dept_no", "n_department_lines")
    status = (
        when(col("n_department_lines") == 0, "missing")
        .when(col("n_department_lines") > 1, "repeated")
        .when(col("n_employee_lines") == 0, "unused")
        .otherwise("ok")
    )
    line_share = safe_divide(
        "n_employee_lines", employee_counts.agg(F.sum("n_employee_lines")).scalar()
    )
    return (
        employee_counts.join(department_counts, "dept_no", "full")
        .fillna(0)
        .withColumns({"line_share": line_share, "status": status})
    )


def movie_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movie IDs that are inconsistent across the catalog, ratings, tags and links, one row per issue."""
    tables = ["movies", "ratings", "movie_tags", "movie_links"]
    movie_ids = tagged_union(
        {
            table: read_table(spark, data_dir, table).select("movie_id").dropna()
            for table in tables
        }
    )
    counts = movie_ids.groupBy("movie_id").agg(
        *[count_if(col("tag") == table).alias(table) for table in tables]
    )

    in_catalog, n_ratings, n_tags, n_links = col("movies") > 0, *map(col, tables[1:])
    issues = {
        "rated_not_listed": when(~in_catalog & (n_ratings > 0), n_ratings),
        "tagged_not_listed": when(~in_catalog & (n_tags > 0), n_tags),
        "linked_not_listed": when(~in_catalog & (n_links > 0), n_links),
        "no_activity": when(in_catalog & (n_ratings + n_tags == 0), 0),
        "no_link": when(in_catalog & (n_links == 0), 0),
    }
    return (
        counts.withColumns(issues)
        .unpivot("movie_id", list(issues), "issue", "n_rows")
        .dropna(subset="n_rows")
    )


def key_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched department and movie keys, each with the dimension key that was probably intended.

    Joins match keys exactly, so '07' does not match movie '7' and ' D5' does not match department 'd5'. This lists
    what the data provider should correct. ``suggested_key`` is null unless there is exactly one close match.
    """
    movies = read_table(spark, data_dir, "movies")
    employees = read_records(spark, data_dir, "employee_lines", EMPLOYEES)
    departments = read_records(spark, data_dir, "department_lines", DEPARTMENTS)
    unmatched_by_table = {
        "employee_lines": unmatched_keys(employees, departments, "dept_no")
    }
    for table in ("ratings", "movie_tags"):
        unmatched_by_table[table] = unmatched_keys(
            read_table(spark, data_dir, table), movies, "movie_id"
        )
    return tagged_union(unmatched_by_table, "dataset")


def shared_title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with duplicate titles, which are ambiguous in an export of titles and averages."""
    movies = (
        read_table(spark, data_dir, "movies")
        .select("title", "movie_id")
        .fillna({"title": ""})
    )
    return join_dimension(
        movies, find_duplicate_keys(movies, "title").toDF("title", "n_movies"), "title"
    )


def hot_key_report(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Report the join and grouping keys that account for at least ``min_share`` of a table's rows, including nulls."""
    index_id = col("index_id").cast("string")
    keys_by_table = {
        "ratings": read_table(spark, data_dir, "ratings").select("user_id", "movie_id"),
        "movie_tags": read_table(spark, data_dir, "movie_tags").select(
            "user_id", "movie_id"
        ),
        "movie_links": read_table(spark, data_dir, "movie_links").select(
            "archive_id", index_id
        ),
        "employee_lines": read_records(
            spark, data_dir, "employee_lines", EMPLOYEES
        ).select("emp_no", "dept_no"),
    }
    unpivoted = {
        table: df.unpivot([], df.columns, "key_column", "key_value")
        for table, df in keys_by_table.items()
    }
    group_by = ["dataset", "key_column"]
    counts = materialize(
        count_by_key(
            tagged_union(unpivoted, "dataset"), [*group_by, "key_value"], "n_rows"
        )
    )
    shares = join_dimension(
        counts, sum_by_key(counts, group_by, "n_rows", "n_all"), group_by
    )
    shares = shares.select(
        *counts.columns, safe_divide("n_rows", "n_all").alias("row_share")
    )
    return shares.filter(col("row_share") >= min_share)


def late_rating_report(
    spark: SparkSession, data_dir: str, grace_days: int = 45
) -> DataFrame:
    """Count each file's late-arriving ratings: those more than ``grace_days`` behind its watermark.

    A file's watermark is the latest rating timestamp across all earlier files.
    """
    ratings = read_records(spark, data_dir, "rating_lines", RATINGS).select(
        "file_name", "rated_at"
    )
    latest_per_file = ratings.groupBy("file_name").agg(
        F.max("rated_at").alias("newest")
    )
    watermarks = with_preceding_aggregates(
        latest_per_file, [], ["file_name"], maxima={"mark_at": "newest"}
    ).drop("newest")
    delay = col("mark_at") - col("rated_at")
    late_seconds = when(delay > grace_days * SECONDS_PER_DAY, delay)
    return (
        join_dimension(ratings, watermarks, "file_name")
        .groupBy("file_name", "mark_at")
        .agg(
            count("*").alias("n_good"),
            count(late_seconds).alias("n_late"),
            F.max(late_seconds).alias("max_late_seconds"),
        )
    )
