"""Test each report against its reference SQL, where available."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from tallymill.catalog import REPORTS
from tallymill.plans import similarity, staff, tags, tags_sql, words, words_sql
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.fixtures import settings
from tests.made_up import write_tables


def _get_reference_sql(report) -> str | None:
    module_name = f"{report.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), report.__name__.upper(), None)


REPORTS_WITH_SQL = [report for report in REPORTS if _get_reference_sql(report)]


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_tables, report):
    assert_matches_sql(
        report(spark, small_tables), small_tables, _get_reference_sql(report)
    )


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_matches_sql_on_edge_cases_and_skewed_data(
    spark, odd_tables, as_if_huge, report
):
    assert fetch_sql_rows(
        odd_tables, _get_reference_sql(report)
    ), "the odd tables give this report nothing to do"
    assert_matches_sql(
        report(spark, odd_tables), odd_tables, _get_reference_sql(report)
    )


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, report):
    assert_matches_sql(
        report(spark, empty_tables), empty_tables, _get_reference_sql(report)
    )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (words.words_by_frequency, words_sql.WORDS_BY_FREQUENCY),
        (tags.tags_in_time_order, tags_sql.TAGS_IN_TIME_ORDER),
    ],
    ids=["words", "tags"],
)
def test_sorted_reports_match_sql_row_order(spark, odd_tables, report, sql):
    assert collect_rows(report(spark, odd_tables)) == fetch_sql_rows(odd_tables, sql)


def test_only_valid_ratings_exclude_movies_from_recommendations(
    spark, either_scale, tmp_path
):
    # The ratings are synthetic test data.
    ratings = [
        (user, movie, 5.0, 1)
        for user in ("fan", "other fan")
        for movie in ("", "a", "b")
    ] * 2
    ratings += [
        ("changed", "a", 4.0, 1),
        ("changed", "b", 5.0, 1),
        ("changed", "b", 1.0, 2),
    ]
    ratings += [
        ("", "a", 4.0, 1),
        ("", "b", None, 1),
        ("", "", 1.0, None),
        ("", None, 5.0, 1),
        (None, "a", 5.0, 1),
    ]
    ratings += [("loner", "without neighbours", 5.0, 1), ("critic", "a", 0.5, 1)]
    recommendations = similarity.co_liked_recommendations(
        spark, write_tables(tmp_path, ratings=ratings)
    )
    assert_same_rows(
        recommendations, [("changed", 1, "", 2), ("", 1, "", 2), ("", 2, "b", 2)]
    )


def test_roster_files_are_globally_sorted_and_split_large_departments(
    spark, odd_tables, as_if_huge, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        staff.department_roster(spark, odd_tables, output=str(tmp_path / "roster"))
    rows_per_file = [
        fetch_sql_rows(odd_tables, f"SELECT dept_no, pos FROM '{path}'")
        for path in sorted(tmp_path.glob("roster/*.parquet"))
    ]
    written_rows = [row for rows in rows_per_file for row in rows]
    assert written_rows == sorted(written_rows)
    assert (
        sum(any(dept_no == "d1" for dept_no, _ in rows) for rows in rows_per_file) > 1
    )
