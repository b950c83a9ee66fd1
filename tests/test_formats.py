"""Tests for record formats, using hand-written cases and round trips through Python's CSV writer."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull, isnull

from tallymill.sources.formats import (
    DEPARTMENTS,
    EMPLOYEES,
    MOVIES,
    RATINGS,
    REJECT,
    VOTES,
    WORD_COUNTS,
    unpack_rejects,
)
from tallymill.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


# The malformed lines in this module are synthetic test data.
EXPECTED_STATUSES = {
    WORD_COUNTS: {
        "a\t1": "ok",
        "\t-1 ": "ok",
        "": "blank",
        "a 1": "bad_shape",
        "a\t1\t2": "bad_value",
        "a\t": "bad_value",
    },
    EMPLOYEES: {
        ",,,,,,": "ok",
        "1,2,3,4,5,6,7,8": "ok",
        "1,2,3,4,5,6": "bad_shape",
        " ": "bad_shape",
    },
    DEPARTMENTS: {"d1,": "ok", "d1": "bad_shape"},
    MOVIES: {
        '1,"A, ""B""",C': "ok",
        "movieId,anything": "header",
        '1,"Open,C': "bad_shape",
        '1,A"B,C': "bad_shape",
        "1,A,B,C": "bad_shape",
        '"",A,B': "bad_value",
    },
    RATINGS: {
        "1,2,4,5": "ok",
        "userId,movieId,rating,timestamp": "header",
        "1,2": "bad_shape",
        "1,2,4,5,": "bad_shape",
        "1,2,good,0": "bad_value",
        "1,2,0.0,5": "bad_value",
        "1,2,4,12345678901": "bad_value",
        ",2,4,5": "bad_value",
    },
}


@pytest.mark.parametrize(
    "record_format", EXPECTED_STATUSES, ids=lambda record_format: record_format.name
)
def test_status_classifies_lines(spark, record_format):
    lines_df = make_lines_df(spark, EXPECTED_STATUSES[record_format])
    assert (
        dict(collect_rows(lines_df.select("line", record_format.status())))
        == EXPECTED_STATUSES[record_format]
    )


def test_votes_require_only_movie_id_and_rating(spark):
    lines_df = make_lines_df(
        spark, ["u,1,4", ",2,0.5,never,more", "userId,3,4,1", "u,4,4.25,1", "u,5"]
    )
    assert_same_rows(VOTES.records(lines_df), [("u", "1", 4.0), ("", "2", 0.5)])
    assert_same_rows(
        VOTES.rejects(lines_df), [("u,4,4.25,1", "bad_value"), ("u,5", "bad_shape")]
    )


def test_headers_are_excluded_from_records_and_rejects(spark):
    lines_df = make_lines_df(
        spark,
        [
            "movieId,title,genres",
            '"movieId","title","genres"',
            "movieId",
            "movieIds,A,B",
        ],
    )
    assert collect_rows(MOVIES.records(lines_df)) == [("movieIds", "A", "B")]
    assert MOVIES.rejects(lines_df).isEmpty()


@pytest.mark.parametrize(
    ("table", "record_format", "dropped"),
    [
        ("rating_lines", RATINGS, ["blank", "header"]),
        ("movie_lines", MOVIES, ["blank", "header"]),
        ("count_lines", WORD_COUNTS, []),
        ("employee_lines", EMPLOYEES, []),
    ],
)
def test_valid_rejected_and_dropped_counts_reconcile_with_input(
    spark, small_tables, table, record_format, dropped
):
    df = read_table(spark, small_tables, table)
    n_dropped = df.filter(record_format.status().isin(dropped)).count()
    assert (
        record_format.records(df).count()
        + record_format.rejects(df).count()
        + n_dropped
        == df.count()
    )


@pytest.mark.parametrize(
    "record_format", EXPECTED_STATUSES, ids=lambda record_format: record_format.name
)
def test_single_pass_parse_returns_records_and_preserves_duplicate_rejects(
    spark, record_format
):
    lines_df = make_lines_df(spark, [*EXPECTED_STATUSES[record_format]] * 2)
    parsed_df = record_format.parse(lines_df)
    assert_same_rows(
        parsed_df.filter(isnull(REJECT)).drop(REJECT),
        collect_rows(record_format.records(lines_df)),
    )
    rejects_df = unpack_rejects(parsed_df.distinct().filter(isnotnull(REJECT)))
    assert_same_rows(rejects_df, collect_rows(record_format.rejects(lines_df)))


_TEXT = st.text(st.sampled_from('a ,"\\\t\u2028é🎬'), max_size=6)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(_TEXT.filter(bool), _TEXT, _TEXT), min_size=10, max_size=40),
    st.booleans(),
)
def test_quoted_records_round_trip(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert_same_rows(
        MOVIES.records(make_lines_df(spark, buffer.getvalue().split("\r\n"))), records
    )


def test_long_quoted_field_does_not_cause_stack_overflow(spark):
    line = '1,"' + 'a""' * 200_000 + '",'
    assert collect_rows(MOVIES.records(make_lines_df(spark, [line, line[:-2]]))) == [
        ("1", 'a"' * 200_000, "")
    ]
