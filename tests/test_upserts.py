"""Tests for upserting batches of files into tables. All people, movies and malformed lines are synthetic."""

from __future__ import annotations

import pytest

from tallymill.errors import BadInput, OutputExists
from tallymill.jobs import upserts
from tallymill.sources.stored import TableTransaction, StoredTable
from tests.compare import assert_same_rows
from tests.made_up import write_files, write_table_file

PARAMETRIZE_ORDER = pytest.mark.parametrize(
    "order", [1, -1], ids=["in order", "reversed"]
)


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes each list of lines as one batch, with file names in ascending order."""
    return lambda *batches: [
        write_files(tmp_path / f"delivery{i}", {f"file [{i}].csv": lines})
        for i, lines in enumerate(batches)
    ]


@pytest.fixture
def rating_log(tmp_path) -> str:
    rows = [
        ("a", "1", 3.0, 100),
        ("a", "1", 5.0, 50),
        ("b", "1", 2.0, 100),
        ("c", "2", 1.0, 100),
        ("c", "2", 9.0, 200),
    ]
    write_table_file(tmp_path / "log.parquet", "ratings", rows)
    return str(tmp_path / "log.parquet")


@PARAMETRIZE_ORDER
def test_late_and_duplicate_ratings_do_not_overwrite_newer_ratings(
    spark, table, deliver, rating_log, order
):
    upserts.start_current_ratings(spark, rating_log, table)
    for batch in deliver(
        ["a,1,1,99", "b,1,2.5,100", "d,3,1,7"], ["b,1,2,100", "c,2,1,100", "d,3,0.5,8"]
    )[::order]:
        result = upserts.merge_current_ratings(spark, batch, table)
    expected = [
        ("a", "1", 3.0, 100, "unchanged"),
        ("b", "1", 2.5, 100, "updated"),
        ("c", "2", 1.0, 100, "unchanged"),
        ("d", "3", 0.5, 8, "inserted"),
    ]
    assert_same_rows(result.rows, expected)


@PARAMETRIZE_ORDER
def test_catalog_merge_outcomes_are_relative_to_initial_snapshot(
    spark, tmp_path, table, deliver, order
):
    write_table_file(
        tmp_path / "movies.parquet",
        "movies",
        [("1", "A", "Saga"), ("2", None, None), ("3", "C", None)],
    )
    upserts.start_catalog(spark, str(tmp_path / "movies.parquet"), table)
    for batch in deliver(
        ["1,Changed,Saga", "4,New,"], ["1,Z,Saga", "1,A,Saga", "2,,", "4,Newer,"]
    )[::order]:
        result = upserts.merge_catalog(spark, batch, table)
    expected = [
        ("1", "A", "Saga", "unchanged"),
        ("2", "", "", "updated"),
        ("3", "C", None, "unchanged"),
        ("4", "Newer", "", "inserted"),
    ]
    assert_same_rows(
        result.rows.select("movie_id", "title", "genres", "outcome"), expected
    )


@PARAMETRIZE_ORDER
def test_employee_merge_keeps_latest_record_and_updates_department_names(
    spark, tmp_path, table, deliver, order
):
    first, second = deliver(
        ["1,,Ada,Kim,F,,d1", "2,,Bo,Lee,M,,d1"], ["2,,Bo,Lee,M,,d9", "3,,Cy,Park,M,,d1"]
    )[::order]
    departments_dir = write_files(tmp_path / "departments", {"2023": ["d1,Workshop"]})
    upserts.merge_employees(spark, first, departments_dir, table)
    write_files(tmp_path / "departments", {"2024": ["d1,Studio"]})
    expected = [
        ("1", "Ada", "Kim", "F", "d1", "Studio", "file [0].csv"),
        ("2", "Bo", "Lee", "M", "d9", "Not Found", "file [1].csv"),
        ("3", "Cy", "Park", "M", "d1", "Studio", "file [1].csv"),
    ]
    assert_same_rows(
        upserts.merge_employees(spark, second, departments_dir, table).rows, expected
    )


def test_applies_each_file_exactly_once_across_overlapping_batches(
    spark, tmp_path, table, deliver, rating_log
):
    first, second = deliver(["a,1,4,1", "a,1,4,1", "bad"], ["a,7,2,1"])
    upserts.start_movie_totals(spark, rating_log, table)
    upserts.merge_movie_totals(spark, first, table)
    assert upserts.merge_movie_totals(spark, [first, second], table).counters == {
        "files_applied": 1,
        "files_skipped": 1,
    }
    duplicate_batch = write_files(tmp_path / "resent", {"file [1].csv": ["a,7,2,1"]})
    totals_df = upserts.merge_movie_totals(spark, duplicate_batch, table).rows.select(
        "movie_id", "n_ratings", "n_added", "avg_rating"
    )
    assert_same_rows(totals_df, [("1", 5, 2, 3.6), ("2", 1, 0, 1.0), ("7", 1, 1, 2.0)])
    assert StoredTable(spark, table).rejected("ratings").count() == 1
    assert StoredTable(spark, table).last_update().count() == 1


def test_rejects_processed_file_name_with_different_content(
    spark, tmp_path, table, deliver
):
    upserts.merge_movie_totals(spark, deliver(["a,1,4,1"]), table)
    with pytest.raises(BadInput, match="differs"):
        upserts.merge_movie_totals(spark, deliver(["a,1,4,1", "b,1,4,1"]), table)


def test_rejects_processed_file_name_with_different_content_of_same_size(
    spark, table, deliver
):
    upserts.merge_movie_totals(spark, deliver(["a,1,4,1"]), table)
    with pytest.raises(BadInput, match="differs"):
        upserts.merge_movie_totals(spark, deliver(["a,1,5,1"]), table)


def test_rejects_duplicate_file_names_in_batch(spark, tmp_path, table):
    input_dir = write_files(
        tmp_path / "in",
        {"jan/ratings.csv": ["a,1,4,1"], "feb/ratings.csv": ["a,2,5,1"]},
    )
    with pytest.raises(BadInput, match="one name"):
        upserts.merge_movie_totals(spark, input_dir, table)


def test_merges_partitioned_batch_without_reading_full_transaction_log(
    spark, tmp_path, table, monkeypatch
):
    for month in (1, 2, 3):
        input_dir = write_files(
            tmp_path / "in", {f"month={month}/{month}.csv": ["a,1,4,1"]}
        )
        upserts.merge_movie_totals(spark, input_dir, table)
    versions_read = set()
    read_entry = StoredTable.entry
    monkeypatch.setattr(
        StoredTable,
        "entry",
        lambda self, version: versions_read.add(version) or read_entry(self, version),
    )
    result = upserts.merge_movie_totals(
        spark, write_files(tmp_path / "next", {"sub/4.csv": ["a,1,4,1"]}), table
    )
    assert_same_rows(result.rows.select("movie_id", "n_ratings"), [("1", 4)])
    assert versions_read == {3, 4}


def test_existing_table_cannot_be_reinitialized(spark, table, rating_log):
    upserts.start_movie_totals(spark, rating_log, table)
    with pytest.raises(OutputExists):
        upserts.start_movie_totals(spark, rating_log, table)


def test_batch_interrupted_before_commit_is_applied_exactly_once_on_retry(
    spark, table, deliver, monkeypatch
):
    counts_batch, text_batch = deliver(
        ["cat\t2", "CAT\t5", "cat\t-1", "no count"], ["Cat owl cat"]
    )
    upserts.merge_count_files(spark, counts_batch, table)

    def interrupt_commit(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableTransaction, "commit", interrupt_commit)
        upserts.merge_text_files(spark, text_batch, table)
    assert_same_rows(
        StoredTable(spark, table).read(), [("cat", 1, 0, 1), ("CAT", 5, 0, 5)]
    )
    for _ in range(2):
        merged_df = upserts.merge_text_files(spark, text_batch, table).rows
        assert_same_rows(
            merged_df, [("cat", 1, 2, 3), ("CAT", 5, 0, 5), ("owl", 0, 1, 1)]
        )


def test_failed_batch_leaves_table_unchanged(spark, table, deliver):
    max_count_batch, overflow_batch, malformed_batch = deliver(
        [f"cat\t{2**63 - 1}"], ["owl cat"], ["owl\t1", "owl"]
    )
    upserts.merge_count_files(spark, max_count_batch, table)
    with pytest.raises(Exception, match="64 bits"):
        upserts.merge_text_files(spark, overflow_batch, table)
    with pytest.raises(BadInput):
        upserts.merge_count_files(spark, malformed_batch, table, strict=True)
    assert_same_rows(
        StoredTable(spark, table).read(), [("cat", 2**63 - 1, 0, 2**63 - 1)]
    )
