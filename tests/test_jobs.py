"""End-to-end tests for the text file batch jobs. All people, movies and malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tallymill.errors import BadInput, OutputExists
from tallymill.jobs import employee_joins, loads, movie_rankings, word_counts
from tallymill.sources.quarantine import read_rejected
from tallymill.sources.stored import StoredTable
from tests.compare import assert_same_rows
from tests.fixtures import settings
from tests.made_up import read_files, read_lines, write_files

TEXT = ["dog dog cat cat owl cat", "", ' "Dog"\tDOG  a\\,b']
SORTED_WORD_COUNTS = ['1\t"dog"', "1\ta\\,b", "1\towl", "3\tcat", "3\tdog"]
DEPARTMENTS = ["d5,Workshop", "d2,Accounts", "d1,Outreach"]
EMPLOYEES = [
    "1,1980-01-02,Ada,Kim,F,2005-03-01,d5",
    "2,1975-06-30,Bob,Lee,M,2001-09-15,d2",
    "2,1975-06-30,Bo,Lee,M,2001-09-15,d2",
    "3,1990-11-11,Cy,Park,M,2015-02-30,d999",
]
MOVIES = [
    "movieId,title,genres",
    "1,Kite (1995),Saga",
    '2,"Harbor, The (2001)",Saga',
    "9,Nine,",
    "10,Ten,",
    "4,Unseen,",
]
RATINGS = [
    "userId,movieId,rating,timestamp",
    "1,1,4.0,5",
    "7,1,4.5,5",
    "8,2,4,5",
    "18,2,3.0,5",
    "1,9,5,5",
    "1,10,5,5",
    "1,25,2,5",
]


@pytest.fixture
def files(tmp_path):
    """Return a factory that writes lines to a single file in a new directory."""
    return lambda name, lines: write_files(tmp_path / name, {f"{name}.txt": lines})


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def stop(*_, **__):
    raise KeyboardInterrupt


def test_word_counts_are_sorted_by_word_within_each_file(spark, files, output):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = word_counts.count_words_with_counters(
            spark, files("text", TEXT), output
        )
    assert sorted(read_lines(output)) == [
        '"dog"\t1',
        "a\\,b\t1",
        "cat\t3",
        "dog\t3",
        "owl\t1",
    ]
    assert all(lines == sorted(lines) for lines in read_files(output))
    assert result.counters == {
        "WITH_SPECIAL_CHARACTER": 2,
        "WITHOUT_SPECIAL_CHARACTER": 7,
    }


def test_sorts_counts_numerically_and_quarantines_malformed_lines(spark, files, output):
    result = word_counts.sort_word_counts(
        spark, files("counts", ["cat\t10", "owl\t2", "dog\t2", "bee\t3.0"]), output
    )
    assert read_files(output) == [["2\tdog", "2\towl", "10\tcat"]]
    assert result.counters == {"rejected_counts": 1}
    assert_same_rows(
        read_rejected(spark, output, "counts"),
        [("counts.txt", "bee\t3.0", "bad_value")],
    )


@pytest.mark.parametrize("stopped_in", ["write_lines", "sort_by_count"])
def test_count_then_sort_resumes_after_interruption(
    spark, files, tmp_path, output, monkeypatch, stopped_in
):
    paths = files("text", TEXT), str(tmp_path / "counts"), output
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(word_counts, stopped_in, stop)
        word_counts.count_then_sort_words(spark, *paths)
    assert not Path(output).exists()

    result = word_counts.count_then_sort_words(spark, *paths)
    assert read_files(output) == [SORTED_WORD_COUNTS]
    assert ("reused_stages" in result.counters) == (stopped_in == "sort_by_count")


@pytest.mark.parametrize("damage", ["cut short", "no receipt", "other input"])
def test_incomplete_or_stale_counts_are_not_reused_or_deleted(
    spark, files, tmp_path, output, damage
):
    text_dir = files("text", TEXT)
    counts_dir = tmp_path / "counts"
    if damage == "no receipt":
        write_files(counts_dir, {"part-0": ["cat\t1"]})
    else:
        word_counts.count_then_sort_words(
            spark, text_dir, str(counts_dir), str(tmp_path / "first")
        )
        modified_file = (
            next(counts_dir.glob("part-*"))
            if damage == "cut short"
            else Path(text_dir, "more.txt")
        )
        modified_file.write_text("cat\t1\n")
    counts_before = read_files(counts_dir)
    with pytest.raises(OutputExists):
        word_counts.count_then_sort_words(spark, text_dir, str(counts_dir), output)
    assert read_files(counts_dir) == counts_before
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            employee_joins.look_up_departments,
            [
                "1 Ada F Design",
                "2 Bo M Accounts",
                "2 Bob M Accounts",
                "3 Cy M Not Found",
            ],
        ),
        (
            employee_joins.join_unique_employees,
            ["1 Ada F Design", "2 Bo M Accounts", "3 Cy M "],
        ),
        (
            employee_joins.join_listed_departments,
            ["2 Bo M Accounts", "2 Bob M Accounts"],
        ),
    ],
)
def test_employee_joins_handle_unmatched_and_duplicate_keys(
    spark, files, output, either_scale, job, expected
):
    departments_dir = files("departments", [*DEPARTMENTS, "d5,Design"])
    result = job(
        spark, files("employees", [*EMPLOYEES, "4,short"]), departments_dir, output
    )
    assert sorted(read_lines(output)) == [
        line.replace(" ", "\t", 3) for line in expected
    ]
    assert result.counters["rejected_employees"] == 1


@pytest.mark.parametrize(
    "job",
    [
        employee_joins.look_up_departments,
        employee_joins.join_unique_employees,
        employee_joins.join_listed_departments,
    ],
)
def test_all_malformed_employee_lines_are_quarantined_unchanged(
    spark, files, output, either_scale, job
):
    malformed_lines = ["", '"quoted\\ é\t{}', "twice", "twice"]
    job(
        spark,
        files("employees", malformed_lines),
        files("departments", DEPARTMENTS),
        output,
    )
    expected = [
        ("employees.txt", line, "bad_shape" if line else "blank")
        for line in malformed_lines
    ]
    assert_same_rows(read_rejected(spark, output, "employees"), expected)
    assert read_rejected(spark, output, "departments") is None
    assert read_lines(output) == [] and Path(output, "_SUCCESS").exists()


def test_join_result_is_read_from_written_output(spark, files, output):
    employees_dir = files("employees", EMPLOYEES[:1])
    result = employee_joins.look_up_departments(
        spark, employees_dir, files("departments", DEPARTMENTS), output
    )
    files("employees", ["changed after the job"])
    assert_same_rows(result.rows, [("1", "Ada", "F", "Workshop")])
    assert result.counters == {}


def test_lines_with_embedded_tabs_are_counted_as_ambiguous(spark, files, output):
    employees_dir = files("employees", [EMPLOYEES[0], "5,,Di\tEl,,F,,d2"])
    result = employee_joins.look_up_departments(
        spark, employees_dir, files("departments", DEPARTMENTS), output
    )
    assert_same_rows(
        result.rows, [("1", "Ada", "F", "Workshop"), ("5", "Di\tEl", "F", "Accounts")]
    )
    assert result.counters == {"ambiguous_lines": 1}
    assert sorted(read_lines(output)) == [
        "1\tAda\tF\tWorkshop",
        "5\tDi\tEl\tF\tAccounts",
    ]


def test_counts_are_not_reused_after_input_partition_is_added(spark, tmp_path, output):
    text_dir = write_files(tmp_path / "text", {"day=1/a": ["cat"]})
    counts_dir = str(tmp_path / "counts")
    word_counts.count_then_sort_words(
        spark, text_dir, counts_dir, str(tmp_path / "first")
    )
    write_files(tmp_path / "text", {"day=2/a": ["owl"]})
    with pytest.raises(OutputExists, match="other input"):
        word_counts.count_then_sort_words(spark, text_dir, counts_dir, output)


def test_duplicate_departments_are_reported_or_fail_in_strict_mode(
    spark, files, output
):
    paths = (
        files("employees", EMPLOYEES),
        files("departments", [*DEPARTMENTS, DEPARTMENTS[0]]),
        output,
    )
    with pytest.raises(BadInput, match="d5"):
        employee_joins.join_listed_departments(spark, *paths, strict=True)
    employee_joins.join_listed_departments(spark, *paths)
    assert_same_rows(read_rejected(spark, output, "repeated_departments"), [("d5", 2)])


@pytest.mark.parametrize(
    ("ties", "expected"),
    [
        ("rows", ["Ten\t5.0", "Nine\t5.0", "Kite (1995)\t4.25"]),
        (
            "distinct_scores",
            ["Nine\t5.0", "Kite (1995)\t4.25", "Harbor, The (2001)\t3.5"],
        ),
    ],
)
def test_ranking_from_csv_files(spark, files, tmp_path, output, ties, expected):
    input_dirs = files("movies", MOVIES), files("ratings", [*RATINGS, RATINGS[0]])
    movie_rankings.rank_movies(
        spark,
        *input_dirs,
        str(tmp_path / "averages"),
        output,
        k=3,
        ties=ties,
        strict=True,
    )
    assert read_files(output) == [expected]
    expected_averages = [
        "Harbor, The (2001)\t3.5",
        "Kite (1995)\t4.25",
        "Nine\t5.0",
        "Ten\t5.0",
        "Unseen\t0.0",
    ]
    assert sorted(read_lines(tmp_path / "averages")) == expected_averages


def test_ranking_reuses_completed_averages_unless_strict_validation_fails(
    spark, files, tmp_path, output, monkeypatch
):
    paths = (
        files("movies", MOVIES),
        files("ratings", [*RATINGS, "1,2,good,0"]),
        str(tmp_path / "averages"),
    )
    movie_rankings.average_movies(spark, *paths)
    monkeypatch.setattr(movie_rankings, "join_average", stop)
    with pytest.raises(BadInput):
        movie_rankings.rank_movies(spark, *paths, output, strict=True)
    result = movie_rankings.rank_movies(spark, *paths, output, k=1)
    assert read_files(output) == [["Ten\t5.0"]]
    assert result.counters == {"rejected_ratings": 1, "reused_stages": 1}


FOLDER_JOBS = {
    word_counts.sort_word_counts: [["cat\t1", "cat"]],
    employee_joins.look_up_departments: [[*EMPLOYEES, "4,short"], DEPARTMENTS],
    employee_joins.join_unique_employees: [EMPLOYEES, ["d5"]],
    employee_joins.join_listed_departments: [["4,short"], DEPARTMENTS],
    movie_rankings.average_movies: [MOVIES, [*RATINGS, "1,2"]],
}


@pytest.mark.parametrize("job", FOLDER_JOBS)
def test_strict_mode_fails_without_writing_output(spark, files, output, job):
    input_dirs = [files(f"input{i}", lines) for i, lines in enumerate(FOLDER_JOBS[job])]
    with pytest.raises(BadInput):
        job(spark, *input_dirs, output, strict=True)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("job", "n_other_paths"),
    [
        *[(job, len(inputs)) for job, inputs in FOLDER_JOBS.items()],
        (word_counts.count_words, 1),
        (word_counts.count_then_sort_words, 2),
        (movie_rankings.rank_movies, 3),
    ],
)
def test_existing_output_raises_before_reading_input(
    spark, files, tmp_path, job, n_other_paths
):
    existing_output = files("taken", ["precious"])
    with pytest.raises(OutputExists):
        job(spark, *[str(tmp_path / "missing")] * n_other_paths, existing_output)
    assert read_lines(existing_output) == ["precious"]


def test_load_overwrites_existing_data(spark, files, output):
    loads.ingest_files(spark, files("old", ["gone"]), output)
    for _ in range(2):
        loaded_df = loads.ingest_files(spark, files("text", TEXT), output).rows
        assert_same_rows(loaded_df, [("text.txt", line) for line in TEXT])


def test_failed_load_preserves_existing_data(spark, files, output):
    loads.load_ratings(spark, files("first", ["07,1,4,5", "1,1,NaN,5"]), output)
    with pytest.raises(BadInput):
        loads.load_ratings(spark, files("second", ["1,1,5.5,5"]), output, strict=True)
    table = StoredTable(spark, output)
    assert_same_rows(table.read(), [("07", "1", 4.0, 5)])
    assert_same_rows(
        table.rejected("ratings"), [("first.txt", "1,1,NaN,5", "bad_value")]
    )


def test_invalid_dates_load_as_null(spark, files, output):
    loaded_df = loads.load_employees(
        spark, files("employees", EMPLOYEES[3:]), output, strict=True
    ).rows
    assert_same_rows(
        loaded_df, [("3", date(1990, 11, 11), "Cy", "Park", "M", None, "d999")]
    )


def test_loaded_table_can_be_exported_and_listed(spark, files, tmp_path, output):
    loads.load_movies(spark, files("movies", MOVIES[:3]), str(tmp_path / "table"))
    loads.export_table(spark, str(tmp_path / "table"), output)
    assert read_files(output) == [
        ["1\tKite (1995)\tSaga", "2\tHarbor, The (2001)\tSaga"]
    ]
    manifest_df = loads.list_files(spark, [output], str(tmp_path / "manifest")).rows
    assert_same_rows(manifest_df, [("output", "part-00000.txt", 45, 2)])
