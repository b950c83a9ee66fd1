"""Tests for publishing and syncing directories of rating files. All rows and malformed lines are synthetic."""

from __future__ import annotations

import pytest

from tallymill.errors import BadInput, OutputExists
from tallymill.jobs import datasets, loads
from tallymill.sources.stored import TableTransaction, StoredTable
from tests.compare import assert_same_rows
from tests.made_up import read_files, write_files, write_tables


def stop(*_):
    raise KeyboardInterrupt


def test_publish_writes_consistent_files_atomically(spark, tmp_path, monkeypatch):
    rating_rows = [
        ("9", "1", 3.0, 5),
        ("9", "1", 4.0, 7),
        ("9", "2", 0.5, 1),
        ("10", "2", 5.0, 1),
        ("10", "1", 1.0, 1),
    ]
    tables_dir = write_tables(
        tmp_path / "tables",
        ratings=[*rating_rows, ("few", "1", 2.0, 1), ("few", "unlisted", 2.0, 1)],
        movies=[
            ("1", 'Harbor, The "Cut"', None),
            ("2", " Two\r\nlines", "Saga"),
            ("3", "C", ""),
            ("4", "D", ""),
        ],
        movie_tags=[
            ("9", "3", "a", 10),
            *[("9", "3", "a", 9)] * 2,
            ("few", "4", "b", 1),
            ("9", "4", None, 1),
        ],
        movie_links=[("3", "007", None), ("4", "008", 8)],
    )
    output_dir = str(tmp_path / "dataset")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(datasets, "valid_ratings", stop)
        datasets.publish_rating_dataset(spark, tables_dir, output_dir, min_movies=2)
    datasets.publish_rating_dataset(spark, tables_dir, output_dir, min_movies=2)
    assert read_files(output_dir) == [
        ["movieId,archiveId,indexId", "3,007,"],
        [
            "movieId,title,genres",
            '1,"Harbor, The ""Cut""",',
            "2, Two  lines,Saga",
            "3,C,",
        ],
        [
            "userId,movieId,rating,timestamp",
            "10,1,1.0,1",
            "10,2,5.0,1",
            "9,1,4.0,7",
            "9,2,0.5,1",
        ],
        ["userId,movieId,tag,timestamp", "9,3,a,9", "9,3,a,9", "9,3,a,10"],
    ]
    with pytest.raises(OutputExists):
        datasets.publish_rating_dataset(spark, tables_dir, output_dir)


def test_sync_mirrors_source_directory_and_rewrites_only_changed_files(
    spark, tmp_path, monkeypatch
):
    files = {
        "same é.csv": ["a,1,4,1", "a,1,4,1"],
        "x/r.csv": ["b,1,4,1", "bad"],
        "y/r.csv": ["c,1,4,1"],
    }
    input_dir = write_files(tmp_path / "in [1]", files)
    table = StoredTable(spark, str(tmp_path / "table"))

    def sync(**options):
        return datasets.sync_rating_folder(spark, input_dir, table.path, **options)

    assert sync().counters == {"files_added": 3, "rejected_ratings": 1}
    initial_version = table.latest()
    assert sync().counters == {"files_unchanged": 3}
    assert table.latest() == initial_version

    (tmp_path / "in [1]" / "y" / "r.csv").unlink()
    write_files(tmp_path / "in [1]", {"x/r.csv": ["b,1,5,1", "bad"], "empty.csv": []})
    with pytest.raises(BadInput, match="'bad' in x/r.csv"):
        sync(strict=True)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableTransaction, "commit", stop)
        sync()
    assert table.latest() == initial_version

    expected = [
        ("same é.csv", "unchanged"),
        ("x/r.csv", "replaced"),
        ("y/r.csv", "removed"),
        ("empty.csv", "added"),
    ]
    assert_same_rows(sync().rows, expected)
    assert_same_rows(
        table.read(),
        [("same é.csv", "a", "1", 4.0, 1)] * 2 + [("x/r.csv", "b", "1", 5.0, 1)],
    )
    assert len(set(initial_version.folders) & set(table.latest().folders)) == 1


def test_sync_rejects_table_written_by_another_job(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a": ["a,1,4,1"]})
    table_path = str(tmp_path / "table")
    loads.load_ratings(spark, input_dir, table_path)
    with pytest.raises(BadInput):
        datasets.sync_rating_folder(spark, input_dir, table_path)
