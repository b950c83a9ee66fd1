"""Tests for CLI commands and exit codes."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import pytest

import tallymill
from tallymill import catalog
from tallymill.cli import build_parser, main
from tallymill.sources.stored import StoredTable
from tallymill.streaming.runner import read_output
from tests.compare import collect_rows
from tests.made_up import read_lines, write_files, write_table_file


def test_every_command_has_help_text(capsys):
    parser = build_parser()
    for kind, functions in [
        ("job", catalog.JOBS),
        ("report", catalog.REPORTS),
        ("stream", catalog.STREAMS),
    ]:
        for function in functions:
            with pytest.raises(SystemExit) as exc_info:
                parser.parse_args([kind, function.__name__.replace("_", "-"), "--help"])
            assert exc_info.value.code == 0
            assert function.__doc__.split()[0].strip("`") in capsys.readouterr().out


def test_every_report_is_documented():
    docs = (Path(tallymill.__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    documented = [
        line.split("`")[1] for line in docs.splitlines() if line.startswith("| `")
    ]
    assert documented == [
        report.__name__.replace("_", "-") for report in catalog.REPORTS
    ]


def test_job_runs_in_subprocess(tmp_path):
    command = [sys.executable, "-m", "tallymill", "job", "count-words-with-counters"]
    paths = [
        write_files(tmp_path / "text", {"a": ["Cat cat!"]}),
        str(tmp_path / "counts"),
    ]
    result = subprocess.run(
        command + paths,
        cwd=Path(tallymill.__file__).parents[1],
        capture_output=True,
        timeout=300,
        check=True,
    )
    assert json.loads(result.stdout) == {
        "WITH_SPECIAL_CHARACTER": 1,
        "WITHOUT_SPECIAL_CHARACTER": 1,
    }
    assert read_lines(tmp_path / "counts") == ["cat\t1", "cat!\t1"]


def test_failures_return_exit_code_one(spark, tmp_path):
    command = [
        "job",
        "sort-word-counts",
        write_files(tmp_path / "counts", {"a": ["cat\t1", "cat"]}),
        str(tmp_path / "out"),
    ]
    assert main([*command, "--strict"]) == 1
    assert main(command) == 0
    assert main(command) == 1
    assert (
        main(["job", "count-words", str(tmp_path / "missing"), str(tmp_path / "other")])
        == 1
    )


def test_reports_accept_cli_options(spark, small_tables, tmp_path, capsys):
    assert (
        main(
            [
                "report",
                "top-rated-weighted",
                small_tables,
                "--k",
                "3",
                "--output",
                str(tmp_path / "best"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "best")).count() == 3
    assert (
        main(
            [
                "report",
                "export-catalog-lines",
                small_tables,
                "--output",
                str(tmp_path / "lines"),
            ]
        )
        == 0
    )
    assert read_lines(tmp_path / "lines")
    assert (
        main(
            [
                "report",
                "approx-rating-percentiles",
                small_tables,
                "--percents",
                "5",
                "95",
            ]
        )
        == 0
    )
    assert "ratings_per_user" in capsys.readouterr().out


def test_check_files_reports_validation_results(spark, tmp_path, capsys):
    # Two of these lines are intentionally invalid.
    files = {
        "a": ["userId,movieId,rating,timestamp", "u,1,4,5", "u,1"],
        "b": ["u,1,9,5", "u,2,1,5"],
    }
    assert (
        main(
            [
                "job",
                "check-files",
                "ratings",
                write_files(tmp_path / "inbox", files),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "header": 1,
        "ok": 2,
        "bad_shape": 1,
        "bad_value": 1,
    }
    assert ("b", "bad_value", 1) in collect_rows(
        spark.read.parquet(str(tmp_path / "out"))
    )


def test_reports_read_tables_ingested_from_raw_files(spark, tmp_path):
    job_inputs = [
        ("load-movies", "movies", ["1,Kite,Saga", "2,Harbor,"]),
        ("merge-current-ratings", "ratings", ["u,1,2,5", "u,1,4,6"]),
        ("tabulate-lines", "text_lines.parquet", ["", "Cat"]),
    ]
    for job, table, lines in job_inputs:
        assert (
            main(
                [
                    "job",
                    job,
                    write_files(tmp_path / table, {"a": lines}),
                    str(tmp_path / "tables" / table),
                ]
            )
            == 0
        )
    expected = {
        "top-rated-movies": [(1, "1", "Kite", 4.0), (2, "2", "Harbor", 0.0)],
        "tokenize-text-files": [("a", 2, "cat")],
    }
    for report, rows in expected.items():
        assert (
            main(
                [
                    "report",
                    report,
                    str(tmp_path / "tables"),
                    "--output",
                    str(tmp_path / report),
                ]
            )
            == 0
        )
        assert collect_rows(spark.read.parquet(str(tmp_path / report))) == rows


def test_table_commands_inspect_stream_output(spark, tmp_path, capsys):
    for n in range(2):
        write_table_file(
            tmp_path / "inbox" / f"{n}.parquet", "ratings", [("u", "1", 4.0, n)]
        )
    write_table_file(tmp_path / "movies.parquet", "movies", [("1", "Kite", None)])
    paths = [str(tmp_path / name) for name in ("inbox", "movies.parquet", "out")]
    assert main(["stream", "keep-top-rated", *paths, "--files-per-batch", "1"]) == 0
    assert read_output(spark, paths[2], "top_rated").first().n_ratings == 2

    stdout_lines = {}
    for command in ("show", "history", "unused"):
        assert main(["table", command, f"{paths[2]}/top_rated"]) == 0
        stdout_lines[command] = capsys.readouterr().out.splitlines()
    assert any("Kite" in line for line in stdout_lines["show"])
    assert [json.loads(line)["notes"]["batch"] for line in stdout_lines["history"]] == [
        0,
        1,
    ]
    assert len(stdout_lines["unused"]) == 1


def test_stream_ingests_raw_text_files(spark, tmp_path):
    # The second line is intentionally malformed.
    input_dir = write_files(tmp_path / "inbox", {"may 2024.csv": ["u,1,4,5", "u,1"]})
    output_dir = str(tmp_path / "out")
    assert (
        main(["stream", "keep-distinct-ratings", input_dir, output_dir, "--raw"]) == 0
    )
    table = StoredTable(spark, f"{output_dir}/ratings")
    assert collect_rows(table.read().drop("month")) == [("u", "1", 4.0, 5)]
    assert collect_rows(table.rejected("ratings")) == [
        ("may 2024.csv", None, "u,1", "bad_shape")
    ]
    assert (
        main(
            [
                "stream",
                "keep-weekly-charts",
                input_dir,
                str(tmp_path / "other"),
                "--raw",
            ]
        )
        == 1
    )
