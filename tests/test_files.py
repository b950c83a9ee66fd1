"""Tests for reading and writing text files and publishing output directories."""

from __future__ import annotations

import gzip
import random
import re
import uuid
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tallymill.errors import BadInput, JobError, OutputExists
from tallymill.sources.formats import DEPARTMENTS, RATINGS
from tallymill.sources.positions import compute_content_digests
from tallymill.sources.publish import compute_input_digest, publishing
from tallymill.sources.scratch import IterationState, get_checkpoint_dir
from tallymill.sources.sinks import sink_key_value
from tallymill.sources.storage import Storage, escape_glob
from tallymill.sources.text import (
    build_file_manifest,
    build_folder_inventory,
    scan_delimited,
    scan_key_value,
    scan_lines,
    scan_lines_with_offsets,
    scan_numbered_lines,
)
from tests.compare import assert_same_rows, collect_rows
from tests.fixtures import settings
from tests.made_up import read_files, read_lines, write_files

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "64",
    "spark.sql.files.openCostInBytes": "0",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
FILES = {
    "a b+c%20é.txt": ["", ' "quoted" \\', "", "é🎬" * 40, "same", "same"],
    "b[1].txt": [f"line {i}" * (i % 4) for i in range(60)],
}


def test_scan_lines_returns_raw_lines_with_file_names(spark, tmp_path):
    input_dir = write_files(
        tmp_path, FILES | {"_SUCCESS": ["hidden"], ".note": ["hidden"]}
    )
    assert_same_rows(
        scan_lines(spark, input_dir),
        [(name, line) for name, lines in FILES.items() for line in lines],
    )


def test_positions_order_lines_across_files_and_splits(spark, tmp_path):
    with settings(spark, TINY_SPLITS_CONF):
        lines_df = scan_lines(spark, write_files(tmp_path, FILES), with_position=True)
        assert lines_df.rdd.getNumPartitions() > 10
        sorted_rows = collect_rows(lines_df.orderBy("position").select("line"))
    assert sorted_rows == [(line,) for lines in FILES.values() for line in lines]


@pytest.mark.parametrize("splitting", [{}, TINY_SPLITS_CONF], ids=["whole", "split"])
def test_offsets_are_independent_of_input_splits(spark, tmp_path, splitting):
    expected = [
        (name, line_number, offset, line)
        for name, lines in FILES.items()
        for line_number, (line, offset) in enumerate(
            zip(
                lines, accumulate((len(line.encode()) + 1 for line in lines), initial=0)
            ),
            start=1,
        )
    ]
    with settings(spark, splitting):
        assert_same_rows(
            scan_lines_with_offsets(spark, write_files(tmp_path, FILES)), expected
        )
        assert_same_rows(
            scan_numbered_lines(spark, str(tmp_path)),
            [(*row[:2], row[3]) for row in expected],
        )


def test_offsets_handle_crlf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "dos").write_bytes(b"ab\r\n\r\nc")
    assert_same_rows(
        scan_lines_with_offsets(spark, str(tmp_path)),
        [("dos", 1, 0, "ab"), ("dos", 2, 4, ""), ("dos", 3, 6, "c")],
    )


def test_offsets_handle_bom_compression_and_mixed_line_endings(spark, tmp_path):
    rng, bom = random.Random(0), "\ufeff".encode()
    cr_only = b"".join(b"x" * (i % 500) + b"\r" for i in range(400))
    contents = [
        b"abc\nd",
        b"a\rb\r",
        *(cr_only + tail for tail in (b"", b"\n", b"a\n", b"\n\r", b"\na\nb\r\nc")),
    ]
    contents += [
        b"".join(rng.choices([b"a", "é".encode(), b"\r", b"\n", b"\r\n"], k=60))
        for _ in range(3)
    ]
    files = {
        f"{n}/{len(prefix)}.txt": prefix + content
        for n, content in enumerate(contents)
        for prefix in (b"", bom)
    }
    files |= {
        "deep/er/a.gz": bom + contents[-1],
        "deep/b.gz": cr_only + b"\n",
        "empty": b"",
    }

    expected = []
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        lines = re.finditer(rb"(?!\Z)([^\r\n]*)(?:\r\n|\r|\n|\Z)", content)
        expected += [
            (name, n, line.start(), line[1].removeprefix(bom).decode())
            for n, line in enumerate(lines, 1)
        ]
    chunk_conf = {
        "spark.sql.files.maxPartitionBytes": "30000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, TINY_SPLITS_CONF | chunk_conf):
        offsets_df = scan_lines_with_offsets(spark, str(tmp_path), root=str(tmp_path))
    assert_same_rows(offsets_df, expected)


def test_file_discovery_is_consistent_across_scan_listing_digest_and_manifest(
    spark, tmp_path
):
    visible = {"a": ["1"], "sub/b": ["2"], "day=1/c": ["3"], "_day=2/er/d": ["4"]}
    input_dir = write_files(
        tmp_path,
        visible | {"_rejected/e": ["no"], "sub/.f": ["no"], "g._COPYING_": ["no"]},
    )
    assert_same_rows(scan_lines(spark, input_dir), zip("abcd", "1234"))
    assert [file.name for file in Storage(spark).input_files(input_dir)] == list("abcd")
    assert_same_rows(
        build_file_manifest(spark, input_dir).select("file_name", "n_lines"),
        zip("abcd", [1] * 4),
    )
    original_digest = compute_input_digest(spark, [input_dir])
    write_files(tmp_path, {"day=2/c": ["5"]})
    assert compute_input_digest(spark, [input_dir]) != original_digest


def test_files_with_same_name_are_ordered_by_directory(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"day=1/a": ["1"], "day=2/a": ["2", "3", "4"], "day=0/b": ["5"]}
    )
    sorted_df = scan_lines(spark, input_dir, with_position=True).orderBy("position")
    assert collect_rows(sorted_df.select("line")) == list(zip("12345"))


def test_digest_depends_on_content_not_input_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(40)]
    files = {
        "a b+%20é": lines,
        "copy": lines,
        "swapped": lines[::-1],
        "abba": list("abba"),
        "baab": list("baab"),
    }
    input_files = Storage(spark).input_files(
        write_files(tmp_path, files | {"empty": []})
    )
    digests = compute_content_digests(spark, input_files)
    with settings(
        spark, TINY_SPLITS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        assert compute_content_digests(spark, input_files) == digests
    digests_by_name = {file.name: digests[file.path] for file in input_files}
    assert digests_by_name.pop("copy") == digests_by_name["a b+%20é"]
    assert len(set(digests_by_name.values())) == len(digests_by_name)


def test_inventory_includes_empty_files_and_directories(spark, tmp_path):
    root = write_files(
        tmp_path / "ro [o]t",
        {"a/x y": ["1", ""], "a/b=1/x y": ["22"], "a/_SUCCESS": []},
    )
    (tmp_path / "ro [o]t" / "none").mkdir()
    expected = [
        ("a", "folder", 3, 6, 3),
        ("a/_SUCCESS", "file", 1, 0, 0),
        ("a/x y", "file", 1, 3, 2),
        ("a/b=1", "folder", 1, 3, 1),
        ("a/b=1/x y", "file", 1, 3, 1),
        ("none", "folder", 0, 0, 0),
    ]
    assert_same_rows(build_folder_inventory(spark, root), expected)


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"d1,Sales,more\nshort\n"))
    assert collect_rows(scan_delimited(spark, str(tmp_path), DEPARTMENTS)) == [
        ("d1", "Sales")
    ]


def test_strict_scan_skips_headers_but_fails_on_malformed_line(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a": ["userId,movieId,rating,timestamp", "", "1,2,3,4"]}
    )
    assert collect_rows(scan_delimited(spark, input_dir, RATINGS, strict=True)) == [
        ("1", "2", 3.0, 4)
    ]
    # Synthetic record with too few fields.
    write_files(tmp_path, {"b": ["1,2"]})
    with pytest.raises(PySparkException, match="Bad line among the ratings: '1,2'"):
        scan_delimited(spark, input_dir, RATINGS, strict=True).count()


def test_scan_key_value_with_custom_separator(spark, tmp_path):
    input_dir = write_files(tmp_path, {"f": ["a=b=c", "a\tb"]})
    assert_same_rows(
        scan_key_value(spark, input_dir, sep="="),
        [("f", "a", "b=c"), ("f", "a\tb", "")],
    )


def test_manifest_lists_visible_files(spark, tmp_path):
    input_dirs = [
        write_files(tmp_path / "my set", {"x": ["é", ""], "_SUCCESS": ["no"]}),
        write_files(tmp_path / "b", {"x": [""], "empty": []}),
    ]
    assert_same_rows(
        build_file_manifest(spark, input_dirs),
        [("my set", "x", 4, 2), ("b", "x", 1, 1), ("b", "empty", 0, 0)],
    )


def test_listing_avoids_per_file_calls(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("tallymill.sources.storage._entry")
    file_name = "a; isDirectory=true; modification_time=1; b"
    entries = Storage(spark).children(
        write_files(tmp_path, {file_name: ["xy"], "sub/c": []})
    )
    assert [(entry.name, entry.size, entry.is_folder) for entry in entries] == [
        (file_name, 3, False),
        ("sub", 0, True),
    ]
    assert entries[0].modified_at == (tmp_path / file_name).stat().st_mtime_ns // 10**6


def test_input_files_resolves_directories_globs_and_escaped_paths(spark, tmp_path):
    input_dir = write_files(tmp_path, FILES | {"_SUCCESS": []})
    storage = Storage(spark)
    files = storage.input_files([input_dir, f"{input_dir}/a*"])
    assert [file.name for file in files] == list(FILES)
    assert storage.input_files(escape_glob(files[1].path)) == files[1:]
    assert scan_lines(spark, escape_glob(files[1].path)).count() == 60
    with pytest.raises(BadInput):
        storage.input_files(f"{input_dir}/missing")


@pytest.mark.parametrize(
    ("single_file", "splitting"), [(True, {}), (True, TINY_SPLITS_CONF), (False, {})]
)
def test_parallel_write_preserves_sort_order(spark, tmp_path, single_file, splitting):
    df = spark.range(500).select(
        (col("id") * 37 % 500).alias("n"),
        lit(None).alias("gap"),
        lit('"é"').alias("text"),
    )
    with settings(
        spark,
        NO_COALESCE_CONF | splitting | {"spark.sql.files.maxRecordsPerFile": "50"},
    ):
        sink_key_value(
            df,
            str(tmp_path / "o ut"),
            df.columns,
            single_file=single_file,
            order_by=["n"],
        )
    assert read_lines(tmp_path / "o ut") == [f'{i}\t\t"é"' for i in range(500)]
    assert (len(read_files(tmp_path / "o ut")) == 1) == single_file
    assert (tmp_path / "o ut" / "_SUCCESS").exists()
    assert [path.name for path in tmp_path.iterdir()] == ["o ut"]


def test_empty_dataframe_writes_single_empty_file(spark, tmp_path):
    sink_key_value(
        spark.range(0), str(tmp_path / "out"), ["id"], single_file=True, order_by=["id"]
    )
    assert read_files(tmp_path / "out") == [[]]


@pytest.mark.parametrize("n_rows", [0, 500])
def test_writes_single_file_on_filesystem_without_concat(spark, tmp_path, n_rows):
    mount_table = f"mount{n_rows}"
    viewfs_conf = {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    df = spark.range(n_rows).select(
        lit("\ufeff").alias("mark"), (col("id") * 37 % 500).alias("n")
    )
    with settings(
        spark,
        NO_COALESCE_CONF
        | TINY_SPLITS_CONF
        | viewfs_conf
        | {"spark.sql.files.maxRecordsPerFile": "50"},
    ):
        sink_key_value(
            df,
            f"viewfs://{mount_table}/data/out",
            df.columns,
            single_file=True,
            order_by=["n"],
        )
    assert read_files(tmp_path / "out") == [[f"\ufeff\t{i}" for i in range(n_rows)]]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    df = spark.range(0, 8, 1, 4).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("lost")).alias("n")
    )
    with pytest.raises(Exception, match="lost"):
        sink_key_value(df, str(tmp_path / "out"), ["n"])
    assert not (tmp_path / "out").exists()


def test_publish_does_not_overwrite_concurrently_created_output(spark, tmp_path):
    with pytest.raises(OutputExists), publishing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        write_files(Path(staging_dir.removeprefix("file:")), {"part": ["mine"]})
        write_files(tmp_path / "out", {"part": ["theirs"]})
    assert read_lines(tmp_path / "out") == ["theirs"]


def test_iteration_state_retains_only_latest_checkpoint(spark):
    label = f"doubling-{uuid.uuid4().hex}"
    state = IterationState(spark, label)
    df = spark.range(3)
    for _ in range(3):
        df = state.save(df.select((col("id") * 2).alias("id")))
    assert_same_rows(df, [(0,), (8,), (16,)])
    assert (
        sum(
            entry.name.startswith(label)
            for entry in Storage(spark).children(get_checkpoint_dir(spark))
        )
        == 1
    )


def _make_stub_session(master: str, configured_dir: str | None):
    """Return a stub session with no checkpoint directory set, and a list recording its setCheckpointDir calls."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
        ),
        recorded_dirs,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session, recorded_dirs = _make_stub_session("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    assert recorded_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    session, recorded_dirs = _make_stub_session("yarn", None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    assert not recorded_dirs
