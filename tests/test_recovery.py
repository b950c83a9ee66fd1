"""Test that jobs read their input once and return the same result after task failures or lost shuffle output.

All people, movies and malformed lines are synthetic test data.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.errors import BadInput
from tallymill.jobs import employee_joins, loads, movie_rankings, word_counts
from tallymill.operators.joins import salted_join
from tallymill.operators.windows import with_row_number
from tallymill.sources.quarantine import Quarantine
from tallymill.sources.scratch import materialize, save_and_measure
from tallymill.sources.text import scan_lines
from tests.compare import assert_same_rows
from tests.made_up import read_lines, write_files

RATINGS = ["userId,movieId,rating,timestamp", "1,1,4.0,5", "7,1,4.5,5", "bad", "bad"]
EMPLOYEE_TABLES = {
    "large": ["1,,Ada,,F,,d1", "2,,Di\tEl,,F,,d1", "3,,Cy,,M,,d1", ""],
    "lookup": ["d1,Studio"],
}


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def lose_shuffle_output(spark) -> None:
    """Simulate executor loss by unregistering all completed shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_task_retries_do_not_inflate_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        word_counts,
        "scan_lines",
        lambda *args: fail_first_task_attempt(scan_lines(*args)),
    )
    input_dir = write_files(tmp_path / "text", {"a": ["cat cat!"], "b": ["cat"]})
    result = word_counts.count_words_with_counters(
        spark, input_dir, str(tmp_path / "counts")
    )
    assert sorted(read_lines(tmp_path / "counts")) == ["cat\t2", "cat!\t1"]
    assert result.counters == {
        "WITH_SPECIAL_CHARACTER": 1,
        "WITHOUT_SPECIAL_CHARACTER": 2,
    }


def test_task_retries_do_not_duplicate_records_or_rejects(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        loads, "scan_lines", lambda *args: fail_first_task_attempt(scan_lines(*args))
    )
    result = loads.load_ratings(
        spark,
        write_files(tmp_path / "ratings", {"a": RATINGS}),
        str(tmp_path / "table"),
    )
    assert_same_rows(result.rows, [("1", "1", 4.0, 5), ("7", "1", 4.5, 5)])
    assert result.counters == {"rejected_ratings": 2}


def test_task_retries_do_not_inflate_metrics(spark):
    saved_df, metrics = save_and_measure(
        fail_first_task_attempt(spark.range(0, 10, 1, 2)),
        materialize,
        total=F.sum("id"),
    )
    assert (saved_df.count(), metrics.total) == (10, 45)


def test_materialized_rows_survive_source_change_and_executor_loss(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": ["x", "y", "x"]})
    materialized_df = materialize(scan_lines(spark, input_dir).groupBy("line").count())
    Path(input_dir, "a").write_text("changed\n")
    lose_shuffle_output(spark)
    assert_same_rows(materialized_df, [("x", 2), ("y", 1)])


def test_salting_and_row_numbering_are_deterministic_on_recompute(spark, as_if_huge):
    facts = spark.range(0, 300, 1, 5).withColumn("key", col("id") % 2)
    joined = salted_join(
        facts,
        spark.range(2).select(col("id").alias("key"), lit("x").alias("name")),
        "key",
    )
    numbered = with_row_number(joined, "key", ["id"])
    for _ in range(2):
        assert_same_rows(
            map(tuple, numbered.collect()),
            [(n % 2, n, "x", n // 2 + 1) for n in range(300)],
        )
        lose_shuffle_output(spark)


@pytest.mark.parametrize(
    ("module", "job", "inputs"),
    [
        (loads, loads.load_ratings, {"large": RATINGS}),
        (
            word_counts,
            word_counts.sort_word_counts,
            {"large": ["cat\t2", "owl\t1", "bad"]},
        ),
        (
            movie_rankings,
            movie_rankings.average_movies,
            {"lookup": ["1,Kite,Saga"], "large": RATINGS},
        ),
        (employee_joins, employee_joins.look_up_departments, EMPLOYEE_TABLES),
        (employee_joins, employee_joins.join_unique_employees, EMPLOYEE_TABLES),
        (employee_joins, employee_joins.join_listed_departments, EMPLOYEE_TABLES),
    ],
    ids=["load", "sort", "averages", "lookup", "unique", "listed"],
)
def test_large_input_is_read_once(
    spark, tmp_path, monkeypatch, either_scale, module, job, inputs
):
    n_read = spark.sparkContext.accumulator(0)

    def count_large_input_rows(batches):
        for batch in batches:
            n_read.add(batch["file_name"].to_pylist().count("large"))
            yield batch

    def scan_lines_spy(*args, **kwargs) -> DataFrame:
        lines = scan_lines(*args, **kwargs)
        return lines.mapInArrow(count_large_input_rows, lines.schema)

    monkeypatch.setattr(module, "scan_lines", scan_lines_spy)
    input_dirs = [
        write_files(tmp_path / name, {name: lines}) for name, lines in inputs.items()
    ]
    job(spark, *input_dirs, str(tmp_path / "out")).rows.collect()
    assert n_read.value == len(inputs["large"])


def test_strict_mode_fails_during_scan_not_after_write(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Quarantine, "set_aside")
    with pytest.raises(BadInput, match="ratings: 'bad' in a$"):
        loads.load_ratings(
            spark,
            write_files(tmp_path / "in", {"a": RATINGS}),
            str(tmp_path / "table"),
            strict=True,
        )
