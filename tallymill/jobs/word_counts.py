"""Jobs that count words in text files and sort word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.columns import ColumnNames
from tallymill.jobs.result import JobResult
from tallymill.operators.ordering import sort_by_count
from tallymill.operators.text import special_character_counters, word_count
from tallymill.sources.formats import REJECT, WORD_COUNTS
from tallymill.sources.publish import publishing, require_output_absent, run_stage
from tallymill.sources.quarantine import quarantining
from tallymill.sources.sinks import write_lines
from tallymill.sources.text import scan_delimited, scan_key_value, scan_lines


def count_words(spark: SparkSession, text: ColumnNames, output: str) -> JobResult:
    """Count words in text files and write 'word TAB count' lines, sorted by word within each output file.

    Words are split on spaces, tabs, line endings and form feeds, and lowercased. Punctuation is not stripped.
    """
    with publishing(spark, output) as folder:
        _write_counts(spark, text, folder)
    return JobResult(scan_delimited(spark, output, WORD_COUNTS))


def count_words_with_counters(
    spark: SparkSession, text: ColumnNames, output: str
) -> JobResult:
    """Count words and report the number of occurrences with and without special characters.

    Counters are aggregated from the published counts, so the text is read once and retries cannot inflate them.
    """
    counts = count_words(spark, text, output).rows
    return JobResult(counts, special_character_counters(counts))


def sort_word_counts(
    spark: SparkSession,
    counts: ColumnNames,
    output: str,
    strict: bool = False,
    many_files: bool = False,
) -> JobResult:
    """Write 'count TAB word' lines by ascending count, to a single file or across files ordered by name.

    The input is 'word TAB count' lines from any number of word-count runs. Duplicate words are not aggregated.
    Ties are broken by word, so the output is deterministic.
    """
    with publishing(spark, output) as folder, quarantining(
        spark, folder, strict
    ) as quarantine:
        parsed = quarantine.parse(scan_lines(spark, counts), WORD_COUNTS).select(
            *WORD_COUNTS.columns, REJECT
        )
        _write_ordered(quarantine.sift(parsed, WORD_COUNTS.name), folder, many_files)
    return JobResult(_read_ordered(spark, output), quarantine.counters)


def count_then_sort_words(
    spark: SparkSession,
    text: ColumnNames,
    counts: str,
    output: str,
    many_files: bool = False,
) -> JobResult:
    """Write word counts to ``counts``, then sort them by count. A rerun resumes from completed counts."""
    require_output_absent(spark, output)
    counters = run_stage(
        spark, [text], counts, lambda folder: _write_counts(spark, text, folder)
    )
    with publishing(spark, output) as folder:
        _write_ordered(scan_delimited(spark, counts, WORD_COUNTS), folder, many_files)
    return JobResult(_read_ordered(spark, output), counters)


def _write_counts(spark: SparkSession, text: ColumnNames, folder: str) -> None:
    counts = word_count(scan_lines(spark, text), "line")
    write_lines(counts.sortWithinPartitions("word"), folder, WORD_COUNTS.columns)


def _write_ordered(counts: DataFrame, folder: str, many_files: bool) -> None:
    sorted_counts = sort_by_count(counts, "cnt", "word")
    write_lines(
        sorted_counts, folder, sorted_counts.columns, single_file=not many_files
    )


def _read_ordered(spark: SparkSession, output: str) -> DataFrame:
    pairs = scan_key_value(spark, output)
    return pairs.select(
        col("key_text").cast("long").alias("cnt"), col("value_text").alias("word")
    )
