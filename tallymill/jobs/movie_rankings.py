"""Jobs that compute average ratings and top-k movie rankings from raw movie and rating files."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.errors import BadInput
from tallymill.functions.columns import ColumnNames
from tallymill.jobs.result import JobResult
from tallymill.operators.aggregates import average_by_key
from tallymill.operators.joins import join_average
from tallymill.operators.ratings import TIE_STRATEGIES
from tallymill.sources.formats import MOVIES, REJECT, VOTES
from tallymill.sources.publish import require_output_absent, run_stage
from tallymill.sources.quarantine import quarantining
from tallymill.sources.sinks import sink_key_value, write_lines
from tallymill.sources.text import scan_lines

_LINE = ["title", "avg_rating"]
# Titles are not unique, so the averages are also stored with movie ids in a subfolder that text readers ignore.
_RECORDS = "_records/averages"
_RECORD_SCHEMA = "movie_id string, title string, avg_rating double"


def average_movies(
    spark: SparkSession,
    movies: ColumnNames,
    ratings: ColumnNames,
    output: str,
    strict: bool = False,
) -> JobResult:
    """Write 'title TAB average' for every movie in ``movies``, using 0.0 for unrated movies.

    The title comes from the last record for each movie id, and movies with the same title are not merged.
    Ratings are not deduplicated, and ratings with no matching movie are dropped.
    """
    require_output_absent(spark, output)
    return _run_averages_stage(spark, movies, ratings, output, strict)


def rank_movies(
    spark: SparkSession,
    movies: ColumnNames,
    ratings: ColumnNames,
    averages: str,
    output: str,
    k: int = 30,
    ties: Literal["rows", "distinct_scores"] = "rows",
    strict: bool = False,
) -> JobResult:
    """Write all averages, then the top ``k`` movies as a single file. A rerun resumes from completed averages.

    With ``ties='rows'`` each tied movie gets its own rank; with 'distinct_scores' each average appears once.
    """
    rank_fn = TIE_STRATEGIES[ties]
    require_output_absent(spark, output)
    stage_result = _run_averages_stage(spark, movies, ratings, averages, strict)
    if strict and any(name.startswith("rejected_") for name in stage_result.counters):
        raise BadInput(
            f"Strict mode does not accept the averages in {averages}: their input had bad lines"
        )
    top_movies = rank_fn(stage_result.rows, "avg_rating", "movie_id", k)
    sink_key_value(top_movies, output, _LINE, single_file=True, order_by=["pos"])
    return JobResult(top_movies, stage_result.counters)


def _run_averages_stage(
    spark: SparkSession,
    movies: ColumnNames,
    ratings: ColumnNames,
    output: str,
    strict: bool,
) -> JobResult:
    def write_averages(folder: str) -> dict[str, int]:
        with quarantining(spark, folder, strict) as quarantine:
            valid_movies = quarantine.screen(
                scan_lines(spark, movies, with_position=True), MOVIES
            )
            parsed_ratings = quarantine.parse(scan_lines(spark, ratings), VOTES)
            means = quarantine.sift(
                average_by_key(parsed_ratings, ["movie_id", REJECT], "rating", "mean"),
                VOTES.name,
            )
            titles = valid_movies.select("movie_id", "position", "title")
            averages = join_average(
                titles,
                means,
                "movie_id",
                "mean",
                "avg_rating",
                dimension_order=["position"],
            )
            averages.write.parquet(f"{folder}/{_RECORDS}")
            write_lines(_read_records(spark, folder), folder, _LINE)
        return quarantine.counters

    counters = run_stage(spark, [movies, ratings], output, write_averages)
    return JobResult(_read_records(spark, output), counters)


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_RECORD_SCHEMA).parquet(f"{folder}/{_RECORDS}")
