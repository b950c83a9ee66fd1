"""Streaming tests for late data, restarts and mid-batch failures. All input data is synthetic."""

from __future__ import annotations

import json
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.sources.stored import TableTransaction, StoredTable
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming import activity, ingest, movies, text
from tallymill.streaming.runner import read_output, read_stream
from tests.compare import assert_same_rows
from tests.fixtures import settings
from tests.made_up import NEW_YEAR_2021, write_table_file
from tests.traffic import measured_traffic

SECONDS_PER_DAY = 86_400


class StreamHarness:
    """Manages the source directories of a streaming query and runs it on the available files."""

    def __init__(self, spark, base_dir: Path, monkeypatch):
        self.spark = spark
        self.folder = base_dir
        self.output = str(base_dir / "output")
        self._monkeypatch = monkeypatch
        self._file_numbers = count()

    def arrive(self, **tables: list[tuple]) -> None:
        for table, rows in tables.items():
            write_table_file(
                self.folder / table / f"{next(self._file_numbers)}.parquet", table, rows
            )

    def stream(self, table: str):
        return read_stream(
            self.spark, str(self.folder / table), table, files_per_batch=1
        )

    def fixed(self, table: str, rows: list[tuple]):
        return self.spark.createDataFrame(rows, SCHEMAS[table])

    def table(self, name: str):
        return read_output(self.spark, self.output, name)

    def run_with_a_stop(self, start_query) -> None:
        """Fail the query after its next table commit, before Spark checkpoints the batch, then restart it."""
        original_commit = TableTransaction.commit

        def commit_and_fail(transaction: TableTransaction) -> None:
            original_commit(transaction)
            raise RuntimeError("stopped on purpose")

        with self._monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(TableTransaction, "commit", commit_and_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> StreamHarness:
    return StreamHarness(spark, tmp_path, monkeypatch)


def lines(file_name: str, *texts: str) -> list[tuple]:
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate(texts, start=1)
    ]


def test_word_counts_and_running_counters(feed):
    def start_query():
        return text.keep_word_counts(feed.stream("text_lines"), feed.output)

    feed.arrive(text_lines=lines("a", "Cat cat dog!", ""))
    start_query().awaitTermination()
    feed.arrive(text_lines=lines("b", "cat owl"))
    feed.run_with_a_stop(start_query)
    feed.arrive(text_lines=lines("c", " "))
    start_query().awaitTermination()
    assert_same_rows(
        feed.table("counts"), [("cat", 3, False), ("dog!", 1, True), ("owl", 1, False)]
    )
    assert_same_rows(feed.table("counters"), [(0, 1, 2), (1, 1, 4), (2, 1, 4)])


def test_appends_employees_exactly_once_and_quarantines_malformed_lines(feed):
    def start_query():
        departments_df = feed.fixed(
            "department_lines", lines("d", "d1,Workshop", "d1,Studio")
        )
        return ingest.keep_named_employees(
            feed.stream("employee_lines"), departments_df, feed.output
        )

    feed.arrive(employee_lines=lines("a", "1,,Ada,,F,,d1", "1,,Ada,,F,,d1"))
    start_query().awaitTermination()
    feed.arrive(employee_lines=lines("b", "short", "2,,Bo,,M,,d9"))
    feed.run_with_a_stop(start_query)
    expected = [
        ("a", 1, "1", "Ada", "F", "Studio"),
        ("a", 2, "1", "Ada", "F", "Studio"),
        ("b", 2, "2", "Bo", "M", "Not Found"),
    ]
    assert_same_rows(feed.table("employees"), expected)
    rejected_df = StoredTable(feed.spark, f"{feed.output}/employees").rejected(
        "employees"
    )
    assert_same_rows(rejected_df, [("b", 1, "short", "bad_shape")])


def test_deduplicates_ratings_regardless_of_age(feed):
    def start_query():
        return ingest.keep_distinct_ratings(feed.stream("rating_lines"), feed.output)

    feed.arrive(
        rating_lines=lines(
            "a",
            "userId,movieId,rating,timestamp",
            "u,1,4,5",
            "u,1,4.0,5",
            "u,1,4,1700000000",
        )
    )
    start_query().awaitTermination()
    feed.arrive(rating_lines=lines("b", "u,1,4.0,005", "u,01,4,5", "u,1,NaN,5"))
    feed.run_with_a_stop(start_query)
    feed.arrive(rating_lines=lines("c", "nothing good"))
    start_query().awaitTermination()
    assert_same_rows(
        feed.table("ratings").drop("month"),
        [("u", "1", 4.0, 5), ("u", "01", 4.0, 5), ("u", "1", 4.0, 1_700_000_000)],
    )


def test_top_rated_table_is_fully_overwritten(feed):
    def start_query():
        catalog_df = feed.fixed(
            "movies", [("1", "A", None), ("2", None, None), ("3", "C", None)]
        )
        return movies.keep_top_rated(
            feed.stream("ratings"), catalog_df, feed.output, k=2
        )

    feed.arrive(ratings=[("u", "3", 5.0, 9), ("u", "unlisted", 5.0, 9)])
    start_query().awaitTermination()
    assert_same_rows(
        feed.table("top_rated"), [(1, "3", "C", 1, 5.0), (2, "1", "A", 0, 0.0)]
    )
    feed.arrive(ratings=[("u", "3", 1.0, 1), ("u", "2", 4.0, 1), ("u", "1", 7.0, 1)])
    feed.run_with_a_stop(start_query)
    assert_same_rows(
        feed.table("top_rated"), [(1, "2", None, 1, 4.0), (2, "3", "C", 2, 3.0)]
    )


def test_single_rating_updates_one_total_and_can_promote_unchanged_movie(feed):
    def start_query():
        catalog_df = feed.fixed("movies", [(str(i), None, None) for i in range(9)])
        return movies.keep_top_rated(
            feed.stream("ratings"), catalog_df, feed.output, k=1
        )

    feed.arrive(ratings=[("u", str(i), (i + 1) / 2, 1) for i in range(9)])
    start_query().awaitTermination()
    feed.arrive(ratings=[("u", "8", 0.5, 1)])
    start_query().awaitTermination()
    assert_same_rows(
        StoredTable(feed.spark, f"{feed.output}/totals").last_update(), [("8", 2, 5.0)]
    )
    assert_same_rows(feed.table("top_rated"), [(1, "7", None, 1, 4.0)])


def test_new_rating_joins_only_history_with_matching_key(feed, monkeypatch):
    def start_query():
        return activity.keep_tag_rating_pairs(
            feed.stream("movie_tags"), feed.stream("ratings"), feed.output
        )

    users = [str(i) for i in range(50)]
    feed.arrive(
        movie_tags=[(user, "1", "x", 9) for user in users],
        ratings=[(user, "1", 4.0, 9) for user in users],
    )
    start_query().awaitTermination()

    row_counts = []
    original_join = activity.interval_join
    monkeypatch.setattr(
        activity,
        "interval_join",
        lambda *args: row_counts.extend(df.count() for df in args[:2])
        or original_join(*args),
    )
    feed.arrive(ratings=[("7", "1", 1.0, 10)])
    start_query().awaitTermination()
    assert row_counts == [2, 1]
    assert feed.table("pairs").count() == 51


def test_newer_rating_replaces_previous_and_stale_rating_is_ignored(feed):
    def start_query():
        return movies.keep_current_averages(feed.stream("ratings"), feed.output)

    feed.arrive(ratings=[("a", "1", 5.0, 10), ("b", "1", 3.0, 10), ("a", "2", 2.0, 10)])
    start_query().awaitTermination()
    feed.arrive(
        ratings=[
            ("a", "1", 1.0, 11),
            ("b", "1", 0.5, 9),
            ("c", "1", 2.0, 1),
            ("a", "2", 2.0, 10),
        ]
    )
    feed.run_with_a_stop(start_query)
    assert_same_rows(
        feed.table("averages").drop("rating_sum"), [("1", 3, 2.0), ("2", 1, 2.0)]
    )


def test_late_ratings_update_only_affected_week(feed):
    def start_query():
        return movies.keep_weekly_charts(feed.stream("ratings"), feed.output, k=1)

    monday = NEW_YEAR_2021 + 3 * SECONDS_PER_DAY
    feed.arrive(
        ratings=[
            ("a", "1", 5.0, monday - 1),
            ("a", "2", 3.0, monday - 1),
            ("a", "3", 1.0, monday),
        ]
    )
    start_query().awaitTermination()
    feed.arrive(ratings=[("b", "2", 4.0, monday - 7 * SECONDS_PER_DAY)])
    feed.run_with_a_stop(start_query)
    updated_row = (date(2020, 12, 28), 1, "2", 2, 3.5)
    assert_same_rows(
        feed.table("charts"), [updated_row, (date(2021, 1, 4), 1, "3", 1, 1.0)]
    )
    assert_same_rows(
        StoredTable(feed.spark, f"{feed.output}/charts").last_update(), [updated_row]
    )


def test_late_rating_merges_two_sessions(feed):
    def start_query():
        return activity.keep_rating_sessions(feed.stream("ratings"), feed.output)

    feed.arrive(
        ratings=[
            ("a", "1", 1.0, 0),
            ("a", "1", 2.0, 3600),
            ("a", "1", 5.0, 5401),
            ("b", "1", 4.0, 0),
        ]
    )
    start_query().awaitTermination()
    assert feed.table("sessions").count() == 4
    feed.arrive(ratings=[("a", "2", 3.0, 1800)])
    feed.run_with_a_stop(start_query)
    expected = [("a", 0, 3600, 3, 2.0), ("a", 5401, 5401, 1, 5.0), ("b", 0, 0, 1, 4.0)]
    assert_same_rows(feed.table("sessions").drop("rating_sum"), expected)


def test_joins_tags_and_ratings_regardless_of_arrival_order(feed):
    def start_query():
        return activity.keep_tag_rating_pairs(
            feed.stream("movie_tags"), feed.stream("ratings"), feed.output
        )

    early_ts = NEW_YEAR_2021 - 1
    late_ts = NEW_YEAR_2021 + 3599
    early_tag = ("a", "1", None, early_ts)
    late_tag = ("b", "1", "late", late_ts)
    feed.arrive(
        movie_tags=[early_tag, early_tag, (None, "1", "x", 0)],
        ratings=[("b", "1", 2.0, early_ts)],
    )
    start_query().awaitTermination()
    feed.arrive(
        movie_tags=[late_tag],
        ratings=[
            ("a", "1", 4.0, late_ts),
            ("a", "1", 5.0, late_ts + 1),
            ("b", "1", 1.0, late_ts),
        ],
    )
    feed.run_with_a_stop(start_query)
    expected = [(*early_tag, 4.0, late_ts)] * 2 + [
        (*late_tag, 2.0, early_ts),
        (*late_tag, 1.0, late_ts),
    ]
    assert_same_rows(feed.table("pairs"), expected)


def test_large_batch_and_history_are_each_scanned_once(spark, feed, tmp_path):
    users = [str(i) for i in range(4000)]
    tags = [(user, "1", "x", 9) for user in users[::2]]
    ratings = [(user, "1", 4.0, 9) for user in users]
    feed.arrive(movie_tags=tags, ratings=ratings)
    streams = feed.stream("movie_tags"), feed.stream("ratings")
    small_page_conf = settings(spark, {"parquet.page.row.count.limit": "100"})
    with small_page_conf, measured_traffic(
        spark, tmp_path, broadcast_limit=1000
    ) as metrics:
        activity.keep_tag_rating_pairs(*streams, feed.output).awaitTermination()
    assert_same_rows(feed.table("pairs"), [(*tag, 4.0, 9) for tag in tags])
    assert (
        metrics.n_scanned < len(tags) + len(ratings) + 1.2 * feed.table("seen").count()
    )


def test_join_preserves_duplicates_across_empty_and_invalid_batches(feed, either_scale):
    def run_query():
        streams = feed.stream("movie_tags"), feed.stream("ratings")
        activity.keep_tag_rating_pairs(*streams, feed.output).awaitTermination()

    tag = ("", "", None, -1)
    rating = ("", "", 0.5, 3599)
    invalid_tags = [(None, "", "x", 0), ("", None, "x", 0), ("", "", "x", None)]
    invalid_ratings = [
        (None, "", 1.0, 0),
        ("", None, 1.0, 0),
        ("", "", None, 0),
        ("", "", 1.0, None),
    ]
    for tags, ratings in [
        (invalid_tags, invalid_ratings),
        ([tag] * 2, []),
        ([], []),
        ([tag], [rating] * 2),
    ]:
        feed.arrive(movie_tags=tags, ratings=ratings)
        run_query()
    assert_same_rows(feed.table("pairs"), [(*tag, 0.5, 3599)] * 6)


def test_join_resumes_when_history_log_has_no_statistics(feed):
    def strip_stats_and_start_query():
        for path in Path(feed.output).glob("seen/log/*.json"):
            entry = json.loads(path.read_text())
            entry["notes"] = {"batch": entry["notes"]["batch"]}
            entry["layout"].pop("kinds", None)
            path.write_text(json.dumps(entry))
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        return activity.keep_tag_rating_pairs(
            feed.stream("movie_tags"), feed.stream("ratings"), feed.output
        )

    feed.arrive(movie_tags=[("a", "1", "x", 9)], ratings=[("a", "1", 4.0, 9)])
    strip_stats_and_start_query().awaitTermination()
    feed.arrive(ratings=[("a", "1", 1.0, 10)])
    feed.run_with_a_stop(strip_stats_and_start_query)
    assert_same_rows(
        feed.table("pairs"), [("a", "1", "x", 9, 4.0, 9), ("a", "1", "x", 9, 1.0, 10)]
    )


def test_rejects_table_ahead_of_checkpoint(spark, feed):
    with StoredTable(spark, f"{feed.output}/sessions").changing() as transaction:
        transaction.replace(spark.range(1))
        transaction.notes["batch"] = 5
    feed.arrive(ratings=[("a", "1", 1.0, 0)])
    with pytest.raises(StreamingQueryException, match="does not fit"):
        activity.keep_rating_sessions(
            feed.stream("ratings"), feed.output
        ).awaitTermination()


def test_query_with_trigger_interval_stays_active(feed):
    feed.arrive(text_lines=lines("a", "cat"))
    query = text.keep_word_counts(
        feed.stream("text_lines"), feed.output, interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_same_rows(feed.table("counts"), [("cat", 1, False)])
    finally:
        query.stop()
