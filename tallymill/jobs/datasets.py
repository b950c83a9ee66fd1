"""Dataset jobs: export stored tables to a directory of files, and sync a directory into a stored table."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, sha2

from tallymill.functions.columns import with_tiebreaker
from tallymill.functions.fields import join_fields, quote_if_needed
from tallymill.jobs.result import JobResult
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.joins import Dimension, join_dimension
from tallymill.operators.ratings import get_latest_ratings, valid_ratings
from tallymill.sources.formats import RATINGS, REJECT
from tallymill.sources.positions import compute_content_digests
from tallymill.sources.publish import publishing
from tallymill.sources.scratch import materialize
from tallymill.sources.sinks import write_single_file
from tallymill.sources.storage import SUCCESS_MARKER, Storage, escape_glob
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import read_table
from tallymill.sources.text import scan_lines

# Output files of a published dataset, each mapping its source columns to CSV header names.
_FILES = {
    "ratings.csv": {
        "user_id": "userId",
        "movie_id": "movieId",
        "rating": "rating",
        "rated_at": "timestamp",
    },
    "tags.csv": {
        "user_id": "userId",
        "movie_id": "movieId",
        "tag_text": "tag",
        "tagged_at": "timestamp",
    },
    "movies.csv": {"movie_id": "movieId", "title": "title", "genres": "genres"},
    "links.csv": {
        "movie_id": "movieId",
        "archive_id": "archiveId",
        "index_id": "indexId",
    },
}
_OUTCOMES = pa.schema({"path": pa.string(), "outcome": pa.string()})


def publish_rating_dataset(
    spark: SparkSession, data_dir: str, output: str, min_movies: int = 20
) -> JobResult:
    """Publish the stored ratings, tags, movies and links as four sorted, mutually consistent CSV files.

    Only users with a current rating for at least ``min_movies`` catalog movies are included. The files contain
    those ratings, the users' tags on catalog movies (excluding rows with nulls), and the referenced movies and links.
    """
    with publishing(spark, output) as staging_dir:
        movies, links = read_table(spark, data_dir, "movies"), read_table(
            spark, data_dir, "movie_links"
        )
        catalog_ids = Dimension.of(movies.select("movie_id"))
        ratings = get_latest_ratings(
            valid_ratings(read_table(spark, data_dir, "ratings"))
        ).drop("n_versions")
        ratings = materialize(
            join_dimension(ratings, catalog_ids, "movie_id", "left_semi")
        )
        active_users = count_by_key(ratings, "user_id", "n_movies").filter(
            col("n_movies") >= min_movies
        )
        active_user_ids = Dimension.of(active_users.select("user_id"))
        ratings = materialize(
            join_dimension(ratings, active_user_ids, "user_id", "left_semi")
        )
        tags = join_dimension(
            read_table(spark, data_dir, "movie_tags").dropna(),
            catalog_ids,
            "movie_id",
            "left_semi",
        )
        tags = materialize(
            join_dimension(tags, active_user_ids, "user_id", "left_semi")
        )
        referenced_ids = Dimension.of(
            ratings.select("movie_id").union(tags.select("movie_id")).distinct()
        )
        movies, links = (
            join_dimension(df, referenced_ids, "movie_id", "left_semi")
            for df in (movies, links)
        )

        for (file_name, header), df in zip(
            _FILES.items(), (ratings, tags, movies, links)
        ):
            write_single_file(_csv_lines(df, header), staging_dir, file_name)
        Storage(spark).make_empty_file(f"{staging_dir}/{SUCCESS_MARKER}")
    return JobResult(scan_lines(spark, output))


def sync_rating_folder(
    spark: SparkSession, folder: str, table: str, strict: bool = False
) -> JobResult:
    """Sync a stored table with a directory of rating files that may be added, overwritten or deleted.

    Files are identified by relative path and compared by content digest. Only rows from changed files are
    written or deleted, in one atomic commit. The result reports each ``path`` as 'added', 'replaced',
    'removed' or 'unchanged'.
    """
    target = StoredTable(spark, table)
    with target.changing(strict) as txn:
        root = target.storage.qualify(folder).rstrip("/")
        digests = compute_content_digests(
            spark, target.storage.input_files(escape_glob(root))
        )
        current = {
            path.removeprefix(f"{root}/"): digest for path, digest in digests.items()
        }
        previous = txn.earlier_notes.get("mirrored", {})
        statuses = {
            path: _change_status(previous.get(path), current.get(path))
            for path in sorted(previous | current)
        }

        if current != previous or txn.version == 1:
            changed_paths = [
                escape_glob(f"{root}/{path}")
                for path in current
                if statuses[path] != "unchanged"
            ]
            parsed_df = txn.quarantine.parse(
                scan_lines(spark, changed_paths, root=root), RATINGS
            )
            parsed_df = parsed_df.select(
                col("file_name").alias("path"), *RATINGS.columns, REJECT
            )
            unchanged = {
                hashlib.sha256(path.encode()).hexdigest()
                for path in current
                if statuses[path] == "unchanged"
            }
            txn.swap_parts(
                txn.quarantine.sift(parsed_df, RATINGS.name),
                sha2("path", 256),
                unchanged,
            )
            txn.notes["mirrored"] = current
    counters = {
        f"files_{status}": n for status, n in Counter(statuses.values()).items()
    }
    report_df = spark.createDataFrame(
        pa.table([list(statuses), list(statuses.values())], schema=_OUTCOMES)
    )
    return JobResult(report_df, counters | txn.quarantine.counters)


def _csv_lines(rows: DataFrame, header: dict[str, str]) -> DataFrame:
    """Return CSV lines: the header, then the records sorted by their original column values from left to right."""
    header_df = rows.sparkSession.range(1, numPartitions=1).select(
        lit(",".join(header.values())).alias("header")
    )
    combined_df = rows.select(*header).unionByName(header_df, allowMissingColumns=True)
    combined_df = combined_df.orderBy(with_tiebreaker([isnull("header"), *header]))
    return combined_df.select(
        coalesce("header", join_fields(list(map(quote_if_needed, header)), ",")).alias(
            "line"
        )
    )


def _change_status(previous_digest: str | None, current_digest: str | None) -> str:
    if previous_digest is None:
        return "added"
    if current_digest is None:
        return "removed"
    return "unchanged" if previous_digest == current_digest else "replaced"
