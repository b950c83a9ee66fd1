"""Invalid input handling: quarantine rejected rows alongside the output, or fail the job in strict mode."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
)

from tallymill.errors import BadInput
from tallymill.functions.fields import is_ambiguous_line, join_fields
from tallymill.session import default_settings
from tallymill.sources.formats import (
    BAD_LINE_ERROR_PREFIX,
    REJECT,
    RecordFormat,
    unpack_rejects,
)
from tallymill.sources.scratch import save_and_measure
from tallymill.sources.storage import SUCCESS_MARKER, TempFolder, Storage

logger = logging.getLogger(__name__)

# Readers skip names that start with an underscore, so rejects are never read as part of the output.
REJECTED = "_rejected"

_GOOD, _BAD, _AMBIGUOUS = range(3)
# One open writer per output partition lets tasks skip the sort before a partitioned write.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@contextmanager
def quarantining(
    spark: SparkSession, folder: str, strict: bool = False
) -> Iterator[Quarantine]:
    """Yield a ``Quarantine``, and move its rejects to ``<folder>/_rejected/<dataset>`` if the block succeeds."""
    storage = Storage(spark)
    with TempFolder(storage, storage.parent(folder), "_quarantine") as staging_dir:
        quarantine = Quarantine(spark, staging_dir.path, strict)
        try:
            yield quarantine
        except (PySparkException, Py4JJavaError) as error:
            if error_match := re.search(
                f"({BAD_LINE_ERROR_PREFIX} .*?)(?: SQLSTATE|$)",
                str(error),
                re.MULTILINE,
            ):
                raise BadInput(error_match[1]) from error
            raise
        for dataset in quarantine.counts:
            storage.make_folder(f"{folder}/{REJECTED}")
            storage.rename(
                f"{staging_dir.path}/{REJECTED}/{dataset}",
                f"{folder}/{REJECTED}/{dataset}",
            )


def read_rejected(spark: SparkSession, output: str, dataset: str) -> DataFrame | None:
    """Read the rows of ``dataset`` (e.g. 'ratings') quarantined under ``output``, or return None if there are none."""
    path = f"{output}/{REJECTED}/{dataset}"
    return spark.read.parquet(path) if Storage(spark).exists(path) else None


class Quarantine:
    """Stores the rejected rows of one run as Parquet and counts them.

    A large input is scanned only once: rejects stay in the same DataFrame as valid records (see
    ``parse``) until ``sift`` separates them on the first write.
    """

    def __init__(self, spark: SparkSession, staging_path: str, strict: bool):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = staging_path
        self._strict = strict
        self.counts: dict[str, int] = {}

    @property
    def counters(self) -> dict[str, int]:
        """The rejected row counts, keyed by job counter name."""
        return {f"rejected_{dataset}": count for dataset, count in self.counts.items()}

    def parse(self, lines_df: DataFrame, record_format: RecordFormat) -> DataFrame:
        """Parse lines with ``RecordFormat.parse``. In strict mode, the first invalid line read fails the job."""
        return record_format.parse(lines_df, self._strict)

    def screen(self, lines_df: DataFrame, record_format: RecordFormat) -> DataFrame:
        """Quarantine invalid lines in a separate pass and return the valid records. Suited to small lookup files."""
        self.set_aside(
            record_format.rejects(lines_df).drop("position"), record_format.name
        )
        return record_format.records(lines_df)

    def sift(
        self, parsed_df: DataFrame, dataset: str, into: str | None = None
    ) -> DataFrame:
        """Materialize ``parsed_df`` once, quarantine its rejects and return the valid rows.

        The valid rows are deleted along with the quarantine, unless ``into`` gives a new directory for them.
        """
        into = into or f"{self._folder}/good-{dataset}"
        reader = self._spark.read.schema(parsed_df.schema)
        status = when(isnull(REJECT), _GOOD).otherwise(_BAD)
        if rejects_path := self._write_apart(
            parsed_df.select("*", status.alias("lane")), "parquet", dataset, into
        ).get(_BAD):
            self.set_aside(unpack_rejects(reader.parquet(rejects_path)), dataset)
        return reader.parquet(into).drop(REJECT)

    def sift_lines(
        self, parsed_df: DataFrame, dataset: str, into: str, columns: Sequence[str]
    ) -> DataFrame | None:
        """Quarantine rejects and write the valid rows' ``columns`` as tab-separated lines to a new directory.

        This is the variant of ``sift`` for a job's last step. Rows that would not round-trip through the text
        format are excluded from the output and returned; the result is None if there are none.
        """
        status = (
            when(isnotnull(REJECT), _BAD)
            .when(is_ambiguous_line(columns), _AMBIGUOUS)
            .otherwise(_GOOD)
        )
        tagged_df = parsed_df.select(*columns, REJECT, status.alias("lane"))
        line = when(col("lane") == _GOOD, join_fields(columns)).otherwise(
            to_json(struct(*columns, REJECT))
        )
        excluded_dfs = {
            status: self._spark.read.text(path)
            .select(from_json("value", tagged_df.schema).alias("row"))
            .select("row.*")
            for status, path in self._write_apart(
                tagged_df.select(line, "lane"), "text", dataset, into
            ).items()
        }
        if _BAD in excluded_dfs:
            self.set_aside(unpack_rejects(excluded_dfs[_BAD]), dataset)
        return (
            excluded_dfs[_AMBIGUOUS].select(*columns)
            if _AMBIGUOUS in excluded_dfs
            else None
        )

    def set_aside(self, rejects_df: DataFrame, dataset: str) -> None:
        """Quarantine ``rejects_df`` for inspection, or in strict mode raise ``BadInput`` on its first row."""
        if self._strict:
            if first_reject := rejects_df.first():
                raise BadInput(
                    f"Strict mode does not accept this among the {dataset}: {first_reject.asDict()}"
                )
            return
        path = f"{self._folder}/{REJECTED}/{dataset}"
        _, metrics = save_and_measure(
            rejects_df, lambda df: df.write.parquet(path), n_rows=F.count("*")
        )
        if metrics.n_rows:
            self.counts[dataset] = metrics.n_rows
            logger.warning(
                "Set aside %d bad rows among the %s", metrics.n_rows, dataset
            )

    def _write_apart(
        self, df: DataFrame, file_format: str, dataset: str, into: str
    ) -> dict[int, str]:
        """Write ``df`` partitioned by ``lane`` and move the valid partition to ``into``.

        Returns the paths of the other non-empty partitions, keyed by partition value.
        """
        base_path = f"{self._folder}/sifted-{dataset}"
        with default_settings(df.sparkSession, _CONCURRENT_WRITERS_CONF):
            df.write.partitionBy("lane").save(base_path, file_format)
        partition_paths = {
            status: f"{base_path}/lane={status}" for status in (_GOOD, _BAD, _AMBIGUOUS)
        }
        self._storage.make_empty_file(f"{partition_paths[_GOOD]}/{SUCCESS_MARKER}")
        self._storage.rename(partition_paths.pop(_GOOD), into)
        return {
            status: path
            for status, path in partition_paths.items()
            if self._storage.exists(path)
        }
