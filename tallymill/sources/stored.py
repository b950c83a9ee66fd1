"""A Parquet table with atomic commits.

``<table>/data`` holds one data directory per commit, and ``<table>/log`` holds one small versioned file per
commit that lists the active directories. A commit takes effect when its log file is renamed into place, so an
interrupted run leaves the table unchanged.

Upserts are merge-on-read: only changed rows are written, and they supersede older rows with the same key. All
directories of a keyed table share the same bucketing, so neither reading the table nor joining an incoming
batch to it shuffles the stored rows.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallymill.errors import BadInput, ConcurrentWrite, OutputExists
from tallymill.session import get_shuffle_partitions
from tallymill.sources.buckets import read_buckets, write_buckets
from tallymill.sources.quarantine import REJECTED, Quarantine, quarantining
from tallymill.sources.scratch import save_and_measure
from tallymill.sources.storage import TempFolder, Storage

MAX_UPDATES = 8
REWRITE_SHARE = 0.5

_WRITTEN_BY = "_version"

# Takes the stored rows and their key column names. Must keep or drop all rows for a given key together.
KeyFilter = Callable[[DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and bucketing. With ``by_upsert``, rows in newer directories supersede older rows by key.

    Files within a bucket are sorted by the ``kinds`` columns and then by ``keys``.
    """

    schema: str
    keys: list[str]
    n_buckets: int
    by_upsert: bool
    kinds: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class CommitLogEntry:
    """A single commit. ``notes`` holds the job's commit metadata, and ``rejected`` holds its rejected record counts."""

    version: int
    change: str
    layout: TableLayout
    folders: list[str]
    notes: dict[str, Any]
    rejected: dict[str, int]


class StoredTable:
    """A versioned table at ``path``. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.storage = Storage(spark)
        self.path = self.storage.qualify(path)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        entry = self._required_entry()
        return self.read_folders(entry.layout, entry.folders)

    def last_update(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        entry = self._required_entry()
        return self.read_folders(entry.layout, entry.folders[-1:])

    @contextmanager
    def changing(self, strict: bool = False) -> Iterator[TableTransaction]:
        """Yield a transaction that commits if the block performs a write and exits without an error."""
        txn_dir = TempFolder(self.storage, self.data_path(), "change")
        try:
            with quarantining(self.spark, txn_dir.path, strict) as quarantine:
                txn = TableTransaction(self, txn_dir, quarantine)
                yield txn
        except BaseException:
            txn_dir.discard()
            raise
        txn.commit()

    def latest(self) -> CommitLogEntry | None:
        """Return the latest log entry, or None if there are no commits. Binary search avoids listing a long log."""
        upper_bound = 1
        while self.storage.exists(self.log_path(upper_bound)):
            upper_bound *= 2
        version = bisect(
            range(1, upper_bound),
            False,
            key=lambda v: not self.storage.exists(self.log_path(v)),
        )
        return self.entry(version) if version else None

    def history(self) -> list[CommitLogEntry]:
        """Return all log entries, oldest first."""
        latest_entry = self.latest()
        return (
            [*map(self.entry, range(1, latest_entry.version)), latest_entry]
            if latest_entry
            else []
        )

    def rejected(self, kind: str) -> DataFrame | None:
        """Read the quarantined records of the given ``kind`` across all commits, or return None if there are none."""
        txn_dirs = [entry.change for entry in self.history() if kind in entry.rejected]
        paths = [self.data_path(txn_dir, REJECTED, kind) for txn_dir in txn_dirs]
        return self.spark.read.parquet(*paths) if paths else None

    def unused_paths(self) -> list[str]:
        """List data paths the latest commit does not reference. They can be deleted while no job is using the table."""
        entry = self.latest()
        active_dirs = set(entry.folders) if entry else set()
        return [
            data_dir.path
            for txn_dir in self.storage.children(self.data_path())
            for data_dir in self.storage.children(txn_dir.path)
            if f"{txn_dir.name}/{data_dir.name}" not in active_dirs
        ]

    def read_folders(
        self,
        layout: TableLayout,
        data_dirs: Sequence[str],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Read the given data directories. For upsert tables, keep only each key's latest version among them."""
        if not layout.keys:
            return self.spark.read.schema(layout.schema).parquet(
                *map(self.data_path, data_dirs)
            )
        pattern = self.data_path("{" + ",".join(data_dirs) + "}")
        schema = StructType.fromDDL(layout.schema).add(_WRITTEN_BY, "integer")
        df = read_buckets(self.spark, pattern, schema, layout.keys, layout.n_buckets)
        if key_filter:
            df = key_filter(df, layout.keys)
        if layout.by_upsert and len(data_dirs) > 1:
            latest_version = F.max(_WRITTEN_BY).over(Window.partitionBy(*layout.keys))
            df = df.withColumn("_newest", latest_version).filter(
                col(_WRITTEN_BY) == col("_newest")
            )
        return df.drop(_WRITTEN_BY, "_newest")

    def data_path(self, *segments: str) -> str:
        """Build a path under the table's data directory."""
        return "/".join([self.path, "data", *segments])

    def log_path(self, version: int) -> str:
        """Return the path of the log file for ``version``."""
        return f"{self.path}/log/{version:012d}.json"

    def entry(self, version: int) -> CommitLogEntry:
        """Read the log entry for ``version``."""
        fields = self.storage.read_note(self.log_path(version))
        return CommitLogEntry(**fields | {"layout": TableLayout(**fields["layout"])})

    def _required_entry(self) -> CommitLogEntry:
        if entry := self.latest():
            return entry
        raise BadInput(f"There is no stored table at {self.path}")


class TableTransaction:
    """A single atomic write, such as ``replace`` or ``upsert``, with its rejected records and commit metadata."""

    def __init__(self, table: StoredTable, txn_dir: TempFolder, quarantine: Quarantine):
        self.quarantine = quarantine
        self.notes: dict[str, Any] = {}
        self._table = table
        self._folder = txn_dir
        self._before = table.latest()
        self.version = self._before.version + 1 if self._before else 1
        self._new_rows = f"{txn_dir.name}/rows"
        self._written: tuple[TableLayout, list[str]] | None = None

    @cached_property
    def stored(self) -> DataFrame | None:
        """The table snapshot before this transaction, or None if this transaction creates the table."""
        return (
            self._table.read_folders(self._before.layout, self._before.folders)
            if self._before
            else None
        )

    def stored_part(self, key_filter: KeyFilter) -> DataFrame | None:
        """Return ``stored`` for a subset of keys, filtering at scan time before superseded versions are removed."""
        prev_commit = self._before
        return (
            self._table.read_folders(
                prev_commit.layout, prev_commit.folders, key_filter
            )
            if prev_commit
            else None
        )

    @property
    def earlier_notes(self) -> dict[str, Any]:
        """The previous commit's metadata."""
        return self._before.notes if self._before else {}

    def replace(self, rows: DataFrame, keys: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows``. Later upserts must use the same ``keys``."""
        self._add(rows, self._layout_for(rows, keys, by_upsert=bool(keys)), kept=[])

    def append(
        self,
        rows: DataFrame,
        keys: Sequence[str] = (),
        kinds: Sequence[str] = (),
        **metrics: Column,
    ) -> None:
        """Append ``rows``, bucketed by the join keys ``keys`` if any are given.

        Within a bucket, rows are clustered by the ``kinds`` columns, so a scan that filters on them can skip
        Parquet pages. The ``metrics`` aggregates are computed during the write and recorded in ``notes``.
        """
        self._add(
            rows,
            *self._extend(self._layout_for(rows, keys, by_upsert=False, kinds=kinds)),
            **metrics,
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, replacing all stored rows with matching ``keys`` and inserting rows with new keys."""
        self._add(rows, *self._extend(self._layout_for(rows, keys, by_upsert=True)))

    def load(self, parsed_df: DataFrame, kind: str, append: bool = False) -> None:
        """Overwrite or append with the valid records in ``parsed_df``, quarantining rejects in the same write."""
        valid_df = self.quarantine.sift(
            parsed_df, kind, into=self._table.data_path(self._new_rows)
        )
        layout = self._layout_for(valid_df, keys=(), by_upsert=False)
        layout, retained_dirs = self._extend(layout) if append else (layout, [])
        self._written = layout, [*retained_dirs, self._new_rows]

    def swap_parts(self, rows: DataFrame, part: Column, kept: Collection[str]) -> None:
        """Retain the partitions listed in ``kept``, drop the rest, and add ``rows`` partitioned by ``part``.

        Each partition has its own directory, so retained rows are neither read nor rewritten. Partition values
        must be alphanumeric.
        """
        layout = self._layout_for(rows, keys=(), by_upsert=False)
        prev_commit = self._before
        if prev_commit and (
            _layout_signature(prev_commit.layout) != _layout_signature(layout)
            or not all("=" in name for name in prev_commit.folders)
        ):
            raise BadInput(
                f"The table at {self._table.path} was not written in parts like these"
            )
        rows.withColumn("part", part).write.mode("append").partitionBy("part").parquet(
            self._folder.path
        )
        new_dirs = [
            f"{self._folder.name}/{entry.name}"
            for entry in self._table.storage.children(self._folder.path)
        ]
        retained_dirs = (
            [name for name in prev_commit.folders if name.rpartition("=")[2] in kept]
            if prev_commit
            else []
        )
        self._written = layout, retained_dirs + new_dirs

    def commit(self) -> None:
        """Commit the transaction as the next log version, or discard it if no write was performed."""
        if self._written is None:
            self._folder.discard()
            return
        storage = self._table.storage
        staging_path = f"{self._folder.path}/entry.json"
        entry = CommitLogEntry(
            self.version,
            self._folder.name,
            *self._written,
            self.notes,
            self.quarantine.counts,
        )
        storage.write_note(staging_path, asdict(entry))
        storage.make_folder(storage.parent(self._table.log_path(self.version)))
        try:
            storage.rename(staging_path, self._table.log_path(self.version))
        except OutputExists as error:
            self._folder.discard()
            raise ConcurrentWrite(
                f"Another job changed {self._table.path} first"
            ) from error

    def _layout_for(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        by_upsert: bool,
        kinds: Sequence[str] = (),
    ) -> TableLayout:
        n_buckets = get_shuffle_partitions(self._table.spark)
        return TableLayout(
            rows.schema.toNullable().toDDL(),
            list(keys),
            n_buckets,
            by_upsert,
            list(kinds),
        )

    def _add(
        self, rows: DataFrame, layout: TableLayout, kept: list[str], **metrics: Column
    ) -> None:
        self._write(rows, layout, self._new_rows, self.version, **metrics)
        self._written = layout, [*kept, self._new_rows]

    def _extend(self, new_layout: TableLayout) -> tuple[TableLayout, list[str]]:
        """Return the layout for new rows and the directories to retain, compacting first if there are too many."""
        prev_commit = self._before
        if prev_commit is None:
            return new_layout, []
        if _layout_signature(prev_commit.layout) != _layout_signature(new_layout):
            raise BadInput(
                f"The table at {self._table.path} has other columns or keys than this job writes"
            )
        return (
            self._fold(new_layout)
            if len(prev_commit.folders) > MAX_UPDATES
            else (prev_commit.layout, prev_commit.folders)
        )

    def _fold(self, new_layout: TableLayout) -> tuple[TableLayout, list[str]]:
        """Compact the most recent data directories into one to keep reads fast.

        An older directory is rewritten only once the newer ones total ``REWRITE_SHARE`` of its size. A full
        compaction also adopts the session's bucket count, which lets the bucket count grow with the table.
        """
        table = self._table
        data_dirs = self._before.folders
        compacted_dir = f"{self._folder.name}/folded"
        sizes = [
            table.storage.size(table.data_path(data_dir)) for data_dir in data_dirs
        ]
        n_retained = 0
        while (
            n_retained < len(data_dirs) - 2
            and sum(sizes[n_retained + 1 :]) < REWRITE_SHARE * sizes[n_retained]
        ):
            n_retained += 1
        layout = self._before.layout if n_retained else new_layout
        self._write(
            table.read_folders(self._before.layout, data_dirs[n_retained:]),
            layout,
            compacted_dir,
            self._before.version,
        )
        return layout, [*data_dirs[:n_retained], compacted_dir]

    def _write(
        self,
        rows: DataFrame,
        layout: TableLayout,
        data_dir: str,
        version: int,
        **metrics: Column,
    ) -> None:
        def save(df: DataFrame) -> None:
            if layout.keys:
                write_buckets(
                    df,
                    self._table.data_path(data_dir),
                    layout.keys,
                    layout.n_buckets,
                    layout.kinds,
                )
            else:
                df.write.parquet(self._table.data_path(data_dir))

        if layout.keys:
            rows = rows.withColumn(_WRITTEN_BY, lit(version)).repartition(
                layout.n_buckets, *layout.keys
            )
        if metrics:
            self.notes |= save_and_measure(rows, save, **metrics)[1].asDict()
        else:
            save(rows)


def _layout_signature(layout: TableLayout) -> tuple[set[str], list[str], bool]:
    """Return the layout properties that must match across commits: columns, keys and upsert mode."""
    return (
        {column.simpleString() for column in StructType.fromDDL(layout.schema)},
        layout.keys,
        layout.by_upsert,
    )
