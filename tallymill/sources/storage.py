"""File system operations on any path Spark can read. These handle paths and small metadata files, not records."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from tallymill.errors import BadInput, JobError, OutputExists
from tallymill.functions.columns import ColumnNames, as_list

SUCCESS_MARKER = "_SUCCESS"

# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = re.compile(
    r"\w*\{path=([\w+.-]+:/.*); isDirectory=(?:true|false; length=(\d+);[^/]*); modification_time=(\d+);",
    re.DOTALL,
)


@dataclass(frozen=True)
class FileEntry:
    """A file or directory in a directory listing."""

    name: str
    path: str
    size: int
    modified_at: int
    is_folder: bool


class Storage:
    """Hadoop FileSystem wrapper that uses the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._systems: dict[tuple[str, str], Any] = {}

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system(path).exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system(path).getContentSummary(self._path(path)).getLength()

    def qualify(self, path: str) -> str:
        """Return ``path`` as an absolute path, including its file system scheme."""
        return self._system(path).makeQualified(self._path(path)).toString()

    def parent(self, path: str) -> str:
        """Return the parent directory of ``path``."""
        return self._path(self.qualify(path)).getParent().toString()

    def children(self, directory: str) -> list[FileEntry]:
        """List a directory's non-hidden entries, sorted by name. Return an empty list if it does not exist."""
        return (
            _filter_visible_entries(self._listing(directory))
            if self.exists(directory)
            else []
        )

    def walk(self, directory: str, hidden_too: bool = False) -> Iterator[FileEntry]:
        """Recursively yield the entries under a directory, excluding the file system's checksum files."""
        for entry in (
            self._listing(directory)
            if hidden_too
            else _filter_visible_entries(self._listing(directory))
        ):
            yield entry
            if entry.is_folder:
                yield from self.walk(entry.path, hidden_too)

    def input_files(self, paths: ColumnNames) -> list[FileEntry]:
        """Resolve files, directories and glob patterns to the files a scan would read, sorted by name.

        Directories are expanded recursively, skipping hidden files and hidden subdirectories.
        """
        files = set()
        for path in as_list(paths):
            matches = self._system(path).globStatus(self._path(path))
            if not matches:
                raise BadInput(f"Nothing to read at {path}")
            for match in self._entries(matches):
                files.update(self.walk(match.path) if match.is_folder else [match])
        return _filter_visible_entries(entry for entry in files if not entry.is_folder)

    def head(self, path: str, n_bytes: int) -> bytes:
        """Read the first ``n_bytes`` of a file, decompressing it if its extension matches a codec."""
        stream = self._system(path).open(self._path(path))
        try:
            if codec := self._codecs.getCodec(self._path(path)):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._system(path).mkdirs(self._path(path))

    def make_empty_file(self, path: str) -> None:
        """Create an empty file and any missing parent directories."""
        self._system(path).create(self._path(path), False).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise OutputExists(f"{target} already exists")
        if not self._system(source).rename(self._path(source), self._path(target)):
            raise JobError(f"Could not rename {source} to {target}")

    def write_note(self, path: str, content: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        stream = self._system(path).create(self._path(path), False)
        try:
            stream.write(json.dumps(content, indent=1, sort_keys=True).encode())
        finally:
            stream.close()

    def read_note(self, path: str) -> Any:
        """Read a small JSON file."""
        stream = self._system(path).open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def can_link_blocks(self, path: str) -> bool:
        """Return whether the file system can concatenate files without copying them, as HDFS can."""
        return self._system(path).hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def link_blocks(self, target: str, source_paths: list[str]) -> None:
        """Concatenate ``source_paths`` onto the end of ``target`` by moving their blocks."""
        hadoop_paths = self._gateway.new_array(self._path, len(source_paths))
        for i, path in enumerate(source_paths):
            hadoop_paths[i] = self._path(path)
        self._system(target).concat(self._path(target), hadoop_paths)

    @cached_property
    def _codecs(self):
        return getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)

    def _listing(self, directory: str) -> list[FileEntry]:
        return self._entries(self._system(directory).listStatus(self._path(directory)))

    def _entries(self, statuses) -> list[FileEntry]:
        """Fetch all statuses as one string to limit Py4J calls, using per-field getters for any that fail to parse."""
        status_strings = filter(
            None, self._as_sequence(statuses).mkString("\0").split("\0")
        )
        return [
            _parse_file_status(text) or _entry(statuses[i])
            for i, text in enumerate(status_strings)
        ]

    @cached_property
    def _as_sequence(self):
        return getattr(self.spark._jvm, "scala.Predef").genericWrapArray

    def _system(self, path: str):
        scheme_and_host = urlsplit(path)[:2]
        if scheme_and_host not in self._systems:
            self._systems[scheme_and_host] = self._path(path).getFileSystem(
                self._settings
            )
        return self._systems[scheme_and_host]


class TempFolder:
    """A uniquely named temporary directory. This is the only kind of path the library ever deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, storage: Storage, parent: str, prefix: str):
        self._storage = storage
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        storage.make_folder(self.path)

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._storage._system(self.path).delete(self._storage._path(self.path), True)


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it as a literal path."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def require_unique_file_names(files: list[FileEntry]) -> None:
    """Raise if the sorted result of ``input_files`` has duplicate names, for jobs that identify files by name."""
    for file, next_file in pairwise(files):
        if file.name == next_file.name:
            raise BadInput(
                f"{file.path} and {next_file.path} have one name; give each file its own"
            )


def _parse_file_status(text: str) -> FileEntry | None:
    if not (match := _FILE_STATUS_PATTERN.match(text)):
        return None
    path, size, modified_at = match.groups()
    return FileEntry(
        path.rpartition("/")[2],
        path,
        int(size or 0),
        int(modified_at),
        is_folder=size is None,
    )


def _entry(status) -> FileEntry:
    path = status.getPath().toString()
    name = path.rpartition("/")[2]
    is_dir = status.isDirectory()
    return FileEntry(
        name,
        path,
        0 if is_dir else status.getLen(),
        status.getModificationTime(),
        is_dir,
    )


def _filter_visible_entries(entries) -> list[FileEntry]:
    visible_entries = [entry for entry in entries if not _is_hidden(entry.name)]
    return sorted(visible_entries, key=lambda entry: (entry.name, entry.path))


def _is_hidden(name: str) -> bool:
    """Match names Spark's readers skip: dot files, ``_`` prefixes (except partitions) and in-progress copies."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
