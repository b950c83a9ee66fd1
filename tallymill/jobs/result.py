"""The result type returned by jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's output as a typed, lazily evaluated DataFrame (``rows``) and its run metrics (``counters``)."""

    rows: DataFrame
    counters: dict[str, int] = field(default_factory=dict)
