"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

What lies there outlives any executor, so a job that loses one goes on from its last saved result.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from tallymill.errors import JobError
from tallymill.session import is_local_mode
from tallymill.sources.storage import TempFolder, Storage

CHECKPOINT_DIR = "spark.checkpoint.dir"

Saved = TypeVar("Saved")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise JobError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallymill-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation in plans that read them more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def save_and_measure(
    rows: DataFrame, save_fn: Callable[[DataFrame], Saved], **metrics: Column
) -> tuple[Saved, Row]:
    """Call ``save_fn`` on ``rows`` and return its result with the aggregate ``metrics`` observed during the write.

    This avoids a second pass. ``save_fn`` must not shuffle the rows, so that the metrics are collected in the
    job's final stage, where Spark counts each task once regardless of retries.
    """
    observation = Observation()
    result = save_fn(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return result, Row(**observation.get)


class IterationState:
    """Stores the state DataFrame of an iterative job, retaining only the latest iteration.

    State is written as Parquet because a checkpoint inherits the size estimate of its source plan, and
    in a loop of joins that estimate is squared on every iteration.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._label = label
        self._folder: TempFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the new state and read it back. This invalidates the previous iteration's DataFrame."""
        previous_dir, self._folder = self._folder, TempFolder(
            self._storage, get_checkpoint_dir(self._spark), self._label
        )
        rows.write.mode("append").parquet(self._folder.path)
        if previous_dir:
            previous_dir.discard()
        return self._spark.read.schema(rows.schema).parquet(self._folder.path)
