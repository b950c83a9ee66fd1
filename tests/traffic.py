"""Helpers to collect scan and shuffle metrics from the Spark event log and generate ratings for shuffle tests."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from tests.fixtures import settings
from tests.made_up import write_tables

N_USERS, N_MOVIES, N_RATINGS = 2000, 60, 24_000


@dataclass
class ShuffleMetrics:
    """Total shuffle rows and bytes written, and the maximum shuffle rows written by any task that read a shuffle.

    ``n_scanned`` counts the input rows read from files.
    """

    n_rows: int = 0
    n_bytes: int = 0
    most_passed_on: int = 0
    n_scanned: int = 0


@contextmanager
def measured_traffic(
    spark: SparkSession, folder: Path, broadcast_limit: int = -1
) -> Iterator[ShuffleMetrics]:
    """Yield scan and shuffle metrics for a block, populated on exit. Auto-broadcast joins are disabled by default."""
    metrics = ShuffleMetrics()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    (folder := folder / "events").mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "traffic",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_limit)}
        ):
            yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "traffic").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            write_metrics = task_metrics["Shuffle Write Metrics"]
            metrics.n_rows += write_metrics["Shuffle Records Written"]
            metrics.n_bytes += write_metrics["Shuffle Bytes Written"]
            metrics.n_scanned += task_metrics["Input Metrics"]["Records Read"]
            if task_metrics["Shuffle Read Metrics"]["Total Records Read"]:
                metrics.most_passed_on = max(
                    metrics.most_passed_on, write_metrics["Shuffle Records Written"]
                )


def write_random_likes(folder: Path) -> str:
    """Write test tables in which every user rates twelve random movies 4.0 or higher."""
    rng = random.Random(3)
    ratings = [
        (f"u{user}", f"m{movie}", rng.choice([4.0, 4.5, 5.0]), rng.randrange(1000))
        for user in range(N_USERS)
        for movie in rng.sample(range(N_MOVIES), N_RATINGS // N_USERS)
    ]
    rng.shuffle(ratings)
    return write_tables(folder, ratings=ratings)
