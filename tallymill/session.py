"""Spark session setup and helpers for the configuration that operators use to size their work.

Results do not depend on ``build_session``: everything also runs in an externally created session, regardless
of its time zone or ANSI mode.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_HOT_ROWS = "spark.tallymill.minHotRows"
ROWS_PER_TASK = "spark.tallymill.rowsPerTask"
TILE_SIZE = "spark.tallymill.tileSize"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same plans; the default of 100 cached classes forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def build_session(
    app_name: str = "tallymill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. SQL settings from ``spark-submit`` or ``settings`` override the project defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_conf_defaults(spark, _SQL_DEFAULTS)
    if is_local_mode(spark):
        _apply_conf_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set."""
    applied_keys = _apply_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Estimate the tasks needed to sort or aggregate ``n_rows`` narrow rows in memory, at least one per core."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK, "1000000"))
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


@contextmanager
def shuffles_sized_for(spark: SparkSession, n_rows: float) -> Iterator[None]:
    """Ensure that shuffles executed within the block have enough partitions for ``n_rows``.

    Spark sizes tasks by compressed input bytes, which underestimates the work when they go on to expand rows.
    """
    key = "spark.sql.shuffle.partitions"
    n_tasks = estimate_task_count(spark, n_rows)
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(max(n_tasks, get_shuffle_partitions(spark))))
    # AQE never coalesces to fewer partitions than cores, so the minimum only needs setting when it is higher.
    coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(n_tasks)
    }
    try:
        with default_settings(
            spark,
            coalesce_conf if n_tasks > spark.sparkContext.defaultParallelism else {},
        ):
            yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, which is negative if broadcast joins are disabled."""
    return _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return _parse_byte_size(spark.conf.get("spark.sql.files.maxPartitionBytes"))


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE automatically splits skewed join partitions based on shuffle statistics."""
    return all(
        spark.conf.get(f"spark.sql.adaptive.{name}") == "true"
        for name in ("enabled", "skewJoin.enabled")
    )


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count of a hot key. Smaller groups are never split, whatever their share of the data."""
    return int(spark.conf.get(MIN_HOT_ROWS, "10000"))


def get_tile_size(spark: SparkSession) -> int:
    """Return the tile size used to split a large group for pairwise matching."""
    return int(spark.conf.get(TILE_SIZE, "512"))


def _apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * _BYTE_UNITS[unit]
