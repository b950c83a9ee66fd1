"""Partition a corpus into shards of nearly equal byte size using a k-d tree over its metadata.

Each node covers a range of shards and is split along its widest dimension at the weighted median, or at the
proportional quantile for an odd number of shards. Each shard is therefore a bounding box in metadata space, so
readers that filter on, say, language or text length can skip most shards.

Medians are exact and need no sort: a few histogram passes over a narrow table refine them for all nodes of a
level at once. Only one row per node is ever collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    log1p,
    pmod,
    shiftleft,
    shiftrightunsigned,
    signum,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tallymill.llm.frames import Workspace, materialize
from tallymill.operators.skew import replicate_rows
from tallymill.session import get_min_hot_rows, get_shuffle_partitions

# A position on the split axis packs the coordinate into the high bits and a tie-breaking hash into the low bits.
_COORDINATE_BITS, _TIE_BITS = 20, 42
_N_BINS = 4096
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class _MedianSplit:
    """State and result of a node's median search. Rows above ``high`` move from ``shard`` to ``upper_shard``.

    The median lies between positions ``low`` and ``high``; ``wanted`` bytes of that range go to the lower side.
    """

    shard: int
    upper_shard: int
    dimension: int
    origin: float
    extent: float
    wanted: int
    low: int = 0
    high: int = (1 << _COORDINATE_BITS + _TIE_BITS) - 1


def assign_shards(
    df: DataFrame,
    size_col: str,
    dimensions: Sequence[str],
    group_col: str,
    n_shards: int | None = None,
    target_bytes: int = 1 << 30,
    max_group_share: float = 0.1,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Slots number a shard's rows consecutively in pseudorandom order.

    ``n_shards`` defaults to enough shards for ``target_bytes`` each. Numeric ``dimensions`` are log-scaled and
    all others are categorical. Rows that share a frequent value can be split across shards like any range.
    Rows with the same ``group_col`` are co-located unless their total size exceeds ``max_group_share`` of a
    shard. The result does not depend on input partitioning. ``df`` is read more than once.

    Null sizes and numbers count as 0, and a null category, group or id is treated as a distinct value. Duplicate
    rows each get a slot and, like any group, are split up if too large. A single row is never split, so a very
    large row or too few rows can leave other shards small or empty. Existing ``shard`` and ``slot`` columns are
    replaced, and empty input gives empty output.
    """
    spark = df.sparkSession
    annotated = df.select(
        struct("*").alias("row"),
        coalesce(col(size_col).cast("long"), lit(0)).alias("size"),
        array(*[_coordinate(df, name) for name in dimensions]).alias("point"),
        xxhash64(group_col).alias("group"),
        xxhash64(id_col, group_col).alias("own"),
    )
    with Workspace(spark, "shards") as workspace:
        points = workspace.save(annotated.drop("row"))
        total_bytes = points.agg(F.sum("size")).first()[0] or 0
        n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))
        max_bytes = max_group_share * total_bytes / n_shards
        if not (
            hot_hashes := materialize(
                _find_hot_hashes(points, max_bytes), "shard-repeats"
            )
        ).isEmpty():
            annotated = _salt_hot_hashes(annotated, hot_hashes)
            points = workspace.save(annotated.drop("row"))
        groups = materialize(
            _summarize_groups(points, len(dimensions), max_bytes), "shard-groups"
        )
        points, assigned = workspace.save(
            _assign_to_root(points, groups)
        ), _assign_to_root(annotated, groups)

        shard_counts, scale = {0: n_shards}, None
        while boxes := _compute_bounding_boxes(points, shard_counts, len(dimensions)):
            scale = scale or [extent or 1.0 for extent in boxes[0].extents]
            splits = _find_medians(
                points,
                [_plan_split(box, shard_counts[box.shard], scale) for box in boxes],
            )
            for split in splits:
                n_lower = split.upper_shard - split.shard
                shard_counts |= {
                    split.shard: n_lower,
                    split.upper_shard: shard_counts[split.shard] - n_lower,
                }
            points, assigned = workspace.save(
                _apply_splits(points, splits)
            ), _apply_splits(assigned, splits)

        n_slices = math.ceil(
            _SLICES_PER_TASK * get_shuffle_partitions(spark) / n_shards
        )
        numbered = _with_slots(assigned, points, n_slices)
    input_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(*input_cols, col("shard").cast("int"), "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _coordinate(df: DataFrame, name: str) -> Column:
    if not isinstance(df.schema[name].dataType, NumericType):
        return F.hash(name).cast("double")
    value = col(name).cast("double")
    return when(F.abs(value) < math.inf, signum(value) * log1p(F.abs(value))).otherwise(
        0.0
    )


def _find_hot_hashes(points: DataFrame, max_bytes: float) -> DataFrame:
    """Return duplicated row hashes (``own``) with too many bytes for one shard or too many rows for one task."""
    n_rows = col("n_rows")
    totals = points.groupBy("own").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    is_hot = (col("size") > max_bytes) | (
        n_rows >= get_min_hot_rows(points.sparkSession)
    )
    return totals.filter((n_rows > 1) & is_hot).select("own")


def _salt_hot_hashes(annotated: DataFrame, hot_hashes: DataFrame) -> DataFrame:
    """Salt ``hot_hashes`` so each row gets its own. Exact duplicates are counted, then replicated with a copy index."""
    row_counts = (
        annotated.join(hot_hashes, "own", "left_semi")
        .groupBy(*annotated.columns)
        .count()
    )
    salted_hash = xxhash64("own", col("row").cast("string"), "copy")
    salted = (
        replicate_rows(row_counts, col("count"), "copy")
        .withColumn("own", salted_hash)
        .drop("count", "copy")
    )
    return annotated.join(hot_hashes, "own", "left_anti").unionByName(salted)


def _summarize_groups(
    points: DataFrame, n_dimensions: int, max_bytes: float
) -> DataFrame:
    """Return each multi-row group's minimum ``corner``, used as the point for all its rows unless it ``is_heavy``."""
    corner = array(*[F.min(col("point")[dim]) for dim in range(n_dimensions)]).alias(
        "corner"
    )
    groups = points.groupBy("group").agg(
        corner, (F.sum("size") > max_bytes).alias("is_heavy"), count("*").alias("n")
    )
    return groups.filter(col("n") > 1).drop("n")


def _assign_to_root(points: DataFrame, groups: DataFrame) -> DataFrame:
    columns = {
        "point": when(~col("is_heavy"), col("corner")).otherwise(col("point")),
        "tie": when(col("is_heavy"), col("own")).otherwise(col("group")),
        # A literal 0 would turn the hash join with the root split into a nested loop join.
        "shard": pmod("own", lit(1)),
    }
    return (
        points.join(groups, "group", "left").withColumns(columns).drop(*groups.columns)
    )


def _compute_bounding_boxes(
    points: DataFrame, shard_counts: dict[int, int], n_dimensions: int
) -> list[Row]:
    """Return the ``size``, ``origins`` and ``extents`` of every node with a positive size and more than one shard."""
    if max(shard_counts.values()) == 1:
        return []
    axes = [col("point")[dim] for dim in range(n_dimensions)]
    boxes = points.groupBy("shard").agg(
        F.sum("size").alias("size"),
        array(*map(F.min, axes)).alias("origins"),
        array(*[F.max(axis) - F.min(axis) for axis in axes]).alias("extents"),
    )
    return [
        box for box in boxes.collect() if box.size > 0 and shard_counts[box.shard] > 1
    ]


def _plan_split(box: Row, n_shards: int, scale: list[float]) -> _MedianSplit:
    """Plan a split along the widest dimension relative to the whole table's extent. Ties go to the first one."""
    split_dim = max(range(len(scale)), key=lambda dim: box.extents[dim] / scale[dim])
    lower_bytes = box.size * (n_shards // 2) // n_shards
    return _MedianSplit(
        box.shard,
        box.shard + n_shards // 2,
        split_dim,
        box.origins[split_dim],
        box.extents[split_dim] or 1.0,
        lower_bytes,
    )


def _find_medians(points: DataFrame, splits: list[_MedianSplit]) -> list[_MedianSplit]:
    """Narrow each split's range to the histogram bin containing the weighted median until one position remains.

    That position goes to whichever side leaves the split closer to its target size.
    """
    resolved = []
    pending = {split.shard: split for split in splits}
    while pending:
        in_range = _with_split_position(points, list(pending.values()), "inner").filter(
            "position BETWEEN low AND high"
        )
        bins = in_range.groupBy(
            "shard",
            "wanted",
            expr(f"(position - low) div ((high - low) div {_N_BINS} + 1)"),
        )
        bins = bins.agg(
            F.sum("size").alias("size"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
        preceding_bytes = F.sum("size").over(
            Window.partitionBy("shard").orderBy("low")
        ) - col("size")
        bins = bins.select(
            "shard",
            "size",
            "low",
            "high",
            (col("wanted") - preceding_bytes).alias("wanted"),
        )
        for shard, size, low, high, remaining_bytes in bins.filter(
            "0 <= wanted AND wanted < size"
        ).collect():
            pending[shard] = replace(
                pending[shard], low=low, high=high, wanted=remaining_bytes
            )
            if low == high:
                resolved.append(
                    replace(
                        pending.pop(shard),
                        high=high if 2 * remaining_bytes >= size else high - 1,
                    )
                )
    return resolved


def _with_split_position(
    points: DataFrame, splits: list[_MedianSplit], how: str
) -> DataFrame:
    """Join each point to its node's split and add its ``position`` on the split axis."""
    splits_df = points.sparkSession.createDataFrame(
        pa.Table.from_pylist([asdict(split) for split in splits])
    )
    normalized = (get("point", col("dimension").cast("int")) - col("origin")) / col(
        "extent"
    )
    quantized = floor(normalized * ((1 << _COORDINATE_BITS) - 1))
    position = shiftleft(quantized, _TIE_BITS) + shiftrightunsigned(
        "tie", 64 - _TIE_BITS
    )
    return points.join(broadcast(splits_df), "shard", how).withColumn(
        "position", position
    )


def _apply_splits(points: DataFrame, splits: list[_MedianSplit]) -> DataFrame:
    shard = when(col("position") > col("high"), col("upper_shard")).otherwise(
        col("shard")
    )
    return (
        _with_split_position(points, splits, "left")
        .withColumn("shard", shard)
        .select(*points.columns)
    )


def _with_slots(assigned: DataFrame, points: DataFrame, n_slices: int) -> DataFrame:
    """Add ``slot`` by numbering the rows of each shard slice, with offsets computed on the narrow ``points`` table."""
    slice_id = pmod("own", lit(n_slices)).alias("slice")
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - col(
        "count"
    )
    offsets = (
        points.groupBy("shard", slice_id)
        .count()
        .select("shard", "slice", offset.alias("offset"))
    )
    sliced = assigned.select("*", slice_id).join(
        broadcast(materialize(offsets, "shard-offsets")), ["shard", "slice"]
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("own")
    )
    return sliced.withColumn("slot", col("offset") + row_number - 1)
