"""Tests for k-d tree sharding: size balance, bounding boxes, group co-location and slot assignment."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tallymill.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows

ROW_SCHEMA = "doc_id long, size long, source string, year double, digest string"


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_skewed_source_and_group_but_colocates_small_groups(spark):
    rng = random.Random(0)
    sources = ["hot"] * 9 + [None, *"abcdefgh"]
    rows = [
        (n, rng.randint(10, 300), rng.choice(sources), n % 7.0, f"t{n}")
        for n in range(3000)
    ]
    rows += [
        (3000 + n, size, "elsewhere", None, digest)
        for n, (_, size, _, _, digest) in enumerate(rows[:500])
    ]
    rows += [(4000 + n, 150, "hot", 1.0, "copied") for n in range(1800)]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    sharded = assign_shards(
        df, "size", ["source", "year", "size"], "digest", n_shards=7
    ).collect()

    assert_same_rows([tuple(row)[:-2] for row in sharded], rows)
    assert_contiguous_slots(sharded)
    shard_sizes = Counter()
    shards_by_digest = defaultdict(set)
    for row in sharded:
        shard_sizes[row.shard] += row.size
        shards_by_digest[row.digest].add(row.shard)
    assert sorted(shard_sizes) == list(range(7))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 2 * 600
    assert [
        digest for digest, shards in shards_by_digest.items() if len(shards) > 1
    ] == ["copied"]

    resharded = assign_shards(
        df.repartition(5), "size", ["source", "year", "size"], "digest", n_shards=7
    )
    assert_same_rows(resharded, map(tuple, sharded))


def test_shards_stay_balanced_with_heavily_duplicated_row(spark):
    rows = [(n, 100, "web", n % 5.0, f"t{n}") for n in range(400)] + [
        (None, 100, "web", 1.0, "copied")
    ] * 200
    df = spark.createDataFrame(rows, ROW_SCHEMA).selectExpr("*", "map('a', 1) AS count")
    sharded = (
        assign_shards(df, "size", ["source", "year"], "digest", n_shards=4)
        .drop("count")
        .collect()
    )

    assert_same_rows([tuple(row)[:-2] for row in sharded], rows)
    assert_contiguous_slots(sharded)
    assert Counter(row.shard for row in sharded) == dict.fromkeys(range(4), 150)


def test_splits_at_weighted_median_of_widest_dimension(spark):
    points = [
        (1, 1, 30),
        (1, 900, 10),
        (2, 950, 20),
        (800, 2, 15),
        (850, 3, 15),
        (900, 1000, 30),
    ]
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)],
        "doc_id long, x int, y int, w int",
    )
    sharded = assign_shards(df, "w", ["x", "y"], "doc_id", target_bytes=30)
    assert_same_rows(sharded.select("doc_id", "shard"), enumerate([0, 1, 1, 2, 2, 3]))
    assert "NestedLoop" not in sharded._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows_are_all_assigned_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (None, None, None, None, None),
        (1, 0, "", math.nan, ""),
        (2, 10**12, "a", math.inf, "big"),
    ]
    rows += [(3, 5, "a", -4.0, "twice")] * 2 + [
        (n, 5, "b", 0.0, f"t{n}") for n in range(4, 30)
    ]
    df = spark.createDataFrame(rows, ROW_SCHEMA).selectExpr(
        "*", "'x' AS slot", "'x' AS row", "'x' AS position"
    )
    sharded = assign_shards(df, "size", ["source", "year"], "digest", n_shards=3)
    assert sharded.columns == [*df.drop("slot").columns, "shard", "slot"]
    assert_same_rows(sharded.drop("shard", "slot", "row", "position"), rows)

    write_shards(sharded, str(tmp_path / "shards"))
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            n
            for path in sorted(shard_dir.glob("*.parquet"))
            for n in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
