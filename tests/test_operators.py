"""Test operators on small datasets against hand-computed results and plain Python implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit

from tallymill.operators import (
    aggregates,
    joins,
    ordering,
    records,
    stripes,
    temporal,
    text,
    windows,
)
from tallymill.operators.components import connected_components
from tallymill.operators.cooccurrence import frequent_pairs
from tallymill.operators.ratings import top_rated
from tallymill.operators.similar_sets import find_similar_sets
from tallymill.sources.sinks import sink_key_value
from tests.compare import assert_same_rows, collect_rows
from tests.fixtures import settings


def test_word_count_with_counters(spark, tmp_path):
    lines = spark.createDataFrame(
        [("dog dog cat cat owl cat",), ("'hello' 'world plain",)], "line string"
    )
    counts, totals = text.word_count_with_counters(lines, "line")
    sink_key_value(counts, str(tmp_path / "sorted"), counts.columns, order_by=["cnt"])
    assert ordering.sort_by_count(counts, "cnt", "word").collect()[-1] == (3, "cat")
    assert dict(counts.collect()) == {
        "cat": 3,
        "dog": 2,
        "owl": 1,
        "'hello'": 1,
        "'world": 1,
        "plain": 1,
    }
    assert totals.asDict() == {"with_special": 2, "without_special": 7}


def test_word_count_per_row(spark):
    lines = spark.createDataFrame(
        [(1, "b A a b c b"), (1, "a"), (2, " "), (3, None)], "id int, line string"
    )
    expected = [(1, "a", 2), (1, "b", 3), (1, "c", 1), (1, "a", 1)]
    assert_same_rows(text.word_count_per_row(lines, "line", ["id"]), expected)


def test_adjacent_words_do_not_span_rows(spark):
    lines = spark.createDataFrame([("a b c d",), ("e",), ("",), (None,)], "line string")
    assert_same_rows(
        text.adjacent_words(lines, "line", 2),
        map(tuple, ["ab", "ac", "bc", "bd", "cd"]),
    )


def test_sum_by_key_avoids_int32_and_intermediate_overflow(spark):
    rows = [
        ("x", 2**31 - 1),
        ("x", 1),
        ("y", 2**63 - 1),
        ("y", 2**63 - 1),
        ("y", 1 - 2**63),
    ]
    sums = aggregates.sum_by_key(
        spark.createDataFrame(rows, "key string, n bigint").coalesce(1), "key", "n"
    )
    assert_same_rows(sums, [("x", 2**31), ("y", 2**63 - 1)])


def test_last_by_key(spark):
    df = spark.createDataFrame(
        [("z", "a", 1), ("x", "a", 2), ("y", "a", 2), (None, None, 0)],
        "v string, key string, n int",
    )
    assert_same_rows(
        aggregates.last_by_key(df, "key", ["n"]), [("y", "a", 2), (None, None, 0)]
    )
    assert_same_rows(
        aggregates.last_by_key(df, "key", [-col("n")]), [("z", "a", 1), (None, None, 0)]
    )
    assert_same_rows(
        aggregates.last_by_key(df, "key"), [("z", "a", 1), (None, None, 0)]
    )
    assert_same_rows(aggregates.last_by_key(df.select("key"), "key"), [("a",), (None,)])


@pytest.mark.parametrize("count", ["3.0", ""])
def test_swap_key_value_rejects_non_integer_strings(spark, count):
    pairs = spark.createDataFrame([("cat", count)], "word string, cnt string")
    with pytest.raises(PySparkException, match="Not a 64-bit integer"):
        records.swap_key_value(pairs, "word", "cnt").collect()


def test_missing_fields_are_null_or_raise_in_strict_mode(spark):
    lines = spark.createDataFrame([("a,,c,d",), ("e,f",)], "line string")
    field_indices = {"third": 2, "first": 0}
    assert_same_rows(
        records.project_fields(lines, "line", field_indices), [("c", "a"), (None, "e")]
    )
    with pytest.raises(PySparkException, match="Too few fields: 'e,f'"):
        records.project_fields(lines, "line", field_indices, strict=True).select(
            "first"
        ).collect()


def test_top_k_positions_are_stable_under_downstream_transformations(spark):
    df = spark.range(0, 40, 1, 4).withColumn("score", col("id") % 20)
    top_df = ordering.top_k(df, "score", "id", 3)
    assert_same_rows(
        top_df.union(top_df).filter(col("id") > 18), [(1, 19, 19), (2, 39, 19)] * 2
    )
    assert_same_rows(
        ordering.top_k(df, "score", "id", 50).select("pos"),
        [(pos,) for pos in range(1, 41)],
    )


def test_join_strategies_agree_on_clean_keys(spark, either_scale):
    rows = [(row_id % 3 if row_id % 2 else 0, row_id) for row_id in range(30)]
    facts = spark.createDataFrame(rows, "key bigint, id bigint")
    dimension = spark.createDataFrame(
        [(key, f"name {key}") for key in range(4)], "key int, name string"
    )
    expected = [(key, row_id, f"name {key}") for key, row_id in rows]
    assert_same_rows(joins.broadcast_lookup_join(facts, dimension, "key"), expected)
    assert_same_rows(joins.repartition_join(facts, dimension, "key", "id"), expected)
    assert_same_rows(joins.sort_merge_join(facts, dimension, "key"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    facts = spark.createDataFrame(
        [(key, 1) for key in ["hot"] * 20 + [None] * 20 + ["lost"] * 20 + ["cold"]],
        "key string, n int",
    )
    dimension = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, value int"
    )
    assert_same_rows(
        joins.salted_join(facts, dimension, "key", how),
        collect_rows(facts.join(dimension, "key", how)),
    )


def test_many_to_many_join_matches_plain_join(spark, either_scale):
    def create_join_input(n_rows_by_key: dict, column: str):
        rows = [
            (key, i % 15)
            for key, n_rows in n_rows_by_key.items()
            for i in range(n_rows)
        ]
        return spark.createDataFrame(rows, f"key string, {column} int")

    left = create_join_input(
        {"both": 20, "left": 20, "right": 2, "few": 2, "alone": 20, None: 9}, "a"
    )
    right = create_join_input(
        {"both": 13, "left": 1, "right": 30, "few": 3, None: 9}, "b"
    )
    assert_same_rows(
        joins.many_to_many_join(left, right, "key"),
        collect_rows(left.join(right, "key")),
    )


def test_unmatched_keys_suggests_only_unambiguous_matches(spark):
    dimension = spark.createDataFrame(
        [(key,) for key in ["d5", "d5", "7", "007", "100", "0"]], "key string"
    )
    facts = spark.createDataFrame(
        [(key,) for key in [" D05", " D05", "07", "7", "10", "00", None]], "key string"
    )
    expected = [(" D05", 2, "d5"), ("07", 1, None), ("10", 1, None), ("00", 1, "0")]
    assert_same_rows(joins.unmatched_keys(facts, dimension, "key"), expected)


def test_join_average_handles_unrated_items_and_orphan_ratings(spark):
    items = spark.createDataFrame(
        [("1", "A"), ("2", "A"), ("3", "Unseen")], "id string, title string"
    )
    ratings = spark.createDataFrame(
        [("1", 4.0), ("1", 4.5), ("2", 4.0), ("2", 3.0), ("01", 2.0)],
        "id string, stars double",
    )
    expected = [("1", "A", 4.25), ("2", "A", 3.5), ("3", "Unseen", 0.0)]
    assert_same_rows(joins.join_average(items, ratings, "id", "stars"), expected)
    assert_same_rows(
        joins.join_average(items, ratings, "id", "stars", keep_orphans=True),
        [*expected, ("01", None, 2.0)],
    )


def test_top_rated_tie_breaking_modes(spark):
    ratings = spark.createDataFrame(
        [("9", 5.0), ("10", 5.0), ("2", 3.5), ("1", 4.25)], "id string, stars double"
    )
    items = ratings.select("id")
    assert collect_rows(top_rated(items, ratings, "id", "stars", k=3)) == [
        (1, "10", 5.0),
        (2, "9", 5.0),
        (3, "1", 4.25),
    ]
    distinct = top_rated(items, ratings, "id", "stars", k=3, ties="distinct_scores")
    assert collect_rows(distinct) == [(1, "9", 5.0), (2, "1", 4.25), (3, "2", 3.5)]


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_k_per_group(spark, threshold):
    df = spark.range(0, 40, 1, 4).select((col("id") % 2).alias("parity"), "id")
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_df = ordering.top_k_per_group(df, "parity", [desc("id")], 2)
        assert_same_rows(top_df, [(0, 1, 38), (0, 2, 36), (1, 1, 39), (1, 2, 37)])


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return (key, time, value) tuples with unique times, skewed towards two hot keys, one of which is null."""
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 6 + list("abcdef")
    return [
        (rng.choice(keys), time, rng.choice([1, 1, 1, 2, None]))
        for time in rng.sample(range(-50, 900), 200)
    ]


def group_events_by_key(events):
    """Return each key with its (time, value) pairs sorted by time."""
    groups = defaultdict(list)
    for key, time, value in sorted(events, key=lambda event: event[1]):
        groups[key].append((time, value))
    return groups.items()


def create_events_df(spark, events):
    return spark.createDataFrame(events, "key string, time bigint, value bigint")


def test_sums_and_maxima_over_preceding_rows(spark, events, either_scale):
    expected = [
        (
            key,
            time,
            value,
            sum(value or 0 for _, value in rows[:index]),
            rows[index - 1][0] if index else None,
        )
        for key, rows in group_events_by_key(events)
        for index, (time, value) in enumerate(rows)
    ]
    result = windows.with_preceding_aggregates(
        create_events_df(spark, events),
        "key",
        ["time"],
        {"sum": "value"},
        {"last": "time"},
    )
    assert_same_rows(result, expected)


def test_duplicate_rows_get_distinct_row_numbers(spark, as_if_huge):
    duplicates_df = spark.range(0, 90, 1, 6).select(
        lit("k").alias("key"), lit(0).alias("time")
    )
    assert_same_rows(
        windows.with_row_number(duplicates_df, "key", ["time"]),
        [("k", 0, pos) for pos in range(1, 91)],
    )


def test_collects_groups_and_blocks_in_order(spark, events, either_scale):
    df = create_events_df(spark, events)
    groups = [
        (key, [time for time, _ in pairs]) for key, pairs in group_events_by_key(events)
    ]
    blocks = [
        (key, start // 7 + 1, times[start : start + 7])
        for key, times in groups
        for start in range(0, len(times), 7)
    ]
    assert_same_rows(
        windows.collect_in_order(df, "key", ["time"]).select("key", "items.time"),
        groups,
    )
    assert_same_rows(
        windows.collect_ordered_blocks(df, "key", ["time"], 7).select(
            "key", "block_no", "items.time"
        ),
        blocks,
    )


def test_collapses_runs_of_equal_values(spark, events, either_scale):
    expected = []
    for key, rows in group_events_by_key(events):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[1])]
        starts = [run[0][0] for run in runs] + [None]
        expected += [
            (key, run_no, run[0][1], run[0][0], starts[run_no], len(run))
            for run_no, run in enumerate(runs, start=1)
        ]
    assert_same_rows(
        windows.collapse_runs(create_events_df(spark, events), "key", "time", "value"),
        expected,
    )


def test_as_of_join(spark, either_scale):
    states = spark.createDataFrame(
        [("k", 10, 1), ("k", 10, 2), ("k", 20, 0), ("k", None, 9), (None, 0, 9)],
        "key string, since int, state int",
    )
    event_rows = [
        ("k", 9),
        ("k", 10),
        ("k", 10),
        ("k", 19),
        ("k", 99),
        ("k", None),
        (None, 5),
        ("other", 50),
    ]
    expected_states = [
        (None, None),
        (10, 2),
        (10, 2),
        (10, 2),
        (20, 0),
        (None, None),
        (None, None),
        (None, None),
    ]
    joined = temporal.as_of_join(
        spark.createDataFrame(event_rows, "key string, at int"),
        states,
        "key",
        "at",
        "since",
    )
    assert_same_rows(
        joined, [event + state for event, state in zip(event_rows, expected_states)]
    )


@pytest.mark.parametrize("within", [0, 7])
def test_interval_join(spark, events, as_if_huge, within):
    df = create_events_df(spark, events).drop("value")
    pairs = temporal.interval_join(
        df, df.toDF("key", "other_time"), "key", "time", "other_time", within
    )
    expected = [
        (a[0], a[1], b[1])
        for a in events
        for b in events
        if a[0] and a[0] == b[0] and abs(a[1] - b[1]) <= within
    ]
    assert_same_rows(pairs, expected)


def test_sessions_split_when_gap_is_exceeded(spark):
    spans = [
        (0, 0),
        (10, 10),
        (21, 21),
        (21, 21),
        (40, 90),
        (55, 55),
        (100, 100),
        (111, 111),
    ]
    df = spark.createDataFrame(
        [("k", *span, 1) for span in spans],
        "key string, start_at int, end_at int, n bigint",
    )
    expected = [
        ("k", 0, 10, 2),
        ("k", 21, 21, 2),
        ("k", 40, 100, 3),
        ("k", 111, 111, 1),
    ]
    assert_same_rows(temporal.merge_sessions(df, "key", 10, ["n"]), expected)


@pytest.fixture(scope="module")
def baskets() -> dict[int, dict[int, float]]:
    """Return item weights per group: six very large groups, many small ones, and three duplicates."""
    rng = random.Random(2)
    sizes = [45, 44, 40, 30, 30, 20] + [rng.randrange(1, 9) for _ in range(60)]
    groups = [
        {
            item: rng.choice([0.5, 2.0, 3.0])
            for item in rng.sample(range(max(size + 5, 12)), size)
        }
        for size in sizes
    ]
    return dict(enumerate(groups + groups[-3:]))


def create_baskets_df(spark, baskets):
    rows = [
        (group, item, weight)
        for group, items in baskets.items()
        for item, weight in items.items()
    ]
    return spark.createDataFrame(rows, "basket int, product int, weight double")


@pytest.mark.parametrize("min_groups", [1, 4, 9])
def test_frequent_pairs_are_exact_with_large_groups(
    spark, baskets, as_if_huge, min_groups
):
    counts, dot_products = Counter(), Counter()
    for items in baskets.values():
        for pair in combinations(sorted(items), 2):
            counts[pair] += 1
            dot_products[pair] += items[pair[0]] * items[pair[1]]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs = collect_rows(
            frequent_pairs(
                create_baskets_df(spark, baskets),
                "basket",
                "product",
                min_groups,
                "weight",
            )
        )
    assert_same_rows(
        pairs,
        [
            (*pair, count, dot_products[pair])
            for pair, count in counts.items()
            if count >= min_groups
        ],
    )


@pytest.mark.parametrize(
    ("kind", "weight"), [("tinyint", 100), ("int", 1 << 20), ("decimal(3, 1)", 1.5)]
)
def test_weights_of_any_type_are_multiplied_as_doubles(
    spark, baskets, as_if_huge, kind, weight
):
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    baskets_df = create_baskets_df(spark, baskets).withColumn(
        "weight", lit(weight).cast(kind)
    )
    expected = [
        (*pair, count, float(count * weight**2))
        for pair, count in counts.items()
        if count >= 3
    ]
    assert_same_rows(
        frequent_pairs(baskets_df, "basket", "product", 3, "weight"), expected
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "1", "70", "1m"])
def test_frequent_pairs_ignores_null_items_and_keeps_null_groups(
    spark, broadcast_limit
):
    rows = [
        (basket, product, 2)
        for basket in (None, "")
        for product in (None, "", "a", "b")
    ]
    rows += [(None, "c", None), ("", "c", 1), ("alone", "a", 1)]
    baskets_df = spark.createDataFrame(
        rows, "basket string, product string, weight tinyint"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        pairs = collect_rows(
            frequent_pairs(baskets_df, "basket", "product", 2, "weight")
        )
    expected = [
        (*pair, 2, float("nan") if "c" in pair else 8.0)
        for pair in combinations(["", "a", "b", "c"], 2)
    ]
    assert_same_rows(pairs, expected)


def test_oversized_block_is_aggregated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(stripes, "ENTRIES_AT_ONCE", 16)
    baskets = {group: dict.fromkeys(range(5), 2.0) for group in range(30)}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        pairs = collect_rows(
            frequent_pairs(
                create_baskets_df(spark, baskets), "basket", "product", 30, "weight"
            )
        )
    assert_same_rows(pairs, [(*pair, 30, 120.0) for pair in combinations(range(5), 2)])


def test_partial_sums_of_hot_items_are_merged(spark, as_if_huge):
    baskets = {
        group: {0: 1.0, 1: 2.0, 2 + group: 1.0, 3 + group: 0.5} for group in range(40)
    }
    pairs = frequent_pairs(
        create_baskets_df(spark, baskets), "basket", "product", 40, "weight"
    )
    assert_same_rows(pairs, [(0, 1, 40, 80.0)])


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, baskets, threshold):
    expected = []
    for (left_id, left), (right_id, right) in combinations(baskets.items(), 2):
        n_common = len(left.keys() & right.keys())
        if (jaccard := n_common / len(left | right)) >= threshold:
            expected.append((left_id, right_id, n_common, jaccard))
    assert_same_rows(
        find_similar_sets(
            create_baskets_df(spark, baskets), "basket", "product", threshold
        ),
        expected,
    )


def test_find_similar_sets_returns_all_pairs_for_duplicate_sets(spark, either_scale):
    distinct_sets = [set(range(10)), set(range(1, 12)), set(range(20, 30))]
    sets = {set_id: distinct_sets[set_id % 3] for set_id in range(45)} | {
        45: {1},
        46: {1},
    }
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(sets.items(), 2)
        if len(left & right) >= 9
    ]
    baskets_df = create_baskets_df(
        spark, {set_id: dict.fromkeys(items, 1.0) for set_id, items in sets.items()}
    )
    assert_same_rows(
        find_similar_sets(baskets_df, "basket", "product", 0.6, min_size=2), expected
    )


def test_connected_components_handles_long_chains(spark):
    shuffled = random.Random(3).sample(range(1000, 1100), 100)
    chains = [list(range(100)), shuffled]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (5000, 5000),
        (1, 0),
    ]
    roots = connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    assert_same_rows(
        roots,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )
