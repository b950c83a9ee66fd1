"""Test the physical plan properties that matter on a large cluster. All data built here is synthetic."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tallymill.operators import stripes
from tallymill.operators.cooccurrence import frequent_pairs
from tallymill.operators.joins import (
    join_dimension,
    many_to_many_join,
    repartition_join,
    salted_join,
)
from tallymill.operators.merging import (
    filter_new_rows,
    read_affected_rows,
    with_stored_values,
)
from tallymill.operators.ordering import secondary_sort, sort_by_count
from tallymill.operators.skew import HotKeys, replicate_rows
from tallymill.operators.windows import with_row_number
from tallymill.plans import charts, ratings, staff, words
from tallymill.sources.scratch import materialize
from tallymill.sources.stored import StoredTable
from tallymill.sources.text import scan_lines_with_offsets
from tests.compare import assert_same_rows
from tests.fixtures import settings
from tests.made_up import write_files

EIGHT_SHUFFLE_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    return (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 90,000 rows, a third of which have key 0."""
    return spark.range(0, 90_000, 1, 6).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


@pytest.mark.parametrize(
    ("report", "join"),
    [
        (staff.employees_with_department_names, "BroadcastHashJoin"),
        (staff.department_members, "ShuffledHashJoin"),
        (staff.employees_of_listed_departments, "SortMergeJoin"),
    ],
)
def test_report_uses_expected_join_strategy(spark, small_tables, report, join):
    assert re.findall(r"\w+Join\b", get_explain_plan(report(spark, small_tables))) == [
        join
    ]


def test_lookup_join_does_not_shuffle_fact_table(spark, small_tables):
    assert "hashpartitioning" not in get_explain_plan(
        staff.employees_with_department_names(spark, small_tables)
    )


def test_large_highly_compressed_dimension_is_not_broadcast(spark, tmp_path):
    spark.range(2000).withColumn("name", repeat(lit("x"), 10_000)).write.parquet(
        str(tmp_path / "names")
    )
    joined = join_dimension(
        spark.range(10), spark.read.parquet(str(tmp_path / "names")), "id", "left"
    )
    assert "Broadcast" not in get_explain_plan(joined)


def test_top_rated_movies_aggregates_before_join_and_avoids_global_sort(
    spark, small_tables
):
    plan = get_explain_plan(charts.top_rated_movies(spark, small_tables))
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.index("partial_avg")
    )
    assert "rangepartitioning" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_tables):
    plan = get_explain_plan(charts.top_rated_per_genre(spark, small_tables))
    assert re.search(
        r"Exchange hashpartitioning\(genre.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_explain_plan(ratings.catalog_averages(spark, small_tables), "formatted")
    assert re.search(r"PushedFilters: .*In\(rating", plan)
    assert "ReadSchema: struct<movie_id:string,title:string>" in plan


@pytest.mark.parametrize(
    "report",
    [
        words.tokenize_documents,
        words.words_by_frequency,
        staff.department_headcount,
        charts.top_rated_movies,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, small_tables, report):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_explain_plan(report(spark, small_tables)),
    )


def test_merge_shuffles_only_incoming_batch(spark, tmp_path, as_if_huge):
    table = StoredTable(spark, str(tmp_path / "table"))
    batch_df = spark.range(9).withColumn("value", lit(1))
    for _ in range(3):
        with table.changing() as txn:
            txn.upsert(batch_df, ["id"])
    assert "Exchange" not in get_explain_plan(table.read())
    assert (
        get_explain_plan(with_stored_values(batch_df, table.read(), "id")).count(
            "Exchange"
        )
        == 1
    )


def test_merge_sorts_only_affected_stored_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    for version in (1, 2):
        with table.changing() as txn:
            txn.upsert(
                spark.range(0, 40, version).withColumn("value", lit(version)), ["id"]
            )
    batch_df = spark.range(30, 42)
    with table.changing() as txn:
        merged = with_stored_values(batch_df, read_affected_rows(txn, batch_df), "id")
    plan = get_explain_plan(merged)
    assert re.search(r"(?s)Window.*ShuffledHashJoin[^\n]*LeftSemi.*FileScan", plan)
    assert "Sort" not in plan[plan.index("LeftSemi") :]
    expected = [(key, 2 - key % 2 if key < 40 else None) for key in range(30, 42)]
    assert_same_rows(merged.select("id", "stored.value"), expected)


def test_filter_new_rows_deduplicates_using_bucketed_scan(
    spark, tmp_path, either_scale
):
    table = StoredTable(spark, str(tmp_path / "table"))
    with table.changing() as txn:
        txn.append(spark.range(9).withColumn("stars", lit(0.5)), ["id"])
    new_df = filter_new_rows(
        spark.range(3).withColumn("stars", col("id") / 2), table.read(), "id", "stars"
    )
    assert "Bucketed: true" in get_explain_plan(new_df)
    assert_same_rows(new_df, [(0, 0.0), (2, 1.0)])


def test_detects_only_hot_keys(skewed):
    hot_keys = HotKeys(skewed, "key")
    assert [
        row.key
        for row in skewed.where(hot_keys.is_hot).select("key").distinct().collect()
    ] == [0]
    assert not HotKeys(skewed, "id")


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    dimension = spark.range(90_000).toDF("key")
    with settings(spark, EIGHT_SHUFFLE_PARTITIONS_CONF):
        assert get_max_partition_fraction(skewed.join(dimension, "key")) > 1 / 3
        assert get_max_partition_fraction(salted_join(skewed, dimension, "key")) < 1 / 5


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    hot_key_df = materialize(spark.range(4000).withColumn("key", lit(0)))
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert (
            get_max_partition_fraction(
                many_to_many_join(hot_key_df, hot_key_df.toDF("other", "key"), "key")
            )
            < 1 / 3
        )


def test_sorts_spread_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = skewed.select("key", (col("key") % 5).alias("cnt"))
    with settings(spark, EIGHT_SHUFFLE_PARTITIONS_CONF):
        for sorted_df in sort_by_count(duplicates_df, "cnt", "key"), secondary_sort(
            duplicates_df, "cnt", ["key"]
        ):
            assert get_max_partition_fraction(sorted_df) < 1 / 4


def test_with_row_number_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, EIGHT_SHUFFLE_PARTITIONS_CONF):
        assert (
            get_max_partition_fraction(
                with_row_number(skewed, "key", ["id"]).where(col("pos") > 0)
            )
            < 1 / 5
        )


def test_replicate_rows_spreads_replicas_across_partitions(spark):
    with settings(spark, EIGHT_SHUFFLE_PARTITIONS_CONF):
        replicas = replicate_rows(spark.range(1), lit(100_000), "number")
        assert get_max_partition_fraction(replicas) < 1 / 4
        assert (
            tuple(
                replicas.agg(
                    count_distinct("number"), count("*"), F.max("number")
                ).first()
            )
            == (100_000,) * 3
        )


def test_large_dimension_uses_sort_merge_join_and_splits_skewed_partition(
    spark, skewed
):
    dimension = spark.range(90_000).selectExpr("id AS key", "'x' AS name")
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, EIGHT_SHUFFLE_PARTITIONS_CONF | skew_join_conf):
        joined = repartition_join(skewed, dimension, "key", "id")
        assert re.findall(r"\w+Join\b", get_explain_plan(joined)) == ["SortMergeJoin"]
        # AQE detects skew from shuffle bytes, so aggregate id to keep the column from being pruned.
        partition_stats = (
            joined.groupBy(spark_partition_id())
            .agg(count("*").alias("n_rows"), F.max("id"))
            .collect()
        )
    assert max(partition.n_rows for partition in partition_stats) < 90_000 / 5


def test_computing_offsets_does_not_shuffle_line_text(spark, tmp_path):
    plan = get_explain_plan(
        scan_lines_with_offsets(spark, write_files(tmp_path, {"a": ["x"]})), "formatted"
    )
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput.*", plan)
    assert exchange_inputs and not any(
        "line#" in columns for columns in exchange_inputs
    )


def test_large_groups_shuffle_items_instead_of_pairs(spark, monkeypatch):
    n_shuffled = spark.sparkContext.accumulator(0)
    original_pack_stripes = stripes.pack_stripes

    def pack_stripes_spy(*args):
        for batch in original_pack_stripes(*args):
            n_shuffled.add(len(batch["others"].flatten()))
            yield batch

    monkeypatch.setattr(stripes, "pack_stripes", pack_stripes_spy)
    n_pairs = 1500 * 1499 // 2
    user_movies_df = spark.range(4 * 1500).selectExpr(
        "id % 4 AS user", "id div 4 AS movie"
    )
    assert (
        frequent_pairs(user_movies_df, "user", "movie", 2).where("n_common = 4").count()
        == n_pairs
    )
    assert n_shuffled.value < 4 * n_pairs / 50
