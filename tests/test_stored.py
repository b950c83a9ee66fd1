"""Test that writes to stored tables are atomic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallymill.errors import BadInput, ConcurrentWrite
from tallymill.sources import stored
from tallymill.sources.stored import StoredTable
from tests.compare import assert_same_rows
from tests.fixtures import settings


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def create_key_value_df(spark, rows):
    return spark.createDataFrame(rows, "key string, value bigint").coalesce(1)


def upsert(table, rows):
    with table.changing() as txn:
        txn.upsert(create_key_value_df(table.spark, rows), ["key"])


def test_replace_and_append(spark, table):
    for method, rows in [
        ("append", [("a", 1)]),
        ("replace", [("b", 2)]),
        ("append", [("b", 2)]),
    ]:
        with table.changing() as txn:
            getattr(txn, method)(create_key_value_df(spark, rows))
    assert_same_rows(table.read(), [("b", 2), ("b", 2)])
    assert [entry.version for entry in table.history()] == [1, 2, 3]
    assert len(table.unused_paths()) == 1


def test_upsert_replaces_all_rows_with_matching_keys(table):
    upsert(table, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    snapshot_df = table.read()
    upsert(table, [("a", 5), (None, 6), ("c", 7), ("c", 8)])
    assert_same_rows(table.read(), [("a", 5), ("b", 3), (None, 6), ("c", 7), ("c", 8)])
    assert_same_rows(table.last_update(), [("a", 5), (None, 6), ("c", 7), ("c", 8)])
    assert_same_rows(snapshot_df, [("a", 1), ("a", 2), ("b", 3), (None, 4)])


@pytest.mark.parametrize(
    ("n_first_rows", "first_folder_stays"), [(3, False), (20_000, True)]
)
def test_accumulated_updates_are_compacted(
    spark, table, monkeypatch, n_first_rows, first_folder_stays
):
    monkeypatch.setattr(stored, "MAX_UPDATES", 2)
    base_df = spark.range(n_first_rows).select(
        col("id").cast("string").alias("key"), col("id").alias("value")
    )
    with table.changing() as txn:
        txn.replace(base_df, ["key"])
    base_folder = table.latest().folders[0]
    expected = {str(i): i for i in range(n_first_rows)}
    for step in range(6):
        updates = {"0": -step, f"new {step % 4}": step}
        upsert(table, list(updates.items()))
        expected |= updates
        assert len(table.latest().folders) <= 3
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.last_update(), updates.items())
    assert (base_folder in table.latest().folders) == first_folder_stays


def test_bucket_count_is_preserved_until_table_is_rewritten(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UPDATES", 1)
    rows = [(str(i), i) for i in range(30)]
    upsert(table, rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        for step, n_buckets in [(1, 4), (2, 7)]:
            updates = [(key, -step) for key, _ in rows[:20]]
            upsert(table, updates)
            assert table.latest().layout.n_buckets == n_buckets
            assert_same_rows(table.read(), updates + rows[20:])


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_compaction_preserves_appended_duplicates(spark, table, monkeypatch, keys):
    monkeypatch.setattr(stored, "MAX_UPDATES", 2)
    for _ in range(5):
        with table.changing() as txn:
            txn.append(create_key_value_df(spark, [("a", 1)]), keys)
    assert len(table.latest().folders) <= 3
    assert_same_rows(table.read(), [("a", 1)] * 5)


def test_session_catalog_and_conf_are_unchanged(spark, table):
    original_conf = spark.conf.getAll
    upsert(table, [("a", 1)])
    table.read()
    assert spark.catalog.listTables() == []
    assert spark.conf.getAll == original_conf


def test_interrupted_transaction_is_rolled_back(spark, table):
    upsert(table, [("a", 1)])
    with pytest.raises(KeyboardInterrupt), table.changing() as txn:
        txn.upsert(create_key_value_df(spark, [("a", 2)]), ["key"])
        assert_same_rows(table.read(), [("a", 1)])
        raise KeyboardInterrupt
    assert_same_rows(table.read(), [("a", 1)])
    assert table.unused_paths() == []


def test_concurrent_write_fails_on_later_commit(spark, table):
    with pytest.raises(ConcurrentWrite), table.changing() as txn:
        txn.upsert(create_key_value_df(spark, [("a", 1)]), ["key"])
        upsert(table, [("a", 2)])
    assert_same_rows(table.read(), [("a", 2)])


def test_schema_or_key_mismatch_is_rejected(spark, table):
    upsert(table, [("a", 1)])
    with pytest.raises(BadInput, match="other columns"), table.changing() as txn:
        txn.append(spark.range(1))
    with pytest.raises(BadInput, match="or keys"), table.changing() as txn:
        txn.upsert(create_key_value_df(spark, [("a", 1)]), ["value"])


def test_reading_missing_table_raises(table):
    with pytest.raises(BadInput, match="no stored table"):
        table.read()
