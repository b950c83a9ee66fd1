"""Tests for word tokenization, shingling, Bloom filters and batching rows for NumPy."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, lit, sqrt, unhex

from tallymill.functions.arrays import splitmix64
from tallymill.llm.bloom import build_bloom_filter
from tallymill.llm.frames import (
    BATCH_BYTES,
    Workspace,
    with_arrow_columns,
    iter_batches,
    map_groups,
    sanitize_text,
)
from tallymill.llm.words import ALPHANUMERIC, NON_WHITESPACE, Words, shingles
from tallymill.sources.storage import Storage
from tests import fixtures
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import plain_words, spaced_words

TEXTS = st.lists(st.text("aAb9_, \n\x00é😀", max_size=30), max_size=6)


@pytest.mark.parametrize(
    ("kind", "split"),
    [(NON_WHITESPACE, spaced_words), (ALPHANUMERIC, plain_words)],
    ids="sp",
)
@settings(deadline=None)
@given(TEXTS)
def test_words_match_regex_tokenization_and_hash_consistently(kind, split, texts):
    words = Words(pa.array(texts, pa.string()), kind)
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert [strings[start:end] for start, end in pairwise(words.bounds)] == list(
        map(split, texts)
    )
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * index + "b" + "a" * (70 - index) for index in range(71)] + [
        "a" * n for n in range(1, 72)
    ]
    assert len(set(Words(pa.array(variants), NON_WHITESPACE).hashes())) == len(variants)


def test_shingles_respect_word_order_and_document_boundaries():
    words = Words(pa.array(["a b a b", "a", "b a"]), NON_WHITESPACE)
    (ab, ba, ab_again, ba_again), offsets = shingles(words.hashes(), words.bounds, 2)
    assert ab == ab_again != ba == ba_again
    assert offsets.tolist() == [0, 3, 3, 4]


def test_batches_split_by_size_at_document_boundaries():
    texts = pa.array(
        ["a" * (BATCH_BYTES // 2)] * 3 + ["b" * (2 * BATCH_BYTES), "", "c"]
    )
    assert [len(batch) for batch in iter_batches(texts)] == [2, 1, 1, 2]


def test_outputs_overwrite_columns_and_invalid_utf8_is_replaced(spark):
    # These bytes are deliberately invalid UTF-8.
    df = spark.range(1).select(
        unhex(lit("61FF")).cast("string").alias("text"), lit("old").alias("n")
    )
    result_df = with_arrow_columns(
        df, sanitize_text("text"), "n int", lambda texts: [pc.binary_length(texts)]
    )
    assert result_df.columns == ["text", "n"]
    assert collect_rows(result_df.select("n")) == [(len("a\ufffd".encode()),)]


@pytest.mark.parametrize("rows_per_batch", ["1", "4", "1000"])
def test_map_groups_never_splits_a_group(spark, rows_per_batch):
    def compute_group_sizes(table, offsets):
        yield pa.record_batch(
            {"key": table["key"].to_numpy()[offsets[:-1]], "size": np.diff(offsets)}
        )

    df = spark.range(100).select(floor(sqrt("id")).alias("key"))
    with fixtures.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        assert_same_rows(
            map_groups(df, "key", "key long, size long", compute_group_sizes),
            [(n, 2 * n + 1) for n in range(10)],
        )


def test_bloom_filter_has_no_false_negatives_even_when_undersized(spark):
    keys, absent_keys = np.split(splitmix64(np.arange(20_000, dtype=np.uint64)), 2)
    df = spark.createDataFrame(pa.table({"key": keys.view(np.int64)}))
    default_filter = build_bloom_filter(df, "key")
    small_filter = build_bloom_filter(df, "key", max_bytes=1024)
    assert default_filter.may_hold(keys).all() and small_filter.may_hold(keys).all()
    assert small_filter.cells.nbytes == 1024
    assert default_filter.may_hold(absent_keys).mean() < 0.001


def test_workspace_is_deleted_on_exit(spark):
    with Workspace(spark, "trial") as workspace:
        assert workspace.save(spark.range(3)).count() == 3
    assert not Storage(spark).exists(workspace.path)
