"""Tests for best-fit-decreasing packing against a naive implementation, and for its write/read round trip."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.bpe import ByteBpe
from tallymill.llm.packing import (
    SequenceLayout,
    best_fit_decreasing,
    pack_documents,
    read_packed,
    unpack_segments,
    write_packed,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_documents, generate_text


@pytest.fixture(scope="module")
def bytewise() -> ByteBpe:
    """Return a tokenizer whose token IDs are the byte values of the text."""
    return ByteBpe({bytes([byte]): byte for byte in range(256)})


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_bin_loads_match_naive_best_fit(case):
    capacity, lengths = case
    expected = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in expected if load + length <= capacity]:
            expected[expected.index(max(candidate_loads))] += length
        else:
            expected.append(length)
    bins = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(expected)


def test_packing_matches_hand_computed_example(spark, bytewise):
    layout = SequenceLayout.for_tokenizer(bytewise, length=4)
    docs_df = documents(spark, [(1, "aaaaa"), (2, "bbb"), (3, "cc")]).coalesce(1)
    table = pack_documents(docs_df, bytewise, layout).toArrow()
    a, b, c, pad = *b"abc", 256
    assert layout.matrix(table["input_ids"]).tolist() == [
        [a, a, a, a],
        [b, b, b, a],
        [c, c, pad, pad],
    ]
    assert layout.matrix(table["position_ids"]).tolist() == [
        [0, 1, 2, 3],
        [0, 1, 2, 0],
        [0, 1, 0, 0],
    ]
    assert table["cu_seqlens"].to_pylist() == [[0, 4], [0, 3, 4], [0, 2]]
    assert table["doc_ids"].to_pylist() == [[1], [2, 1], [3]]
    assert table["doc_offsets"].to_pylist() == [[0], [0, 4], [0]]


@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
def test_edge_case_documents_round_trip_through_packed_files(
    spark, tmp_path, bytewise, dtype
):
    layout = SequenceLayout(512, 256, dtype)
    path = str(tmp_path / "packed")
    docs_df = documents(spark, edge_case_documents(), clashing=True)
    write_packed(
        pack_documents(docs_df, bytewise, layout, pool_tokens=100), layout, path
    )

    expected = [
        (doc_id, offset, list(text.encode()[offset : offset + 512]))
        for doc_id, text in edge_case_documents()
        for offset in range(0, len((text or "").encode()), 512)
    ]
    assert_same_rows(unpack_segments(*read_packed(spark, path)), expected)

    table = pq.read_table(path)
    assert max(Counter(table["sequence_id"].to_pylist()).values()) == 1
    for positions, cu_seqlens in zip(
        layout.matrix(table["position_ids"]).tolist(), table["cu_seqlens"].to_pylist()
    ):
        assert positions == [
            n for start, end in pairwise(cu_seqlens) for n in range(end - start)
        ] + [0] * (512 - cu_seqlens[-1])


def test_padding_overhead_is_low(spark, bytewise):
    docs_df = documents(
        spark, [(n, generate_text(n, 1 + n * 7 % 90)) for n in range(900)]
    )
    packed_df = pack_documents(
        docs_df, bytewise, SequenceLayout.for_tokenizer(bytewise, length=256)
    )
    assert packed_df.selectExpr("avg(n_tokens) / 256").first()[0] > 0.97


def test_null_and_empty_texts_produce_no_sequences(spark, bytewise):
    assert pack_documents(
        documents(spark, [(1, None), (2, "")]),
        bytewise,
        SequenceLayout.for_tokenizer(bytewise),
    ).isEmpty()
