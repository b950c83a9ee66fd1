"""Tests for SetSketch properties and near-duplicate grouping, checked against an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallymill.functions.arrays import lengths_to_offsets, splitmix64
from tallymill.llm import near_duplicates
from tallymill.llm.frames import map_groups
from tallymill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallymill.llm.setsketch import (
    JointEstimate,
    merge,
    registers_per_band,
    sketch_sets,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    spaced_words,
)


def build_sketches(*sets: range) -> np.ndarray:
    elements = splitmix64(
        np.concatenate([np.array(members, np.uint64) for members in sets])
    )
    return sketch_sets(
        elements, lengths_to_offsets(np.array([len(members) for members in sets]))
    )


def brute_force(rows, threshold: str):
    shingle_sets = []
    for doc_id, text in rows:
        words = spaced_words(text)
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[n : n + 5])
                    for n in range(max(len(words) - 4, bool(words)))
                },
            )
        )
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None], 2
    ):
        if left and len(left & right) >= Fraction(threshold) * len(left | right):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = build_sketches(
        range(700), range(695, 704), range(704), range(0)
    )
    assert (merge(left, right) == union).all()
    assert (merge(left, empty) == left).all()


@pytest.mark.parametrize(
    ("size", "other_size", "shared"), [(9, 9, 8), (900, 900, 800), (400, 500, 400)]
)
def test_pair_at_threshold_is_estimated_accurately_and_passes_banding_and_screening(
    size, other_size, shared
):
    starts = range(0, 3_000_000, 10_000)
    left = build_sketches(*[range(start, start + size) for start in starts])
    right = build_sketches(
        *[
            range(start + size - shared, start + size - shared + other_size)
            for start in starts
        ]
    )
    estimate = JointEstimate(
        left, right, np.full(len(left), size), np.full(len(left), other_size)
    )
    assert estimate.similarity().mean() == pytest.approx(0.8, abs=0.006)
    assert estimate.similarity().std() < 0.03
    assert estimate.may_reach(0.8, 1e-4).all()
    assert not estimate.may_reach(0.97, 1e-4).any()
    band_width = registers_per_band(0.8, 1e-4)
    assert (
        (left == right)[:, : 256 // band_width * band_width]
        .reshape(len(left), -1, band_width)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_groups_match_brute_force_near_threshold_and_on_edge_cases(
    spark, either_scale, threshold
):
    base_text = generate_text(20, 150)
    chain_words = generate_text(21, 400).split()
    texts = [replace_random_words(base_text, n, n % 5) for n in range(70)]
    texts += [
        replace_random_words(replace_random_words(base_text, 0, 5), n, 1)
        for n in range(25)
    ]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 8)]
    texts += [
        " ".join(generate_text(22, 24).split()[:length]) for length in (24, 21, 17)
    ]
    texts += [
        f"{generate_text(23, 60)} {generate_text(n, 20)}" for n in range(100, 120)
    ]
    rows = [
        *edge_case_documents(),
        *((100 + n * 37 % 157, text) for n, text in enumerate(texts)),
    ]
    result_df = find_near_duplicates(
        documents(spark, rows, clashing=True), float(threshold)
    )
    assert_same_rows(result_df, brute_force(rows, threshold))


def test_large_near_duplicate_group_avoids_task_skew_and_all_pairs_comparison(
    spark, as_if_huge, monkeypatch
):
    row_counts, max_group_sizes = [], []

    def map_groups_spy(df, key, output_schema, func):
        sizes = [size for _, size in df.groupBy(key).count().collect()]
        row_counts.append(sum(sizes))
        max_group_sizes.append(max(sizes, default=0))
        return map_groups(df, key, output_schema, func)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    docs_df = documents(
        spark,
        [
            (n, replace_random_words(generate_text(0, 400), n, n % 2))
            for n in range(600)
        ],
    )
    assert collect_rows(
        find_near_duplicates(docs_df).select("component_id").distinct()
    ) == [(0,)]
    assert sum(row_counts) < 600 and max(max_group_sizes) < 25


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [*edge_case_documents(), *[(20, "said twice")] * 2, *[(None, "no id")] * 2]
    docs_df = documents(spark, rows, clashing=True)
    assert_same_rows(
        drop_near_duplicates(docs_df),
        {row for row in collect_rows(docs_df) if row[0] not in (5, 8)},
    )
