"""Tests comparing the prefix-filtered decontamination join with a brute-force sliding-window search."""

from __future__ import annotations

import math
from itertools import groupby

import pytest

from tallymill.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_documents,
    plain_words,
    generate_text,
)

BENCHMARK_ITEMS = [
    (1, generate_text(50, 30, 40)),
    (2, generate_text(51, 10, 40)),
    (3, "W3, w7!"),
    (10, "Rare"),
    (11, "tick tock " * 8),
    (12, f"{generate_text(50, 14, 40)} other ending"),
    (12, generate_text(52, 7, 40)),
    (None, generate_text(53, 12, 40)),
    (13, None),
    (14, "... ?"),
    (1, generate_text(50, 30, 40)),
]
TEXTS = [
    f"before {BENCHMARK_ITEMS[0][1].upper().replace(' ', '; ')} after",
    f"{generate_text(50, 9, 40)} breaks off",
    f"{BENCHMARK_ITEMS[1][1]} gap {BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[1][1]}",
    "tick tock " * 4 + "tick",
    "tock " + "tick tock " * 7,
    f"rarely ÉRARE rare {generate_text(52, 7, 40)} {generate_text(53, 12, 40)}",
    f"{generate_text(60, 3000)} {BENCHMARK_ITEMS[1][1]}",
    *(replace_random_words(BENCHMARK_ITEMS[0][1], n, 1 + n % 4) for n in range(12)),
    *(generate_text(n, 200, 40) for n in range(70, 80)),
]
ROWS = [
    *[row for row in edge_case_documents() if row[0] != 10],
    *enumerate(TEXTS, 100),
    (None, "rare"),
    (9, "rare"),
]


def make_benchmark_df(spark, items):
    return documents(spark, items, clashing=True).withColumnRenamed("doc_id", "item_id")


def brute_force(text, containment):
    words = plain_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, plain_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        window_size = min(10, len(item_words))
        shingle_size = min(3, window_size)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for start in range(len(words) - window_size + 1):
                offsets = range(window_size - shingle_size + 1)
                matches = [
                    words[start + n : start + n + shingle_size]
                    == item_words[item_start + n : item_start + n + shingle_size]
                    for n in offsets
                ]
                if sum(matches) >= math.ceil(containment * len(matches)):
                    hit_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return (
        len(words),
        len(hit_positions),
        [{"start": run[0], "end": run[-1] + 1} for run in runs],
        sorted(item_ids - {None}),
    )


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_finds_full_partial_periodic_and_short_matches(spark, as_if_huge, containment):
    result_df = find_contamination(
        documents(spark, ROWS, clashing=True),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        10,
        containment,
    )
    assert_same_rows(
        result_df.drop("text_hash"),
        [(doc_id, *brute_force(text, containment)) for doc_id, text in ROWS],
    )


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    docs_df = documents(spark, ROWS, clashing=True)
    clean_rows = [
        row for row in collect_rows(docs_df) if not brute_force(row[1], 1.0)[1]
    ]
    assert_same_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)),
        clean_rows,
    )


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, edge_case_documents()), make_benchmark_df(spark, [])
    )
    expected = [
        (doc_id, len(plain_words(text)), 0, [], [])
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(result_df.drop("text_hash"), expected)
