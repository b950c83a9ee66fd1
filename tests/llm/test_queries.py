"""Tests for the corpus queries on sample tables, edge-case rows and empty tables."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from tallymill.llm import queries, queries_sql
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    fetch_sql_rows,
)
from tests.llm.corpus import edge_case_documents, write_corpus
from tests.llm.test_bpe import make_tiktoken_encoder

PER_DOCUMENT_QUERIES = [
    queries.document_licenses,
    queries.token_digests,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.document_secrets,
    queries.language_model_scores,
    queries.document_shards,
    queries.benchmark_overlap,
]


@pytest.mark.parametrize(
    ("query", "sql", "beyond_sql"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS, []),
        (
            queries.document_licenses,
            queries_sql.MOST_COMMON_LICENSE_NAMES,
            ["labels", "score"],
        ),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS, []),
        (
            queries.document_secrets,
            queries_sql.GENERAL_SECRET_COUNTS,
            ["base_sha256", "spans"],
        ),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, []),
    ],
    ids=["search", "licenses", "duplicates", "secrets", "overlap"],
)
def test_results_match_reference_sql(spark, medium_tables, query, sql, beyond_sql):
    assert_matches_sql(
        query(spark, medium_tables).drop(*beyond_sql), medium_tables, sql
    )


def test_token_digests_match_tiktoken(spark, small_tables):
    def compute_digests(text: str) -> tuple:
        ids = encode(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    encode = make_tiktoken_encoder()
    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in fetch_sql_rows(
            small_tables, "SELECT doc_id, text FROM documents"
        )
    ]
    assert_same_rows(queries.token_digests(spark, small_tables), expected)
    n_packed_tokens = (
        queries.packed_sequences(spark, small_tables)
        .selectExpr("sum(n_tokens)")
        .first()[0]
    )
    assert n_packed_tokens == sum(row[1] for row in expected)


def test_unigram_scores_match_sql_and_tree_model_scores_higher_on_held_out_data(
    spark, medium_tables
):
    scores = queries.language_model_scores(spark, medium_tables).toArrow()
    rows = scores.to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1)
        for row in rows
    )
    with connect_duckdb(medium_tables) as connection:
        connection.register("folds", scores.select(["doc_id", "held_out"]))
        expected = connection.sql(queries_sql.UNIGRAM_SCORES).fetchall()
    assert_same_rows([tuple(row.values())[:-1] for row in rows], expected)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_toxicity_classifier_has_high_recall_and_few_false_positives_on_held_out_data(
    spark, large_tables
):
    scores_df = queries.toxicity_scores(spark, large_tables).filter("held_out")
    labeled_df = scores_df.join(
        spark.read.parquet(f"{large_tables}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(labeled_df.groupBy("toxic").avg("predicted").collect())
    # Recall is limited because 5% of the toxic sample documents contain no marker words.
    assert positive_rates[1] > 0.92 and positive_rates[0] < 0.005


def test_shard_sizes_are_balanced(spark, large_tables):
    sizes = dict(
        queries.document_shards(spark, large_tables)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(sizes) == list(range(24))
    assert max(sizes.values()) < 1.05 * min(sizes.values())


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_edge_case_document(spark, tmp_path, query):
    tables = {
        "labels": [(4, 1), (7, 0), (None, 1), (8, None)],
        "benchmark": [(1, "one"), (None, None)],
    }
    result = query(
        spark,
        write_corpus(
            tmp_path, clashing=True, documents=edge_case_documents(), **tables
        ),
    ).toArrow()
    assert_same_rows(
        zip(result["doc_id"].to_pylist()), [row[:1] for row in edge_case_documents()]
    )
    nullable_columns = {
        "doc_id",
        "component_id",
        "first_word",
        "last_word",
        "grown_shard",
    }
    assert {
        name for name in result.column_names if result[name].null_count
    } <= nullable_columns


@pytest.mark.parametrize(
    "query",
    [*PER_DOCUMENT_QUERIES, queries.nearest_embeddings, queries.packed_sequences],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, clashing=True)).collect() == []
