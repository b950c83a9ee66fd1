"""End-to-end pipeline tests with injected cases. The toxic word and the password are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tallymill.llm.bpe import decode_ids
from tallymill.llm.frames import materialize
from tallymill.llm.tables import load_tokenizer, read_documents
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    replace_random_words,
    edge_case_documents,
    generate_text,
    write_corpus,
)

LEAKED_TEXT = generate_text(900, 25)
CLEAN_DOCS = [(100 + n, generate_text(n + 100, 60, 300)) for n in range(60)]
TOXIC_DOCS = [
    (200 + n, f"{generate_text(n + 200, 60, 300)} grobnik") for n in range(12)
]
INJECTED_DOCS = [
    (300, replace_random_words(CLEAN_DOCS[0][1], 0, 1)),
    (301, f"{generate_text(301, 60)} {LEAKED_TEXT}"),
    (302, "My password = hunter22, é"),
]


def test_each_stage_removes_or_redacts_only_its_target_rows(spark, tmp_path):
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in edge_case_documents()
        + CLEAN_DOCS
        + TOXIC_DOCS
        + INJECTED_DOCS
    ]
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[:9]
    ]
    data_dir = write_corpus(
        tmp_path,
        clashing=True,
        documents=rows,
        labels=labels,
        benchmark=[(1, LEAKED_TEXT)],
    )

    docs_df, affected_ids = read_documents(spark, data_dir), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        affected_ids.append(
            sorted(row[0] for row in collect_rows(docs_df.exceptAll(result_df)))
        )
        docs_df = result_df
    assert affected_ids == [
        [doc_id for doc_id, _ in TOXIC_DOCS],
        [5, 8, 8, 300],
        [301],
        [302],
    ]
    assert collect_rows(docs_df.filter("doc_id = 302").select("text", "n_chars")) == [
        ("My password = [SECRET], é", 25)
    ]

    tokens_df = materialize(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), "tokens"
    )
    expected = [
        (doc_id, (text or "").encode(), True)
        for doc_id, text, *_ in collect_rows(docs_df)
    ]
    assert_same_rows(
        decode_ids(tokens_df, load_tokenizer()).select("doc_id", "decoded", "lossless"),
        expected,
    )


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
