"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, redaction, tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. ``sf_dir`` is the data directory, which also holds ``labels`` and ``benchmark``.

Null and empty texts pass every filter unchanged and produce no tokens, and there is no limit on text length.
Duplicate rows are reduced to one. Nulls in other columns, and extra columns of any name, are passed through to
the last stage. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallymill.llm.bpe import encode_texts
from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.frames import materialize, sanitize_text
from tallymill.llm.lexicon import learn_lexicon
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.secret_scan import redact_secrets
from tallymill.llm.tables import load_tokenizer, read_corpus_table, read_documents
from tallymill.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learned from the labelled documents."""
    return drop_toxic(
        docs, learn_lexicon(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by five-word shingle similarity (threshold 0.8) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted documents."""
    redacted_df = redact_secrets(docs.select(struct("*").alias("row"), "text"))
    redacted_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(col("n_secrets") > 0, redacted_row).otherwise(col("row"))
    return redacted_df.select(output_row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``lossless`` (whether the ids decode back to the text)."""
    encoded_df = encode_texts(docs, load_tokenizer(), round_trip=True)
    is_lossless = col("decoded") == sanitize_text("text").cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
