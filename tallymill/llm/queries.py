"""Queries that run each operator on the full tables in a data directory, with output that is easy to audit and compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tallymill.llm import license_rules, secret_rules
from tallymill.llm.bpe import encode_texts
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.frames import materialize, sanitize_text
from tallymill.llm.lexicon import learn_lexicon
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.near_duplicates import find_near_duplicates
from tallymill.llm.packing import (
    SequenceLayout,
    pack_documents,
    read_packed,
    write_packed,
)
from tallymill.llm.search import quantize, top_matches
from tallymill.llm.secret_scan import find_secrets
from tallymill.llm.sharding import assign_shards
from tallymill.llm.suffix_tree import fit_suffix_tree, score_texts
from tallymill.llm.tables import load_tokenizer, read_corpus_table, read_documents
from tallymill.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from tallymill.sources.scratch import new_scratch_path


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = quantize(
        read_corpus_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        scale=1024,
    )
    return top_matches(
        vectors.filter(col("id") % 100 == 0), vectors, k=10
    ).withColumnRenamed("id", "vec_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The three most common names are reported even inside a longer notice."""
    base_rule_ids = [
        license_rules.LICENSE_RULES.index(rule) for rule in license_rules.BASE_RULES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).cast("long").alias("first_word"),
        array_max(base_detections["start"]).cast("long").alias("last_word"),
        _join_distinct_sorted(base_detections["label"]).alias("base_labels"),
        _join_distinct_sorted(concat(base_detections["label"], "licenses")).alias(
            "labels"
        ),
        col("confidence").alias("score"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded bytes."""
    return encode_texts(
        read_documents(spark, data_dir), load_tokenizer(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them to shared scratch and read them back."""
    tokenizer = load_tokenizer(tokenizer_dir)
    layout = SequenceLayout.for_tokenizer(tokenizer, length=2048)
    path = new_scratch_path(spark, "sequences")
    write_packed(
        pack_documents(read_documents(spark, data_dir), tokenizer, layout), layout, path
    )
    return read_packed(spark, path)[0]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of one third of the documents are held out for evaluation."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    lexicon = learn_lexicon(docs, labels.filter(~_is_held_out(3)))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively, matching on a Jaccard similarity of at least 0.85 over five-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), threshold=0.85, shingle_words=5
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_rules.BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree and under its root (the unigram baseline).

    One fifth of the documents are held out from training.
    """
    docs = read_documents(spark, data_dir)
    tree = fit_suffix_tree(docs.filter(~_is_held_out(5)))
    return score_texts(docs, tree).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, partitioned by language, source and length.

    A document's size is its UTF-8 length plus 8 bytes for its id. Identical texts share a shard unless that causes skew.
    """
    text_bytes = sanitize_text("text").cast("binary")
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = assign_shards(
        materialize(doc_metadata, "sizes"),
        "size",
        ["lang", "source", "size"],
        "text_hash",
        n_shards=24,
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_distinct_sorted(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether the CRC-32 of a document's id puts it in the second of ``n_folds`` folds. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def _join_distinct_sorted(values: Column) -> Column:
    """Deduplicate and sort an array of strings, then join it with commas."""
    return array_join(sort_array(array_distinct(values)), ",")
