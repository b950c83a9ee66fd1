"""Loaders for the corpus tables in a data directory and their tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tallymill.errors import BadInput
from tallymill.llm.bpe import ByteBpe
from tallymill.session import get_max_partition_bytes
from tallymill.sources.storage import Storage
from tallymill.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables, keeping any extra columns:

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, ``toxic`` (0 or 1)
    - ``benchmark``: ``item_id``, ``text``
    - ``embeddings``: ``vec_id``, ``embedding``
    """
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few files and bytes to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= parallelism:
        return docs
    is_small = Storage(spark).size(
        table_path(data_dir, "documents")
    ) < parallelism * get_max_partition_bytes(spark)
    return (
        docs.repartition(parallelism, xxhash64("doc_id", "text")) if is_small else docs
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise BadInput(f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}")
    return ByteBpe.from_file(os.path.join(vocab_dir, VOCABULARY_FILE))
