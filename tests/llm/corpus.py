"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    | {"n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "row id score size shard slot key count label words node cell block text_hash n_tokens n_words n_secrets "
    "secrets toxicity confidence decoded kept held_out group position"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls; empty, blank, tiny, very long and non-ASCII text; duplicate texts, rows and IDs."""
    duplicate_text = generate_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "One"),
        (5, "ONE"),
        (6, "Ça coûte 5 €, İ K 😀 漢字\x00 it's"),
        (7, duplicate_text),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, generate_text(2, 30)),
        (9, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (-(2**62), "x" * 3000),
        (10, generate_text(5, 60_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition (``doc_id``, ``text``) DataFrame. ``clashing`` adds ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(
        _table({"doc_id": pa.int64(), "text": pa.string()}, rows, clashing)
    ).repartition(3)


def write_corpus(
    data_dir: Path, clashing: bool = False, **tables: Iterable[tuple]
) -> str:
    """Write all four tables and return the directory. Omitted tables are empty, and short rows are null-padded."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _table(schema, tables.get(name, []), clashing), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def spaced_words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def plain_words(text: str | None) -> list[str]:
    """Tokenize into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _table(
    schema: dict[str, pa.DataType], rows: Iterable[tuple], clashing: bool
) -> pa.Table:
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.repeat("extra", table.num_rows))
    return table
