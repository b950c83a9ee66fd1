"""Streaming word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.numbers import or_zero
from tallymill.operators.text import flag_special_tokens, tokenize
from tallymill.sources.stored import TableTransaction
from tallymill.streaming.runner import BATCH_ID_KEY, start_table_updates


def keep_word_counts(
    text_lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert word counts into 'counts' and append running totals to 'counters'.

    The totals count words with and without special characters. They are two extra grouping keys in the
    same aggregation, so each batch updates only the words it contains.
    """
    counts_df = (
        flag_special_tokens(tokenize(text_lines, "line"))
        .groupingSets([["word", "has_special"], ["has_special"]], "word", "has_special")
        .agg(count("*").alias("cnt"))
    )
    is_total = isnull("word")

    def upsert_counts(updates_df: DataFrame, txn: TableTransaction) -> None:
        txn.upsert(
            updates_df.filter(~is_total).select("word", "cnt", "has_special"), ["word"]
        )

    def append_counters(updates_df: DataFrame, txn: TableTransaction) -> None:
        totals_df = updates_df.filter(is_total).select(
            when(col("has_special"), col("cnt")).alias("with_special"),
            when(~col("has_special"), col("cnt")).alias("without_special"),
        )
        if txn.stored is not None:
            totals_df = totals_df.unionByName(txn.stored.drop("batch_no"))
        latest_totals = [or_zero(F.max(name)).alias(name) for name in totals_df.columns]
        txn.append(
            totals_df.agg(
                lit(txn.notes[BATCH_ID_KEY]).cast("long").alias("batch_no"),
                *latest_totals,
            )
        )

    return start_table_updates(
        counts_df,
        output,
        {"counts": upsert_counts, "counters": append_counters},
        interval,
        mode="update",
    )
