"""Text tokenization and word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    when,
)

from tallymill.functions.numbers import or_zero
from tallymill.functions.words import has_special, words
from tallymill.operators.aggregates import count_by_key
from tallymill.sources.scratch import materialize, save_and_measure

# Job counter names for occurrences of words with and without special characters.
WITH_SPECIAL = "WITH_SPECIAL_CHARACTER"
WITHOUT_SPECIAL = "WITHOUT_SPECIAL_CHARACTER"


def tokenize(
    df: DataFrame, text_col: str, keep: Sequence[str] = (), with_position: bool = False
) -> DataFrame:
    """Return one row per ``word`` occurrence, with the ``keep`` columns and optionally its 1-based ``pos``."""
    if not with_position:
        return df.select(*keep, explode(words(text_col)).alias("word"))
    tokens = df.select(*keep, posexplode(words(text_col)).alias("pos", "word"))
    return tokens.withColumn("pos", col("pos").cast("long") + 1)


def adjacent_words(df: DataFrame, text_col: str, max_distance: int = 1) -> DataFrame:
    """Pair each word (``first_word``) with each of the next ``max_distance`` words in its text (``second_word``)."""
    # An outer explode keeps the optimizer from adding a filter that would tokenize every text a second time.
    tokens = df.select(words(text_col).alias("words")).select(
        "words", posexplode_outer("words").alias("place", "first_word")
    )
    next_words = array(
        *[get("words", col("place") + offset) for offset in range(1, max_distance + 1)]
    )
    pairs = tokens.select("first_word", explode(next_words).alias("second_word"))
    return pairs.filter(col("second_word").isNotNull())


def flag_special_tokens(df: DataFrame, word_col: str = "word") -> DataFrame:
    """Add ``has_special``: whether the word has a character outside ASCII letters and digits."""
    return df.withColumn("has_special", has_special(word_col))


def word_count(df: DataFrame, text_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each ``word`` as ``cnt``, overall or grouped by the ``by`` columns."""
    return count_by_key(tokenize(df, text_col, keep=by), [*by, "word"], "cnt")


def word_count_per_row(df: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """Return each row's distinct words with their ``cnt``. Run-length encoding the sorted words avoids a shuffle."""
    indices = sequence(lit(0), array_size("words"))
    run_boundaries = F.filter(
        indices, lambda i: ~get("words", i).eqNullSafe(get("words", i - 1))
    )
    runs = (
        df.select(*keep, sort_array(words(text_col)).alias("words"))
        .withColumn("borders", run_boundaries)
        .select("*", posexplode_outer("borders").alias("run", "start"))
    )
    run_length = (get("borders", col("run") + 1) - col("start")).cast("long")
    return runs.select(
        *keep, get("words", "start").alias("word"), run_length.alias("cnt")
    ).dropna(subset="word")


def token_class_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts into one row of ``with_special`` and ``without_special`` occurrence totals."""
    return word_counts.agg(
        *[total.alias(name) for name, total in _token_class_aggregates().items()]
    )


def special_character_counters(word_counts: DataFrame) -> dict[str, int]:
    """Return ``token_class_counts`` as the two counters of a job report."""
    totals = token_class_counts(word_counts).first()
    return {WITH_SPECIAL: totals.with_special, WITHOUT_SPECIAL: totals.without_special}


def word_count_with_counters(df: DataFrame, text_col: str) -> tuple[DataFrame, Row]:
    """Return materialized word counts and their ``token_class_counts``, computed in one pass over the text.

    The totals are collected while the counts are written, so task retries and later actions cannot change them.
    """
    return save_and_measure(
        word_count(df, text_col), materialize, **_token_class_aggregates()
    )


def _token_class_aggregates() -> dict[str, Column]:
    is_special = has_special("word")
    return {
        "with_special": or_zero(F.sum(when(is_special, col("cnt")))),
        "without_special": or_zero(F.sum(when(~is_special, col("cnt")))),
    }
