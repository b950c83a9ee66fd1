"""Word tokenization rules shared by every count, index and model in the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    collate,
    length,
    lower,
    octet_length,
    split,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column

# Word delimiters: space, tab, line feed, carriage return and form feed.
SEPARATOR = r"[ \t\n\r\f]"
# A special character is anything other than an ASCII letter or digit.
# This POSIX class is equivalent to [^a-zA-Z0-9], but Java matches it many times faster.
SPECIAL_CHARACTER = r"\P{Alnum}"


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules. For non-ASCII text, Spark's plain ``lower`` depends on the JVM locale."""
    unicode_lower = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        unicode_lower
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, in order. Punctuation stays attached and empty tokens are dropped."""
    return array_remove(split(lower_case(text), SEPARATOR), "")


def has_special(word: ColumnOrName) -> Column:
    """Check whether a word contains anything other than ASCII letters and digits, such as punctuation or accents."""
    return as_column(word).rlike(SPECIAL_CHARACTER)


def clean_phrase(text: ColumnOrName) -> Column:
    """Normalize case and whitespace by joining the lowercased words with single spaces."""
    return array_join(words(text), " ")
