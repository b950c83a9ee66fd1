"""Column expressions for parsing, casting and serializing the fields of delimited lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.words import lower_case

INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def separator_pattern(sep: str) -> str:
    """Return a regex matching the single character ``sep``, usable inside or outside a character class."""
    if len(sep) != 1:
        raise ValueError(f"The separator must be one character, not {sep!r}")
    return re.escape(sep)


def field_pattern(sep: str, quoted: bool = False, required: bool = False) -> str:
    """Return a regex for one field, with RFC 4180 quoting if ``quoted`` and non-empty if ``required``.

    The quantifiers are possessive, so a field of any length matches without backtracking or recursion.
    """
    quantifier = "++" if required else "*+"
    sep = separator_pattern(sep)
    return (
        f'(?:"(?:[^"]++|""){quantifier}"|[^"{sep}]{quantifier})'
        if quoted
        else f"[^{sep}]{quantifier}"
    )


def split_fields(line: ColumnOrName, sep: str = ",", limit: int = -1) -> Column:
    """Split a line on ``sep``, keeping empty fields. Quotes are treated as ordinary characters."""
    return split(line, separator_pattern(sep), limit)


def split_quoted_fields(line: ColumnOrName, sep: str = ",") -> Column:
    """Split a well-formed RFC 4180 line into fields, preserving their quotes."""
    field_and_separator = f"({field_pattern(sep, quoted=True)}){separator_pattern(sep)}"
    return regexp_extract_all(concat(line, lit(sep)), lit(field_and_separator), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape its doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_key_value(line: ColumnOrName, sep: str = "\t") -> tuple[Column, Column]:
    """Split a line into key and value at the first separator. With no separator, the value is empty."""
    parts = split_fields(line, sep, limit=2)
    return get(parts, 0), coalesce(get(parts, 1), lit(""))


def join_fields(columns: Sequence[ColumnOrName], sep: str = "\t") -> Column:
    """Build an unquoted line. Nulls become empty fields and each CR or LF a space, preserving record structure."""
    fields = [coalesce(as_column(column).cast("string"), lit("")) for column in columns]
    line = concat_ws(sep, *fields)
    return replace(replace(line, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def quote_if_needed(field: ColumnOrName) -> Column:
    """Quote a CSV field and escape its inner quotes, but only if it contains a comma or a double quote."""
    text = as_column(field).cast("string")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.contains(",") | text.contains('"'), quoted).otherwise(text)


def is_ambiguous_line(columns: Sequence[ColumnOrName], sep: str = "\t") -> Column:
    """Check whether text fields without line breaks may fail to round-trip through ``join_fields``.

    An embedded separator shifts later fields, and readers strip a byte-order mark at the start of a file.
    """
    text = concat_ws("", *columns)
    return text.contains(sep) | text.startswith("\ufeff")


def whole_number(text: ColumnOrName) -> Column:
    """Parse ASCII digits, with optional sign and surrounding spaces, as a long; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("long"))


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date in year 1 or later; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def normalize_key(key: ColumnOrName) -> Column:
    """Lowercase a key, trim surrounding spaces and strip leading zeros from its numbers."""
    return regexp_replace(lower_case(trim(key)), r"(?<![0-9])0+(?=[0-9])", "")
