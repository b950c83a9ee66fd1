"""Column expressions for validating ratings and parsing movie catalog fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    lit,
    regexp_extract,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.fields import split_fields

# Valid ratings and their text format in input files ('.0' is optional).
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
RATING_PATTERN = r"(?:[0-4]\.5|[1-5](?:\.0)?)"
# Catalog placeholder for a movie without genres.
NO_GENRES = "(no genres listed)"


def is_valid_rating(rating: ColumnOrName) -> Column:
    """Check whether a rating is one of the values in ``RATING_SCALE``."""
    return as_column(rating).isin(*RATING_SCALE)


def genre_list(genres: ColumnOrName) -> Column:
    """Return the distinct genres in a pipe-delimited string, without normalizing them. Null gives an empty array."""
    parts = split_fields(coalesce(as_column(genres), lit("")), "|")
    return array_except(parts, array(lit(""), lit(NO_GENRES)))


def release_decade(title: ColumnOrName) -> Column:
    """Return the decade (e.g. '1990s') of a title's trailing parenthesized year, or 'unknown' if it has none."""
    digits = regexp_extract(title, r"\(([0-9]{3})[0-9]\) *\z", 1)
    return when(digits != "", concat(digits, lit("0s"))).otherwise("unknown")
