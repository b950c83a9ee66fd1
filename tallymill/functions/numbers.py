"""Numeric helpers that guard against silent overflow and division by zero, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    raise_error,
    try_divide,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column


def to_wide_decimal(number: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38, 0)`` so that sums of 64-bit values do not overflow."""
    return as_column(number).cast("decimal(38, 0)")


def to_long_checked(total: ColumnOrName) -> Column:
    """Cast a decimal total to a 64-bit integer, failing the job on overflow."""
    total = as_column(total)
    overflow_error = raise_error(
        format_string("The total %s does not fit in 64 bits", total.cast("string"))
    )
    return coalesce(total.try_cast("long"), when(total.isNotNull(), overflow_error))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float = 0.0
) -> Column:
    """Divide as doubles, returning ``default`` if either operand is null or ``denominator`` is zero."""
    quotient = try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
    return coalesce(quotient, lit(default))


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with zero, e.g. after an outer join or a sum over no rows."""
    return coalesce(as_column(number), lit(0))
