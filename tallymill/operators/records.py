"""Operators for reshaping records. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    format_string,
    get,
    lit,
    raise_error,
    when,
)

from tallymill.functions.fields import split_fields, whole_number


def project_fields(
    df: DataFrame,
    line_col: str,
    field_indices: Mapping[str, int],
    sep: str = ",",
    strict: bool = False,
) -> DataFrame:
    """Split ``line_col`` and replace it with the fields at the given 0-based indices.

    A line with too few fields produces nulls, or fails the job if ``strict``.
    """
    n_required = max(field_indices.values()) + 1
    fields = split_fields(line_col, sep, limit=n_required + 1)
    if strict:
        missing_fields_error = raise_error(
            format_string("Too few fields: '%s'", line_col)
        )
        fields = when(array_size(fields) >= n_required, fields).otherwise(
            missing_fields_error
        )
    passthrough_cols = [name for name in df.columns if name != line_col]
    return df.select(
        *passthrough_cols,
        *[get(fields, index).alias(name) for name, index in field_indices.items()],
    )


def drop_header_rows(df: DataFrame, column: str, header_value: str) -> DataFrame:
    """Drop every row whose ``column`` equals ``header_value``, wherever it appears in the file. Nulls are kept."""
    return df.filter(~col(column).eqNullSafe(header_value))


def swap_key_value(
    df: DataFrame, key_col: str, value_col: str, strict: bool = True
) -> DataFrame:
    """Convert (key, integer string) to (integer, key). Invalid rows fail the job, or are dropped if not ``strict``."""
    parsed_value = whole_number(value_col)
    if strict:
        parsed_value = coalesce(
            parsed_value,
            raise_error(format_string("Not a 64-bit integer: '%s'", value_col)),
        )
    swapped_df = df.select(parsed_value.alias(value_col), key_col)
    return swapped_df if strict else swapped_df.filter(col(value_col).isNotNull())


def tagged_union(
    dfs_by_tag: Mapping[str, DataFrame], tag_col: str = "tag"
) -> DataFrame:
    """Union DataFrames by name, with a leading column tagging each row's source. Missing columns become null."""
    tagged_dfs = [
        df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
