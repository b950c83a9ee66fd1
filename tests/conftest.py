"""Register the shared fixtures with pytest."""

from tests.fixtures import (
    as_if_huge,
    either_scale,
    empty_tables,
    large_tables,
    medium_tables,
    odd_tables,
    small_tables,
    spark,
)

__all__ = [
    "as_if_huge",
    "either_scale",
    "empty_tables",
    "large_tables",
    "medium_tables",
    "odd_tables",
    "small_tables",
    "spark",
]
