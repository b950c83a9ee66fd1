"""Tall-and-skinny matrices as DataFrames with one ``vector`` per row. Only their small Gram matrices are collected."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, sequence, transform, xxhash64

from tallymill.functions.arrays import from_lists, to_lists


def random_vector(key_col: str, dim: int, seed: int) -> Column:
    """Generate ``dim`` pseudorandom values in [-1, 1], determined only by ``key_col`` and ``seed``."""
    return transform(
        sequence(lit(1), lit(dim)), lambda i: xxhash64(lit(seed), i, key_col) / 2.0**63
    )


def weighted_sums(entries: DataFrame, key_col: str, dim: int) -> DataFrame:
    """Sum ``weight * vector`` grouped by ``key_col``, which is a sparse-dense matrix product."""
    sums = ", ".join(f"sum(weight * vector[{i}])" for i in range(dim))
    return entries.groupBy(key_col).agg(expr(f"array({sums})").alias("vector"))


def gram_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the Gram matrix ``A.T @ A``, where ``vectors`` holds the rows of ``A``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    entries = (
        vectors.select("vector")
        .mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    gram = np.zeros(dim * dim)
    for index, value in entries.collect():
        gram[index] = value
    return gram.reshape(dim, dim)


def map_rows(vectors: DataFrame, func: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Transform the ``vector`` column by applying ``func`` to each batch of rows as a matrix."""

    def transform_batch(column: pa.Array) -> pa.Array:
        return as_lists(func(as_matrix(column)))

    return vectors.withColumn(
        "vector", arrow_udf(transform_batch, "array<double>")("vector")
    )


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return from_lists(column)[0].reshape(len(column), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
