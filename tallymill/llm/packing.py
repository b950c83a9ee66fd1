"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

A document is split only if it exceeds the sequence length, into full sequences plus a remainder (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). Each task buffers a pool of documents and assigns their
segments, longest first, to the fullest sequence with enough remaining capacity. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    monotonically_increasing_id,
    transform,
)

from tallymill.functions.arrays import (
    lengths_to_offsets,
    from_binary,
    from_matrix,
    concat_ranges,
    to_lists,
    to_matrix,
)
from tallymill.llm.bpe import ByteBpe
from tallymill.llm.frames import (
    with_arrow_columns,
    limit_arrow_batch_size,
    iter_batches,
    sanitize_text,
)
from tallymill.sources.storage import Storage

LAYOUT_METADATA_FILE = "_layout.json"

_SEQUENCES_SCHEMA = (
    "n_tokens int, doc_ids array<long>, doc_offsets array<long>, cu_seqlens array<int>, "
    "input_ids binary, position_ids binary"
)
_TOKENS_PER_MATRIX = 1 << 20


@dataclass(frozen=True)
class SequenceLayout:
    """Storage layout of a sequence: its length, padding token id, and the NumPy dtype of its ids and positions."""

    length: int
    pad_id: int
    dtype: str

    @classmethod
    def for_tokenizer(cls, tokenizer: ByteBpe, length: int = 2048) -> SequenceLayout:
        """Create a layout that pads with the first unused token id and stores 16-bit values when they fit."""
        return cls(
            length,
            tokenizer.n_ids,
            "<u2" if max(tokenizer.n_ids, length) < 1 << 16 else "<u4",
        )

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert an Arrow ``input_ids`` or ``position_ids`` column to a matrix with one sequence per row."""
        return to_matrix(column, self.dtype).reshape(-1, self.length)


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    layout: SequenceLayout,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize and pack ``docs``, about ``pool_tokens`` tokens at a time. Return one row per sequence:

    - ``sequence_id`` and ``n_tokens``: the sequence's id and its length excluding trailing padding;
    - ``doc_ids`` and ``doc_offsets``: each segment's source document and its token offset in that document;
    - ``cu_seqlens``: cumulative segment lengths, starting at 0;
    - ``input_ids`` and ``position_ids``: the sequence's row in each matrix. Positions restart at 0 for each
      segment and are 0 in the padding.

    Every token is packed exactly once. Null or empty texts produce no segments, and empty input produces no
    sequences. Duplicate rows are each packed, null ids are preserved, and other columns are ignored.
    Segments of equal length are assigned in input order.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _iter_token_pools(batches, tokenizer, layout, pool_tokens):
            doc_ids, tokens, lengths = zip(*pool)
            yield from _pack_pool(
                pa.concat_arrays(doc_ids),
                np.concatenate(tokens),
                np.concatenate(lengths),
                layout,
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    return texts.mapInArrow(pack_partition, _SEQUENCES_SCHEMA).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )


def write_packed(sequences: DataFrame, layout: SequenceLayout, path: str) -> None:
    """Write sequences to a new directory as Parquet. The layout metadata is written last as a completion marker."""
    # Dictionary encoding and statistics on whole matrix rows slow down the write and do not help readers.
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("input_ids", "position_ids")
    }
    options |= {
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in ("input_ids", "position_ids")
    }
    sequences.write.options(**options).parquet(path)
    Storage(sequences.sparkSession).write_note(
        f"{path}/{LAYOUT_METADATA_FILE}", asdict(layout)
    )


def read_packed(spark: SparkSession, path: str) -> tuple[DataFrame, SequenceLayout]:
    """Read the sequences and layout written by ``write_packed``."""
    layout = SequenceLayout(
        **Storage(spark).read_note(f"{path}/{LAYOUT_METADATA_FILE}")
    )
    return (
        spark.read.schema(f"sequence_id long, {_SEQUENCES_SCHEMA}").parquet(path),
        layout,
    )


def unpack_segments(sequences: DataFrame, layout: SequenceLayout) -> DataFrame:
    """Return (``doc_id``, ``doc_offset``, ``token_ids``) per segment. Concatenate by offset to rebuild a document."""

    def decode_input_ids(packed_ids: pa.Array) -> list[pa.Array]:
        token_ids, offsets = from_binary(packed_ids, layout.dtype)
        return [to_lists(token_ids.astype(np.int32), offsets)]

    decoded = with_arrow_columns(
        sequences, col("input_ids"), "ids array<int>", decode_input_ids
    )
    starts = col("cu_seqlens")
    segments = transform(
        "doc_ids", lambda _, i: F.slice("ids", starts[i] + 1, starts[i + 1] - starts[i])
    )
    return decoded.select(inline(arrays_zip("doc_ids", "doc_offsets", segments))).toDF(
        "doc_id", "doc_offset", "token_ids"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin id assigned to each item. Lengths must be between 1 and ``capacity``."""
    open_bins, n_bins = _BinCapacityTree(capacity), 0
    bin_ids = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, remaining = open_bins.take_tightest(length) or (n_bins, capacity)
        bin_ids[item_idx], n_bins = bin_id, max(n_bins, bin_id + 1)
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
    return bin_ids


class _BinCapacityTree:
    """Segment tree of bins indexed by remaining capacity. Each node stores the maximum over the bins in its subtree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._n_leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        remaining = node - self._n_leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._n_leaves + remaining
        max_remaining = remaining if self._bins[remaining] else 0
        while node and self._most[node] != max_remaining:
            self._most[node] = max_remaining
            node, max_remaining = node // 2, max(max_remaining, self._most[node ^ 1])


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch],
    tokenizer: ByteBpe,
    layout: SequenceLayout,
    pool_tokens: int,
) -> Iterator[list]:
    """Yield lists of (document ids, tokens, lengths), each holding about ``pool_tokens`` tokens."""
    pool, pool_size = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_batches(batch["text"]):
            tokens, offsets = tokenizer.encode(texts)
            # Use take() to copy the ids; a slice would keep the batch's texts in memory.
            pool.append(
                (
                    doc_ids.take(np.arange(len(texts))),
                    tokens.astype(layout.dtype),
                    np.diff(offsets),
                )
            )
            doc_ids = doc_ids[len(texts) :]
            pool_size = pool_size + len(tokens) + len(texts)
            if pool_size >= pool_tokens:
                yield pool
                pool, pool_size = [], 0
    if pool:
        yield pool


def _pack_pool(
    doc_ids: pa.Array,
    tokens: np.ndarray,
    doc_lengths: np.ndarray,
    layout: SequenceLayout,
) -> Iterator[pa.RecordBatch]:
    n_segments = -(-doc_lengths // layout.length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_segments)
    doc_offsets = concat_ranges(0, n_segments) * layout.length
    lengths = np.minimum(doc_lengths[doc_idx] - doc_offsets, layout.length)
    pool_offsets = lengths_to_offsets(doc_lengths)[doc_idx] + doc_offsets

    bin_ids = best_fit_decreasing(lengths, layout.length)
    order = np.lexsort((-lengths, bin_ids))
    bin_offsets = lengths_to_offsets(np.bincount(bin_ids))
    n_bins = len(bin_offsets) - 1
    for start, end in pairwise(
        [*range(0, n_bins, max(1, _TOKENS_PER_MATRIX // layout.length)), n_bins]
    ):
        segment_idx = order[bin_offsets[start] : bin_offsets[end]]
        list_offsets = bin_offsets[start : end + 1] - bin_offsets[start]
        cumulative_lengths = lengths_to_offsets(lengths[segment_idx])
        n_tokens = np.diff(cumulative_lengths[list_offsets])
        segment_ends = cumulative_lengths[1:] - np.repeat(
            cumulative_lengths[list_offsets[:-1]], np.diff(list_offsets)
        )

        token_mask = np.arange(layout.length) < n_tokens[:, None]
        input_ids = np.full(token_mask.shape, layout.pad_id, layout.dtype)
        position_ids = np.zeros(token_mask.shape, layout.dtype)
        input_ids[token_mask] = tokens[
            concat_ranges(pool_offsets[segment_idx], lengths[segment_idx])
        ]
        position_ids[token_mask] = concat_ranges(0, lengths[segment_idx])
        columns = {
            "n_tokens": n_tokens.astype(np.int32),
            "doc_ids": to_lists(doc_ids.take(doc_idx[segment_idx]), list_offsets),
            "doc_offsets": to_lists(doc_offsets[segment_idx], list_offsets),
            "cu_seqlens": to_lists(
                np.insert(segment_ends, list_offsets[:-1], 0).astype(np.int32),
                list_offsets + np.arange(len(list_offsets)),
            ),
            "input_ids": from_matrix(input_ids),
            "position_ids": from_matrix(position_ids),
        }
        yield pa.record_batch(columns)
