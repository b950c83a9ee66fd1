"""Vectorized byte-level BPE encoding and decoding using padded matrices.

The distinct pieces (pre-tokens) in a batch are bucketed by length, and each bucket becomes a matrix of token ids.
Each iteration merges the leftmost lowest-rank pair in every row, compacts the rows, and looks up the two new
adjacent pairs in a hash table. The resulting ids match those from ``tiktoken`` for the same ranks.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    from_binary,
    from_lists,
    to_binary,
    to_lists,
)
from tallymill.llm.frames import with_arrow_columns, sanitize_text
from tallymill.llm.pieces import PreTokenizer

# Three ids pack into one 64-bit table entry, and an id plus a column index packs into 32 bits.
_ID_BITS, _COLUMN_BITS = 21, 10
_NO_TOKEN_ID = (1 << _ID_BITS) - 1
_BUCKET_WIDTHS = (1, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 512)
_CELLS_PER_MATRIX = 1 << 17


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to ``docs``, plus the ``decoded`` bytes if ``round_trip`` is set.

    Null or empty text yields no tokens, and there is no length limit. Duplicate rows are preserved, existing
    columns with the output names are overwritten, and empty input yields empty output. No shuffle is required.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = tokenizer.encode(texts)
        id_lists = to_lists(ids, offsets)
        return [
            id_lists,
            np.diff(offsets),
            *([tokenizer.decode(id_lists)] if round_trip else []),
        ]

    output_schema = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return with_arrow_columns(
        docs, sanitize_text(text_col), output_schema, encode_batch
    )


def decode_ids(
    df: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. Null lists yield empty bytes; null or unknown ids yield U+FFFD."""
    return with_arrow_columns(
        df, col(ids_col), "decoded binary", lambda ids: [tokenizer.decode(ids)]
    )


class ByteBpe:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self.n_ids = max(ranks.values()) + 1
        if self.n_ids > _NO_TOKEN_ID:
            raise ValueError(f"A vocabulary may have at most {_NO_TOKEN_ID} ids")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self.n_ids + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _MergeTable(ranks)
        self._cutter = PreTokenizer()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for ``texts`` and each text's offsets into it."""
        data, text_offsets = from_binary(texts)
        piece_offsets = self._cutter.cut(data, text_offsets)
        pieces = to_binary(data, piece_offsets).dictionary_encode()
        ids, offsets = from_lists(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return ids, offsets[np.searchsorted(piece_offsets, text_offsets)]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = from_lists(id_lists)
        safe_ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids).astype(
            np.int32, copy=False
        )
        tokens = self._tokens.fill_null("\ufffd".encode()).take(safe_ids)
        return pc.binary_join(to_lists(tokens, offsets), b"")

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as a list of token ids.

        Ids are buffered at the piece's byte offsets, which is safe because a piece never has more tokens than bytes.
        """
        data, offsets = from_binary(pieces)
        starts = offsets[:-1]
        byte_ids = self._byte_ids[data]
        ids = np.full(len(data), _NO_TOKEN_ID, np.int32)
        ids[starts] = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN_ID).to_numpy()
        )
        lengths = np.where(ids[starts] == _NO_TOKEN_ID, np.diff(offsets), 0)

        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for chunk_start in range(
                0, len(bucket), n_rows := _CELLS_PER_MATRIX // width
            ):
                rows = bucket[chunk_start : chunk_start + n_rows]
                indices = starts[rows] + np.arange(width)[:, None]
                mask = indices < offsets[rows + 1]
                ids[indices[mask]] = self._merge_rows(
                    np.where(mask, byte_ids.take(indices, mode="clip"), _NO_TOKEN_ID)
                )[mask]
        for piece_idx in np.flatnonzero(lengths > _BUCKET_WIDTHS[-1]):
            merged = self._merge_long_piece(
                byte_ids[offsets[piece_idx] : offsets[piece_idx + 1]]
            )
            ids[starts[piece_idx] : starts[piece_idx] + len(merged)] = merged

        is_token = ids != _NO_TOKEN_ID
        return to_lists(ids[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_rows(self, columns: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each padded row. Each iteration removes one column and drops finished rows.

        ``columns`` is the transposed matrix, because NumPy is fast along the long axis and slow along the short one.
        """
        merged, row_indices = np.full_like(columns, _NO_TOKEN_ID), np.arange(
            columns.shape[1]
        )
        # Pad one column on each side so that every merge has two neighbours.
        ranks = np.pad(
            self._pairs.ranks(columns[:-1], columns[1:]),
            ((1, 1), (0, 0)),
            constant_values=_NO_TOKEN_ID,
        )
        ids = np.pad(columns, ((1, 1), (0, 0)), constant_values=_NO_TOKEN_ID)
        while True:
            col_indices = np.arange(len(ranks), dtype=np.int32)[:, None]
            packed_min = (ranks << _COLUMN_BITS | col_indices).min(axis=0)
            if (finished := packed_min >> _COLUMN_BITS == _NO_TOKEN_ID).any():
                merged[: len(ids) - 2, row_indices[finished]] = ids[1:-1].compress(
                    finished, axis=1
                )
                if finished.all():
                    return merged
                row_indices, ids, ranks, packed_min = (
                    arr.compress(~finished, -1)
                    for arr in (row_indices, ids, ranks, packed_min)
                )
            new_ids = packed_min >> _COLUMN_BITS
            merge_pos = packed_min & (1 << _COLUMN_BITS) - 1
            shift_mask = col_indices >= merge_pos
            ids, ranks = ids[:-1] + shift_mask * np.diff(ids, axis=0), ranks[
                :-1
            ] + shift_mask[:-1] * np.diff(ranks, axis=0)

            n_rows = len(row_indices)
            flat_idx = merge_pos * n_rows + np.arange(n_rows)
            ids.put(flat_idx, new_ids)
            ranks.put(
                flat_idx - n_rows,
                self._pairs.ranks(ids.take(flat_idx - n_rows), new_ids),
            )
            ranks.put(flat_idx, self._pairs.ranks(new_ids, ids.take(flat_idx + n_rows)))

    def _merge_long_piece(self, byte_ids: np.ndarray) -> list[int]:
        """Apply BPE merges using a heap, since the matrix approach is quadratic in the piece length."""
        ids = [_NO_TOKEN_ID, *byte_ids.tolist(), _NO_TOKEN_ID]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        get_rank = self._pairs.as_dict().get
        heap = sorted(
            (rank, pos)
            for pos, pair in enumerate(pairwise(ids))
            if (rank := get_rank(pair)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank((ids[pos], ids[next_pos[pos]])) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = rank, _NO_TOKEN_ID
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (rank := get_rank((ids[left], ids[next_pos[left]]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in ids if token != _NO_TOKEN_ID]


class _MergeTable:
    """A linear-probing hash table that maps a pair of token ids to the merged token's id.

    Each entry packs all three ids. Empty slots hold -1, whose low bits equal ``_NO_TOKEN_ID``.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]] << _ID_BITS | ranks[token[split:]]) << _ID_BITS | rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        entries = np.array(merges, np.int64)
        indices = np.arange(len(merges))
        self._bits = (4 * len(entries) + 1).bit_length()
        entries = entries[np.argsort(self._home(entries >> _ID_BITS))]
        # Entries are sorted by home slot, so a collision resolves to the slot after the previous entry.
        slots = (
            np.maximum.accumulate(self._home(entries >> _ID_BITS) - indices) + indices
        )
        self._entries = np.full(
            max(1 << self._bits, slots.max(initial=0) + 2), -1, np.int64
        )
        self._entries[slots] = entries
        self._dict: dict[tuple[int, int], int] | None = None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_TOKEN_ID`` (greater than any rank) if it cannot be merged."""
        keys = (left.astype(np.int64) << _ID_BITS | right).ravel()
        slots = self._home(keys)
        entries = self._entries.take(slots)
        collisions = np.flatnonzero((entries >> _ID_BITS != keys) & (entries >= 0))
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed = self._entries.take(slots[collisions])
            collisions = collisions[
                (probed >> _ID_BITS != keys[collisions]) & (probed >= 0)
            ]
        return (entries.astype(np.int32) & _NO_TOKEN_ID).reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        """Return the table as a cached dict for single-pair lookups."""
        if self._dict is None:
            entries = self._entries[self._entries >= 0].tolist()
            self._dict = {
                divmod(entry >> _ID_BITS, 1 << _ID_BITS): entry & _NO_TOKEN_ID
                for entry in entries
            }
        return self._dict

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - self._bits)).view(
            np.int64
        )
