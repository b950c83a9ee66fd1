"""Tokenize batches of texts into byte ranges and 64-bit hashes without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallymill.functions.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
    to_binary,
)

# Lookup tables marking which bytes belong to a word. Both treat all non-ASCII characters as word characters.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_BLOCK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_BLOCK_BYTES + 1)], np.uint64
)


class Words:
    """Tokenized ``texts`` with A-Z lowercased. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]``.

    ``data`` holds the space-padded texts; ``starts``, ``ends`` and ``text_starts`` are byte offsets into it.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *encoded, b" " * _BLOCK_BYTES]).lower()
        in_word = np.frombuffer(joined.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64))
            + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all of its bytes."""
        block_view = np.ndarray(
            len(self.data) - _BLOCK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(
            block_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _BLOCK_BYTES)]
        )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO

        long_words = np.flatnonzero(lengths > _BLOCK_BYTES)
        n_extra_blocks = (lengths[long_words] - 1) // _BLOCK_BYTES
        word_idx = np.repeat(long_words, n_extra_blocks)
        offsets = concat_ranges(1, n_extra_blocks) * _BLOCK_BYTES
        blocks = (
            block_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, _BLOCK_BYTES)]
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(splitmix64(blocks) + offsets.view(np.uint64)),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
        return splitmix64(hashes)

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words in ``selection`` (all by default) as an Arrow string array."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        return to_binary(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).view(pa.string())


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, in order, and the per-text offsets into them."""
    n_windows = max(0, len(hashes) - width + 1)
    rolling_hashes = hashes[:n_windows].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += hashes[shift : shift + n_windows]
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return splitmix64(
        rolling_hashes[concat_ranges(offsets[:-1], counts)]
    ), lengths_to_offsets(counts)
