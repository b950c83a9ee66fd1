"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of ``SPLIT_PATTERN``. Each alternative in the pattern depends on the classes of
adjacent characters, so a whole batch is split with a few vectorized operations instead of one match at a time.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.functions.arrays import concat_ranges, to_binary

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Arrow treats these four as whitespace, but the pattern uses Unicode's White_Space property, which excludes them.
_INFORMATION_SEPARATORS = [0x1C, 0x1D, 0x1E, 0x1F]


class PreTokenizer:
    """Finds the matches of ``SPLIT_PATTERN`` in UTF-8 bytes."""

    def __init__(self):
        all_code_points = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
        data = np.frombuffer(all_code_points.encode(), np.uint8)
        characters = to_binary(
            data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ).view(pa.string())
        self._class_of = np.full(len(characters), _OTHER, np.uint8)
        for char_class, predicate in (
            (_LETTER, pc.utf8_is_alpha),
            (_NUMBER, pc.utf8_is_numeric),
            (_SPACE, pc.utf8_is_space),
        ):
            self._class_of[predicate(characters).to_numpy(zero_copy_only=False)] = (
                char_class
            )
        self._class_of[_INFORMATION_SEPARATORS] = _OTHER

    def cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that delimit the pieces of the texts concatenated in ``data``."""
        classes = self._classes(data)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[text_offsets] = True
        is_piece_start = is_text_start.copy()
        is_piece_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run if text follows. A plain space is prepended to that text.
        is_space = classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        is_prefix_space = is_last_space & (data[:-1] == ord(" "))
        is_piece_start[1:-1] &= ~is_prefix_space
        is_piece_start[:-2] |= is_prefix_space
        standalone_spaces = np.flatnonzero(is_last_space & ~is_prefix_space)
        while (is_continuation := (data[standalone_spaces] & 0xC0) == 0x80).any():
            standalone_spaces -= is_continuation
        is_piece_start[standalone_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_piece_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_piece_start[matches + 1] = False
            is_piece_start[matches + 1 + len(suffix)] = True
        return np.flatnonzero(is_piece_start)

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._class_of[:256].tobytes()), np.uint8
        )
        lead_byte_idx = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_byte_idx] >= 0xE0) + (data[lead_byte_idx] >= 0xF0)
        multibyte_idx = concat_ranges(lead_byte_idx, widths)
        code_points = np.frombuffer(
            data[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[multibyte_idx] = np.repeat(self._class_of[code_points], widths)
        return classes
