"""Per-task steps of near-duplicate detection: sketching texts, then screening and verifying candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallymill.functions.arrays import (
    lengths_to_offsets,
    from_matrix,
    splitmix64,
    parent_indices,
    iter_batch_ranges,
    concat_ranges,
    to_matrix,
)
from tallymill.llm.setsketch import REGISTER_TYPE, JointEstimate, sketch_sets
from tallymill.llm.words import NON_WHITESPACE, Words, shingles

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, registers binary"
LABEL_SCHEMA = "node long, doc_id long, is_guest boolean, label long"
CELL_ASSIGNMENT_SCHEMA = "cell long, node long, n_shingles long, is_guest boolean"

_PAIRS_PER_BATCH = 1 << 12
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose sets of ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``."""

    threshold: float
    shingle_words: int
    miss_rate: float

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes and their offsets.

        A text with at least one word but fewer than ``shingle_words`` is padded to a single shingle.
        """
        words = Words(texts, NON_WHITESPACE)
        word_counts = np.diff(words.bounds)
        padding = np.where(
            word_counts > 0, np.maximum(self.shingle_words - word_counts, 0), 0
        )
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        hashes, offsets = shingles(
            padded, lengths_to_offsets(word_counts + padding), self.shingle_words
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        distinct_idx = np.flatnonzero(is_new[:-1])
        return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def sketch(self, texts: pa.Array) -> list:
        """Compute the ``SKETCH_SCHEMA`` columns for each text. Equal shingle sets share a 128-bit fingerprint."""
        hashes, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        fingerprints = np.zeros((len(texts), 2), np.uint64)
        for half, values in enumerate((hashes, splitmix64(hashes))):
            fingerprints[sizes > 0, half] = np.add.reduceat(
                values, offsets[:-1][sizes > 0]
            )
        return [
            sizes,
            from_matrix(fingerprints),
            from_matrix(sketch_sets(hashes, offsets)),
        ]

    def link_around_leaders(
        self, cells: pa.Table, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Label every row (``LABEL_SCHEMA``), verifying only those with a sketch similar to their cell leader's."""
        cells = cells.take(
            np.lexsort((~cells["leads"].to_numpy(), parent_indices(offsets)))
        )
        is_candidate = self._may_link(
            _unpack_sketches(cells),
            np.arange(cells.num_rows),
            offsets[parent_indices(offsets)],
        )
        return self._label(cells, offsets, np.flatnonzero(is_candidate))

    def link_all(
        self, cells: pa.Table, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Label every row (``LABEL_SCHEMA``), verifying all pairs within each cell."""
        return self._label(cells, offsets, np.arange(cells.num_rows))

    def screen(self, tiles: pa.Table, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Find candidate guest-host pairs with different labels in each tile.

        Yields ``CELL_ASSIGNMENT_SCHEMA`` rows that assign both members of each pair to the host's cell.
        """
        node, label, cell, is_guest, is_outsider = (
            tiles[name].to_numpy()
            for name in ("node", "label", "cell", "is_guest", "is_outsider")
        )
        sketches = _unpack_sketches(tiles)
        guests = np.flatnonzero(is_guest)
        hosts = np.flatnonzero(~is_guest)
        host_offsets = np.searchsorted(hosts, offsets)
        tile_idx = parent_indices(offsets)[guests]
        n_hosts = np.diff(host_offsets)[tile_idx]
        cell_ids, cell_idx = np.unique(cell, return_inverse=True)

        assignments = [np.zeros(0, np.int64)]
        for start, end in iter_batch_ranges(
            lengths_to_offsets(n_hosts), _PAIRS_PER_BATCH
        ):
            guest = np.repeat(guests[start:end], n_hosts[start:end])
            host = hosts[
                concat_ranges(host_offsets[tile_idx[start:end]], n_hosts[start:end])
            ]
            # A pair of ``is_outsider`` rows appears twice, once with each as the guest, so keep only one ordering.
            needs_check = (label[guest] != label[host]) & (
                ~is_outsider[host] | (node[guest] < node[host])
            )
            guest = guest[needs_check]
            host = host[needs_check]
            is_candidate = self._may_link(sketches, guest, host)
            assignments.append(
                np.unique(
                    np.stack([guest, host])[:, is_candidate] * len(cell_ids)
                    + cell_idx[host[is_candidate]]
                )
            )
        row, assigned_idx = np.divmod(
            np.unique(np.concatenate(assignments)), len(cell_ids)
        )
        columns = {
            "cell": cell_ids[assigned_idx],
            "node": node[row],
            "n_shingles": sketches[1][row],
            "is_guest": is_guest[row],
        }
        yield pa.record_batch(columns)

    def _may_link(
        self,
        sketches: tuple[np.ndarray, np.ndarray],
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        registers, sizes = sketches
        estimate = JointEstimate(
            registers.take(left, 0), registers.take(right, 0), sizes[left], sizes[right]
        )
        return estimate.may_reach(self.threshold, self.miss_rate)

    def _links(self, n_shared: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            n_shared * ratio.denominator >= (total_sizes - n_shared) * ratio.numerator
        )

    def _label(
        self, cells: pa.Table, offsets: np.ndarray, candidates: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Label each row with the ``doc_id`` of the first row in its connected component.

        Edges are verified matches between ``candidates`` in the same cell.
        """
        hashes, set_offsets = self.shingle_sets(cells["text"].take(candidates))
        roots = np.arange(cells.num_rows)
        for start, end in pairwise(np.searchsorted(candidates, offsets).tolist()):
            if end - start > 1:
                member_offsets = set_offsets[start : end + 1]
                sizes = np.diff(member_offsets)
                adjacency = self._links(
                    _intersection_sizes(
                        hashes[member_offsets[0] : member_offsets[-1]], member_offsets
                    ),
                    sizes[:, None] + sizes,
                )
                roots[candidates[start:end]] = candidates[
                    start + _label_components(adjacency)
                ]
        labels = cells["doc_id"].take(roots)
        return iter(
            cells.select(["node", "doc_id", "is_guest"])
            .append_column("label", labels)
            .to_batches()
        )


def _unpack_sketches(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return to_matrix(table["registers"], REGISTER_TYPE), table["n_shingles"].to_numpy()


def _intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose in column blocks.

    Only the off-diagonal entries are meaningful.
    """
    order = np.argsort(hashes)
    is_repeat = np.concatenate([[False], np.diff(hashes[order]) == 0, [False]])
    shared_idx = np.flatnonzero(is_repeat[:-1] | is_repeat[1:])
    rows = parent_indices(offsets)[order[shared_idx]]
    columns = np.cumsum(~is_repeat[shared_idx]) - 1
    n_sets = len(offsets) - 1
    n_columns = columns.max(initial=-1) + 1
    counts = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, width := _MATRIX_CELLS // n_sets):
        entries = slice(*np.searchsorted(columns, [start, start + width]))
        block = np.zeros((n_sets, min(width, n_columns - start)), np.float32)
        block[rows[entries], columns[entries] - start] = 1
        counts += (block @ block.T).astype(np.int64)
    return counts


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return roots
