"""Task-level operations for the suffix tree: hash n-grams and pack them by shard for the shuffle.

Shuffling one row per n-gram would cost more than the computation itself. Instead, each task sorts a batch's
distinct n-grams by hash and emits one row of arrays per shard. Shards are hash ranges, so the n-grams of a
frequent word are spread across all shards, and even the most frequent n-gram takes only one entry per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tallymill.functions.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    find_run_offsets,
    from_binary,
    from_matrix,
    splitmix64,
    parent_indices,
    concat_ranges,
    to_binary,
    to_matrix,
)
from tallymill.llm.bloom import BloomFilter
from tallymill.llm.frames import iter_batches
from tallymill.llm.words import NON_WHITESPACE, Words

PACKED_COUNTS_SCHEMA = "shard long, contexts binary, suffixes binary, counts binary"
COUNTS_SCHEMA = "key long, context long, suffix long, count long"
TEXTS_SCHEMA = "doc_id long, n_tokens long, sums binary, entries binary"
LOOKUP_REQUEST_SCHEMA = "shard long, n_keys long, gaps binary"
LOOKUP_RESPONSE_SCHEMA = "block long, shard long, n_keys long, facts binary"
SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, mean_context double"

# Tree statistics for an n-gram; all zeros if it is not in the tree. Only unigrams have a token count.
NODE_STATS_DTYPE = np.dtype(
    [("token_count", "<i8"), ("log_step", "<f4"), ("depth_step", "<i2")]
)

_END_TOKEN = np.uint64(1)


class _Tokens:
    """Hashed words of a batch of texts. Each text is followed by an end token, which is also the next start marker.

    The tokens of text ``i`` are at positions ``(bounds[i], bounds[i + 1]]``. ``history`` holds the number of
    preceding tokens in the same text, including the start marker.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = Words(texts, NON_WHITESPACE)
        self.symbols = np.insert(words.hashes(), words.bounds, _END_TOKEN)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.history = np.append(0, concat_ranges(1, np.diff(self.bounds)))

    def keys(self, max_depth: int) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each token, for each context length from 0 to ``max_depth``."""
        keys_by_depth = [_ngram_key(np.zeros_like(self.symbols), self.symbols)]
        for _ in range(max_depth):
            keys_by_depth.append(
                _ngram_key(np.roll(keys_by_depth[-1], 1), keys_by_depth[-1])
            )
        return keys_by_depth


@dataclass(frozen=True)
class NgramCounter:
    """Counts the tokens that follow contexts of ``depth`` tokens.

    An n-gram cannot be more frequent than its context or suffix, so both must pass the ``frequent`` Bloom filter.
    """

    depth: int
    min_count: int
    n_shards: int
    frequent: BloomFilter | None = None

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate the n-grams in batches of ``text`` and yield ``PACKED_COUNTS_SCHEMA`` rows."""
        for batch in batches:
            for texts in iter_batches(batch["text"]):
                contexts, suffixes = self._grams(_Tokens(texts))
                keys = _ngram_key(contexts, suffixes)
                order = np.argsort(keys)
                run_offsets = find_run_offsets(keys[order])
                unique_idx = order[run_offsets[:-1]]
                columns = {
                    "contexts": contexts[unique_idx],
                    "suffixes": suffixes[unique_idx],
                    "counts": np.uint32(np.diff(run_offsets)),
                }
                shards, offsets = _split_by_shard(keys[unique_idx], self.n_shards)
                packed = {
                    name: to_binary(values, offsets) for name, values in columns.items()
                }
                yield pa.record_batch({"shard": shards, **packed})

    def add_up(self, shard: pa.Table) -> pa.Table:
        """Sum one shard's partial counts and return ``COUNTS_SCHEMA`` rows for n-grams that reach ``min_count``."""
        contexts, suffixes = (
            from_binary(shard[name], np.uint64)[0] for name in ("contexts", "suffixes")
        )
        keys = _ngram_key(contexts, suffixes)
        order = np.argsort(keys)
        run_offsets = find_run_offsets(keys[order])
        totals = np.diff(
            lengths_to_offsets(from_binary(shard["counts"], np.uint32)[0][order])[
                run_offsets
            ]
        )
        frequent_idx = order[run_offsets[:-1][totals >= self.min_count]]
        columns = [
            values[frequent_idx].view(np.int64) for values in (keys, contexts, suffixes)
        ]
        return pa.table(
            [*columns, totals[totals >= self.min_count]],
            ["key", "context", "suffix", "count"],
        )

    def _grams(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and suffix keys of every candidate n-gram."""
        if self.depth == 0:
            return np.zeros_like(tokens.symbols[1:]), tokens.symbols[1:]
        lower_order_keys = tokens.keys(self.depth - 1)[-1]
        maybe_frequent = self.frequent.may_hold(lower_order_keys)
        positions = np.flatnonzero(
            maybe_frequent & np.roll(maybe_frequent, 1) & (tokens.history >= self.depth)
        )
        return lower_order_keys[positions - 1], lower_order_keys[positions]


@dataclass(frozen=True)
class NodeCache:
    """Direct-mapped cache of tree nodes, indexed by the low bits of the key. The slot count is a power of two."""

    keys: np.ndarray
    facts: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, n_slots: int) -> NodeCache:
        """Build a cache from ``nodes``, which must all map to different slots."""
        keys = nodes["key"].to_numpy()
        cache = cls(np.zeros(n_slots, np.int64), np.zeros(n_slots, NODE_STATS_DTYPE))
        cache.keys[keys & n_slots - 1], cache.facts[keys & n_slots - 1] = (
            keys,
            _extract_node_stats(nodes),
        )
        return cache

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of cache hits and the node statistics for those hits."""
        slots = keys.view(np.int64) & len(self.keys) - 1
        is_cached = self.keys.take(slots) == keys.view(np.int64)
        return is_cached, self.facts.take(slots[is_cached])


@dataclass(frozen=True)
class BlockScorer:
    """Scores a block of texts in two phases: cache lookups first, then shard lookups for the cache misses."""

    max_depth: int
    n_shards: int
    in_tree: BloomFilter
    cache: NodeCache

    def begin(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map (``doc_id``, ``text``) batches to ``TEXTS_SCHEMA`` or ``LOOKUP_REQUEST_SCHEMA`` rows with a ``block`` id.

        A text's ``entries`` are indices into the sorted keys requested by its block.
        """
        block_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_batches(batch["text"]):
                rows = self._begin_block(doc_ids[: len(texts)], _Tokens(texts))
                yield from rows.add_column(
                    0, "block", pa.repeat(block_id, rows.num_rows)
                ).to_batches()
                doc_ids = doc_ids[len(texts) :]
                block_id = block_id + 1

    def _begin_block(self, doc_ids: pa.Array, tokens: _Tokens) -> pa.Table:
        positions, keys = self._descend(tokens)
        text_idx = parent_indices(tokens.bounds)[positions - 1]
        is_cached, stats = self.cache.look_up(keys)
        missed_keys = keys[~is_cached]
        missed_text_idx = text_idx[~is_cached]
        lookup_keys, entries = np.unique(
            missed_keys[np.argsort(missed_text_idx, kind="stable")], return_inverse=True
        )
        texts = {
            "doc_id": doc_ids,
            "n_tokens": np.diff(tokens.bounds),
            "sums": from_matrix(
                _sum_stats_by_text(stats, text_idx[is_cached], len(doc_ids))
            ),
            "entries": to_binary(
                entries.astype(np.uint32),
                lengths_to_offsets(
                    np.bincount(missed_text_idx, minlength=len(doc_ids))
                ),
            ),
        }
        # Delta-encode the sorted keys to reduce shuffle size.
        shards, offsets = _split_by_shard(lookup_keys, self.n_shards)
        deltas = [
            _shuffle_bytes(np.diff(lookup_keys[start:end], prepend=np.uint64(0)))
            for start, end in pairwise(offsets)
        ]
        requests = {
            "shard": shards,
            "n_keys": np.diff(offsets),
            "gaps": pa.array(deltas, pa.binary()),
        }
        return pa.concat_tables(
            [pa.table(texts), pa.table(requests)], promote_options="default"
        )

    def _descend(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and keys of candidate nodes on the path from the root to each token's longest n-gram.

        The tree contains the context and suffix of each of its n-grams, so each depth probes only where both passed.
        """
        positions = [np.arange(len(tokens.symbols))]
        keys = tokens.keys(0)
        for depth in range(1, self.max_depth + 1):
            context_idx = np.flatnonzero(
                (np.diff(positions[-1]) == 1)
                & (tokens.history[positions[-1][1:]] >= depth)
            )
            candidate_keys = _ngram_key(
                keys[-1][context_idx], keys[-1][context_idx + 1]
            )
            match_idx = np.flatnonzero(self.in_tree.may_hold(candidate_keys))
            positions.append(positions[-1][context_idx[match_idx] + 1])
            keys.append(candidate_keys[match_idx])
        # Drop the first start marker: a text's end token maps to the same node and is counted in its place.
        return np.concatenate(positions)[1:], np.concatenate(keys)[1:]


def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve lookup requests and yield ``LOOKUP_RESPONSE_SCHEMA`` rows.

    Input must be sorted by ``shard``, with each shard's nodes before its requests. Only the nodes are held in memory.
    """
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy()))
    )
    for _, chunks in groupby(runs, lambda run: run["shard"][0].as_py()):
        nodes, shard = [], None
        for chunk in chunks:
            n_nodes = chunk["block"].null_count
            if shard is None:
                nodes.append(chunk[:n_nodes])
            if n_nodes < chunk.num_rows:
                shard = shard or _Shard(pa.Table.from_batches(nodes))
                yield shard.answer(chunk[n_nodes:])


def finish(root_total: float, texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Compute ``SCORES_SCHEMA`` rows from one block's ``TEXTS_SCHEMA`` rows and lookup responses.

    Sorting the responses by shard aligns them with the block's sorted keys.
    """
    entries, offsets = from_binary(texts["entries"], np.uint32)
    stats = _unshuffle_bytes(answers.sort_by("shard"), "facts", NODE_STATS_DTYPE).take(
        entries
    )
    sums = to_matrix(texts["sums"], np.float64) + _sum_stats_by_text(
        stats, parent_indices(offsets), texts.num_rows
    )
    n_tokens, (n_known, log_counts, log_steps, depths) = (
        texts["n_tokens"].to_numpy(),
        sums.T,
    )
    base_score = n_tokens * np.log10(0.5 / root_total) + log_counts
    columns = [
        texts["doc_id"],
        n_tokens,
        n_known.astype(np.int64),
        base_score,
        base_score + log_steps,
        depths / n_tokens,
    ]
    return pa.table(
        columns,
        ["doc_id", "n_tokens", "n_known", "base_score", "score", "mean_context"],
    )


class _Shard:
    """The nodes of one key range, sorted by key and followed by an all-zero sentinel for missing keys."""

    def __init__(self, nodes: pa.Table):
        keys = nodes["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._facts = np.append(
            _extract_node_stats(nodes)[order], np.zeros(1, NODE_STATS_DTYPE)
        )

    def answer(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        lookup_keys = _unshuffle_bytes(requests, "gaps", np.dtype(np.uint64))
        offsets = lengths_to_offsets(requests["n_keys"].to_numpy())
        for start, end in pairwise(offsets):
            np.cumsum(lookup_keys[start:end], out=lookup_keys[start:end])
        node_idx = np.searchsorted(self._keys, lookup_keys)
        stats = self._facts.take(
            np.where(self._keys[node_idx] == lookup_keys, node_idx, -1)
        )
        packed = pa.array(
            [_shuffle_bytes(stats[start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )
        return requests.select(["block", "shard", "n_keys"]).append_column(
            "facts", packed
        )


def _extract_node_stats(nodes: pa.Table) -> np.ndarray:
    stats = np.empty(nodes.num_rows, NODE_STATS_DTYPE)
    for name in NODE_STATS_DTYPE.names:
        stats[name] = nodes[name].to_numpy()
    return stats


def _sum_stats_by_text(
    stats: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum per text: known tokens, their log10 odds over unknown tokens at the root, ``log_step`` and ``depth_step``."""
    known_idx = np.flatnonzero(stats["token_count"])
    log_counts = np.log10(2 * stats["token_count"][known_idx] + 1)
    root_sums = [
        np.bincount(text_idx[known_idx], weights, n_texts)
        for weights in (None, log_counts)
    ]
    step_sums = [
        np.bincount(text_idx, stats[name], n_texts)
        for name in ("log_step", "depth_step")
    ]
    return np.column_stack(root_sums + step_sums).astype(np.float64)


def _shuffle_bytes(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress ``values``. Grouping bytes by position helps small or missing values compress."""
    return pa.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unshuffle_bytes(
    rows: pa.Table | pa.RecordBatch, column: str, dtype: np.dtype
) -> np.ndarray:
    """Decompress and unshuffle the ``n_keys`` values in each row, and concatenate the results."""
    chunks = [np.zeros(0, np.uint8)]
    for packed, n_keys in zip(rows[column].to_pylist(), rows["n_keys"].to_pylist()):
        byte_planes = np.frombuffer(
            pa.decompress(packed, n_keys * dtype.itemsize, "zstd"), np.uint8
        )
        chunks.append(byte_planes.reshape(dtype.itemsize, n_keys).T.ravel())
    return np.concatenate(chunks).view(dtype)


def _ngram_key(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash each n-gram from the keys of its context (all but the last token) and suffix (all but the first)."""
    return splitmix64(contexts * GOLDEN_RATIO + suffixes)


def _split_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted keys and return the ids and offsets of the non-empty shards."""
    shards = (sorted_keys >> np.uint64(32)).view(np.int64) * n_shards >> 32
    offsets = find_run_offsets(shards)
    return shards[offsets[:-1]], offsets
