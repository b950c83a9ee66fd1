"""Per-task steps of co-occurrence counting: packing a group's items into stripes and aggregating them by block.

Items are integers, and each pair is counted in the block of its smaller item, called the lead. A stripe holds all
of a block's leads from one tile, with one shared copy of their partner items. Most stripes are smaller than the
per-row overhead, so stripes for the same block are packed into shared rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa

from tallymill.functions.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    from_lists,
    parent_indices,
    iter_batch_ranges,
    concat_ranges,
    to_lists,
)

STRIPES = (
    "block long, n_leads array<int>, leads array<{item}>, lead_weights array<{weight}>, skips array<int>, "
    "n_others array<int>, others array<{item}>, weights array<{weight}>"
)
SUMS = "item {item}, other {item}, n_common long, dot double"
ENTRIES_AT_ONCE = 1 << 21

# At this row length, Spark's batches of 10,000 rows hold about ENTRIES_AT_ONCE entries.
_ENTRIES_PER_ROW = 200


def pack_stripes(
    n_blocks: int, meetings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack tile pairs into batches with the ``STRIPES`` schema.

    Each row of ``meetings`` holds ascending ``leads`` and ``others``, which are the same tile if ``is_own_tile``.
    An output row concatenates its stripes, each with ``n_leads`` leads and ``n_others`` others. A lead pairs with
    its stripe's others, starting at its offset in ``skips``. Item and weight types are preserved.
    """
    for batch in meetings:
        (leads, lead_offsets), (others, other_offsets) = from_lists(
            batch["leads"]
        ), from_lists(batch["others"])
        lead_weights = batch["lead_weights"].flatten()
        weights = batch["weights"].flatten()
        row_idx = parent_indices(lead_offsets)
        is_own_tile = batch["is_own_tile"].to_numpy(zero_copy_only=False)[row_idx]
        partner_starts = other_offsets[row_idx] + is_own_tile * concat_ranges(
            1, np.diff(lead_offsets)
        )

        lead_blocks = leads % np.int64(n_blocks)
        stripe_ids = lead_blocks * len(batch) + row_idx
        order = np.flatnonzero(partner_starts < other_offsets[row_idx + 1])
        order = order[np.argsort(stripe_ids[order], kind="stable")]
        run_offsets = find_run_offsets(stripe_ids[order])
        first_lead_idx = order[run_offsets[:-1]]
        n_partners = (
            other_offsets[row_idx[first_lead_idx] + 1] - partner_starts[first_lead_idx]
        )
        for first, end in iter_batch_ranges(
            lengths_to_offsets(n_partners), ENTRIES_AT_ONCE
        ):
            chunk_idx = order[run_offsets[first] : run_offsets[end]]
            offsets = run_offsets[first : end + 1] - run_offsets[first]
            starts = partner_starts[first_lead_idx[first:end]]
            lengths = n_partners[first:end]
            partner_idx = concat_ranges(starts, lengths)
            partner_offsets = lengths_to_offsets(lengths)
            stripe_blocks = lead_blocks[first_lead_idx[first:end]]
            skips = partner_starts[chunk_idx] - starts[parent_indices(offsets)]
            row_splits = np.union1d(
                find_run_offsets(stripe_blocks),
                find_run_offsets(partner_offsets[:-1] // _ENTRIES_PER_ROW),
            )
            columns = {
                "block": stripe_blocks[row_splits[:-1]],
                "n_leads": to_lists(np.diff(offsets).astype(np.int32), row_splits),
                "leads": to_lists(leads[chunk_idx], offsets[row_splits]),
                "lead_weights": to_lists(
                    lead_weights.take(chunk_idx), offsets[row_splits]
                ),
                "skips": to_lists(skips.astype(np.int32), offsets[row_splits]),
                "n_others": to_lists(lengths.astype(np.int32), row_splits),
                "others": to_lists(others[partner_idx], partner_offsets[row_splits]),
                "weights": to_lists(
                    weights.take(partner_idx), partner_offsets[row_splits]
                ),
            }
            yield pa.record_batch(columns)


def add_up_blocks(
    min_groups: int, stripes: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate stripes sorted by block into ``SUMS``, keeping the pairs found in at least ``min_groups`` groups.

    A block that fits in memory is emitted a few leads at a time. A larger one is merged into running totals.
    """
    for _, batches in groupby(
        _split_batches_by_block(stripes), lambda batch: batch["block"][0].as_py()
    ):
        chunks = _chunk_batches(batches)
        first_chunk = next(chunks)
        second_chunk = next(chunks, None)
        block_sums = _sum_pairs_by_lead(first_chunk)
        if second_chunk is not None:
            block_sums = []
            for chunk in chain([first_chunk, second_chunk], chunks):
                block_sums = [
                    _merge_partial_sums(
                        pa.concat_tables([*block_sums, *_sum_pairs_by_lead(chunk)])
                    )
                ]
        for sums in block_sums:
            yield from sums.filter(
                sums["n_common"].to_numpy() >= min_groups
            ).to_batches()


def add_up_in_place(meetings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute map-side partial ``SUMS`` per batch of ``pack_stripes`` input. Best for few items and many groups."""
    for stripes in pack_stripes(1, meetings):
        for sums in _sum_pairs_by_lead(pa.table(stripes)):
            yield from sums.to_batches()


def _split_batches_by_block(
    stripes: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in stripes:
        yield from (
            batch[start:end]
            for start, end in pairwise(find_run_offsets(batch["block"].to_numpy()))
        )


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_entries = [], 0
    for batch in batches:
        if n_entries > ENTRIES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, n_entries = [], 0
        buffer.append(batch)
        n_entries += len(batch["others"].flatten())
    yield pa.Table.from_batches(buffer)


def _sum_pairs_by_lead(stripes: pa.Table) -> Iterator[pa.Table]:
    """Aggregate all pairs in the stripes, yielding tables with disjoint leads."""
    leads, others = (from_lists(stripes[name])[0] for name in ("leads", "others"))
    lead_offsets, other_offsets = (
        lengths_to_offsets(from_lists(stripes[name])[0])
        for name in ("n_leads", "n_others")
    )
    lead_weights, skips, weights = (
        from_lists(stripes[name])[0] for name in ("lead_weights", "skips", "weights")
    )
    stripe_idx = parent_indices(lead_offsets)
    starts = other_offsets[stripe_idx] + skips
    lengths = other_offsets[stripe_idx + 1] - starts

    order = np.argsort(leads)
    run_offsets = find_run_offsets(leads[order])
    for first, end in iter_batch_ranges(
        lengths_to_offsets(lengths[order])[run_offsets], ENTRIES_AT_ONCE // 8
    ):
        chunk_idx = order[run_offsets[first] : run_offsets[end]]
        lead_idx = np.repeat(chunk_idx, lengths[chunk_idx])
        partner_idx = concat_ranges(starts[chunk_idx], lengths[chunk_idx])
        products = np.multiply(
            lead_weights[lead_idx], weights[partner_idx], dtype=float
        )
        terms = {
            "item": leads[lead_idx],
            "other": others[partner_idx],
            "n_common": np.ones_like(lead_idx),
            "dot": products,
        }
        yield _merge_partial_sums(pa.table(terms))


def _merge_partial_sums(terms: pa.Table) -> pa.Table:
    sums = terms.group_by(["item", "other"], use_threads=False).aggregate(
        [("n_common", "sum"), ("dot", "sum")]
    )
    return sums.rename_columns(terms.column_names)
