"""Task-side functions for a packed graph: indexing nodes and aggregating values along the edges of each tile.

A tile holds the edges between one block of groups and one shard of items, sorted by item: one array with each edge's
group index, and one with each item's edge count. Values are exchanged as raw matrices with one column per item in the
tile. Each block has one additional row with its group metadata.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from tallymill.functions.arrays import find_run_offsets, to_contiguous_array

MESSAGE_SCHEMA = "block int, shard int, values binary"
# Sentinel shard ID that marks a block's group metadata row.
GROUP_ROW_SHARD = -1

# Maps the groups' edge counts, totals and received sums to their responses: one array per value.
ResponseFn = Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]]

_GROUPS_PER_BATCH = 10_000


def pack_block(
    hot_groups: list[tuple], weighted: bool, edges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one block's edges, sorted by shard, into tiles. Hot groups, as (name, n_edges, total), are indexed first."""
    index_by_group = {name: index for index, (name, *_) in enumerate(hot_groups)}
    group_stats, tile = np.zeros((2, 0)), None
    runs = (
        batch[start:end]
        for batch in edges
        for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy()))
    )
    for shard, batches in groupby(runs, lambda run: run["shard"][0].as_py()):
        tile = pa.Table.from_batches(batches)
        names, values = tile["group"].to_numpy().tolist(), tile["value"].to_numpy()
        group_indices = np.array(
            [index_by_group.setdefault(name, len(index_by_group)) for name in names],
            np.int32,
        )
        encoded = to_contiguous_array(tile["item"]).dictionary_encode()
        item_indices = encoded.indices.to_numpy()
        sort_order = np.argsort(item_indices, kind="stable")
        group_stats = _pad_columns(group_stats, len(index_by_group))
        group_stats += _counts_and_sums(group_indices, values, len(index_by_group))
        yield _tile_row(
            tile,
            shard=shard,
            groups=group_indices[sort_order].tobytes(),
            item_runs=np.bincount(item_indices).astype(np.int32).tobytes(),
            weights=values[sort_order].tobytes() if weighted else None,
            item_tallies=_counts_and_sums(
                item_indices, values, len(encoded.dictionary)
            ).tobytes(),
            item_names=encoded.dictionary,
        )
    if tile is not None:
        for index, (_, *global_stats) in enumerate(hot_groups):
            group_stats[:, index] = global_stats
        names = pa.array(list(index_by_group), tile["group"].type)
        yield _tile_row(
            tile,
            shard=GROUP_ROW_SHARD,
            group_tallies=group_stats.tobytes(),
            group_names=names,
        )


def number_items(tiles: pa.Table) -> pa.Table:
    """Index one shard's items. Return its routes (item indices per tile, ``places``), then items with ``place``."""
    names = to_contiguous_array(tiles["item_names"])
    encoded = names.flatten().dictionary_encode()
    indices = np.split(
        encoded.indices.to_numpy(), np.cumsum(names.value_lengths().to_numpy())[:-1]
    )
    routes = tiles.select(["shard", "block"]).append_column(
        "places", pa.array([chunk.tobytes() for chunk in indices])
    )
    n_items = len(encoded.dictionary)
    n_edges, totals = _sum_messages(routes["places"], tiles["item_tallies"], 2, n_items)
    items = {
        "shard": pa.repeat(tiles["shard"][0], n_items),
        "item": encoded.dictionary,
        "place": np.arange(n_items, dtype=np.int32),
        "n_edges": n_edges.astype(np.int64),
        "total": totals,
    }
    return pa.concat_tables([routes, pa.table(items)], promote_options="default")


def send(names: Sequence[str], items: pa.Table, routes: pa.Table) -> pa.Table:
    """Build one ``MESSAGE_SCHEMA`` row per tile in a shard, holding the ``names`` columns of that tile's items."""
    values = np.zeros((len(names), items.num_rows))
    values[:, items["_place"].to_numpy()] = [items[name].to_numpy() for name in names]
    payloads = [values[:, _numbers(indices)].tobytes() for indices in routes["places"]]
    return routes.select(["block", "shard"]).append_column(
        "values", pa.array(payloads, pa.binary())
    )


def receive(names: Sequence[str], items: pa.Table, messages: pa.Table) -> pa.Table:
    """Sum the blocks' responses for each item in a shard and append them as the ``names`` columns."""
    sums = _sum_messages(
        messages["places"], messages["values"], len(names), items.num_rows
    )
    for name, column in zip(names, sums):
        items = items.append_column(name, pa.array(column[items["_place"].to_numpy()]))
    return items


def answer_items(
    answer: ResponseFn, hot_sums: np.ndarray, block: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one ``MESSAGE_SCHEMA`` row per tile, with the groups' responses summed by item."""
    group_metadata, tiles, sums = _sum_at_groups(block, len(hot_sums))
    sums[:, : hot_sums.shape[1]] = hot_sums
    responses = answer(*_unpack_matrix(group_metadata["group_tallies"], 2), sums)
    schema = pa.schema(
        {"block": pa.int32(), "shard": pa.int32(), "values": pa.binary()}
    )
    for shard, group_indices, item_indices in tiles:
        values = np.stack(
            [
                np.bincount(item_indices, response[group_indices])
                for response in responses
            ]
        )
        yield pa.record_batch(
            [[group_metadata["block"].as_py()], [shard], [values.tobytes()]],
            schema=schema,
        )


def list_groups(
    names: Sequence[str], n_hot: int, block: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per group in a block, excluding hot groups, with its received sums as the ``names`` columns."""
    group_metadata, _, sums = _sum_at_groups(block, len(names))
    n_edges, totals = _unpack_matrix(group_metadata["group_tallies"], 2)
    columns = {
        "group": group_metadata["group_names"].values,
        "n_edges": n_edges.astype(np.int64),
        "total": totals,
    }
    yield from pa.table(columns | dict(zip(names, sums)))[n_hot:].to_batches(
        _GROUPS_PER_BATCH
    )


def _sum_at_groups(
    block: Iterator[pa.RecordBatch], n_values: int
) -> tuple[pa.StructScalar, list[tuple], np.ndarray]:
    """Return the group metadata row, the tiles and the per-group sums. Item values are released after each tile."""
    group_metadata = None
    tiles = []
    sums = np.zeros((n_values, 0))
    for row in (row for batch in block for row in batch.to_struct_array()):
        if (shard := row["shard"].as_py()) == GROUP_ROW_SHARD:
            group_metadata = row
            sums = _pad_columns(sums, _unpack_matrix(row["group_tallies"], 2).shape[1])
            continue
        group_indices = _numbers(row["groups"])
        item_runs = _numbers(row["item_runs"])
        item_indices = np.repeat(np.arange(len(item_runs), dtype=np.int32), item_runs)
        tiles.append((shard, group_indices, item_indices))
        if n_values:
            sums = _pad_columns(sums, group_indices.max() + 1)
            weights = (
                _unpack_matrix(row["weights"], 1)[0] if row["weights"].is_valid else 1.0
            )
            for group_sums, item_values in zip(
                sums, _unpack_matrix(row["values"], n_values)
            ):
                np.add.at(
                    group_sums, group_indices, item_values[item_indices] * weights
                )
    return group_metadata, tiles, sums


def _tile_row(tile: pa.Table, shard: int, **fields) -> pa.RecordBatch:
    columns = {
        "block": to_contiguous_array(tile["block"][:1]),
        "shard": pa.array([shard], pa.int32()),
    }
    for name in ("groups", "item_runs", "weights", "group_tallies", "item_tallies"):
        columns[name] = pa.array([fields.get(name)], pa.binary())
    for node_type in ("group", "item"):
        names = fields.get(f"{node_type}_names", pa.array([], tile[node_type].type))
        columns[f"{node_type}_names"] = pa.ListArray.from_arrays([0, len(names)], names)
    return pa.record_batch(columns)


def _sum_messages(
    routes: pa.ChunkedArray, messages: pa.ChunkedArray, n_values: int, n_items: int
) -> np.ndarray:
    sums = np.zeros((n_values, n_items))
    for indices, values in zip(routes, messages):
        sums[:, _numbers(indices)] += _unpack_matrix(values, n_values)
    return sums


def _counts_and_sums(
    node_indices: np.ndarray, values: np.ndarray, n_nodes: int
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(node_indices, None, n_nodes),
            np.bincount(node_indices, values, n_nodes),
        ]
    )


def _pad_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    return (
        matrix
        if width <= matrix.shape[1]
        else np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
    )


def _numbers(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.int32)


def _unpack_matrix(packed: pa.BinaryScalar, n_rows: int) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.float64).reshape(n_rows, -1)
