"""Partition-local star contraction for the connected components algorithm."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def make_star_contractor(edges_per_batch: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that contracts edges into stars in bounded-size batches."""

    def contract_edges(batches: Batches) -> Batches:
        buffer, buffered_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_batch):
                buffer.append(batch.slice(start, edges_per_batch))
                buffered_edges += buffer[-1].num_rows
                if buffered_edges >= edges_per_batch:
                    yield _contract_to_stars(pa.Table.from_batches(buffer))
                    buffer, buffered_edges = [], 0
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    return contract_edges


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite the edges so each node links directly to the minimum node in its component."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"a": nodes[root][is_leaf], "b": nodes[is_leaf]})
