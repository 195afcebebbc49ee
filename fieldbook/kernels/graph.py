"""Connected components of the edges within a single partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

EDGES_PER_BATCH = 1_000_000


def label_connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of a 2 x n edge array and the minimum of each node's component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def label_partition(
    batches: Iterator[pa.RecordBatch], edges_at_once: int = EDGES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Label each `node` of the edges (`a`, `b`) with `root`, the smallest node in its component.

    Edges are contracted in bounded chunks, so a node may be emitted with several different roots.
    """

    def label_buffered_edges() -> pa.RecordBatch:
        return pa.record_batch(
            list(label_connected_components(np.concatenate(buffer, axis=1))),
            ["node", "root"],
        )

    buffer = []
    for batch in batches:
        buffer.append(np.stack([np.asarray(batch["a"]), np.asarray(batch["b"])]))
        if sum(edges.shape[1] for edges in buffer) >= edges_at_once:
            yield label_buffered_edges()
            buffer.clear()
    if buffer:
        yield label_buffered_edges()
