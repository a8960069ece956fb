"""Connected components over the edges within a single partition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.kernels.batches import Batches, coalesce_batches

_LINK_BYTES = 16 * 1024 * 1024


def label_components(
    num_nodes: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its connected component.

    ``first`` and ``second`` are the edge endpoints. Each iteration hooks every tree to its lowest
    neighbor, then compresses paths by pointer jumping.
    """
    roots = np.arange(num_nodes)
    while (is_unmerged := first != second).any():
        first = first[is_unmerged]
        second = second[is_unmerged]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        first, second = roots[first], roots[second]
    return roots


def contract_links(batches: Batches) -> Batches:
    """For each coalesced batch, emit an edge from every non-root node to its component's minimum."""
    for batch in coalesce_batches(batches, _LINK_BYTES):
        nodes = pa.concat_arrays(batch.columns).unique().sort()
        endpoints = (np.asarray(pc.index_in(column, nodes)) for column in batch.columns)
        roots = label_components(len(nodes), *endpoints)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], schema=batch.schema
        )
