"""Spatial partitioning of normalized vectors into cells with roughly equal row counts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nextpick.kernels.batches import (
    Batches,
    prefetch_batches,
    concat_columns,
    to_matrix,
)


class CellTree(NamedTuple):
    """A complete binary tree of hyperplanes, stored in level order. Each leaf is a cell."""

    normals: np.ndarray
    offsets: np.ndarray
    levels: int
    first_cell: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> "CellTree":
        """Fit a tree of depth ``levels`` by median splits along each node's principal axis."""
        node_points = [_normalize_vectors(sample)]
        normals = []
        offsets = []
        for node in range(2**levels - 1):
            points = node_points[node] if len(node_points[node]) else node_points[0][:1]
            centered = points - points.mean(axis=0)
            normal = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
            projections = points @ normal
            node_points += np.array_split(points[np.argsort(projections)], 2)
            normals.append(normal)
            offsets.append(np.median(projections))
        return cls(np.array(normals), np.array(offsets), levels)

    def cells(
        self, vectors: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and cell ids for each vector's cell and any that may lie within ``radius``."""
        points = _normalize_vectors(vectors)
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            margins = (
                np.einsum("ij,ij->i", points[rows], self.normals[nodes])
                - self.offsets[nodes]
            )
            is_above = margins > 0
            visit_both = np.abs(margins) < radius[rows]
            nodes = np.concatenate(
                [2 * nodes + 1 + is_above, (2 * nodes + 2 - is_above)[visit_both]]
            )
            rows = np.concatenate([rows, rows[visit_both]])
        return rows, nodes - len(self.offsets) + self.first_cell


def place_in_tree(tree: CellTree, reach: float, batches: Batches) -> Batches:
    """Add a ``cell`` column, replicating each row to every candidate cell in its search radius.

    The radius is the distance implied by the row's cosine threshold (``floor``), times ``reach``.
    """
    for batch in prefetch_batches(batches):
        min_scores = np.asarray(batch["floor"]) if reach else np.ones(len(batch))
        radius = reach * np.sqrt(np.maximum(2 - 2 * min_scores, 0))
        rows, cell_ids = tree.cells(to_matrix(batch["vector"]), radius)
        yield concat_columns(batch.take(rows), cell=cell_ids)


def fit_subtree(sample: pa.Table, levels: int) -> pa.Table:
    """Fit a subtree that partitions the sample's ``cell`` and return it as a single-row table."""
    cell_id = sample["cell"][0].as_py()
    tree = CellTree.fit(
        to_matrix(sample.sort_by("draw")["vector"].combine_chunks()), levels
    )
    flat_tree = tree._replace(
        normals=tree.normals.ravel(), first_cell=cell_id << levels
    )
    return pa.Table.from_pylist([{"cell": cell_id, **flat_tree._asdict()}])


def place_in_subtree(reach: float, held: pa.RecordBatch, batches: Batches) -> Batches:
    flat_tree = CellTree(**held.to_pylist()[0])
    normals = np.reshape(flat_tree.normals, (len(flat_tree.offsets), -1))
    tree = flat_tree._replace(normals=normals, offsets=np.array(flat_tree.offsets))
    return place_in_tree(tree, reach, batches)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
