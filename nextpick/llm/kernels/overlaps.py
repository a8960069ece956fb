"""Multiply tiles of a sparse incidence matrix and reduce the product to connected components."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nextpick.kernels.arrays import lengths_to_offsets, concat_ranges
from nextpick.kernels.batches import Batches, run_bounds, runs, concat_columns
from nextpick.kernels.components import label_components

_PRODUCTS_AT_ONCE = 1 << 20
_PANEL_COLUMNS = 1024
# Approximate speedup of a multiply-add in a dense panel over a sparse scatter-add.
_DENSE_SPEEDUP = 64


class _Cells(NamedTuple):
    """A sparse binary matrix with ``height`` rows in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def within(self, column_mask: np.ndarray) -> "_Cells":
        """Select the columns in ``column_mask`` and reindex them from zero."""
        mask = column_mask[self.columns]
        return _Cells(
            self.rows[mask], column_mask.cumsum()[self.columns[mask]] - 1, self.height
        )

    def panel(self, start_col: int) -> np.ndarray:
        start, end = self.columns.searchsorted([start_col, start_col + _PANEL_COLUMNS])
        dense = np.zeros((self.height, _PANEL_COLUMNS), np.float32)
        dense[self.rows[start:end], self.columns[start:end] - start_col] = 1
        return dense


def count_overlaps(
    sets: pa.ListArray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left set with each right set."""
    ngrams = np.asarray(sets.flatten())
    order = ngrams.argsort()
    rows = np.arange(len(sets)).repeat(np.asarray(sets.value_lengths()))[order]
    lengths = np.diff(run_bounds(ngrams[order]))
    columns = np.arange(len(lengths)).repeat(lengths)
    left, right = (
        _Cells(side.cumsum()[rows[side[rows]]] - 1, columns[side[rows]], side.sum())
        for side in (is_left, is_right)
    )
    n_left, n_right = (
        np.bincount(side.columns, minlength=len(lengths)) for side in (left, right)
    )
    is_dense = (
        n_left * n_right > _DENSE_SPEEDUP + left.height * right.height / _DENSE_SPEEDUP
    )

    counts = _sum_outer_products(
        left.within(~is_dense), right.within(~is_dense), n_right[~is_dense]
    )
    if is_dense.any():
        left, right = left.within(is_dense), right.within(is_dense)
        for start_col in range(0, is_dense.sum(), _PANEL_COLUMNS):
            counts += (left.panel(start_col) @ right.panel(start_col).T).astype(
                np.int64
            )
    return counts


def _sum_outer_products(
    left: _Cells, right: _Cells, right_lengths: np.ndarray
) -> np.ndarray:
    """Sum the outer products of the sparse columns."""
    counts = np.zeros(left.height * right.height, np.int64)
    starts = lengths_to_offsets(right_lengths)[left.columns]
    fan_out = right_lengths[left.columns]
    for start, end in pairwise(run_bounds(fan_out.cumsum() // _PRODUCTS_AT_ONCE)):
        chunk = slice(start, end)
        right_rows = right.rows[concat_ranges(starts[chunk], fan_out[chunk])]
        flat_indices = (
            left.rows[chunk].repeat(fan_out[chunk]) * right.height + right_rows
        )
        counts += np.bincount(flat_indices, minlength=len(counts))
    return counts.reshape(left.height, right.height)


def link_tiles(threshold: Fraction, batches: Batches) -> Batches:
    """Label each row with the minimum ``doc_id`` of its connected component within its ``tile``.

    Sets of sizes ``a`` and ``b`` need ``(a + b) * t / (1 + t)`` common elements to reach Jaccard
    similarity ``t``. Pairs stay local to the task, so the output has no more rows than the input.
    """
    min_ratio = threshold / (1 + threshold)
    for _, tile_batches in runs(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        ids = np.asarray(tile["doc_id"])
        sizes = np.asarray(tile["grams"].value_lengths(), np.int64)
        is_left = np.asarray(tile["is_left"])
        is_right = np.asarray(tile["is_right"])
        overlaps = count_overlaps(tile["grams"], is_left, is_right)
        bounds = (sizes[is_left, None] + sizes[is_right]) * min_ratio.numerator
        left, right = np.nonzero(overlaps * min_ratio.denominator >= bounds)
        edges = np.flatnonzero(is_left)[left], np.flatnonzero(is_right)[right]
        roots = ids[label_components(len(ids), *edges)]
        yield concat_columns(tile.select(["block", "doc_id"]), root=roots)
