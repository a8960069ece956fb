"""Dot-product scoring between an in-memory block of vectors and a stream of vector batches.

Both sides have a ``vector`` column. The remaining item columns are tie-breakers, in column order.
Queries may have an ``excluded`` list, whose values are matched against the first item column.
"""

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.kernels.batches import (
    Batches,
    coalesce_batches,
    prefetch_batches,
    run_bounds,
    concat_columns,
    to_lists,
    to_matrix,
)

# Approximate number of scores computed per chunk, sized to fit in the CPU cache.
_SLAB = 1 << 18
_RESULTS_PER_BATCH = 1 << 18
_STREAMED_ITEM_BYTES = 32 * 1024 * 1024
_ITEMS_PER_BOX = 256
_BOUNDS_PER_STEP = 1 << 20
# Below these item and query counts, the bounding-box index costs more than it saves.
_MIN_BOXED_ITEMS = 4096
_MIN_BOXED_QUERIES = 256


def paired_scores(batches: Batches) -> Batches:
    """Replace the last two columns, both vectors, with their dot product as ``prediction``.

    The prediction is null if either vector is null.
    """
    for batch in prefetch_batches(batches):
        left, right = batch.columns[-2:]
        is_valid = np.asarray(left.is_valid()) & np.asarray(right.is_valid())
        score = np.zeros(len(batch))
        if is_valid.any():
            matrices = (
                to_matrix(vectors.filter(is_valid)) for vectors in (left, right)
            )
            score[is_valid] = np.einsum("nd,nd->n", *matrices)
        passthrough = batch.select(range(batch.num_columns - 2))
        yield passthrough.append_column("prediction", pa.array(score, mask=~is_valid))


def all_scores(queries: pa.RecordBatch, item_batches: Batches) -> Batches:
    """Score every query-item pair. The score is null if either vector is null."""
    for items in item_batches:
        for rows in _iter_row_slices(len(queries), len(items)):
            block = queries[rows]
            scores = np.full((len(block), len(items)), np.nan)
            left, right = block["vector"], items["vector"]
            if left.null_count < len(left) and right.null_count < len(right):
                valid_idx = np.ix_(
                    np.asarray(left.is_valid()), np.asarray(right.is_valid())
                )
                scores[valid_idx] = (
                    to_matrix(left.drop_null()) @ to_matrix(right.drop_null()).T
                )
            query, item = np.divmod(np.arange(scores.size), len(items))
            score = pa.array(scores.ravel(), mask=np.isnan(scores).ravel())
            yield concat_columns(
                _select_label_columns(block).take(query),
                _select_label_columns(items).take(item),
                score=score,
            )


def best_of_held_items(
    depth: int | str,
    decimals: int | None,
    items: pa.RecordBatch,
    query_batches: Batches,
) -> Batches:
    """Yield each query's top-k items, ranked from 1. ``depth`` is k or a query column holding k."""
    labels, matrix = _sort_by_tie_breakers(items)
    box_index = None
    for queries, limits, depths in _iter_query_chunks(query_batches, depth, len(items)):
        if (
            box_index is None
            and len(items) > _MIN_BOXED_ITEMS
            and len(queries) >= _MIN_BOXED_QUERIES
        ):
            box_index = _BoundingBoxIndex(matrix)
        vectors = to_matrix(queries["vector"])
        if box_index is None:
            query, item, score, rank = _search_top_k(vectors, matrix, depths, decimals)
        else:
            query, item, score, rank = box_index.best(vectors, depths, decimals)
        if "excluded" in queries.schema.names:
            allowed = np.flatnonzero(
                ~_is_excluded(query, item, queries["excluded"], labels[0])
            )
            rank = _rank_within_query(query[allowed])
            in_top_k = rank <= limits[query[allowed]]
            top_idx = allowed[in_top_k]
            query = query[top_idx]
            item = item[top_idx]
            score = score[top_idx]
            rank = rank[in_top_k]
        yield concat_columns(
            _select_label_columns(queries).take(query),
            labels.take(item),
            score=score,
            rank=rank,
        )


def best_for_held_queries(
    depth: int | str,
    decimals: int | None,
    queries: pa.RecordBatch,
    item_batches: Batches,
) -> Batches:
    """Yield each query's top-k items within each coalesced item batch."""
    for items in coalesce_batches(item_batches, _STREAMED_ITEM_BYTES):
        yield from best_of_held_items(depth, decimals, items, iter([queries]))


def _iter_query_chunks(
    batches: Batches, depth: int | str, n_items: int
) -> Iterator[tuple]:
    """Yield (queries, result limits, search depths) in chunks with a bounded result count."""
    for queries in filter(len, batches):
        limits = np.asarray(queries[depth]) if isinstance(depth, str) else depth
        depths = limits = np.broadcast_to(limits, len(queries))
        if "excluded" in queries.schema.names:
            depths = limits + np.asarray(
                queries["excluded"].value_lengths().fill_null(0)
            )
        depths = np.minimum(depths, n_items)
        for start, end in pairwise(run_bounds(np.cumsum(depths) // _RESULTS_PER_BATCH)):
            yield queries[start:end], limits[start:end], depths[start:end]


def _is_excluded(
    query: np.ndarray, item: np.ndarray, excluded: pa.ListArray, names: pa.Array
) -> np.ndarray:
    excluded_names = excluded.flatten().dictionary_encode()
    parent_idx = np.repeat(
        np.arange(len(excluded)), excluded.value_lengths().fill_null(0)
    )
    codes = np.asarray(pc.index_in(names, excluded_names.dictionary).fill_null(-1))
    stride = len(excluded_names.dictionary) + 1
    excluded_keys = np.sort(parent_idx * stride + np.asarray(excluded_names.indices))
    pair_keys = query * stride + codes[item]
    return excluded_keys.searchsorted(pair_keys, "right") > excluded_keys.searchsorted(
        pair_keys
    )


def best_in_cell(
    depth: int, decimals: int, items: pa.RecordBatch, query_batches: Batches
) -> Batches:
    """Add a ``found`` column listing each query's top-k items that score at least its ``floor``.

    If a query has ``depth`` such items, its floor is updated to the last item's score.
    """
    labels, matrix = _sort_by_tie_breakers(items)
    for queries in query_batches:
        query, item, score, rank = _search_top_k(
            to_matrix(queries["vector"]), matrix, depth, decimals
        )
        floor = np.array(queries["floor"])
        meets_floor = score >= floor[query]
        is_kth = meets_floor & (rank == depth)
        floor[query[is_kth]] = score[is_kth]
        sort_key = pa.record_batch(
            {"order": -_quantize_scores(score[meets_floor], decimals)}
        )
        matches = concat_columns(
            sort_key, labels.take(item[meets_floor]), score=score[meets_floor]
        )
        match_lists = to_lists(
            matches.to_struct_array(),
            np.bincount(query[meets_floor], minlength=len(queries)),
        )
        yield concat_columns(queries, floor=floor, found=match_lists)


def _search_top_k(
    queries: np.ndarray,
    items: np.ndarray,
    depths: np.ndarray | int,
    decimals: int | None,
) -> list[np.ndarray]:
    """Return the query index, item index, score and rank of each query's top-k items.

    Ties are broken by lowest item index.
    """
    depths = np.broadcast_to(np.minimum(depths, len(items)), len(queries))
    items_t = np.ascontiguousarray(items.T)
    results = []
    for rows in _iter_row_slices(len(queries), len(items), at_least=8):
        scores = queries[rows] @ items_t
        kth = len(items) - depths[rows]
        top_scores = np.sort(
            np.partition(scores, kth.min(), axis=1)[:, kth.min() :], axis=1
        )
        floors = np.take_along_axis(top_scores, kth[:, None] - kth.min(), axis=1)
        query, item = _contenders(scores, floors, depths[rows], decimals)
        score = scores[query, item]
        order = np.lexsort((-_quantize_scores(score, decimals), query))
        rank = _rank_within_query(query)
        in_top_k = rank <= depths[rows][query]
        top_idx = order[in_top_k]
        results.append(
            (query[top_idx] + rows.start, item[top_idx], score[top_idx], rank[in_top_k])
        )
    return _concat_chunks(results)


class _BoundingBoxIndex:
    """Index that groups similar item vectors into small bounding boxes to bound their scores.

    A query skips only boxes that cannot contribute to its top k, so results match
    ``_search_top_k``.
    """

    def __init__(self, items: np.ndarray):
        mean = items.mean(axis=0)
        self.axes = np.linalg.eigh(items.T @ items / len(items) - np.outer(mean, mean))[
            1
        ]
        norms = np.sqrt(np.einsum("nd,nd->n", items, items))
        # High-norm vectors score highest, so bucket by norm to give them separate boxes.
        split_points = _ITEMS_PER_BOX << np.arange(
            ((len(items) - 1) // _ITEMS_PER_BOX).bit_length()
        )
        self.members, box_stats = [], []
        for bucket in np.split(np.argsort(-norms, kind="stable"), split_points):
            stack = [(bucket, items[bucket] @ self.axes)]
            while stack:
                item_idx, points = stack.pop()
                if len(item_idx) > _ITEMS_PER_BOX:
                    order = np.argsort(points[:, points.var(axis=0).argmax()])
                    stack += [
                        (item_idx[half], points[half])
                        for half in np.array_split(order, 2)
                    ]
                    continue
                center = points.mean(axis=0)
                low = points.min(axis=0)
                high = points.max(axis=0)
                radius = np.linalg.norm(points - center, axis=1).max()
                self.members.append(np.sort(item_idx))
                box_stats.append(
                    (
                        np.append(high, low),
                        np.append(center, radius),
                        norms[item_idx].max(),
                    )
                )
        self.items = items
        self.corners, self.balls, self.longest = map(np.array, zip(*box_stats))

    def best(
        self, queries: np.ndarray, depths: np.ndarray, decimals: int | None
    ) -> list:
        results = []
        depth_bins = np.ceil(2 * np.log2(depths))
        for bin_rows in (
            np.flatnonzero(depth_bins == bin_id) for bin_id in np.unique(depth_bins)
        ):
            step = max(1, _BOUNDS_PER_STEP // len(self.members))
            for rows in np.split(bin_rows, range(step, len(bin_rows), step)):
                query, *rest = self._search(queries[rows], depths[rows], decimals)
                results.append((rows[query], *rest))
        columns = _concat_chunks(results)
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score per box and query, padded for rounding error."""
        rotated = queries @ self.axes
        norms = np.linalg.norm(queries, axis=1)
        norm_bounds = np.outer(self.longest, norms)
        bounds = self.corners @ np.hstack([rotated.clip(min=0), rotated.clip(max=0)]).T
        np.minimum(bounds, self.balls @ np.column_stack([rotated, norms]).T, out=bounds)
        return np.minimum(bounds, norm_bounds, out=bounds) + 1e-9 * norm_bounds

    def _search(
        self, queries: np.ndarray, depths: np.ndarray, decimals: int | None
    ) -> tuple:
        bounds = self._bounds(queries)
        tolerance = _tolerance(decimals)
        top_scores = np.full((len(queries), depths.max()), -np.inf)
        thresholds = np.full(len(queries), -np.inf)
        candidates, n_candidates = [], 0

        def rank_candidates() -> tuple:
            query, item, score = _concat_chunks(candidates)
            order = np.flatnonzero(score >= thresholds[query])
            order = order[np.argsort(query[order] * len(self.items) + item[order])]
            # Complex numbers sort by real part first, so this orders by query, then score descending.
            keys = query[order] - 1j * _quantize_scores(score[order], decimals)
            order = order[np.argsort(keys, kind="stable")]
            rank = _rank_within_query(query[order])
            in_top_k = rank <= depths[query[order]]
            return (
                query[order[in_top_k]],
                item[order[in_top_k]],
                score[order[in_top_k]],
                rank[in_top_k],
            )

        # Search each query's highest-bound box first, which prunes most of the others.
        best_box = bounds.argmax(axis=0)
        for first_pass, (box, members) in product(
            (True, False), enumerate(self.members)
        ):
            active_queries = np.flatnonzero(
                ((best_box == box) == first_pass) & (bounds[box] >= thresholds)
            )
            for chunk in _iter_row_slices(
                len(active_queries), len(members) + top_scores.shape[1]
            ):
                rows = active_queries[chunk]
                scores = queries[rows] @ self.items[members].T
                has_candidates = scores.max(axis=1) >= thresholds[rows]
                if not has_candidates.any():
                    continue
                rows = rows[has_candidates]
                scores = scores[has_candidates]
                merged = np.hstack([top_scores[rows], scores])
                merged.partition(len(members), axis=1)
                top_scores[rows] = merged[:, len(members) :]
                thresholds[rows] = top_scores[rows, 0] - tolerance
                query, item = _contenders(
                    scores, top_scores[rows, :1], depths[rows], decimals
                )
                candidates.append((rows[query], members[item], scores[query, item]))
                n_candidates += len(query)
                if n_candidates > 8 * _RESULTS_PER_BATCH:
                    candidates, n_candidates = [rank_candidates()[:3]], 0
        return rank_candidates()


def _contenders(
    scores: np.ndarray, floors: np.ndarray, depths: np.ndarray, decimals: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top-k candidates.

    ``floors`` holds a lower bound on each row's k-th highest score.
    """
    is_candidate = scores >= floors - _tolerance(decimals)
    if np.count_nonzero(is_candidate) > 4 * depths.sum():
        # Sorting many ties is expensive, and only the first k of them can reach the top k.
        keys = _quantize_scores(scores, decimals)
        floors = _quantize_scores(floors, decimals)
        is_tied = keys == floors
        is_candidate = (keys > floors) | (
            is_tied & (is_tied.cumsum(axis=1) <= depths[:, None])
        )
    return np.divmod(np.flatnonzero(is_candidate), scores.shape[1])


def _rank_within_query(sorted_queries: np.ndarray) -> np.ndarray:
    bounds = run_bounds(sorted_queries)
    return (
        np.arange(1, bounds[-1] + 1) - np.repeat(bounds[:-1], np.diff(bounds))
    ).astype("i4")


def _concat_chunks(pieces: list[tuple]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*pieces)]


def _tolerance(decimals: int | None) -> float:
    return 0.0 if decimals is None else 2 * 10.0**-decimals


def _quantize_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    return scores if decimals is None else np.rint(scores * 10.0**decimals)


def _iter_row_slices(rows: int, width: int, at_least: int = 1) -> Iterator[slice]:
    step = max(at_least, _SLAB // width)
    return (slice(start, start + step) for start in range(0, rows, step))


def _select_label_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.select(
        [name for name in batch.schema.names if name not in ("vector", "excluded")]
    )


def _sort_by_tie_breakers(items: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    sorted_items = items.sort_by(
        [(name, "ascending") for name in _select_label_columns(items).schema.names]
    )
    return _select_label_columns(sorted_items), to_matrix(sorted_items["vector"])
