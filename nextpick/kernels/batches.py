"""Helpers for streaming Arrow batches and converting them to and from NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]
Matcher = Callable[[pa.RecordBatch, Batches], Batches]

# Larger than the socket buffers, but small relative to a worker's overall memory use.
_READ_AHEAD_BYTES = 16 * 1024 * 1024


def prefetch_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Iterate over a task's non-empty batches with a bounded read-ahead buffer.

    Input and output share one socket. Reading input in large chunks keeps the send and receive
    buffers from being full at the same time, which can stall the connection.
    """
    return chain.from_iterable(_buffer_batches(batches, _READ_AHEAD_BYTES))


def coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Coalesce small input batches into batches of roughly ``target_bytes``."""
    return map(pa.concat_batches, _buffer_batches(batches, target_bytes))


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def to_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(vectors.flatten(), dtype).reshape(len(vectors), -1)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def concat_columns(
    *batches: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Concatenate equal-length batches column-wise and append the named ``columns``."""
    batch_columns = {
        name: batch[name] for batch in batches for name in batch.schema.names
    }
    return pa.record_batch(batch_columns | columns)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def runs(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Batches]]:
    """Yield ``(key, batches)`` for each group. The input must be sorted by ``key_col``."""

    def slice_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in prefetch_batches(batches):
            keys = np.asarray(batch[key_col])
            for start, end in pairwise(run_bounds(keys)):
                yield keys[start], batch.slice(start, end - start)

    for key, group in groupby(slice_by_key(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def match_broadcast(matcher: Matcher, held, batches: Batches) -> Batches:
    """Run a matcher over a task's rows, using the broadcast batch ``held`` as the build side."""
    return matcher(held.value, prefetch_batches(batches))


def match_tiled(matcher: Matcher, batches: Batches) -> Batches:
    """Run a matcher per tile. A tile's build-side (``held``) rows must precede its streamed rows."""
    for _, tile in runs(batches, "tile"):
        build_batches = []
        for batch in tile:
            build_batches.append(_extract_join_side(batch, "held"))
            if batch["held"].null_count:
                build_side = pa.concat_batches(build_batches)
                stream_side = (
                    _extract_join_side(b, "streamed") for b in chain([batch], tile)
                )
                if len(build_side):
                    yield from matcher(build_side, stream_side)
                break


def _extract_join_side(batch: pa.RecordBatch, side: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(batch[side].drop_null())
