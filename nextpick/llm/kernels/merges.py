"""Vectorized byte-pair encoding (BPE) of pre-tokenized pieces using padded matrices."""

import hashlib
import heapq
from collections.abc import Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from nextpick.kernels.arrays import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges
from nextpick.kernels.batches import Batches, run_bounds, concat_columns, to_lists
from nextpick.llm.kernels.words import (
    from_flat_bytes,
    to_flat_bytes,
    slice_batches,
    decode_texts,
)

# Sentinel used as row padding and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max
# Merge cost is quadratic in the row width, so longer pieces fall back to a heap-based merge.
_PADDED_WIDTHS = np.array([4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512])
_SLICE_BYTES = 1024 * 1024
_SLICE_TOKENS = 1024 * 1024


class MergeTable:
    """A BPE vocabulary with an open-addressing hash table mapping id pairs to merged ids.

    A token's id is also its rank: lower ids merge first.
    """

    def __init__(self, tokens: pa.Array, keys: np.ndarray, merged: np.ndarray) -> None:
        self.tokens = tokens
        self.keys = keys
        self.merged = merged
        single_bytes = pa.array([bytes([value]) for value in range(256)], tokens.type)
        self.byte_ids = np.asarray(pc.index_in(single_bytes, tokens))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged id for each pair, or ``NO_TOKEN`` if it cannot be merged."""
        query_keys = _pair_keys(left, right).ravel()
        slots = _home_slots(query_keys, len(self.keys))
        pending = np.arange(len(query_keys))
        while len(pending):
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != query_keys[pending]) & (slot_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.merged[slots].reshape(left.shape)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _home_slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (65 - size.bit_length())).view(
        np.int64
    )


def build_table(ranks: Mapping[bytes, int]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Build the ``MergeTable`` arrays. Two tokens merge if their concatenation is also a token."""
    splits = [
        (ranks[token[:pos]], ranks[token[pos:]], rank)
        for token, rank in ranks.items()
        for pos in range(1, len(token))
        if token[:pos] in ranks and token[pos:] in ranks
    ]
    left, right, values = np.array(splits, np.int32).reshape(-1, 3).T
    size = 4 << len(splits).bit_length()
    keys = np.full(size, -1, np.int64)
    merged = np.full(size, NO_TOKEN, np.int32)
    pending = _pair_keys(left, right)
    slots = _home_slots(pending, size)
    while len(pending):
        is_empty = keys[slots] < 0
        keys[slots[is_empty]] = pending[is_empty]
        stored = keys[slots] == pending
        merged[slots[stored]] = values[stored]
        pending = pending[~stored]
        values = values[~stored]
        slots = (slots[~stored] + 1) % size
    by_id = {rank: token for token, rank in ranks.items()}
    return (
        pa.array(map(by_id.get, range(max(by_id) + 1)), pa.large_binary()),
        keys,
        merged,
    )


def merge_rows(table: MergeTable, ids: np.ndarray) -> np.ndarray:
    """Apply all BPE merges to each row of a padded matrix. The last column must be padding.

    Each iteration merges the leftmost lowest-rank pair in every row and shifts the remaining ids
    left. Only the two adjacent pairs are looked up again, and finished rows are removed.
    """
    result = np.full_like(ids, NO_TOKEN)
    row_ids = np.arange(len(ids))
    ranks = table.ranks(ids, np.roll(ids, -1, axis=1))
    while len(ids):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(ids)), pos]
        active = merged != NO_TOKEN
        result[row_ids[~active], : ids.shape[1]] = ids[~active]
        ids, ranks, row_ids, pos, merged = (
            x[active] for x in (ids, ranks, row_ids, pos, merged)
        )

        shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
        ids, ranks = (np.where(shift_mask, x[:, 1:], x[:, :-1]) for x in (ids, ranks))
        rows = np.arange(len(ids))
        ids[rows, pos] = merged
        # When pos is 0, index -1 wraps around to the padding column.
        ranks[rows, pos - 1] = table.ranks(ids[rows, pos - 1], merged)
        ranks[rows, pos] = table.ranks(merged, ids[rows, pos + 1])
    return result


def merge_long_piece(ranks: Mapping[bytes, int], piece: bytes) -> list[int]:
    """Encode one piece of any length using a heap, with the same merge order as ``merge_rows``."""
    size = len(piece)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < size:
            if (rank := ranks.get(piece[start : ends[middle]])) is not None:
                heapq.heappush(heap, (rank, start, middle, ends[middle]))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_pieces(table: MergeTable, pieces: pa.Array) -> pa.ListArray:
    """Return the token ids of each piece. Pieces in the vocabulary map directly to their id."""
    data, offsets = to_flat_bytes(pieces)
    lengths = np.diff(offsets)
    vocab_ids = np.asarray(pc.index_in(pieces, table.tokens).fill_null(-1))
    buckets = np.where(vocab_ids < 0, np.searchsorted(_PADDED_WIDTHS, lengths), -1)
    bucket_rows = [np.flatnonzero(vocab_ids >= 0)]
    encoded = [to_lists(vocab_ids[bucket_rows[0]], np.ones(len(bucket_rows[0])))]
    for bucket in np.unique(buckets[vocab_ids < 0]):
        bucket_rows.append(rows := np.flatnonzero(buckets == bucket))
        if bucket < len(_PADDED_WIDTHS):
            ids = np.full((len(rows), _PADDED_WIDTHS[bucket] + 1), NO_TOKEN, np.int32)
            data_mask = np.arange(ids.shape[1]) < lengths[rows, None]
            ids[data_mask] = table.byte_ids[
                data[concat_ranges(offsets[rows], lengths[rows])]
            ]
            ids = merge_rows(table, ids)
            encoded.append(
                to_lists(ids[ids != NO_TOKEN], (ids != NO_TOKEN).sum(axis=1))
            )
        else:
            ranks = {token: rank for rank, token in enumerate(table.tokens.to_pylist())}
            merged = [
                merge_long_piece(ranks, piece)
                for piece in pieces.take(rows).to_pylist()
            ]
            encoded.append(pa.array(merged, pa.list_(pa.int32())))
    return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(bucket_rows)))


def encode_texts(table: MergeTable, pattern: str, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct piece only once."""
    matches = list(map(regex.compile(pattern).findall, decode_texts(texts)))
    piece_offsets = lengths_to_offsets([len(pieces) for pieces in matches])
    pieces = pa.array(
        list(chain.from_iterable(matches)), pa.large_binary()
    ).dictionary_encode()
    # Free the Python strings early: they use over ten times the memory of the raw text.
    matches.clear()
    encoded = encode_pieces(table, pieces.dictionary).take(pieces.indices)
    return to_lists(
        encoded.flatten(), np.diff(np.asarray(encoded.offsets)[piece_offsets])
    )


def encode_batches(shared, pattern: str, batches: Batches) -> Batches:
    """Tokenize each text and yield batches of ``doc_id``, ``token_ids`` and ``ids_sha256``."""
    table = MergeTable(*shared.value)
    for batch in slice_batches(batches, _SLICE_BYTES):
        token_ids = encode_texts(table, pattern, batch["text"])
        ids, offsets = np.asarray(token_ids.values, "<i4"), np.asarray(
            token_ids.offsets
        )
        digests = [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
        yield concat_columns(
            batch.select(["doc_id"]), token_ids=token_ids, ids_sha256=digests
        )


def decode_batches(shared, batches: Batches) -> Batches:
    """Decode ``token_ids`` into a new binary ``decoded`` column, null if any id is invalid."""
    tokens = MergeTable(*shared.value).tokens
    for batch in filter(len, batches):
        for start, end in pairwise(
            run_bounds(_id_offsets(batch)[:-1] // _SLICE_TOKENS)
        ):
            rows = batch[start:end]
            offsets = _id_offsets(rows)
            ids = np.asarray(rows["token_ids"].flatten().fill_null(-1))
            token_bytes = tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
            )
            data, byte_offsets = to_flat_bytes(token_bytes)
            is_valid = (
                np.diff(lengths_to_offsets(np.asarray(token_bytes.is_null()))[offsets])
                == 0
            )
            is_valid &= np.asarray(rows["token_ids"].is_valid())
            decoded = from_flat_bytes(data, byte_offsets[offsets]).cast(pa.binary())
            yield concat_columns(rows, decoded=pc.if_else(is_valid, decoded, None))


def _id_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return lengths_to_offsets(
        np.asarray(batch["token_ids"].value_lengths().fill_null(0))
    )


def round_trip_batches(shared, pattern: str, batches: Batches) -> Batches:
    return decode_batches(shared, encode_batches(shared, pattern, batches))
