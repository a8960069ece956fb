"""Build rows of the document-by-n-gram incidence matrix. N-grams are stored as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import xxhash

from nextpick.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    sorted_unique,
)
from nextpick.kernels.batches import Batches, concat_columns, to_lists
from nextpick.llm.kernels.words import NOT_SPACE, hash_words, slice_batches, split_words

_SLICE_BYTES = 2 * 1024 * 1024


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct n-gram hashes. Short texts are padded to one n-gram."""
    words = split_words(texts, NOT_SPACE)
    word_counts = np.diff(words.offsets)
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hash_words(words.vocabulary)[
        words.ids
    ]
    ngrams = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        ngrams *= GOLDEN_RATIO_64
        ngrams += padded[offset : offset + len(ngrams)]
    ngrams = mix64(ngrams)
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        sorted_unique(ngrams[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def _hash_shingle_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64)


def describe_sets(width: int, batches: Batches) -> Batches:
    """Yield ``doc_id``, shingle set ``size``, 128-bit hash ``key`` and 64-bit hash ``handle``."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        yield concat_columns(
            batch.select(["doc_id"]),
            size=list(map(len, sets)),
            key=list(map(xxhash.xxh3_128_digest, sets)),
            handle=_hash_shingle_sets(sets),
        )


def leading_cells(width: int, share: float, batches: Batches) -> Batches:
    """Yield ``handle`` and ``gram`` for n-grams in the lowest ``share`` of the hash space."""
    hash_cutoff = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in slice_batches(batches, _SLICE_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        prefixes = [ngrams[: ngrams.searchsorted(hash_cutoff)] for ngrams in sets]
        set_hashes = _hash_shingle_sets(sets).repeat(list(map(len, prefixes)))
        yield concat_columns(
            handle=set_hashes, gram=np.concatenate(prefixes).view(np.int64)
        )


def whole_rows(width: int, batches: Batches) -> Batches:
    """Yield each ``doc_id`` with its full shingle set in ``grams``."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        ngrams = to_lists(np.concatenate(sets).view(np.int64), list(map(len, sets)))
        yield concat_columns(batch.select(["doc_id"]), grams=ngrams)
