"""Slice text batches by size and tokenize them into dictionary-encoded words."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nextpick.kernels.arrays import lengths_to_offsets
from nextpick.kernels.batches import Batches, prefetch_batches, run_bounds

# Lookup tables marking which byte values belong to a word. Neither splits non-ASCII characters.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``.

    ``ids`` index into ``vocabulary``. ``starts`` and ``ends`` are byte offsets from the start of
    the first text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def slice_bounds(texts: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    """Return row ranges that each exceed ``target_bytes`` by at most one text."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0)) + 1
    return pairwise(run_bounds(lengths_to_offsets(sizes)[:-1] // target_bytes))


def slice_batches(batches: Batches, target_bytes: int) -> Batches:
    """Split batches into non-empty slices with roughly ``target_bytes`` of ``text`` each."""
    for batch in prefetch_batches(batches):
        for start, end in slice_bounds(batch["text"], target_bytes):
            yield batch[start:end]
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain peak memory.
    pa.default_memory_pool().release_unused()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in raw]


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Tokenize each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    data, offsets = to_flat_bytes(pc.ascii_lower(texts))
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = from_flat_bytes(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    ids = np.asarray(encoded.indices)
    return TokenizedTexts(
        encoded.dictionary, ids, np.searchsorted(starts, offsets), starts, ends
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(vocabulary))
