"""Search shards of training text for sliding word windows from test items."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_unique,
)
from nextpick.kernels.batches import Batches, concat_columns, to_lists
from nextpick.llm.kernels.bits import BitVector
from nextpick.llm.kernels.fm_index import FmIndex
from nextpick.llm.kernels.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_flat_bytes,
    slice_batches,
    split_words,
)

# The lowest symbols are reserved as end-of-shard and end-of-text sentinels.
_SHARD_END, _TEXT_END, _FIRST_WORD = range(3)


class _Windows:
    """Sliding windows of ``width`` words over each item. A shorter item forms a single window."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = split_words(texts, ALPHANUMERIC)
        lengths = np.diff(words.offsets)
        window_counts = np.maximum(lengths - width + 1, lengths > 0)
        self.vocabulary = words.vocabulary
        self.ids = words.ids
        self.items = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        self.starts = concat_ranges(words.offsets[:-1], window_counts)
        self.lengths = np.minimum(lengths, width)[self.items]


def find_windows(
    width: int, shard_bytes: int, items: pa.RecordBatch, batches: Batches
) -> Batches:
    """Build an FM-index for each shard of texts and search it for the windows of ``items``.

    For each text, yield ``n_words``, the matched ``item_ids``, and the start (``opens``) and end
    (``closes``) of each matched span.
    """
    windows = _Windows(items["text"], width)
    for shard in slice_batches(batches, shard_bytes):
        words = split_words(shard["text"], ALPHANUMERIC)
        symbols = np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _TEXT_END)
        index = FmIndex(np.append(symbols, np.int32(_SHARD_END)))
        hits, first_rows, counts = _search(index, words.vocabulary, windows)

        # Windows with the same index rows and length are the same phrase, so locate it only once.
        keys = first_rows * (width + 1) + windows.lengths[hits]
        _, unique_idx, window_phrases = np.unique(
            keys, return_index=True, return_inverse=True
        )
        positions = index.locate(
            concat_ranges(first_rows[unique_idx], counts[unique_idx])
        )
        phrases = offsets_to_segment_ids(lengths_to_offsets(counts[unique_idx]))
        text_starts = words.offsets + np.arange(len(words.offsets))
        texts = text_starts.searchsorted(positions, "right") - 1

        texts, hit_items = _join_on_phrase(
            texts, phrases, window_phrases, windows.items[hits]
        )
        item_ids = to_lists(
            items["item_id"].take(hit_items), np.bincount(texts, None, len(shard))
        )
        spans = _merge_spans(
            positions, windows.lengths[hits[unique_idx]][phrases], index.size
        )
        yield concat_columns(
            shard.select(["doc_id"]),
            n_words=np.diff(words.offsets),
            item_ids=item_ids,
            **_spans_by_text(shard["text"], words, text_starts, spans),
        )


def _search(
    index: FmIndex, vocabulary: pa.Array, windows: _Windows
) -> tuple[np.ndarray, ...]:
    """Return the matching windows with the first index row and occurrence count of each."""
    shard_word_ids = pc.index_in(windows.vocabulary, vocabulary)
    ids = np.asarray(shard_word_ids.fill_null(-1))[windows.ids]
    ends = windows.starts + windows.lengths
    missing_cumsum = lengths_to_offsets(ids < 0)
    candidates = np.flatnonzero(missing_cumsum[ends] == missing_cumsum[windows.starts])
    start, end = index.search(
        ids + _FIRST_WORD, windows.starts[candidates], ends[candidates]
    )
    return candidates[start < end], start[start < end], (end - start)[start < end]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_unique(first << 32 | second), 1 << 32)


def _join_on_phrase(
    texts: np.ndarray, phrases: np.ndarray, item_phrases: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, item) pairs that share a phrase, sorted by text."""
    texts, phrases = _distinct_pairs(texts, phrases)
    item_phrases, items = _distinct_pairs(item_phrases, items)
    starts = item_phrases.searchsorted(phrases)
    counts = item_phrases.searchsorted(phrases, "right") - starts
    return _distinct_pairs(texts.repeat(counts), items[concat_ranges(starts, counts)])


def _merge_spans(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Merge overlapping or adjacent spans and return one (start, end) row per merged span."""
    depth = (
        np.bincount(starts, None, size) - np.bincount(starts + lengths, None, size)
    ).cumsum()
    return np.flatnonzero(np.diff(depth > 0, prepend=False)).reshape(-1, 2)


def _spans_by_text(
    texts: pa.Array, words: TokenizedTexts, text_starts: np.ndarray, spans: np.ndarray
) -> dict[str, pa.ListArray]:
    """Return the start and end of each span as word and code point offsets within its text."""
    text_idx = text_starts.searchsorted(spans[:, 0], "right") - 1
    start, end = spans.T - text_idx
    data, offsets = to_flat_bytes(texts)
    char_starts = BitVector(data & 0xC0 != 0x80)

    def to_positions(word: np.ndarray, byte: np.ndarray) -> pa.ListArray:
        char = char_starts.rank(byte) - char_starts.rank(offsets[text_idx])
        pos = pa.StructArray.from_arrays(
            [word - words.offsets[text_idx], char], ["word", "char"]
        )
        return to_lists(pos, np.bincount(text_idx, None, len(texts)))

    return {
        "opens": to_positions(start, words.starts[start]),
        "closes": to_positions(end, words.ends[end - 1]),
    }
