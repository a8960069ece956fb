"""Character n-gram hashing and bit-sliced Bloom filters that test all languages in one lookup."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.kernels.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64
from nextpick.kernels.batches import (
    Batches,
    coalesce_batches,
    prefetch_batches,
    concat_columns,
)
from nextpick.llm.kernels.bits import BitVector
from nextpick.llm.kernels.words import slice_batches, decode_texts

UNDETERMINED = "und"

_SEPARATOR = ord(" ")
_SLICE_BYTES = 256 * 1024
_COUNT_BYTES = 16 * 1024 * 1024


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and offsets of space-padded texts; non-letters become spaces."""
    padded = [f" {text} " for text in decode_texts(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    counts = np.bincount(code_points)
    distinct_chars = map(chr, np.flatnonzero(counts))
    lookup = np.zeros(len(counts), np.uint64)
    lookup[counts > 0] = [
        ord(char.lower()[0]) if char.isalpha() else _SEPARATOR
        for char in distinct_chars
    ]
    return lookup[code_points], lengths_to_offsets(list(map(len, padded)))


def hash_char_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hashes of space-padded words and the per-text offsets."""
    code_points, offsets = _normalize_code_points(texts)
    size = len(code_points)
    code_points = np.pad(code_points, (0, max(orders)), constant_values=_SEPARATOR)
    is_letter = code_points != _SEPARATOR
    grams = np.zeros(size, np.uint64)
    is_within_word = np.ones(size, bool)
    for order in range(1, max(orders) + 1):
        grams += code_points[order - 1 :][:size]
        grams *= GOLDEN_RATIO_64
        if order > 2:
            is_within_word &= is_letter[order - 2 :][:size]
        if order in orders:
            is_valid = (
                is_within_word
                if order > 2
                else is_letter[:size] | is_letter[order - 1 :][:size]
            )
            yield grams.compress(is_valid), BitVector(is_valid).rank(offsets)


def _hash_to_slots(
    grams: np.ndarray, hashes: int, slot_bits: int
) -> Iterator[np.ndarray]:
    xor_folded = grams ^ grams >> 32
    for multiplier in mix64(np.arange(hashes)) | 1:
        yield (xor_folded * multiplier >> (64 - slot_bits)).view(np.int64)


def count_grams(orders: Sequence[int], batches: Batches) -> Batches:
    """Yield a partially aggregated ``count`` per ``lang`` and ``gram``."""

    def count_per_slice() -> Batches:
        for batch in prefetch_batches(batches):
            for lang in batch["lang"].unique():
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))], _SLICE_BYTES
                ):
                    for grams, _ in hash_char_ngrams(chunk["text"], orders):
                        gram, count = np.unique(
                            grams.view(np.int64), return_counts=True
                        )
                        yield concat_columns(
                            lang=pa.repeat(lang, len(gram)), gram=gram, count=count
                        )

    for counts in coalesce_batches(count_per_slice(), _COUNT_BYTES):
        groups = pa.table(counts).group_by(["lang", "gram"], use_threads=False)
        summed = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from summed.to_batches()


def filter_of_language(hashes: int, slot_bits: int, grams: pa.Table) -> pa.Table:
    """Build one language's n-gram Bloom filter as a single row of ``lang`` and packed ``bits``."""
    bits = np.zeros(1 << slot_bits, bool)
    for slots in _hash_to_slots(
        np.asarray(grams["gram"]).view(np.uint64), hashes, slot_bits
    ):
        bits[slots] = True
    return pa.table({"lang": grams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})


def bit_slice_filters(
    filters: Sequence[bytes], hashes: int, slot_bits: int
) -> tuple[np.ndarray, ...]:
    """Transpose per-language filters into a language bitmask per slot, eight languages per byte.

    Also returns each language's false-positive rate, estimated from its fraction of set bits.
    """
    masks = np.zeros(((len(filters) + 7) // 8, 1 << slot_bits), np.uint8)
    false_positive_rates = np.zeros(len(filters))
    for lang_index, packed in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[lang_index // 8] |= bits << lang_index % 8
        false_positive_rates[lang_index] = (
            np.count_nonzero(bits) / (len(bits) + 1)
        ) ** hashes
    return masks, false_positive_rates


def identify_batches(
    shared, orders: Sequence[int], hashes: int, batches: Batches
) -> Batches:
    """Yield ``doc_id``, ``lang_pred`` and ``score`` (n-gram hit rate, net of false positives)."""
    languages, masks, false_positive_rates = shared.value
    labels = pa.array([UNDETERMINED, *languages])
    for batch in slice_batches(batches, _SLICE_BYTES):
        hits = np.zeros((len(batch), len(languages)))
        totals = np.zeros((len(batch), 1))
        for grams, offsets in hash_char_ngrams(batch["text"], orders):
            hit_masks = np.full((len(masks), len(grams)), 0xFF, np.uint8)
            for slots in _hash_to_slots(grams, hashes, masks.shape[1].bit_length() - 1):
                hit_masks &= masks.take(slots, axis=1)
            for lang_index in range(len(languages)):
                bit_plane = BitVector(
                    hit_masks[lang_index // 8] & (1 << lang_index % 8)
                )
                hits[:, lang_index] += np.diff(bit_plane.rank(offsets))
            totals[:, 0] += np.diff(offsets)
        hit_rates = (hits / np.maximum(totals, 1) - false_positive_rates) / (
            1 - false_positive_rates
        )
        hit_rates = np.hstack(
            [np.full_like(totals, -np.inf), np.where(totals, hit_rates, -np.inf)]
        )
        best_index = hit_rates.argmax(axis=1)
        score = hit_rates.max(axis=1).clip(0, 1)
        yield concat_columns(
            batch.select(["doc_id"]), lang_pred=labels.take(best_index), score=score
        )
