"""A bit vector with vectorized rank queries."""

import numpy as np

from nextpick.kernels.arrays import lengths_to_offsets


class BitVector:
    """Bits packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - int(self.ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_mask
        )
