"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorized search."""

import numpy as np

from nextpick.llm.kernels.bits import BitVector

_SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only zero."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]

    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        key_order = keys.argsort()
        suffixes = order[tied[key_order]]
        keys = keys[key_order]
        order[tied] = suffixes
        is_group_start = np.ones(len(tied) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class FmIndex:
    """The Burrows-Wheeler transform of a text as a wavelet tree, with a sampled suffix array.

    The tree is stored level by level, least significant bit first, so leaves are in symbol order.
    Descending from a row gives the LF mapping: the count of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % _SAMPLE_RATE == 0
        self.size = len(symbols)
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]
        self.levels = []
        bwt = symbols[suffixes - 1]
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (bwt & (1 << bit)) != 0
            self.levels.append(BitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range of suffixes that start with each ``symbols[start:end]``."""
        bounds = np.tile([[0], [self.size]], len(starts))
        active = np.flatnonzero(starts < ends)
        cursors = ends.copy()
        while len(active):
            cursors[active] -= 1
            rows = bounds[:, active]
            query_symbols = symbols[cursors[active]]
            for bit, level in enumerate(self.levels):
                rows = _descend_wavelet_level(level, rows, query_symbols >> bit & 1)
            bounds[:, active] = rows
            active = active[(rows[0] < rows[1]) & (cursors[active] > starts[active])]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_RATE):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for level in self.levels if len(rows) else ():
                rows = _descend_wavelet_level(level, rows, level.get(rows))
        return positions


def _descend_wavelet_level(
    level: BitVector, rows: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    ranks = level.rank(rows)
    return np.where(bits, level.zeros + ranks, rows - ranks)
