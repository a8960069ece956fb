"""Banded bit-parallel edit distance as a column expression.

Implements Myers' bit-vector algorithm in the diagonal form of Hyyrö ("A Bit-Vector Algorithm for
Computing Levenshtein and Damerau Edit Distances", 2003). An alignment with at most ``k`` edits
stays within ``2k + 1`` diagonals, so one integer can hold a column of the dynamic programming (DP)
matrix for strings of any length.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextpick.llm.expressions import let

# The band and its carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def bounded_edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    stripped = let(
        _strip_common_affix(F.array(first, second), F.left, F.right),
        _strip_common_suffix,
    )
    char_arrays = F.transform(
        stripped, lambda text: F.array_remove(F.split(text, ""), "")
    )
    distance = let(
        char_arrays, lambda both: _banded_edit_distance(both[0], both[1], max_edits)
    )
    return F.when(F.abs(F.length(first) - F.length(second)) <= max_edits, distance)


def _strip_common_suffix(both: Column) -> Column:
    return _strip_common_affix(both, F.right, F.left)


def _strip_common_affix(both: Column, take_affix, take_remainder) -> Column:
    """Strip the common prefix or suffix of two strings, finding its length by binary search."""
    min_length = F.least(F.length(both[0]), F.length(both[1]))

    def extend_affix(affix_length: Column, step: Column) -> Column:
        new_length = affix_length + step
        is_match = (new_length <= min_length) & (
            take_affix(both[0], new_length) == take_affix(both[1], new_length)
        )
        return F.when(is_match, new_length).otherwise(affix_length)

    top_bit = F.floor(F.log2(min_length + 1))
    steps = F.transform(
        F.sequence(top_bit, F.lit(0)), lambda bit: F.pow(2, bit).cast("int")
    )
    return F.aggregate(
        steps,
        F.lit(0),
        extend_affix,
        lambda affix_length: F.transform(
            both, lambda text: take_remainder(text, F.length(text) - affix_length)
        ),
    )


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Compute the edit distance within the band, one DP column at a time.

    Bit ``b`` of column ``j`` represents row ``j - max_edits + b``. In Hyyrö's notation, ``vp`` and
    ``vn`` (the ``rises`` and ``falls`` fields) mark vertical deltas of +1 and -1, ``hp`` and ``hn``
    mark the horizontal equivalents, and ``d0`` marks diagonal deltas of zero. ``distance`` tracks
    the diagonal that ends in the last cell of the matrix.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_matrix_mask = (1 << max_edits) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def build_match_mask(char: Column, column_idx: Column) -> Column:
        bits = (
            F.when(
                F.get(row_chars, column_idx + (bit - max_edits)) == char, 1 << bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )
        return reduce(add, bits, F.lit(0).cast("long"))

    def build_state(vp: Column, vn: Column, distance: Column) -> Column:
        return F.struct(
            vp.cast("long").alias("rises"),
            vn.cast("long").alias("falls"),
            distance.alias("distance"),
        )

    def advance_column(state: Column, match_mask: Column) -> Column:
        vp, vn = state["rises"], state["falls"]
        carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(vp)))
            hn = d0.bitwiseAND(vp)
            d0_shifted = F.shiftright(d0, 1)
            return build_state(
                hn.bitwiseOR(F.bitwise_not(d0_shifted.bitwiseOR(hp))).bitwiseAND(
                    band_mask
                ),
                d0_shifted.bitwiseAND(hp),
                state["distance"] + 1 - F.getbit(d0, length_diff + max_edits),
            )

        return let(
            carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask),
            compute_next_state,
        )

    return F.aggregate(
        F.transform(column_chars, build_match_mask),
        build_state(
            F.lit(band_mask - above_matrix_mask),
            F.lit(above_matrix_mask),
            F.abs(length_diff),
        ),
        advance_column,
        lambda state: F.when(state["distance"] <= max_edits, state["distance"]),
    )
