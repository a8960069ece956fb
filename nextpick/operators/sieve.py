"""Prefilter rows before a join whose other side is too large to broadcast.

The other side's join keys are hashed into a bounded bitmap (a single-hash Bloom filter), which is
broadcast instead. A row whose bit is unset has no match. The remaining rows may be false positives
and still need the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import hash_bucket
from nextpick.runtime import BROADCAST_BYTES

# Memory budget for one 64-bit bitmap word in a join's hash table.
_BYTES_PER_WORD = 128


def split_by_possible_match(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not."""
    n_words = max(1, BROADCAST_BYTES.of(df.sparkSession) // _BYTES_PER_WORD)
    bit_index = hash_bucket(
        64 * n_words, *(F.col(key).try_cast(df.schema[key].dataType) for key in on)
    )
    position_columns = {
        "_word": F.shiftright(bit_index, 6),
        "_bit": (bit_index % 64).cast("int"),
    }
    bitmap = (
        keys_df.withColumns(position_columns)
        .groupBy("_word")
        .agg(F.expr("bit_or(1L << _bit) AS _bits"))
    )
    probed = df.withColumns(position_columns).join(F.broadcast(bitmap), "_word", "left")
    is_set = F.expr("bit_get(coalesce(_bits, 0L), _bit) = 1")
    return probed.filter(is_set).select(*df.columns), probed.filter(~is_set).select(
        *df.columns
    )
