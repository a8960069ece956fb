"""Bounded, deterministic sampling for classifier training, independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import hash_fraction


def sample_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key``, sorting only about twice that many."""
    key_hash = hash_fraction(0, key)
    return (
        df.filter(key_hash * df.count() < 2 * max_rows + 16)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def downsample_to_bytes(
    sample: DataFrame, text_col: str, byte_budget: int
) -> DataFrame:
    """Drop rows until the remaining texts fit in ``byte_budget``, without truncating any text.

    ``sample`` must have a bounded row count, since per-row sizes are collected to the driver.
    """
    text_hash = hash_fraction(1, text_col)
    sample = sample.filter(F.octet_length(text_col) <= byte_budget)
    for cutoff, size in sorted(
        sample.select(text_hash, F.octet_length(text_col)).collect()
    ):
        byte_budget -= size
        if byte_budget < 0:
            return sample.filter(text_hash < cutoff)
    return sample
