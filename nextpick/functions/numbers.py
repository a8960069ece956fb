"""Strict parsing and stable comparison of numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARED_DECIMALS = 6


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above positive infinity."""
    return F.abs(number) < math.inf


def finite_number(text: Column) -> Column:
    """Parse a finite double with optional sign, exponent and surrounding spaces; null if invalid.

    A plain cast would also accept ``NaN``, ``1d``, ``0x1p3`` and values that overflow.
    """
    number = text.try_cast("double")
    return F.when(~text.rlike("[^0-9 .eE+-]") & is_finite(number), number)


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding spaces; null if invalid."""
    return F.when(~text.rlike("[^0-9 +-]"), text.try_cast("bigint"))


def rounded_sort_key(
    number: Column | str | float, decimals: int = COMPARED_DECIMALS
) -> Column:
    """Return a sort key that compares numbers rounded to ``decimals`` places.

    Floating-point sums vary slightly with partitioning; comparing on this key keeps rankings and
    threshold checks stable. It avoids the decimal arithmetic of Spark's ``round``.
    """
    column = F.col(number) if isinstance(number, str) else F.lit(number)
    return F.rint(column * 10.0**decimals)


def hash_bucket(num_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash the columns to a deterministic bucket id in [0, ``num_buckets``)."""
    return F.pmod(F.xxhash64(*cols), F.lit(num_buckets))


def hash_fraction(seed: int, *cols: Column | str) -> Column:
    """Hash the columns to a number in [0, 1). Unlike ``rand``, it is stable under repartitioning."""
    num_buckets = 1 << 40
    return hash_bucket(num_buckets, F.lit(seed), *cols) / num_buckets
