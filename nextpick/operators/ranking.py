"""Top-k selection and row numbering that avoid shuffling a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextpick.functions.numbers import rounded_sort_key
from nextpick.operators.sieve import split_by_possible_match
from nextpick.operators.skew import skew_join
from nextpick.runtime import GROUP_ROWS, materialize

SortOrder = Sequence[Column | str]

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def by_score(*tie_breakers: str) -> SortOrder:
    """Return a sort order of descending ``score``, rounded to six decimals, then tie-breakers."""
    return [rounded_sort_key("score").desc(), *tie_breakers]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int | Column
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For a constant ``k``, Spark applies the limit before the shuffle, so each task sends at most
    ``k`` rows of a skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_overall(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of the whole DataFrame, with a 1-based ``rank``."""
    rank = (F.monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order).limit(k).coalesce(1).withColumn("rank", rank)


def with_global_index(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a global 0-based row index by ``order``, which must have no ties.

    Rows are range-partitioned, and each partition's indexes are offset by the number of rows
    before it. Only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(
        output_col, partition_offset + F.col(output_col) % (1 << _ROW_BITS)
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    output_col: str,
    mostly_single: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group by ``order``. Group keys must not be null.

    Uses a window function if every group is small. Otherwise, range partitioning spreads a skewed
    group across tasks, even if its rows are identical. With ``mostly_single``, only key hashes are
    shuffled to find the multi-row groups, and the remaining rows skip the shuffle.
    """
    df = materialize(df)
    if mostly_single and df.count() > GROUP_ROWS.of(df.sparkSession):
        hashed = df.withColumn("_group", F.xxhash64(*group_cols))
        duplicate_hashes = materialize(
            hashed.groupBy("_group").count().filter("count > 1")
        )
        possible_duplicates, singletons = (
            subset.drop("_group")
            for subset in split_by_possible_match(hashed, duplicate_hashes, ["_group"])
        )
        numbered_singletons = singletons.withColumn(output_col, F.lit(1).cast("bigint"))
        return with_group_row_number(
            possible_duplicates, group_cols, order, output_col
        ).unionByName(numbered_singletons)
    if not _has_large_group(df, group_cols):
        window = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(output_col, F.row_number().over(window).cast("bigint"))
    # The input is materialized, so the tie-breaker IDs are stable across task retries.
    with_row_id = df.withColumn("_copy", F.monotonically_increasing_id())
    indexed = with_group_index(with_row_id, group_cols, [*order, "_copy"], output_col)
    return indexed.select(*df.columns, (F.col(output_col) + 1).alias(output_col))


def with_group_index(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 0-based index within groups of any size by ``order``, which must have no ties."""
    indexed = with_global_index(df, [*group_cols, *order], output_col)
    group_offsets = indexed.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
    index_in_group = F.col(output_col) - F.col("_first")
    return skew_join(indexed, group_offsets, group_cols).select(
        *df.columns, index_in_group.alias(output_col)
    )


def _has_large_group(df: DataFrame, group_cols: Sequence[str]) -> bool:
    max_group_rows = GROUP_ROWS.of(df.sparkSession)
    large_groups = (
        df.groupBy(*group_cols).count().filter(F.col("count") > max_group_rows)
    )
    return df.count() > max_group_rows and not large_groups.isEmpty()
