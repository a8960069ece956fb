"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import hash_bucket
from nextpick.runtime import GROUP_ROWS, map_concurrently, materialize, task_count

_PRODUCT_ROWS_PER_TASK = 20_000_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose hot keys adaptive query execution (AQE) can split across tasks.

    Spark splits a skewed partition only if both sides were shuffled for the join itself. If one
    side was just grouped by the join key, such as a mean per user, its partitioning is reused and
    all rows of a hot key go to one task. Wrapping the key in a no-op expression hides that
    partitioning from the optimizer. A side that is small at runtime is still broadcast. For
    many-to-many joins, use ``product_join``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {
        key: F.expr(f"CASE WHEN `{key}` IS NOT NULL THEN `{key}` END")
        for key in join_keys
    }
    return left.withColumns(wrapped_keys).join(
        right.withColumns(wrapped_keys), join_keys, how
    )


def product_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner equi-join, partitioned by output rows rather than input bytes.

    A key duplicated on both sides produces far more output than input, which AQE cannot detect.
    Rows are counted per key and hot keys are salted on both sides: each row is assigned one salt
    for its own side and replicated for every salt of the other side.
    """
    spark = left.sparkSession
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = map_concurrently(spark, materialize, (left, right))
    max_group_rows = GROUP_ROWS.of(spark)
    tagged_keys = left.select(*join_keys, F.lit(True).alias("_left")).union(
        right.select(*join_keys, F.lit(False))
    )
    n_left = F.count_if("_left")
    n_right = F.count_if(~F.col("_left"))
    key_stats = (
        tagged_keys.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            (n_left.cast("double") * n_right).alias("_product"),
            F.ceil(n_left / math.isqrt(max_group_rows)).alias("_rows"),
            F.ceil(n_right / math.isqrt(max_group_rows)).alias("_columns"),
        )
    )
    hot_keys = key_stats.filter(F.col("_product") > max_group_rows)
    n_hot_rows = hot_keys.agg(F.sum("_product")).first()[0]
    if n_hot_rows is None:
        return skew_join(left, right, join_keys)

    hot_keys, salted_keys = materialize(hot_keys), [*join_keys, "_row", "_column"]
    n_partitions = 4 * task_count(spark, n_hot_rows, 4 * _PRODUCT_ROWS_PER_TASK)

    def add_salt(df: DataFrame, salt_column: str, other_salt_column: str) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(f"{name}s", F.lit(1))
            for name in (salt_column, other_salt_column)
        )
        # The input is materialized, so row IDs are stable across task retries.
        with_row_id = df.withColumn("_copy", F.monotonically_increasing_id())
        return (
            skew_join(with_row_id, hot_keys, join_keys, "left")
            .withColumn(salt_column, hash_bucket(n_salts, "_copy"))
            .select(
                *df.columns,
                salt_column,
                F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(
                    other_salt_column
                ),
            )
            .repartition(n_partitions, *salted_keys)
        )

    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row"), salted_keys
    )
    return joined.drop("_row", "_column")
