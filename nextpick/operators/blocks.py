"""Block nested-loop joins that avoid materializing a cross join.

A matcher is a kernel that holds one block in memory and compares streamed rows against it. It
reduces results incrementally, so discarded pairs never become Spark rows.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from nextpick.functions.numbers import hash_bucket
from nextpick.kernels.batches import Matcher, match_broadcast, match_tiled
from nextpick.operators.skew import skew_join
from nextpick.runtime import BROADCAST_BYTES, empty_dataframe, task_count

# A join's hash table uses several times the raw size of the narrow rows it stores.
_JOIN_TABLE_OVERHEAD = 6


def size_in_bytes(rows: DataFrame) -> int:
    """Conservatively estimate the memory used by rows of numbers, text and arrays of either."""
    return rows.agg(F.sum(reduce(add, map(_field_bytes, rows.schema)))).first()[0] or 0


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        n_fields = len(element_type) if isinstance(element_type, StructType) else 1
        text_bytes = (
            F.octet_length(F.concat_ws("", field.name))
            if isinstance(element_type, StringType)
            else 0
        )
        return (
            8
            + 8 * n_fields * F.coalesce(F.array_size(field.name), F.lit(0)).cast("long")
            + text_bytes
        )
    return F.lit(8)


def fits_broadcast(rows: DataFrame) -> bool:
    return size_in_bytes(rows) <= BROADCAST_BYTES.of(rows.sparkSession)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a narrow, materialized lookup table.

    The lookup table is broadcast if it fits, which avoids shuffling ``rows``.
    """
    if _JOIN_TABLE_OVERHEAD * size_in_bytes(lookup) <= BROADCAST_BYTES.of(
        rows.sparkSession
    ):
        return rows.join(F.broadcast(lookup), on, how)
    return skew_join(rows, lookup, on, how)


def collect_batch(rows: DataFrame) -> pa.RecordBatch:
    """Collect ``rows`` as one Arrow record batch. The caller must check or bound the size."""
    table = rows.toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table], names=table.column_names
    )


def block_cross_join(
    streamed: DataFrame,
    held: DataFrame,
    held_bytes: int,
    matcher: Matcher,
    schema: StructType,
    group_cols: Sequence[str] = (),
    tasks: int = 1,
) -> DataFrame:
    """Run ``matcher`` over every pair of ``streamed`` and ``held`` rows exactly once.

    If ``held`` (the build side) fits the broadcast limit, it is broadcast as a single block and
    the join needs no shuffle. Otherwise it is split into blocks, and the streamed rows are
    replicated to each block. Streamed rows with the same ``group_cols`` values arrive
    consecutively, in one of at least ``tasks`` tasks.
    """
    spark = streamed.sparkSession
    n_blocks = math.ceil(held_bytes / BROADCAST_BYTES.of(spark))
    if n_blocks == 0:
        return empty_dataframe(spark, schema)
    if n_blocks == 1:
        if group_cols:
            streamed = streamed.repartition(tasks, *group_cols).sortWithinPartitions(
                *group_cols
            )
        broadcast_block = spark.sparkContext.broadcast(collect_batch(held))
        return streamed.mapInArrow(
            partial(match_broadcast, matcher, broadcast_block), schema
        )

    n_stripes = max(tasks, math.ceil(4 * task_count(spark) / n_blocks))
    stripe = hash_bucket(n_stripes, *(group_cols or ["*"])).alias("stripe")
    streamed = streamed.select("*", stripe, _explode_block_ids(n_blocks).alias("block"))
    held = held.select(
        "*",
        hash_bucket(n_blocks, "*").alias("block"),
        _explode_block_ids(n_stripes).alias("stripe"),
    )
    tile_keys = ["block", "stripe"]
    return match_within(
        streamed, held, tile_keys, matcher, schema, n_blocks * n_stripes, group_cols
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1)))


def match_within(
    streamed: DataFrame,
    held: DataFrame,
    on: Sequence[str],
    matcher: Matcher,
    schema: StructType,
    tasks: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Cogroup both tables into tiles ``on`` one or two integer keys and run ``matcher`` on each.

    Only a tile's ``held`` rows must fit in memory; its ``streamed`` rows arrive sorted by
    ``order``. The ``on`` columns are not passed to the matcher.
    """
    tile_id = reduce(
        lambda high, low: high * (1 << 32) + low, (F.col(n).cast("bigint") for n in on)
    )

    def pack_rows(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(
            tile_id.alias("tile"), F.struct(*rows.drop(*on).columns).alias(side)
        )

    return (
        pack_rows(held, "held")
        .unionByName(pack_rows(streamed, "streamed"), allowMissingColumns=True)
        .repartition(tasks, "tile")
        .sortWithinPartitions(
            "tile", F.col("held").isNull(), *map("streamed.{}".format, order)
        )
        .mapInArrow(partial(match_tiled, matcher), schema)
    )
