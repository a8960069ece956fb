"""Vector search by dot product, which equals cosine similarity for unit vectors.

``queries`` and ``items`` each have a ``vector`` column plus key columns that are passed through to
the output. Key column names must differ between the two sides. Item keys also break ties.
Both inputs are read more than once, so callers should materialize any that are expensive.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from nextpick.functions.numbers import (
    COMPARED_DECIMALS,
    rounded_sort_key,
    hash_bucket,
    hash_fraction,
)
from nextpick.functions.vectors import clip_cosine, l2_norm
from nextpick.kernels import scores
from nextpick.operators.blocks import block_cross_join, match_within, size_in_bytes
from nextpick.operators.cells import Cells
from nextpick.operators.ranking import by_score, top_k
from nextpick.operators.skew import skew_join
from nextpick.runtime import BROADCAST_BYTES, map_concurrently, materialize, task_count

_LENGTH_ACCURACY = 100_000
_VECTORS_PER_CELL = 400
_PILOTS_PER_CELL = 250
_SEARCHES_PER_TASK = 250_000
_STRIPES_PER_TASK = 8


def _label_columns(rows: DataFrame) -> list[str]:
    return rows.drop("vector", "excluded").columns


def _scored_schema(queries: DataFrame, items: DataFrame) -> StructType:
    fields = [*queries.drop("vector", "excluded").schema, *items.drop("vector").schema]
    return StructType(fields).add("score", "double").toNullable()


def score_vector_pairs(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the ``score`` of every query-item pair, or null if either vector is null."""
    schema = _scored_schema(queries, items)
    return block_cross_join(
        items, queries, size_in_bytes(queries), scores.all_scores, schema
    )


def find_top_k(
    queries: DataFrame, items: DataFrame, depth: int | str, rounded: bool = True
) -> DataFrame:
    """Return the exact top ``depth`` items for each query, with ``score`` and ``rank``.

    ``depth`` may be the name of a query column. With ``rounded``, scores equal to six decimals
    are tied. The smaller table is held in memory, in blocks if necessary, while the larger one is
    streamed. If the queries have an ``excluded`` array, items whose first column appears in it
    are skipped.
    """
    spark = queries.sparkSession
    broadcast_limit = BROADCAST_BYTES.of(spark)
    query_bytes, item_bytes = map_concurrently(spark, size_in_bytes, [queries, items])
    if min(query_bytes, item_bytes) <= broadcast_limit:
        return _search(queries, query_bytes, items, item_bytes, depth, rounded)

    # A score is bounded by the product of the two norms (Cauchy-Schwarz). Search the highest-norm
    # items first, then skip the rest for queries whose k-th score already exceeds that bound.
    high_norm, norm_bound = _top_items_by_norm(items, broadcast_limit / item_bytes / 2)
    first_pass = materialize(
        _search(
            queries, query_bytes, high_norm, size_in_bytes(high_norm), depth, rounded
        )
    )
    query_keys = _label_columns(queries)
    kth_results = first_pass.filter(F.col("rank") == _depth_expr(depth)).join(
        queries, query_keys
    )
    exceeds_bound = (
        rounded_sort_key("score")
        > rounded_sort_key(l2_norm(F.col("vector")) * norm_bound) + 1
    )
    resolved = materialize(kth_results.filter(exceeds_bound).select(*query_keys))
    unresolved = materialize(queries.join(resolved, query_keys, "left_anti"))
    second_pass = _search(
        unresolved, size_in_bytes(unresolved), items, item_bytes, depth, rounded
    )
    return second_pass.unionByName(first_pass.join(resolved, query_keys, "left_semi"))


def find_top_k_single_pass(
    queries: DataFrame,
    n_queries: int,
    items: DataFrame,
    depth: int,
    rounded: bool = True,
) -> DataFrame:
    """Return the ``find_top_k`` result, streaming expensive queries in one pass where possible.

    Queries are materialized only if the items exceed the broadcast limit or outnumber the queries.
    In the latter case it is cheaper to broadcast the queries.
    """
    spark = queries.sparkSession
    item_bytes = size_in_bytes(items)
    if item_bytes > BROADCAST_BYTES.of(spark) or items.count() > n_queries:
        return find_top_k(materialize(queries), items, depth, rounded)
    matcher = partial(
        scores.best_of_held_items, depth, COMPARED_DECIMALS if rounded else None
    )
    schema = _scored_schema(queries, items).add("rank", "integer")
    return block_cross_join(queries, items, item_bytes, matcher, schema)


def _top_items_by_norm(items: DataFrame, fraction: float) -> tuple[DataFrame, float]:
    """Return roughly the top ``fraction`` of items by L2 norm, and an upper bound for the rest."""
    norm = l2_norm(F.col("vector"))
    norm_bound = items.agg(
        F.percentile_approx(norm, 1 - fraction, _LENGTH_ACCURACY)
    ).first()[0]
    return materialize(items.filter(norm > norm_bound)), norm_bound


def _depth_expr(depth: int | str) -> Column | int:
    return F.col(depth) if isinstance(depth, str) else depth


def _search(
    queries: DataFrame,
    query_bytes: int,
    items: DataFrame,
    item_bytes: int,
    depth: int | str,
    rounded: bool,
) -> DataFrame:
    spark = queries.sparkSession
    broadcast_limit = BROADCAST_BYTES.of(spark)
    decimals = COMPARED_DECIMALS if rounded else None
    schema = _scored_schema(queries, items).add("rank", "integer")
    if item_bytes <= query_bytes:
        if query_bytes <= broadcast_limit:
            # Repartition for parallelism: a small input has few splits, but each row is expensive.
            queries = queries.repartition(task_count(spark), *_label_columns(queries))
        matcher = partial(scores.best_of_held_items, depth, decimals)
        matches = block_cross_join(queries, items, item_bytes, matcher, schema)
        if item_bytes <= broadcast_limit:
            return matches
    else:
        matcher = partial(scores.best_for_held_queries, depth, decimals)
        matches = block_cross_join(items, queries, query_bytes, matcher, schema)
    order = (
        by_score(*_label_columns(items))
        if rounded
        else [F.desc("score"), *_label_columns(items)]
    )
    return top_k(
        matches.drop("rank"), _label_columns(queries), order, _depth_expr(depth)
    )


def approx_top_k_by_shortlist(
    queries: DataFrame,
    items: DataFrame,
    depth: int,
    pilot_fraction: float = 0.1,
    max_missed: float = 0.04,
) -> DataFrame:
    """Return the approximate top ``depth`` items per query, for very large query sets.

    Queries with similar directions share top items, so they are clustered into cells. A pilot
    sample is searched exactly, and its results form each cell's candidate shortlist. The fraction
    of results returned for only one pilot query estimates the cell's miss rate (Good and Turing,
    1953). A pseudocount of one query with all-new results avoids underestimating that rate in
    cells with few samples. Cells whose estimate exceeds ``max_missed`` fall back to exact search.
    """
    spark = queries.sparkSession
    n_queries = queries.count()
    if n_queries == 0:
        return find_top_k(queries, items, depth)

    is_pilot = hash_fraction(1, *_label_columns(queries)) < pilot_fraction
    cells = Cells.fit(queries, n_queries, math.ceil(_PILOTS_PER_CELL / pilot_fraction))
    clustered = materialize(cells.place(queries))
    hit_counts = materialize(
        find_top_k(clustered.filter(is_pilot), items, depth)
        .groupBy("cell", *_label_columns(items))
        .count()
    )
    queries_in_cell = F.sum("count") / depth / pilot_fraction
    n_tasks = task_count(spark, n_queries, _SEARCHES_PER_TASK)
    eligible_cells = (
        hit_counts.groupBy("cell")
        .agg(
            ((F.count_if(F.col("count") == 1) + depth) / F.sum("count")).alias(
                "missed"
            ),
            F.ceil(queries_in_cell * _STRIPES_PER_TASK * n_tasks / n_queries).alias(
                "stripes"
            ),
        )
        .filter(F.col("missed") <= max_missed)
    )
    n_stripes = F.col("stripes")
    shortlists = skew_join(
        skew_join(hit_counts, eligible_cells, "cell"), items, _label_columns(items)
    ).select(
        "cell",
        F.explode(F.sequence(F.lit(0), n_stripes - 1)).alias("stripe"),
        *items.columns,
    )
    eligible_queries = skew_join(clustered, eligible_cells, "cell").select(
        "cell",
        hash_bucket(n_stripes, *_label_columns(queries)).alias("stripe"),
        *queries.columns,
    )
    approx_matches = match_within(
        eligible_queries,
        shortlists,
        ["cell", "stripe"],
        partial(scores.best_of_held_items, depth, COMPARED_DECIMALS),
        _scored_schema(queries, items).add("rank", "integer"),
        n_tasks,
    )
    fallback_queries = skew_join(clustered, eligible_cells, "cell", "left_anti").select(
        *queries.columns
    )
    return approx_matches.unionByName(
        find_top_k(materialize(fallback_queries), items, depth)
    )


def nearest_neighbors(
    points: DataFrame, name: str, depth: int, radius_factor: float = 1.0
) -> DataFrame:
    """Return each unit vector's nearest neighbors as ``neighbor``, with ``score`` and ``rank``.

    Vectors are partitioned into cells. Each searches its own cell first to bound the distance to
    a better neighbor, then probes only the cells within ``radius_factor`` times that distance. A
    factor of 1 is exact apart from ties; lower values trade recall for fewer probes. This works
    best in low dimensions, as few cells can be pruned in high dimensions. Duplicate vectors are
    queried once and only the first ``depth + 1`` are candidates, so they cannot skew a cell.
    """
    n_candidates = depth + 1
    items = materialize(top_k(points, ["vector"], [name], n_candidates))
    n_items = items.count()
    if n_items == 0:
        return find_top_k(points, points.withColumnRenamed(name, "neighbor"), depth)

    cells = Cells.fit(items, n_items, max(_VECTORS_PER_CELL, 8 * n_candidates))
    items = cells.place(items)
    candidates = items.select("cell", F.col(name).alias("neighbor"), "vector")
    queries = items.filter("rank = 1").selectExpr(
        "cell", "cell AS home", "vector", "-2D AS floor"
    )
    match_type = (
        StructType()
        .add("order", "double")
        .add("neighbor", points.schema[name].dataType)
    )
    schema = queries.drop("cell").schema.toNullable()
    schema.add("found", ArrayType(match_type.add("score", "double")))
    search = partial(
        match_within,
        held=candidates,
        on=["cell"],
        matcher=partial(scores.best_in_cell, n_candidates, COMPARED_DECIMALS),
        schema=schema,
        tasks=task_count(points.sparkSession, n_items, _SEARCHES_PER_TASK),
    )
    local_matches = materialize(search(queries))
    probes = cells.place(local_matches.drop("found"), radius_factor).filter(
        "cell != home"
    )
    top_matches = F.slice(
        F.sort_array(F.flatten(F.collect_list("found"))), 1, n_candidates
    )
    merged = (
        local_matches.unionByName(search(probes))
        .groupBy("vector")
        .agg(top_matches.alias("found"))
    )
    neighbors = F.slice(
        F.filter("found", lambda x: x["neighbor"] != F.col(name)), 1, depth
    )
    return (
        skew_join(points, merged, "vector")
        .select(name, F.posexplode(neighbors).alias("place", "other"))
        .select(
            name, (F.col("place") + 1).alias("rank"), "other.neighbor", "other.score"
        )
        .withColumn("score", clip_cosine(F.col("score")))
    )
