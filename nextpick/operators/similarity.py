"""Compute item-item cosine similarity over the users who rated both games.

For two games, every rating x of one is paired with every rating y of the other by the same user.
``support`` counts those pairs, and ``xy``, ``xx`` and ``yy`` sum their products. All four are
additive across users, which allows map-side partial aggregation and incremental updates.
The input comes from ``ratings.aggregate_user_item_ratings`` and should be materialized, since it
is read more than once.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import rounded_sort_key
from nextpick.functions.vectors import clip_cosine
from nextpick.operators.blocks import lookup_join
from nextpick.operators.filters import USER_AND_GAME, user_history
from nextpick.operators.game_keys import game_key, build_game_lookup
from nextpick.operators.ranking import by_score, top_k
from nextpick.operators.skew import skew_join
from nextpick.runtime import TILE_GAMES, materialize, task_count
from nextpick.settings import Thresholds

PAIR_COLUMNS = ("game_a", "game_b")
PAIR_KEY_COLUMNS = ("key_x", "key_y")
SUM_COLUMNS = ("support", "xy", "xx", "yy")

_PRODUCTS_PER_TASK = 200_000_000


def pair_sum_aggregates(weight: str = "1") -> list[Column]:
    """Build the four sum aggregates over rating structs ``x`` and ``y``, scaled by ``weight``."""
    terms = ("x.n * y.n", "x.total * y.total", "x.squares * y.n", "x.n * y.squares")
    return [
        F.expr(f"sum({term} * {weight}) AS {name}")
        for name, term in zip(SUM_COLUMNS, terms)
    ]


def cosine_score() -> Column:
    """Compute cosine similarity from the pair sums, returning 0 where it is undefined."""
    return clip_cosine(F.expr("coalesce(nanvl(try_divide(xy, sqrt(xx * yy)), 0), 0)"))


def meets_thresholds(thresholds: Thresholds) -> Column:
    has_support = F.col("support") > thresholds.support_above
    return has_support & (
        rounded_sort_key("score") > rounded_sort_key(thresholds.score_above)
    )


def item_similarity(
    rating_stats: DataFrame,
    support_above: int = 0,
    target_games: DataFrame | None = None,
) -> DataFrame:
    """Compute the sums and ``score`` for each game pair whose support exceeds ``support_above``.

    ``game_a`` sorts before ``game_b``. If ``target_games`` is given, only pairs containing at
    least one of those games are computed.
    """
    pair_sums = compute_pair_sums(rating_stats, support_above, target_games)
    return replace_keys_with_names(
        pair_sums.withColumn("score", cosine_score()), rating_stats
    )


def compute_pair_sums(
    rating_stats: DataFrame,
    support_above: int = 0,
    target_games: DataFrame | None = None,
) -> DataFrame:
    """Compute the sums used by ``item_similarity``, grouped by ``key_x`` and ``key_y``."""
    return (
        co_rated_pairs(build_library_tiles(rating_stats, support_above, target_games))
        .groupBy(F.expr("x.game_key AS key_x"), F.expr("y.game_key AS key_y"))
        .agg(*pair_sum_aggregates())
        .filter(F.col("support") > support_above)
    )


def with_game_names(pair_sums: DataFrame, rating_stats: DataFrame) -> DataFrame:
    """Add game names by key as ``game_x`` and ``game_y``, and sorted as ``game_a`` and ``game_b``."""
    game_lookup = materialize(build_game_lookup(rating_stats))
    with_game_x = lookup_join(pair_sums, game_lookup.toDF("key_x", "game_x"), "key_x")
    return lookup_join(
        with_game_x, game_lookup.toDF("key_y", "game_y"), "key_y"
    ).withColumns(
        {
            "game_a": F.least("game_x", "game_y"),
            "game_b": F.greatest("game_x", "game_y"),
        }
    )


def replace_keys_with_names(pair_sums: DataFrame, rating_stats: DataFrame) -> DataFrame:
    """Replace ``key_x`` and ``key_y`` with sorted game names, swapping ``xx`` and ``yy`` to match."""
    return with_game_names(pair_sums, rating_stats).selectExpr(
        *PAIR_COLUMNS,
        "score",
        "support",
        "xy",
        "if(game_x < game_y, xx, yy) AS xx",
        "if(game_x < game_y, yy, xx) AS yy",
    )


def build_library_tiles(
    rating_stats: DataFrame,
    support_above: int = 0,
    target_games: DataFrame | None = None,
) -> DataFrame:
    """Split each user's games into tiles: two bounded arrays whose pairwise products are summed.

    A small library fits in one tile. A large one is split into parts, and each pair of parts forms
    a tile that can run on any task. Partitions are sized by product count rather than bytes.
    """
    entries, n_products = _with_part_counts(rating_stats, support_above)
    if target_games is None:
        entries = entries.withColumn("wanted", F.lit(True))
    else:
        target_flags = (
            target_games.select("game").distinct().withColumn("wanted", F.lit(True))
        )
        entries = skew_join(entries, target_flags, "game", "left").fillna(
            {"wanted": False}
        )

    # An entry in part p is replicated as x across tile row p, and as y across tile column p.
    tile_keys = ("user_id", "tile_row", "tile_column")
    return (
        entries.select("*", game_key())
        .selectExpr(
            "*",
            "pmod(game_key, parts) AS p",
            "explode(sequence(1 - parts, parts - 1)) d",
        )
        .selectExpr(
            "user_id",
            "(p - least(d, 0)) % parts AS tile_row",
            "(p + greatest(d, 0)) % parts AS tile_column",
            "d >= 0 AND wanted AS is_x",
            "d <= 0 AS is_y",
            "struct(game_key, n, total, squares, wanted) AS cell",
        )
        .filter("is_x OR is_y")
        .repartition(
            task_count(rating_stats.sparkSession, n_products, _PRODUCTS_PER_TASK),
            *tile_keys,
        )
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(if(is_x, cell, NULL)) AS xs"),
            F.expr("collect_list(if(is_y, cell, NULL)) AS ys"),
        )
    )


def _with_part_counts(
    rating_stats: DataFrame, support_above: int
) -> tuple[DataFrame, float]:
    """Return the rows with their library's number of ``parts``, and the estimated product count."""
    tile_size = TILE_GAMES.of(rating_stats.sparkSession)
    library_sizes = rating_stats.groupBy("user_id").count()
    n_large, n_products = library_sizes.selectExpr(
        f"count_if(count > {tile_size})",
        f"coalesce(sum(if(count > {tile_size}, 0, pow(count, 2))), 0)",
    ).first()
    if n_large == 0:
        return rating_stats.withColumn("parts", F.lit(1)), n_products

    heavy_users = materialize(library_sizes.filter(F.col("count") > tile_size))
    small_libraries = skew_join(
        rating_stats, heavy_users, "user_id", "left_anti"
    ).withColumn("parts", F.lit(1))
    large_libraries = user_history(rating_stats, heavy_users)
    if support_above > 0:
        large_libraries = skew_join(
            large_libraries,
            _filter_games_by_max_support(rating_stats, support_above),
            "game",
            "left_semi",
        )
    large_libraries = materialize(
        large_libraries.repartition(
            task_count(rating_stats.sparkSession), *USER_AND_GAME
        )
    )
    library_sizes = large_libraries.groupBy("user_id").count()
    n_products += library_sizes.selectExpr("coalesce(sum(pow(count, 2)), 0)").first()[0]
    part_counts = library_sizes.selectExpr(
        "user_id", f"ceil(count / {tile_size}) AS parts"
    )
    return (
        small_libraries.unionByName(skew_join(large_libraries, part_counts, "user_id")),
        n_products,
    )


def _filter_games_by_max_support(
    rating_stats: DataFrame, support_above: int
) -> DataFrame:
    """Return games whose upper bound on pair support exceeds ``support_above``.

    The bound assumes all of a game's raters also rated one other game in common. The remaining
    games are the long tail that makes up most of a very large library, and can be pruned.
    """
    duplicate_counts = (
        rating_stats.filter("n > 1").groupBy("user_id").agg(F.max("n").alias("max_n"))
    )
    return (
        skew_join(rating_stats, materialize(duplicate_counts), "user_id", "left")
        .groupBy("game")
        .agg(F.expr("sum(n * coalesce(max_n, 1)) AS reach"))
        .filter(F.col("reach") > support_above)
    )


def co_rated_pairs(tiles: DataFrame) -> DataFrame:
    """Explode tiles into rating structs ``x`` and ``y``, emitting each pair once per user.

    The output should feed directly into a partial aggregation so that it is never shuffled.
    """
    return (
        tiles.selectExpr("user_id", "explode(xs) AS x", "ys")
        .selectExpr("user_id", "x", "explode(ys) AS y")
        .filter("x.game_key < y.game_key OR NOT y.wanted")
    )


def find_neighbor_pairs(
    rating_stats: DataFrame,
    thresholds: Thresholds = Thresholds(),
    target_games: DataFrame | None = None,
) -> DataFrame:
    """Return ``game_a``, ``game_b``, ``score`` and ``support`` for pairs meeting the thresholds."""
    pairs = item_similarity(rating_stats, thresholds.support_above, target_games)
    return pairs.filter(meets_thresholds(thresholds)).select(
        *PAIR_COLUMNS, "score", "support"
    )


def item_neighbors(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``game`` and ``neighbor``."""
    forward = "struct(game_a AS game, game_b AS neighbor)"
    backward = "struct(game_b AS game, game_a AS neighbor)"
    return pairs.selectExpr(f"inline(array({forward}, {backward}))", "*").drop(
        *PAIR_COLUMNS
    )


def similar_items(
    pairs: DataFrame, k: int = 10, games: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` neighbors for each of ``games`` (default: all games), ranked from 1."""
    neighbors = item_neighbors(pairs)
    if games is not None:
        neighbors = skew_join(neighbors, games, "game", "left_semi")
    top_neighbors = top_k(neighbors, ["game"], by_score("neighbor"), k)
    return top_neighbors.select("game", "rank", "neighbor", "score", "support")


def threshold_sweep(
    rating_stats: DataFrame,
    score_percents: Sequence[int],
    support_thresholds: Sequence[int],
) -> DataFrame:
    """Count the pairs and games passing each threshold combination, computing similarity once."""
    grid = list(product(score_percents, support_thresholds))
    min_thresholds = Thresholds(min(score_percents) / 100, min(support_thresholds))
    degrees = [
        F.count_if(meets_thresholds(Thresholds(percent / 100, support)))
        for percent, support in grid
    ]
    game_degrees = (
        item_neighbors(find_neighbor_pairs(rating_stats, min_thresholds))
        .groupBy("game")
        .agg(F.array(*degrees).alias("degrees"))
    )
    report_sql = ", ".join(
        f"struct({percent:d} AS percent_above, {support:d} AS support_above, "
        f"coalesce(sum(degrees[{i}]), 0) div 2 AS n_pairs, count_if(degrees[{i}] > 0) AS n_games)"
        for i, (percent, support) in enumerate(grid)
    )
    return game_degrees.selectExpr(f"array({report_sql}) AS report").select(
        F.inline("report")
    )
