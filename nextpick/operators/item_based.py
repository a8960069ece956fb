"""Item-based collaborative filtering: recommend neighbors of the games that users like.

``neighbors`` has ``game``, ``neighbor``, ``score`` and ``support``, in both directions. ``owned``,
``liked`` and ``played`` have one row per ``user_id`` and ``game``. All are read more than once.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextpick.functions.numbers import rounded_sort_key
from nextpick.kernels.votes import VOTE_SCHEMA, neighbor_votes
from nextpick.operators.blocks import fits_broadcast, block_cross_join, size_in_bytes
from nextpick.operators.filters import USER_AND_GAME, filter_not_null
from nextpick.operators.game_keys import game_key
from nextpick.operators.lists import LIST_COLUMNS
from nextpick.operators.ranking import (
    by_score,
    with_group_row_number,
    top_k,
    top_overall,
    with_global_index,
)
from nextpick.operators.ratings import is_liked
from nextpick.operators.skew import skew_join
from nextpick.runtime import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    TILE_GAMES,
    materialize,
    task_count,
)

_CANDIDATES_PER_TASK = 3_000_000
# Estimated size of two game keys, a score and a support count in a join's hash table.
_BYTES_PER_LINK = 256


def recommend_item_based(
    owned: DataFrame, neighbors: DataFrame, length: int = 10
) -> DataFrame:
    """Return the top neighbors of each user's liked games, ranked from 1 by their highest score.

    ``owned`` holds the games to exclude, and its ``rating`` determines which are liked. Most users
    need only the top of each neighbor list. If those rows can be broadcast, a user's candidates
    are generated, deduplicated and ranked in one task without a shuffle. Users with very large
    libraries are instead spread across all partitions and joined to the full neighbor lists.
    """
    spark = owned.sparkSession
    depth_limit = TILE_GAMES.of(spark)
    depths = _compute_search_depths(owned, length)
    max_depth, estimated_candidates = depths.selectExpr(
        "max(depth)", f"sum(1D * depth * (depth - {length}))"
    ).first()
    n_partitions = task_count(spark, estimated_candidates or 0, _CANDIDATES_PER_TASK)
    user_games = filter_not_null(owned, "user_id").select(*USER_AND_GAME, "rating")
    if (max_depth or 0) > GROUP_ROWS.of(spark):
        user_games = skew_join(user_games, depths, "user_id")
    else:
        # Every library fits in a window partition, which avoids a second scan and aggregation.
        n_owned = F.count("*").over(Window.partitionBy("user_id"))
        user_games = user_games.withColumn("depth", n_owned + length)
    neighbors = neighbors.select("game", "neighbor", "score")

    top_neighbors = top_k(
        neighbors,
        ["game"],
        by_score("neighbor"),
        min(depth_limit, max_depth or depth_limit),
    )
    if fits_broadcast(neighbors) or fits_broadcast(top_neighbors):
        top_neighbors = F.broadcast(top_neighbors)
    groups = [
        (
            user_games.filter(F.col("depth") <= depth_limit).repartition(
                n_partitions, "user_id"
            ),
            top_neighbors,
        )
    ]
    if (max_depth or 0) > depth_limit:
        all_neighbors = with_group_row_number(
            neighbors, ["game"], by_score("neighbor"), "rank"
        )
        heavy_user_games = user_games.filter(F.col("depth") > depth_limit).repartition(
            n_partitions, *USER_AND_GAME
        )
        groups.append((heavy_user_games, all_neighbors))
    recommendations = (
        _top_eligible_candidates(generate_neighbor_candidates(*group), length)
        for group in groups
    )
    return reduce(DataFrame.union, recommendations)


def generate_neighbor_candidates(
    user_games: DataFrame, ranked_neighbors: DataFrame
) -> DataFrame:
    """Return ``user_id``, ``game`` and ``score`` for each liked game's top ``depth`` neighbors.

    Each owned game is also emitted with an infinite score, via page -1, which never matches in the
    left join. After merging, that sentinel marks the candidates to exclude without a second join.
    """
    last_page = F.when(
        is_liked("rating"), F.expr(_rank_to_page_sql("depth"))
    ).otherwise(-1)
    pages = user_games.withColumn("page", F.explode(F.sequence(F.lit(-1), last_page)))
    return (
        skew_join(
            pages,
            ranked_neighbors.withColumn("page", F.expr(_rank_to_page_sql("rank"))),
            ["game", "page"],
            "left",
        )
        .filter("rank IS NULL OR rank <= depth")
        .select(
            "user_id",
            F.coalesce("neighbor", "game").alias("game"),
            F.coalesce("score", F.lit(math.inf)).alias("score"),
        )
    )


def merge_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates by user and game, keeping the highest score."""
    return candidates.groupBy(*USER_AND_GAME).agg(F.max("score").alias("score"))


def _top_eligible_candidates(candidates: DataFrame, length: int) -> DataFrame:
    eligible = merge_candidates(candidates).filter(F.col("score") < math.inf)
    return top_k(eligible, ["user_id"], by_score("game"), length).select(*LIST_COLUMNS)


def _compute_search_depths(excluded: DataFrame, length: int) -> DataFrame:
    """Compute how deep to search a ranked list for each user's top ``length`` eligible games.

    Only another top game or an excluded game can rank above a top game. Truncating at this depth
    is therefore exact, and avoids joining every user who likes a popular game to all its neighbors.
    """
    return excluded.groupBy("user_id").agg((F.count("*") + length).alias("depth"))


def _rank_to_page_sql(rank_expr: str) -> str:
    """Return SQL for the page join key. Ranks 1 to 15 are page 0, then page boundaries double."""
    return f"int(log2(greatest({rank_expr} / 8, 1)))"


def recommend_popular(
    played: DataFrame, user_games: DataFrame, length: int = 10
) -> DataFrame:
    """Recommend the top games by ``n_plays`` to each user in ``user_games``, except their own."""
    popularity = played.groupBy("game").agg(F.sum("n_plays").alias("n_plays"))
    ranked_games = with_global_index(
        popularity, [F.desc("n_plays"), "game"], "place"
    ).selectExpr("game", "place", f"{_rank_to_page_sql('(place + 1)')} AS page")
    pages = _compute_search_depths(user_games, length).selectExpr(
        "*", f"explode(sequence(0, {_rank_to_page_sql('depth')})) page"
    )
    candidates = skew_join(pages, ranked_games, "page").filter("place < depth")
    unplayed = candidates.join(user_games, USER_AND_GAME, "left_anti")
    return top_k(unplayed, ["user_id"], ["place"], length).select(
        "user_id", "rank", "game"
    )


def explain_recommendations(
    recommendations: DataFrame, liked: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Return each recommendation's top-scoring liked neighbor and its count of liked neighbors.

    Each recommendation is paired with every game its user likes. Neighbor lists are broadcast up
    to the size limit, so the pairs for those games are joined and aggregated map-side. Only the
    pairs for the remaining games are shuffled.
    """
    recommended = materialize(recommendations.select(*USER_AND_GAME))
    seeds = liked.select("user_id", F.col("game").alias("neighbor"))
    neighbors = filter_not_null(neighbors, "game", "neighbor")
    max_broadcast_rows = (
        BROADCAST_BYTES.of(recommendations.sparkSession) // _BYTES_PER_LINK
    )
    if neighbors.count() <= max_broadcast_rows:
        return _explain_with_broadcast(recommended, seeds, neighbors)

    hot_games = F.broadcast(
        materialize(_select_hot_games(recommended, neighbors, max_broadcast_rows))
    )
    hot_recommended, other_recommended = (
        recommended.join(hot_games, "game", how) for how in ("left_semi", "left_anti")
    )
    hot_neighbors, other_neighbors = (
        neighbors.join(hot_games, "game", how) for how in ("left_semi", "left_anti")
    )
    reasons = skew_join(
        skew_join(other_recommended, seeds, "user_id"),
        other_neighbors,
        ["game", "neighbor"],
    )
    return _explain_with_broadcast(hot_recommended, seeds, hot_neighbors).unionByName(
        _aggregate_reasons(reasons)
    )


def _select_hot_games(
    recommended: DataFrame, neighbors: DataFrame, max_rows: int
) -> DataFrame:
    """Select the games recommended most per neighbor, up to ``max_rows`` neighbor rows in total."""
    recommendation_counts = recommended.groupBy("game").agg(F.count("*").alias("uses"))
    neighbor_counts = neighbors.groupBy("game").agg(F.count("*").alias("links"))
    order = [F.col("links") / F.col("uses"), "game"]
    top_games = top_overall(
        recommendation_counts.join(neighbor_counts, "game"),
        order,
        GROUP_ROWS.of(recommended.sparkSession),
    )
    cumulative_rows = F.sum("links").over(Window.orderBy("rank"))
    return (
        top_games.withColumn("taken", cumulative_rows)
        .filter(F.col("taken") <= max_rows)
        .select("game")
    )


def _explain_with_broadcast(
    recommended: DataFrame, seeds: DataFrame, held: DataFrame
) -> DataFrame:
    """Explain recommendations by broadcasting ``held``, the full neighbor lists of their games."""
    join_keys = {"game_key": game_key(), "neighbor_key": game_key("neighbor")}
    edges = held.withColumns(join_keys).select(*join_keys, "score", "support")
    candidate_pairs = skew_join(recommended, seeds, "user_id").withColumns(join_keys)
    return _aggregate_reasons(candidate_pairs.join(F.broadcast(edges), list(join_keys)))


def _aggregate_reasons(reasons: DataFrame) -> DataFrame:
    top_reason = F.min(F.struct(-rounded_sort_key("score"), "neighbor", "support"))
    return reasons.groupBy(*USER_AND_GAME).agg(
        F.max("score").alias("score"),
        top_reason["neighbor"].alias("because_of"),
        top_reason["support"].alias("support"),
        F.count("*").alias("n_reasons"),
    )


def predict_from_neighbors(
    candidates: DataFrame, rating_totals: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Rank each user's candidate games by the user's mean rating of each game's neighbors.

    ``prediction`` is the similarity-weighted mean of ``n_ratings`` ratings, or null if there are
    none. Candidate and rated games are joined as two arrays, so their pairs are never shuffled.
    """
    games_with_neighbors = materialize(neighbors.select("game").distinct())
    candidate_chunks = _collect_chunked_lists(
        skew_join(candidates, games_with_neighbors, "game", "left_semi"),
        "asked",
        "game",
    )
    rated_chunks = _collect_chunked_lists(
        skew_join(rating_totals, games_with_neighbors, "game", "left_semi"),
        "rated",
        "n",
        "total",
    )
    n_partitions = task_count(
        candidates.sparkSession, candidates.count(), _CANDIDATES_PER_TASK
    )
    tile_keys = ("user_id", "asked_part", "rated_part")
    tiles = skew_join(candidate_chunks, rated_chunks, "user_id").repartition(
        n_partitions, *tile_keys
    )
    edges = neighbors.select(
        game_key().alias("low"), game_key("neighbor").alias("high"), "score"
    )
    edges = edges.filter("low <= high")
    schema = StructType(
        [candidates.schema["user_id"], *StructType.fromDDL(VOTE_SCHEMA)]
    ).toNullable()
    votes = block_cross_join(tiles, edges, size_in_bytes(edges), neighbor_votes, schema)
    predictions = votes.groupBy(*USER_AND_GAME).agg(
        F.sum("n").alias("n_ratings"),
        F.expr("try_divide(sum(total), sum(weight)) AS prediction"),
    )
    scored = candidates.join(predictions, USER_AND_GAME, "left").fillna(
        {"n_ratings": 0}
    )
    ranked = with_group_row_number(
        scored, ["user_id"], [rounded_sort_key("prediction").desc(), "game"], "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _collect_chunked_lists(
    df: DataFrame, output_col: str, *value_cols: str
) -> DataFrame:
    """Collect each user's games into an array, chunking long ones by ``<output_col>_part``."""
    chunk_size = TILE_GAMES.of(df.sparkSession)
    chunk_counts = df.groupBy("user_id").agg(
        F.ceil(F.count("*") / chunk_size).alias("parts")
    )
    chunk_id = F.pmod(game_key(), F.coalesce("parts", F.lit(1))).alias(
        f"{output_col}_part"
    )
    return (
        skew_join(df, materialize(chunk_counts.filter("parts > 1")), "user_id", "left")
        .groupBy("user_id", chunk_id)
        .agg(
            F.sort_array(F.collect_list(F.struct(game_key(), *value_cols))).alias(
                output_col
            )
        )
    )
