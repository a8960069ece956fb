"""User-based collaborative filtering: recommend games liked by the most similar users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.operators.filters import USER_AND_GAME, user_history
from nextpick.operators.item_based import merge_candidates
from nextpick.operators.lists import LIST_COLUMNS
from nextpick.operators.ranking import by_score, top_k
from nextpick.operators.ratings import liked_items
from nextpick.operators.similarity import (
    cosine_score,
    meets_thresholds,
    pair_sum_aggregates,
)
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize
from nextpick.settings import Thresholds


def similar_users(
    rating_stats: DataFrame,
    users: DataFrame,
    thresholds: Thresholds = Thresholds(),
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` neighbors for each of ``users`` by cosine similarity over co-rated games.

    Only the requested users' ratings are joined to all ratings, so the cost is linear in the size
    of the event log.
    """
    stats_struct = F.struct("n", "total", "squares")
    target_stats = materialize(user_history(rating_stats, users)).select(
        "user_id", "game", stats_struct.alias("x")
    )
    all_stats = rating_stats.select(
        F.col("user_id").alias("neighbor_id"), "game", stats_struct.alias("y")
    )
    neighbors = (
        skew_join(all_stats, target_stats, "game")
        .filter(F.col("user_id") != F.col("neighbor_id"))
        .groupBy("user_id", "neighbor_id")
        .agg(*pair_sum_aggregates())
        .withColumn("score", cosine_score())
        .filter(meets_thresholds(thresholds))
    )
    top_neighbors = top_k(neighbors, ["user_id"], by_score("neighbor_id"), k)
    return top_neighbors.select("user_id", "rank", "neighbor_id", "score", "support")


def recommend_user_based(
    rating_stats: DataFrame, neighbors: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend unrated games, each scored by the most similar neighbor who likes it."""
    neighbors = materialize(neighbors)
    neighbor_likes = liked_items(rating_stats).select(
        F.col("user_id").alias("neighbor_id"), "game"
    )
    candidates = merge_candidates(skew_join(neighbor_likes, neighbors, "neighbor_id"))
    unrated = candidates.join(
        user_history(rating_stats, neighbors), USER_AND_GAME, "left_anti"
    )
    return top_k(unrated, ["user_id"], by_score("game"), k).select(*LIST_COLUMNS)
