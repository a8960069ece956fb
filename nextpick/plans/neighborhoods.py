"""Item-based and user-based collaborative filtering jobs.

Ratings are derived from play hours relative to each user's mean over all log rows. Cosine
similarity is computed over co-rated entries only.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.operators import item_based, similarity, user_based
from nextpick.operators.families import connected_families
from nextpick.operators.filters import unplayed_purchases, user_history
from nextpick.operators.lists import backfill_recommendations
from nextpick.operators.ratings import liked_items
from nextpick.operators.sampled_similarity import estimated_similarity
from nextpick.operators.skew import skew_join
from nextpick.plans.common import read_cells, read_played, materialize_neighbors
from nextpick.runtime import map_concurrently, materialize
from nextpick.settings import Thresholds, Tolerance
from nextpick.sources.store import Output, publish_table
from nextpick.sources.tables import Source, read_interactions, read_targets


def recommend_games_item_based(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    thresholds: Thresholds = Thresholds(),
    length: int = 10,
    exclude: Literal["liked", "played"] = "liked",
) -> DataFrame:
    """Publish top-N recommendations per user from the nearest neighbors of their liked games.

    By default only liked games are excluded, so a game played but not liked may be recommended.
    """
    ratings = read_cells(spark, source)
    seed_items = {"liked": liked_items(ratings), "played": ratings}[exclude]
    recs = item_based.recommend_item_based(
        seed_items, materialize_neighbors(ratings, thresholds), length
    )
    return publish_table(recs, output, "recommendations")


def recommend_games_for_targets(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    users: Sequence[int] | None = None,
    thresholds: Thresholds = Thresholds(),
    length: int = 10,
) -> DataFrame:
    """Publish a report of the target users' liked games and recommendations.

    Similarity uses all users' ratings but is computed only for pairs that include a game liked by
    a target user.
    """
    ratings = read_cells(spark, source)
    targets = read_targets(spark, source, "user_id", users)
    liked = materialize(user_history(liked_items(ratings), targets))
    neighbors = materialize_neighbors(ratings, thresholds, involving=liked)
    recs = item_based.recommend_item_based(liked, neighbors, length).select(
        "user_id", "game", F.lit("recommended").alias("kind"), "score", "rank"
    )
    liked_rows = liked.select("user_id", "game", F.lit("liked").alias("kind"))
    return publish_table(
        recs.unionByName(liked_rows, allowMissingColumns=True), output, "report"
    )


def recommend_unplayed_games(
    spark: SparkSession,
    source: Source,
    *,
    thresholds: Thresholds = Thresholds(),
    length: int = 10,
) -> DataFrame:
    """Recommend unplayed games to each player by item similarity, backfilling by popularity."""
    ratings, played = map_concurrently(
        spark, lambda reader: reader(spark, source), [read_cells, read_played]
    )
    neighbors = materialize_neighbors(ratings, thresholds)
    recs = materialize(item_based.recommend_item_based(ratings, neighbors, length))
    to_backfill = skew_join(
        played, recs.filter(F.col("rank") == length), "user_id", "left_anti"
    )
    return backfill_recommendations(
        recs, item_based.recommend_popular(played, to_backfill, length), length
    )


def explain_game_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    thresholds: Thresholds = Thresholds(),
    length: int = 10,
) -> DataFrame:
    """Return each item-based recommendation's top contributing liked game and contributor count."""
    ratings = read_cells(spark, source)
    liked = liked_items(ratings)
    neighbors = materialize_neighbors(ratings, thresholds)
    recs = item_based.recommend_item_based(liked, neighbors, length)
    return item_based.explain_recommendations(recs, liked, neighbors)


def rank_unplayed_purchases(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Publish each user's unplayed purchases, ranked by the rating predicted from similar games."""
    ratings = read_cells(spark, source)
    backlog = materialize(unplayed_purchases(read_interactions(spark, source)))
    ranked = item_based.predict_from_neighbors(
        backlog, ratings, materialize_neighbors(ratings, thresholds)
    )
    return publish_table(ranked, output, "backlog")


def find_similar_games(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    games: Sequence[str] | None = None,
    thresholds: Thresholds = Thresholds(),
    length: int = 10,
) -> DataFrame:
    """Publish the most similar games for each target game. Unknown games produce no rows."""
    targets = read_targets(spark, source, "game", games)
    pairs = similarity.find_neighbor_pairs(
        read_cells(spark, source), thresholds, targets
    )
    top_n = similarity.similar_items(pairs, length, targets).withColumnRenamed(
        "game", "target"
    )
    return publish_table(top_n, output, "similar_games")


def similar_games_for_all(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    thresholds: Thresholds = Thresholds(),
    length: int = 10,
) -> DataFrame:
    """Publish each game's nearest neighbors and total neighbor count for serving."""
    pairs = materialize(
        similarity.find_neighbor_pairs(read_cells(spark, source), thresholds)
    )
    counts = (
        similarity.item_neighbors(pairs)
        .groupBy("game")
        .agg(F.count("*").alias("n_neighbors"))
    )
    top_n = similarity.similar_items(pairs, length).join(counts, "game")
    return publish_table(top_n, output, "similar_games")


def game_similarity(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the similarity score and support for every pair of games with a player in common."""
    pairs = similarity.item_similarity(read_cells(spark, source))
    return publish_table(
        pairs.select(*similarity.PAIR_COLUMNS, "score", "support"), output, "similarity"
    )


def approx_game_similarity(
    spark: SparkSession,
    source: Source,
    *,
    support_above: int = Thresholds.support_above,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Estimate similarity for high-support pairs, sampling pairs from users with many games."""
    return estimated_similarity(read_cells(spark, source), support_above, tolerance)


def similarity_threshold_sweep(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (50, 70, 90),
    supports: Sequence[int] = (1, 10, 100),
) -> DataFrame:
    """Count the pairs and games retained by each combination of score and support thresholds."""
    return similarity.threshold_sweep(read_cells(spark, source), percents, supports)


def game_families(
    spark: SparkSession,
    source: Source,
    *,
    thresholds: Thresholds = Thresholds(score_above=0.9),
) -> DataFrame:
    """Find connected components of highly similar games, such as a series and its editions."""
    return connected_families(
        similarity.find_neighbor_pairs(read_cells(spark, source), thresholds)
    )


def similar_users_for_targets(
    spark: SparkSession,
    source: Source,
    *,
    users: Sequence[int] | None = None,
    thresholds: Thresholds = Thresholds(),
    length: int = 10,
) -> DataFrame:
    """Find each target user's nearest neighbors by rating similarity."""
    targets = read_targets(spark, source, "user_id", users)
    return user_based.similar_users(
        read_cells(spark, source), targets, thresholds, length
    )


def recommend_games_user_based(
    spark: SparkSession,
    source: Source,
    *,
    users: Sequence[int] | None = None,
    thresholds: Thresholds = Thresholds(),
    neighbors: int = 10,
    length: int = 10,
) -> DataFrame:
    """Recommend games liked by each target user's nearest neighbors."""
    ratings = read_cells(spark, source)
    targets = read_targets(spark, source, "user_id", users)
    user_neighbors = user_based.similar_users(ratings, targets, thresholds, neighbors)
    return user_based.recommend_user_based(ratings, user_neighbors, length)
