"""Jobs that evaluate game recommenders against subsequent plays, or blend their results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nextpick.operators import evaluation
from nextpick.operators.factorization import fit_als
from nextpick.operators.factors import top_unplayed
from nextpick.operators.filters import filter_complete_plays, user_history
from nextpick.operators.item_based import recommend_item_based, recommend_popular
from nextpick.operators.lists import fuse_by_reciprocal_rank, union_with_label
from nextpick.operators.ratings import derive_non_null_ratings, liked_items
from nextpick.plans.common import read_cells, read_played, materialize_neighbors
from nextpick.runtime import materialize, materialize_concurrently
from nextpick.settings import AlsSettings, Thresholds
from nextpick.sources.store import Output, publish_table
from nextpick.sources.tables import Source, read_feed, read_interactions


def item_based_hit_rate(
    spark: SparkSession,
    source: Source,
    *,
    thresholds: Thresholds = Thresholds(),
    cutoffs: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute the hit rate at k of item-based recommendations against games users started later."""
    ratings = read_cells(spark, source)
    new_plays = materialize(
        evaluation.find_newly_started_games(read_feed(spark, source), ratings)
    )
    liked = user_history(liked_items(ratings), new_plays.select("user_id").distinct())
    recommendations = recommend_item_based(
        liked, materialize_neighbors(ratings, thresholds), max(cutoffs)
    )
    return evaluation.hit_rates(recommendations, new_plays, cutoffs)


def _build_item_based_recommendations(
    spark: SparkSession,
    source: Source,
    thresholds: Thresholds,
    length: int,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend unplayed games to ``users`` (default: all), using similarities from all ratings."""
    ratings = read_cells(spark, source)
    neighbors = materialize_neighbors(ratings, thresholds)
    return recommend_item_based(user_history(ratings, users), neighbors, length)


def compare_game_recommenders(
    spark: SparkSession,
    source: Source,
    *,
    thresholds: Thresholds = Thresholds(),
    als: AlsSettings = AlsSettings(),
    length: int = 10,
) -> DataFrame:
    """Compare four recommenders by precision, recall and catalog coverage.

    All are trained on the log only and recommend unplayed games to the same users: those who start
    a new game in the feed. Popularity is the baseline for the personalized recommenders.
    """
    log = read_interactions(spark, source)
    played = read_played(spark, source)
    new_plays = materialize(
        evaluation.find_newly_started_games(read_feed(spark, source), played)
    )
    users = new_plays.select("user_id").distinct()
    history = materialize(user_history(played, users))
    n_games = played.select("game").distinct().count()
    ratings = derive_non_null_ratings(log, mean_over="play")
    plays = filter_complete_plays(log)
    recommenders = {
        "popularity": lambda: recommend_popular(played, history, length),
        "item_based": lambda: _build_item_based_recommendations(
            spark, source, thresholds, length, users
        ),
        "als_explicit": lambda: top_unplayed(
            fit_als(ratings, "explicit", als), history, length
        ),
        "als_implicit": lambda: top_unplayed(
            fit_als(plays, "implicit", als), history, length
        ),
    }

    def evaluate_recommender(name: str) -> DataFrame:
        return evaluation.evaluate_recommendations(
            recommenders[name](), new_plays, length, n_games
        )

    results = materialize_concurrently(spark, evaluate_recommender, recommenders)
    return union_with_label(dict(zip(recommenders, results)), "recommender")


def blend_game_recommenders(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    thresholds: Thresholds = Thresholds(),
    als: AlsSettings = AlsSettings(),
    length: int = 10,
    input_length: int = 20,
) -> DataFrame:
    """Publish item-based and implicit ALS recommendations blended by reciprocal rank fusion.

    Each recommender contributes its top ``input_length`` unplayed games per user. Games recommended
    by both rank first, and users with no liked games get ALS recommendations only.
    """
    played = read_played(spark, source)
    plays = filter_complete_plays(read_interactions(spark, source))
    recommenders = {
        "item_based": lambda: _build_item_based_recommendations(
            spark, source, thresholds, input_length
        ),
        "factor": lambda: top_unplayed(
            fit_als(plays, "implicit", als), played, input_length
        ),
    }
    rankings = materialize_concurrently(
        spark, lambda name: recommenders[name](), recommenders
    )
    blended = fuse_by_reciprocal_rank(dict(zip(recommenders, rankings)), length)
    return publish_table(blended, output, "recommendations")
