"""Jobs that compute play log statistics: popularity, ratings, engagement and favorites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nextpick.operators import profiles
from nextpick.operators.filters import (
    filter_complete_plays,
    filter_plays_with_game,
    filter_not_null,
    user_history,
)
from nextpick.operators.ratings import (
    LIKED_RATING,
    derive_ratings,
    is_liked,
    derive_non_null_ratings,
    liked_items,
    aggregate_user_item_ratings,
)
from nextpick.runtime import materialize
from nextpick.sources.tables import Source, read_interactions, read_targets


def _read_plays(spark: SparkSession, source: Source) -> DataFrame:
    return filter_complete_plays(read_interactions(spark, source))


def game_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Count play rows and distinct players per game, regardless of hours played."""
    return profiles.item_audience(
        filter_plays_with_game(read_interactions(spark, source))
    )


def top_played_games(
    spark: SparkSession, source: Source, *, length: int = 10
) -> DataFrame:
    """Return the top-N games by play count."""
    return profiles.top_items(
        filter_plays_with_game(read_interactions(spark, source)), length
    )


def approx_game_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each game's distinct player count and median and p90 hours in a single pass."""
    return profiles.estimated_audience(_read_plays(spark, source))


def ratings_from_all_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Derive play ratings relative to each user's mean hours over all rows, including purchases."""
    return derive_ratings(read_interactions(spark, source), mean_over="all")


def ratings_from_play_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Derive play ratings relative to each user's mean hours over play rows only."""
    return derive_ratings(read_interactions(spark, source), mean_over="play")


def liked_games(
    spark: SparkSession, source: Source, *, min_rating: float = LIKED_RATING
) -> DataFrame:
    """Return each user's liked games with the maximum rating per (user, game)."""
    ratings = derive_non_null_ratings(read_interactions(spark, source), mean_over="all")
    # Filter before aggregating: ratings below the threshold cannot be a liked game's maximum.
    liked_ratings = ratings.filter(is_liked("rating", min_rating))
    return liked_items(aggregate_user_item_ratings(liked_ratings), min_rating)


def target_user_history(
    spark: SparkSession, source: Source, *, users: Sequence[int] | None = None
) -> DataFrame:
    """Return the target users' plays with ratings relative to each user's mean play hours."""
    events = read_interactions(spark, source)
    if users is None:
        events = user_history(events, read_targets(spark, source, "user_id"))
    else:
        events = events.filter(events.user_id.isin(list(users)))
    return filter_not_null(
        derive_ratings(materialize(events), mean_over="play"), "hours"
    ).drop("mean_hours")


def users_by_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all users by their mean hours per play."""
    return profiles.engagement_ranking(_read_plays(spark, source))


def active_users(
    spark: SparkSession,
    source: Source,
    *,
    more_than: int = profiles.ACTIVE_USER_THRESHOLD
) -> DataFrame:
    """Return users whose play count exceeds ``more_than``, for recommender evaluation."""
    return profiles.user_counts(_read_plays(spark, source), more_than)


def active_user_plays(
    spark: SparkSession,
    source: Source,
    *,
    more_than: int = profiles.ACTIVE_USER_THRESHOLD
) -> DataFrame:
    """Filter plays to active users and add each user's play count."""
    return profiles.filter_active_users(_read_plays(spark, source), more_than)


def favorite_games(spark: SparkSession, source: Source) -> DataFrame:
    """Find each user's plays with the most hours, keeping ties."""
    return profiles.favorite_items(_read_plays(spark, source))


def second_favorite_games(spark: SparkSession, source: Source) -> DataFrame:
    """Find each user's plays with the second-highest distinct hours, keeping ties."""
    return profiles.second_favorite_items(_read_plays(spark, source))


def plays_with_favorites(spark: SparkSession, source: Source) -> DataFrame:
    """Join each play to the user's favorite and second-favorite games."""
    return profiles.with_user_favorites(materialize(_read_plays(spark, source)))
