"""Derive implicit ratings and likes from hours played."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import rounded_sort_key, hash_fraction
from nextpick.operators.filters import filter_behavior, filter_not_null
from nextpick.operators.ranking import with_group_row_number
from nextpick.operators.skew import skew_join
from nextpick.settings import SplitSettings

# Rating scale: a user's mean hours map to 3, ratings are capped at 5, and 4 or more is a like.
MEAN_RATING = 3.0
MAX_RATING = 5.0
LIKED_RATING = 4.0

MeanOver = Literal["all", "play"]


def compute_user_mean_hours(df: DataFrame) -> DataFrame:
    """Compute ``mean_hours`` per user, ignoring null hours."""
    return df.groupBy("user_id").agg(F.avg("hours").alias("mean_hours"))


def hours_to_rating(hours: Column, mean_hours: Column) -> Column:
    """Convert hours to a rating with no lower bound. Null if hours is null or the mean is zero."""
    rating = F.try_divide(hours * MEAN_RATING, mean_hours)
    return F.when(rating > MAX_RATING, MAX_RATING).otherwise(rating)


def is_liked(rating: Column | str, min_rating: float = LIKED_RATING) -> Column:
    return rounded_sort_key(rating) >= rounded_sort_key(min_rating)


def derive_ratings(events: DataFrame, mean_over: MeanOver) -> DataFrame:
    """Return play events with a non-null user and game, plus ``mean_hours`` and a nullable ``rating``.

    ``mean_over`` selects the events used for each user's mean. The neighborhood recommenders use
    "all", where purchases lower the mean; the factor models use "play".
    """
    valid_events = filter_not_null(events, "user_id", "game")
    plays = filter_behavior(valid_events).select("user_id", "game", "hours")
    user_means = compute_user_mean_hours(
        {"all": valid_events, "play": plays}[mean_over]
    )
    rating = hours_to_rating(F.col("hours"), F.col("mean_hours"))
    return skew_join(plays, user_means, "user_id").withColumn("rating", rating)


def derive_non_null_ratings(events: DataFrame, mean_over: MeanOver) -> DataFrame:
    """Return ``user_id``, ``game``, ``hours`` and ``rating`` for plays with a non-null rating."""
    return filter_not_null(derive_ratings(events, mean_over), "rating").drop(
        "mean_hours"
    )


def aggregate_user_item_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per user and game.

    ``n``, ``total`` and ``squares`` are the count, sum and sum of squares of the ratings, which
    are sufficient to compute cosine similarity. ``rating`` is the maximum.
    """
    rating = F.col("rating")
    return ratings.groupBy("user_id", "game").agg(
        F.count(rating).alias("n"),
        F.sum(rating).alias("total"),
        F.sum(rating * rating).alias("squares"),
        F.max(rating).alias("rating"),
    )


def liked_items(rating_stats: DataFrame, min_rating: float = LIKED_RATING) -> DataFrame:
    """Return ``user_id``, ``game`` and ``rating`` for rows rated at least ``min_rating``."""
    return rating_stats.filter(is_liked("rating", min_rating)).select(
        "user_id", "game", "rating"
    )


def mark_held_out(
    ratings: DataFrame, split: SplitSettings = SplitSettings(), value: str = "hours"
) -> DataFrame:
    """Add a ``held_out`` flag that is true for a pseudorandom fraction of the ratings.

    Each rating is assigned by hashing its user, game and row number within that pair, ordered by
    ``value``. The split is therefore independent of row order and partitioning, and duplicates of
    a user-game pair can land in both the training and holdout sets.
    """
    numbered = with_group_row_number(
        ratings, ["user_id", "game"], [value], "repeat", mostly_single=True
    )
    split_hash = hash_fraction(split.seed, "user_id", "game", "repeat")
    return numbered.withColumn("held_out", split_hash < split.held_out_share).drop(
        "repeat"
    )
