"""Game popularity, user activity and per-user favorites.

``plays`` must contain complete play rows, with non-null ``user_id``, ``game`` and ``hours``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import rounded_sort_key
from nextpick.operators.ranking import top_k, top_overall, with_global_index
from nextpick.operators.skew import product_join, skew_join
from nextpick.runtime import materialize

ACTIVE_USER_THRESHOLD = 2

_ENGAGEMENT_DECIMALS = 9
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_AUDIENCE_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def item_counts(df: DataFrame) -> DataFrame:
    """Count the rows (not distinct users) per game as ``n_plays``."""
    return df.groupBy("game").agg(F.count("*").alias("n_plays"))


def top_items(df: DataFrame, length: int = 10) -> DataFrame:
    """Return the games with the most rows, ranked from 1."""
    ranked = top_overall(item_counts(df), [F.desc("n_plays"), "game"], length)
    return ranked.select("rank", "game", "n_plays")


def item_audience(df: DataFrame) -> DataFrame:
    """Return the row count and exact distinct user count for each game."""
    return df.groupBy("game").agg(
        F.count("*").alias("n_plays"), F.count_distinct("user_id").alias("n_players")
    )


def estimated_audience(plays: DataFrame) -> DataFrame:
    """Estimate each game's player count and hours quantiles, merging sketches instead of rows."""
    player_sketch = F.hll_sketch_agg("user_id", _AUDIENCE_SKETCH_BITS)
    quantiles = F.percentile_approx("hours", [0.5, 0.9], _QUANTILE_ACCURACY)
    return plays.groupBy("game").agg(
        F.count("*").alias("n_plays"),
        F.least(F.hll_sketch_estimate(player_sketch), F.count("*")).alias("n_players"),
        quantiles[0].alias("median_hours"),
        quantiles[1].alias("p90_hours"),
    )


def user_counts(plays: DataFrame, threshold: int = 0) -> DataFrame:
    """Return ``n_plays`` for each user with more than ``threshold`` rows."""
    counts = plays.groupBy("user_id").agg(F.count("*").alias("n_plays"))
    return counts.filter(F.col("n_plays") > threshold)


def filter_active_users(
    plays: DataFrame, threshold: int = ACTIVE_USER_THRESHOLD
) -> DataFrame:
    """Keep the rows of users with more than ``threshold`` plays and add the user's ``n_plays``."""
    return skew_join(plays, user_counts(plays, threshold), "user_id")


def engagement_ranking(plays: DataFrame) -> DataFrame:
    """Rank all users from 1 by descending mean hours."""
    user_stats = plays.groupBy("user_id").agg(
        F.count("*").alias("n_plays"), F.avg("hours").alias("mean_hours")
    )
    order = [rounded_sort_key("mean_hours", _ENGAGEMENT_DECIMALS).desc(), "user_id"]
    return with_global_index(user_stats, order, "rank").withColumn(
        "rank", F.col("rank") + 1
    )


def favorite_items(plays: DataFrame) -> DataFrame:
    """Return all plays with each user's maximum hours, as ``favorite`` and ``max_hours``."""
    max_hours = plays.groupBy("user_id").agg(F.max("hours").alias("hours"))
    return _select_plays_at_hours(plays, max_hours, "favorite", "max_hours")


def second_favorite_items(plays: DataFrame) -> DataFrame:
    """Return all plays with each user's second-highest distinct hours."""
    top_hours = top_k(
        plays.select("user_id", "hours").distinct(), ["user_id"], [F.desc("hours")], 2
    )
    return _select_plays_at_hours(
        plays, top_hours.filter(F.col("rank") == 2), "second_favorite", "second_hours"
    )


def _select_plays_at_hours(
    plays: DataFrame, target_hours: DataFrame, game_col: str, hours_col: str
) -> DataFrame:
    matching = skew_join(plays, target_hours, ["user_id", "hours"], "left_semi")
    return matching.select("user_id", "game", "hours").toDF(
        "user_id", game_col, hours_col
    )


def with_user_favorites(plays: DataFrame) -> DataFrame:
    """Join each play to every combination of its user's favorites and second favorites.

    Ties multiply rows. Users with only one distinct hours value, whose plays all tie as
    favorites, are dropped before the join back to ``plays``.
    """
    favorites = product_join(
        favorite_items(plays), second_favorite_items(plays), "user_id"
    )
    return product_join(plays, favorites, "user_id")


def top_predicted_with_favorites(predictions: DataFrame, length: int = 5) -> DataFrame:
    """Return the top rows per user of ``with_user_favorites``, by descending ``prediction``.

    Plays with a null prediction can be favorites but are not ranked. Only the top plays,
    favorites and second favorites can form the top combinations, so each input is limited before
    the join to prevent row explosion on ties.
    """
    user_key = ["user_id"]
    predictions = materialize(predictions)
    order = [rounded_sort_key("prediction").desc(), F.desc("rating"), "game"]
    top_predictions = top_k(
        predictions.filter(F.col("prediction").isNotNull()), user_key, order, length
    )
    favorites = top_k(favorite_items(predictions), user_key, ["favorite"], length)
    second_favorites = top_k(
        second_favorite_items(predictions), user_key, ["second_favorite"], length
    )
    joined = (
        top_predictions.drop("rank")
        .join(favorites.drop("rank"), user_key)
        .join(second_favorites.drop("rank"), user_key)
    )
    favorite_cols = ("favorite", "max_hours", "second_favorite", "second_hours")
    ranked = top_k(joined, user_key, [*order, "favorite", "second_favorite"], length)
    return ranked.select(
        "user_id", "rank", "game", "rating", "prediction", *favorite_cols
    )
