"""Evaluation metrics for predictions and recommendation lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.operators.filters import (
    USER_AND_GAME,
    filter_behavior,
    filter_not_null,
    user_history,
)
from nextpick.operators.skew import skew_join


def rmse(
    label: str, condition: Column | None = None, prediction: str = "prediction"
) -> Column:
    """Return the RMSE aggregate of ``prediction`` against ``label``; null if no row has both."""
    error = F.col(prediction) - F.col(label)
    return F.sqrt(
        F.avg(error * error if condition is None else F.when(condition, error * error))
    )


def holdout_errors(predictions: DataFrame, label: str) -> DataFrame:
    """Return a single row with the rating counts and the train and test RMSE."""
    held_out = F.col("held_out")
    return predictions.agg(
        F.count("*").alias("n_ratings"),
        F.count_if(held_out).alias("n_held_out"),
        F.count(F.when(held_out, F.col("prediction"))).alias("n_scored"),
        rmse(label, ~held_out).alias("train_rmse"),
        rmse(label, held_out).alias("test_rmse"),
    )


def find_newly_started_games(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return the user-game pairs played in ``feed`` but not in ``history``, for existing users."""
    plays = (
        filter_not_null(filter_behavior(feed), *USER_AND_GAME)
        .select(*USER_AND_GAME)
        .distinct()
    )
    new_plays = plays.join(history, USER_AND_GAME, "left_anti")
    return user_history(new_plays, history.select("user_id").distinct())


def hit_rates(
    recommendations: DataFrame, started_games: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute the share of users who started one of their top ``k`` games, for each cutoff."""
    outcomes = started_games.join(recommendations, USER_AND_GAME, "left")
    first_hits = outcomes.groupBy("user_id").agg(F.min("rank").alias("rank"))
    cutoff_metrics = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_users"),
            F.count_if(F.col("rank") <= k).alias("n_hits"),
        )
        for k in cutoffs
    ]
    counts = first_hits.agg(F.array(*cutoff_metrics).alias("report")).select(
        F.inline("report")
    )
    return counts.withColumn("hit_rate", F.try_divide("n_hits", "n_users"))


def evaluate_recommendations(
    recommendations: DataFrame, started_games: DataFrame, length: int, n_games: int
) -> DataFrame:
    """Return a single row of metrics comparing recommendations with the games users later started.

    ``precision`` and ``recall`` are averaged over the users in ``started_games``, so missing or
    short lists are penalized. ``coverage`` is the share of ``n_games`` recommended at least once.
    """
    started_counts = started_games.groupBy("user_id").agg(
        F.count("*").alias("n_started")
    )
    recall_weights = skew_join(started_games, started_counts, "user_id").withColumn(
        "credit", 1 / F.col("n_started")
    )
    # The credit column sums to 1 for each user.
    totals = recommendations.join(recall_weights, USER_AND_GAME, "full").selectExpr(
        "bigint(round(coalesce(sum(credit), 0))) AS n_users",
        "count(credit) FILTER (WHERE rank IS NOT NULL) AS n_hits",
        "coalesce(sum(credit) FILTER (WHERE rank IS NOT NULL), 0) AS hit_credit",
        "count(DISTINCT game) FILTER (WHERE rank IS NOT NULL) AS n_listed",
    )
    return totals.select(
        "n_users",
        "n_hits",
        F.try_divide("n_hits", F.col("n_users") * length).alias("precision"),
        F.try_divide("hit_credit", "n_users").alias("recall"),
        F.try_divide("n_listed", F.lit(n_games)).alias("coverage"),
    )
