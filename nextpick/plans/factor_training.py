"""Jobs that train, evaluate and tune matrix factorization models.

Ratings are normalized by each user's mean hours over play rows only. The explicit model fits these
ratings. The implicit model fits whether a game was played, with hours as the confidence weight, so
its error against hours is a poor measure of recommendation quality.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.operators import factors, profiles
from nextpick.operators.dictionary import decode_items, index_items, item_dictionary
from nextpick.operators.evaluation import holdout_errors, rmse
from nextpick.operators.factorization import LABELS, fit_als
from nextpick.operators.filters import (
    filter_complete_plays,
    filter_plays_with_game,
    user_history,
)
from nextpick.operators.lists import exclude_played, union_with_label
from nextpick.operators.ratings import derive_non_null_ratings, mark_held_out
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize, materialize_concurrently
from nextpick.settings import AlsSettings, Feedback, SplitSettings
from nextpick.sources.models import IMPORTED_RANK, read_game_factors, write_factor_model
from nextpick.sources.store import Output, Store
from nextpick.sources.tables import Source, read_interactions, read_targets


def _read_derived_ratings(spark: SparkSession, source: Source) -> DataFrame:
    return derive_non_null_ratings(read_interactions(spark, source), mean_over="play")


def _split(spark: SparkSession, source: Source, split: SplitSettings) -> DataFrame:
    return materialize(mark_held_out(_read_derived_ratings(spark, source), split))


def _predict_train_and_test(
    ratings: DataFrame, feedback: Feedback, als: AlsSettings
) -> DataFrame:
    return factors.predict(
        fit_als(ratings.filter("NOT held_out"), feedback, als), ratings
    )


def recommend_games_als(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feedback: Feedback = "implicit",
    als: AlsSettings = AlsSettings(),
    split: SplitSettings = SplitSettings(),
    users: Sequence[int] | None = None,
    length: int = 15,
) -> DataFrame:
    """Train and evaluate ALS on a holdout split, and publish each user's top unplayed games.

    Played games are filtered out after the top N are ranked, so ranks can have gaps. The release
    also contains the most played games, the active held-out users, the held-out error and, if
    ``users`` is given, those users' play history.
    """
    ratings = _split(spark, source, split)
    model = fit_als(ratings.filter("NOT held_out"), feedback, als)
    if not isinstance(model, factors.DerivedModel):
        model = replace(model, users=materialize(model.users))
    targets = None if users is None else read_targets(spark, source, "user_id", users)
    history = user_history(ratings, targets)
    top_n = factors.top_n_for_users(model, length, targets, rounded=False)
    held_out = ratings.filter("held_out")
    tables = {
        "recommendations": exclude_played(top_n, history).select(
            "user_id", "game", "score", "rank"
        ),
        "top_games": profiles.top_items(
            filter_plays_with_game(read_interactions(spark, source))
        ),
        "active_held_out_users": profiles.user_counts(
            held_out, profiles.ACTIVE_USER_THRESHOLD
        ),
        "held_out_error": factors.predict(model, held_out).agg(
            F.count("*").alias("n_held_out"),
            F.count("prediction").alias("n_scored"),
            rmse(LABELS[feedback]).alias("rmse"),
        ),
    }
    if targets is not None:
        tables["user_history"] = history
    with Store(spark, output).publish() as release:
        return release.write_all(tables)["recommendations"]


def recommend_games_als_explicit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    als: AlsSettings = AlsSettings(),
    split: SplitSettings = SplitSettings(),
    users: Sequence[int] | None = None,
    length: int = 15,
) -> DataFrame:
    """Run ``recommend_games_als`` on the derived ratings instead of the hours."""
    return recommend_games_als(
        spark,
        source,
        output,
        feedback="explicit",
        als=als,
        split=split,
        users=users,
        length=length,
    )


def recommend_games_als_for_targets(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feedback: Feedback = "implicit",
    als: AlsSettings = AlsSettings(),
    split: SplitSettings = SplitSettings(),
    users: Sequence[int] | None = None,
    length: int = 15,
) -> DataFrame:
    """Train on all users, and publish play history and recommendations for the target users.

    The release contains the game ``dictionary``, the ``recommendations`` by game id for serving,
    and a human-readable ``report`` with the ids decoded to names.
    """
    ratings = _split(spark, source, split)
    model = fit_als(ratings.filter("NOT held_out"), feedback, als)
    targets = read_targets(spark, source, "user_id", users)
    history = user_history(ratings, targets)
    unplayed = exclude_played(
        factors.top_n_for_users(model, length, targets, False), history
    )
    with Store(spark, output).publish() as release:
        dictionary = release.write(
            "dictionary", item_dictionary(read_interactions(spark, source))
        )
        indexed = release.write(
            "recommendations", index_items(unplayed, dictionary).drop("game")
        )
        played = index_items(history, dictionary).withColumn("kind", F.lit("played"))
        recommended = decode_items(indexed, dictionary).withColumn(
            "kind", F.lit("recommended")
        )
        report = played.unionByName(recommended, allowMissingColumns=True).select(
            "user_id", "kind", "game_id", "game", "hours", "rating", "score", "rank"
        )
        return release.write("report", report)


def split_ratings(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Publish a reproducible random split of the ratings as training and test tables."""
    ratings = _split(spark, source, split)
    tables = {
        "training": ratings.filter("NOT held_out"),
        "test": ratings.filter("held_out"),
    }
    with Store(spark, output).publish() as release:
        training, test = release.write_all(tables).values()
    return training.unionByName(test)


def _publish_factors(model: factors.FactorModel, output: Output) -> DataFrame:
    with Store(model.users.sparkSession, output).publish() as release:
        saved_model = write_factor_model(release, model)
    factor_tables = {
        "user": (saved_model.users, "user_id"),
        "game": (saved_model.games, "game"),
    }
    entities = {
        kind: table.select(
            F.col(key).cast("string").alias("entity"), "n_rows", "factors"
        )
        for kind, (table, key) in factor_tables.items()
    }
    return union_with_label(entities, "kind")


def fit_implicit_factors(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train implicit ALS on all hours played, and publish the factors for downstream scoring."""
    plays = filter_complete_plays(read_interactions(spark, source))
    return _publish_factors(fit_als(plays, "implicit", als), output)


def fit_explicit_factors(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train explicit ALS on all derived ratings, and publish the factors for downstream scoring."""
    return _publish_factors(
        fit_als(_read_derived_ratings(spark, source), "explicit", als), output
    )


def refit_factors_warm_start(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    als: AlsSettings = AlsSettings(rank=IMPORTED_RANK),
) -> DataFrame:
    """Retrain the stored model on the current log, warm-starting from its game factors.

    Training is deterministic and excludes games missing from the stored model. Both user and game
    factors are published; the game factors are returned, one row per game and dimension.
    """
    initial_factors = read_game_factors(spark, source, als.rank)
    ratings = skew_join(
        _read_derived_ratings(spark, source), initial_factors, "game", "left_semi"
    )
    model = fit_als(ratings, "explicit", als, initial_factors, precision="double")
    with Store(spark, output).publish() as release:
        return factors.explode_factors(write_factor_model(release, model).games, "game")


def als_holdout_predictions(
    spark: SparkSession,
    source: Source,
    *,
    als: AlsSettings = AlsSettings(),
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Fit explicit ALS on the training set, and predict both training and held-out ratings."""
    predictions = _predict_train_and_test(_split(spark, source, split), "explicit", als)
    return predictions.select("user_id", "game", "rating", "held_out", "prediction")


def best_held_out_with_favorites(
    spark: SparkSession,
    source: Source,
    *,
    feedback: Feedback = "implicit",
    als: AlsSettings = AlsSettings(),
    split: SplitSettings = SplitSettings(),
    length: int = 5,
) -> DataFrame:
    """Spot-check a new model by listing its top-scoring held-out plays with held-out favorites."""
    ratings = _split(spark, source, split)
    model = fit_als(ratings.filter("NOT held_out"), feedback, als)
    predictions = factors.predict(model, ratings.filter("held_out"))
    return profiles.top_predicted_with_favorites(predictions, length)


def als_holdout_rmse(
    spark: SparkSession,
    source: Source,
    *,
    als: AlsSettings = AlsSettings(),
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Report the training and held-out RMSE of the explicit and implicit models."""
    ratings = _split(spark, source, split)

    def evaluate_model(feedback: Feedback) -> DataFrame:
        return holdout_errors(
            _predict_train_and_test(ratings, feedback, als), LABELS[feedback]
        )

    return union_with_label(
        dict(zip(LABELS, materialize_concurrently(spark, evaluate_model, LABELS))),
        "feedback",
    )


def tune_explicit_als(
    spark: SparkSession,
    source: Source,
    *,
    ranks: Sequence[int] = (10, 100),
    regularizations: Sequence[float] = (0.01, 0.1),
    als: AlsSettings = AlsSettings(),
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Grid-search rank and regularization on one split, and flag the lowest held-out RMSE."""
    ratings = _split(spark, source, split)
    trials = {
        trial_id: replace(als, rank=rank, regularization=regularization)
        for trial_id, (rank, regularization) in enumerate(
            product(ranks, regularizations), 1
        )
    }

    def run_trial(trial_id: int) -> DataFrame:
        settings = trials[trial_id]
        return holdout_errors(
            _predict_train_and_test(ratings, "explicit", settings), "rating"
        ).select(
            F.lit(trial_id).alias("trial"),
            F.lit(settings.rank).alias("n_factors"),
            F.lit(float(settings.regularization)).alias("regularization"),
            "n_ratings",
            "n_scored",
            "train_rmse",
            "test_rmse",
        )

    results = reduce(
        DataFrame.union, materialize_concurrently(spark, run_trial, trials)
    )
    best = results.orderBy(F.asc_nulls_last("test_rmse"), "trial").first()
    return results.withColumn("is_best", F.col("trial") == best.trial)
