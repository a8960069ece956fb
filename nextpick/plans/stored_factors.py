"""Jobs that use a stored matrix factorization model without retraining it.

``rank`` is the number of latent factors. Stored factor vectors are ignored unless they consist of
exactly ``rank`` finite values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.operators import factors
from nextpick.operators.evaluation import rmse
from nextpick.operators.factorization import fold_in_users
from nextpick.operators.filters import filter_behavior, filter_not_null
from nextpick.operators.lists import (
    exclude_played,
    flatten_recommendations,
    nest_recommendations,
)
from nextpick.operators.profiles import top_predicted_with_favorites
from nextpick.operators.ratings import derive_non_null_ratings
from nextpick.operators.skew import skew_join
from nextpick.operators.taste import index_vector_features
from nextpick.settings import AlsSettings, ForestSettings
from nextpick.sources.models import (
    IMPORTED_RANK,
    read_factor_model,
    read_game_factors,
    read_user_factors,
)
from nextpick.sources.store import Output, publish_table
from nextpick.sources.tables import Source, read_interactions


def _predict_ratings(spark: SparkSession, source: Source, rank: int) -> DataFrame:
    ratings = derive_non_null_ratings(
        read_interactions(spark, source), mean_over="play"
    )
    return factors.predict(read_factor_model(spark, source, rank), ratings)


def predict_plays_stored_factors(
    spark: SparkSession, source: Source, *, rank: int = IMPORTED_RANK
) -> DataFrame:
    """Score every rated play, dropping cold-start users and games."""
    return filter_not_null(_predict_ratings(spark, source, rank), "prediction")


def stored_model_rmse(
    spark: SparkSession, source: Source, *, rank: int = IMPORTED_RANK
) -> DataFrame:
    """Report the model's coverage of the play log and its RMSE against ratings and hours."""
    labels = ["rating", "hours"]
    metrics = _predict_ratings(spark, source, rank).agg(
        F.count("prediction").alias("n_scored"),
        F.count_if(F.col("prediction").isNull()).alias("n_dropped"),
        *(rmse(label).alias(label) for label in labels),
    )
    report = metrics.unpivot(["n_scored", "n_dropped"], labels, "label", "rmse")
    return report.select("label", "n_scored", "n_dropped", "rmse")


def best_predicted_with_favorites(
    spark: SparkSession, source: Source, *, rank: int = IMPORTED_RANK, length: int = 5
) -> DataFrame:
    """Return each user's top-scoring plays with their top two favorites to spot-check the model."""
    return top_predicted_with_favorites(_predict_ratings(spark, source, rank), length)


def top_games_stored_factors(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rank: int = IMPORTED_RANK,
    length: int = 15,
) -> DataFrame:
    """Publish each user's top-N games as a nested array and return the flattened rows."""
    recs = factors.top_n_for_users(read_factor_model(spark, source, rank), length)
    nested = publish_table(nest_recommendations(recs), output, "top_games")
    return flatten_recommendations(nested)


def approx_top_games_stored_factors(
    spark: SparkSession,
    source: Source,
    *,
    rank: int = IMPORTED_RANK,
    length: int = 15,
    max_missed: float = 0.04,
) -> DataFrame:
    """Approximate each user's top-N games by scoring only those recommended to similar users."""
    return factors.approximate_top_n(
        read_factor_model(spark, source, rank), length, max_missed
    )


def recommend_games_stored_factors(
    spark: SparkSession, source: Source, *, rank: int = IMPORTED_RANK, length: int = 15
) -> DataFrame:
    """Compute each user's top-N games, then drop played ones. Unplayed purchases may remain."""
    recs = factors.top_n_for_users(read_factor_model(spark, source, rank), length)
    return exclude_played(recs, filter_behavior(read_interactions(spark, source)))


def similar_games_by_factors(
    spark: SparkSession, source: Source, *, rank: int = IMPORTED_RANK, length: int = 10
) -> DataFrame:
    """Find each game's nearest neighbors in latent factor space; no shared players are required."""
    return factors.similar_by_factors(read_game_factors(spark, source, rank), length)


def fold_in_new_users(
    spark: SparkSession,
    source: Source,
    *,
    rank: int = IMPORTED_RANK,
    regularization: float = AlsSettings.regularization,
) -> DataFrame:
    """Compute factors for users missing from the model, using their ratings of known games."""
    model = read_factor_model(spark, source, rank)
    new_user_log = skew_join(
        read_interactions(spark, source), model.users, "user_id", "left_anti"
    )
    als = AlsSettings(rank=rank, regularization=regularization)
    user_factors = fold_in_users(
        derive_non_null_ratings(new_user_log, mean_over="play"), model.games, als
    )
    return factors.explode_factors(user_factors, "user_id")


def index_vector_dimensions(
    spark: SparkSession,
    source: Source,
    *,
    rank: int = IMPORTED_RANK,
    max_categories: int = ForestSettings.max_categories,
) -> DataFrame:
    """Index low-cardinality user factor dimensions as categorical features for tree models."""
    vectors = read_user_factors(spark, source, rank).withColumnRenamed(
        "factors", "vector"
    )
    return index_vector_features(vectors, max_categories)
