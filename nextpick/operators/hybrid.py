"""Hybrid rating prediction that combines collaborative filtering with content features.

Title factors are initialized from description vectors. Viewer factors are fitted by ridge
regression of ratings on those vectors, and title factors are then corrected by ridge regression of
the residuals on the viewer factors (after Wang and Blei, "Collaborative Topic Modeling", 2011).
Cold-start titles with no ratings keep their description vector, so they can still be recommended.

Viewers and titles map to the users and games of a ``FactorModel``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.functions.vectors import dot
from nextpick.operators.factorization import ridge_regressions
from nextpick.operators.factors import FactorModel, predict
from nextpick.operators.game_keys import game_key
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize
from nextpick.settings import HybridSettings

_ALS_ITERATIONS = 2


def title_features(movies: DataFrame, dimensions: int, target_norm: float) -> DataFrame:
    """Average ``vector`` by title as ``features``, centered and scaled to about ``target_norm``."""
    components = [F.get("vector", dim) for dim in range(dimensions)]
    *means, variance = movies.agg(
        *map(F.avg, components), sum(map(F.var_pop, components))
    ).first()
    scale = target_norm / variance**0.5 if variance else 0.0
    features = (
        (F.avg(component) - (mean or 0)) * scale
        for component, mean in zip(components, means)
    )
    return movies.groupBy(F.col("title").alias("game")).agg(
        F.array(*features).alias("features")
    )


def fit_hybrid(
    ratings: DataFrame, titles: DataFrame, dimensions: int, settings: HybridSettings
) -> FactorModel:
    """Fit factors for every viewer in ``ratings`` and every title in ``titles``.

    Their dot product predicts the rating. Two bias dimensions are appended to ``features``: one
    for the viewer's mean and one for the title's.
    """
    rank = dimensions + 2
    padded_features = F.concat("features", F.array(F.lit(1.0), F.lit(0.0)))
    title_priors = materialize(
        titles.select("game", game_key(), padded_features.alias("factors"))
    )
    viewer_means = materialize(
        ratings.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    )
    bias_only_factors = F.concat(
        F.array_repeat(F.lit(0.0), dimensions), F.array("mean", F.lit(1.0))
    )
    viewer_priors = viewer_means.select("user_id", bias_only_factors.alias("factors"))
    ratings = ratings.select("user_id", game_key(), "rating")

    def update_factors(
        priors: DataFrame, key: str, fixed_factors: DataFrame, shrinkage: float
    ) -> DataFrame:
        fixed_key = "game_key" if key == "user_id" else "user_id"
        training = skew_join(
            ratings, priors.select(key, F.col("factors").alias("own")), key
        )
        training = skew_join(
            training, fixed_factors.select(fixed_key, "factors"), fixed_key
        )
        training = training.withColumn(
            "target", F.col("rating") - dot("own", "factors", rank)
        )
        corrections = ridge_regressions(training, key, rank, shrinkage).toDF(
            key, "correction"
        )
        factors = F.coalesce(F.zip_with("factors", "correction", _add), "factors")
        joined = priors.join(corrections, key, "left")
        return materialize(joined.withColumn("factors", factors).drop("correction"))

    title_factors = title_priors
    for _ in range(_ALS_ITERATIONS):
        viewer_factors = update_factors(
            viewer_priors, "user_id", title_factors, settings.viewer_shrinkage
        )
        title_factors = update_factors(
            title_priors, "game_key", viewer_factors, settings.title_shrinkage
        )
    return FactorModel(viewer_factors, title_factors.drop("game_key"), rank)


def _add(first: Column, second: Column) -> Column:
    return first + second


def with_baseline(
    model: FactorModel, training: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Add the model's ``prediction`` and the viewer's training ``mean`` to held-out ratings."""
    viewer_means = training.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    return skew_join(predict(model, held_out), viewer_means, "user_id", "left")
