"""Read and write factor models."""

from pyspark.sql import DataFrame, SparkSession

from nextpick.operators.factors import FactorModel, filter_valid_factors
from nextpick.sources.store import Release
from nextpick.sources.tables import Source, read_table

IMPORTED_RANK = 8


def read_game_factors(spark: SparkSession, source: Source, rank: int) -> DataFrame:
    """Read game factors, keeping only vectors of length ``rank`` whose values are all finite."""
    return filter_valid_factors(read_table(spark, source, "game_factors"), rank).select(
        "game", "factors"
    )


def read_user_factors(spark: SparkSession, source: Source, rank: int) -> DataFrame:
    """Read user factors, keeping only vectors of length ``rank`` whose values are all finite."""
    user_factors = filter_valid_factors(read_table(spark, source, "user_factors"), rank)
    return user_factors.select("user_id", "factors")


def read_factor_model(spark: SparkSession, source: Source, rank: int) -> FactorModel:
    user_factors = read_user_factors(spark, source, rank)
    game_factors = read_game_factors(spark, source, rank)
    return FactorModel(user_factors, game_factors, rank)


def write_factor_model(release: Release, model: FactorModel) -> FactorModel:
    """Write a model in the layout ``read_factor_model`` expects, and return the stored model."""
    user_factors = release.write("user_factors", model.users)
    return FactorModel(
        user_factors, release.write("game_factors", model.games), model.rank
    )
