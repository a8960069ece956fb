"""Predictions and recommendations from a trained or imported factor model."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextpick.functions.vectors import clip_cosine, dot, is_vector, unit_vector
from nextpick.kernels.scores import paired_scores
from nextpick.operators.blocks import fits_broadcast
from nextpick.operators.filters import USER_AND_GAME, filter_not_null, user_history
from nextpick.operators.lists import LIST_COLUMNS
from nextpick.operators.ranking import top_k
from nextpick.operators.sieve import split_by_possible_match
from nextpick.operators.skew import skew_join
from nextpick.operators.vector_search import (
    find_top_k,
    approx_top_k_by_shortlist,
    find_top_k_single_pass,
    score_vector_pairs,
)
from nextpick.runtime import GROUP_ROWS, materialize, task_count

# Above this rank, factors dominate the row size and are faster to multiply in NumPy.
_NARROW_RANK = 16
_JOINED_NUMBERS_PER_TASK = 25_000_000
# Approximate cost, in factor values, of shuffling a row to its user's library and back.
_NUMBERS_PER_ROUND_TRIP = 32


@dataclass(frozen=True)
class FactorModel:
    """Factor tables keyed by ``user_id`` and ``game``, with ``factors`` of length ``rank``.

    The score of a user-game pair is the dot product of their factors.
    """

    users: DataFrame
    games: DataFrame
    rank: int


@dataclass(frozen=True)
class DerivedModel(FactorModel):
    """A model that recomputes ``users`` from the much smaller ``libraries`` on every read.

    ``derive`` computes factors for any subset of ``libraries`` and passes extra columns through.
    """

    libraries: DataFrame
    derive: Callable[[DataFrame], DataFrame]


def filter_valid_factors(df: DataFrame, rank: int) -> DataFrame:
    """Keep the rows of an imported table whose factors are exactly ``rank`` finite numbers."""
    return df.filter(is_vector(F.col("factors"), rank))


def predict(model: FactorModel, rows: DataFrame) -> DataFrame:
    """Add an unclipped ``prediction`` column; null if the user or game is not in the model."""
    users = model.users.select("user_id", F.col("factors").alias("user_factors"))
    games = model.games.select("game", F.col("factors").alias("game_factors"))
    with_user_factors = skew_join(rows, users, "user_id", "left")
    is_high_rank = model.rank > _NARROW_RANK
    if is_high_rank and fits_broadcast(games):
        # Broadcast to avoid a shuffle by game, which would copy the user's factors with every row.
        games = F.broadcast(games)
        if isinstance(model, DerivedModel) and _is_small_request(model, rows):
            return _predict_from_libraries(model, games, rows)
    joined = skew_join(with_user_factors, games, "game", "left")
    if is_high_rank:
        schema = StructType([*rows.schema]).add("prediction", "double").toNullable()
        pairs = joined.select(*rows.columns, "user_factors", "game_factors")
        return pairs.mapInArrow(paired_scores, schema)
    prediction = dot("user_factors", "game_factors", model.rank)
    return joined.select(*rows.columns, prediction.alias("prediction"))


def _is_small_request(model: DerivedModel, rows: DataFrame) -> bool:
    n_factor_values = model.libraries.count() * model.rank
    return (
        not rows.isStreaming
        and rows.count() * _NUMBERS_PER_ROUND_TRIP < n_factor_values
    )


def _predict_from_libraries(
    model: DerivedModel, games: DataFrame, rows: DataFrame
) -> DataFrame:
    """Score each user's games in the task that derives their factors, to avoid shuffling factors.

    A user's list holds only distinct known games, so it is no larger than the broadcast ``games``.
    """
    known_game_rows = rows.join(games.select("game"), "game", "left_semi")
    requested_games = known_game_rows.groupBy("user_id").agg(
        F.collect_set("game").alias("games")
    )
    # Use a sort-merge join: arrays take far more memory than their stored size suggests.
    users = model.derive(model.libraries.join(requested_games.hint("merge"), "user_id"))
    pairs = users.select("user_id", F.explode("games").alias("game"), "factors").join(
        games, "game"
    )
    schema = "game string, user_id bigint, prediction double"
    scored = skew_join(
        rows, pairs.mapInArrow(paired_scores, schema), USER_AND_GAME, "left"
    )
    return scored.select(*rows.columns, "prediction")


def _select_vectors(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.col("factors").alias("vector"))


def top_n_for_users(
    model: FactorModel,
    length: int = 15,
    users: DataFrame | None = None,
    rounded: bool = True,
) -> DataFrame:
    """Return the top-scoring games for ``users`` (all by default), including played games."""
    queries = _select_vectors(model.users, "user_id")
    games = _select_vectors(model.games, "game")
    if users is not None:
        queries = materialize(
            user_history(split_by_possible_match(queries, users, ["user_id"])[0], users)
        )
    elif isinstance(model, DerivedModel):
        n_users = model.libraries.count()
        return find_top_k_single_pass(queries, n_users, games, length, rounded).select(
            *LIST_COLUMNS
        )
    return find_top_k(queries, games, length, rounded).select(*LIST_COLUMNS)


def approximate_top_n(
    model: FactorModel, length: int = 15, max_missed: float = 0.04
) -> DataFrame:
    """Approximate ``top_n_for_users`` via shortlists, at a miss rate up to about ``max_missed``."""
    queries = _select_vectors(model.users, "user_id")
    items = _select_vectors(model.games, "game")
    return approx_top_k_by_shortlist(
        queries, items, length, max_missed=max_missed
    ).select(*LIST_COLUMNS)


def top_unplayed(model: FactorModel, played: DataFrame, length: int = 10) -> DataFrame:
    """Return the top ``length`` unplayed games for each user in ``played``.

    ``played`` must be unique by user and game. Each user's library is passed to the search as an
    exclusion list and applied during ranking. Users whose library is too large for one task are
    scored across the game partitions instead, and only their top unplayed games are merged.
    """
    spark = played.sparkSession
    users = _select_vectors(model.users, "user_id")
    games = _select_vectors(model.games, "game")
    library_sizes = played.groupBy("user_id").count()
    is_oversized = F.col("count") + length > GROUP_ROWS.of(spark)
    n_users, n_oversized = library_sizes.agg(
        F.count("*"), F.count_if(is_oversized)
    ).first()

    def recommend_with_exclusions(rows: DataFrame) -> DataFrame:
        n_partitions = task_count(spark, n_users * model.rank, _JOINED_NUMBERS_PER_TASK)
        by_user = rows.repartition(n_partitions, "user_id").groupBy("user_id")
        libraries = by_user.agg(F.collect_list("game").alias("excluded"))
        candidate_users, _ = split_by_possible_match(users, played, ["user_id"])
        queries = candidate_users.repartition(n_partitions, "user_id").join(
            libraries, "user_id"
        )
        recommendations = find_top_k_single_pass(
            queries, n_users, games, length, rounded=False
        )
        return recommendations.select(*LIST_COLUMNS)

    if n_oversized == 0:
        return recommend_with_exclusions(played)
    heavy_users = materialize(library_sizes.filter(is_oversized))
    scored = score_vector_pairs(materialize(user_history(users, heavy_users)), games)
    unplayed = scored.join(played, USER_AND_GAME, "left_anti")
    heavy_user_top_k = top_k(unplayed, ["user_id"], [F.desc("score"), "game"], length)
    return recommend_with_exclusions(
        skew_join(played, heavy_users, "user_id", "left_anti")
    ).unionByName(heavy_user_top_k)


def similar_by_factors(games: DataFrame, length: int = 10) -> DataFrame:
    """Return each game's nearest neighbors by factor cosine similarity, skipping zero vectors."""
    unit_vectors = filter_not_null(
        games.select("game", unit_vector(F.col("factors")).alias("vector")), "vector"
    )
    matches = find_top_k(
        unit_vectors, unit_vectors.withColumnRenamed("game", "neighbor"), length + 1
    )
    neighbors = matches.filter(F.col("game") != F.col("neighbor")).withColumnRenamed(
        "rank", "place"
    )
    score = clip_cosine(F.col("score")).alias("score")
    return top_k(neighbors, ["game"], ["place"], length).select(
        "game", "rank", "neighbor", score
    )


def explode_factors(factors: DataFrame, key: str) -> DataFrame:
    """Explode fitted factors into one row per 1-based ``dim``, with the training rating count."""
    exploded = factors.select(
        key, "n_rows", F.posexplode("factors").alias("place", "factor")
    )
    dim = (F.col("place") + 1).alias("dim")
    return exploded.select(key, dim, "factor", F.col("n_rows").alias("n_ratings"))
