"""Test the factor solvers against dense NumPy and each other, and test the training jobs."""

import math
from fractions import Fraction
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F
from nextpick.operators.evaluation import rmse
from nextpick.operators.factors import predict, top_unplayed
from nextpick.operators.ratings import mark_held_out
from nextpick.plans import comparisons, factor_training, play_stats, stored_factors
from nextpick.plans.common_sql import FACTORS, LOG, PLAYS, RATINGS_OVER_PLAYS
from nextpick.plans.ingest_sql import GAME_DICTIONARY
from nextpick.runtime import GROUP_ROWS, session_settings
from nextpick.settings import AlsSettings
from nextpick.sources.models import read_factor_model
from nextpick.sources.store import Store
from nextpick.sources.tables import Locations
from tests.support import assert_same_rows, run_sql_to_pandas, collect_sorted_rows

RATINGS_SQL = f"WITH {LOG}, {RATINGS_OVER_PLAYS} FROM ratings"
PLAYS_SQL = f"WITH {LOG}, {PLAYS} FROM plays"
FAST_ALS_SETTINGS = AlsSettings(rank=6, iterations=2)


def solve_normal_equations(ratings, entity_col, fixed_factors, feedback="explicit"):
    """Compute each entity's factor vector by solving the normal equations directly."""
    other_col = "game" if entity_col == "user_id" else "user_id"
    fixed_matrix = np.array(list(fixed_factors.values()), float)
    solved = {}
    for key, rows in ratings.groupby(entity_col):
        vectors = np.array([fixed_factors[other] for other in rows[other_col]], float)
        if feedback == "explicit":
            lhs = vectors.T @ vectors
            rhs = rows.rating.values @ vectors
            n = len(rows)
        else:
            weights = rows.hours.abs().values
            preference = rows.hours.values > 0
            lhs = fixed_matrix.T @ fixed_matrix + vectors.T @ np.diag(weights) @ vectors
            rhs = ((1 + weights) * preference) @ vectors
            n = max(preference.sum(), 1)
        solved[key] = np.linalg.solve(lhs + 0.01 * n * np.eye(len(rhs)), rhs)
    return solved


def collect_factors(df, key_col):
    return {row[key_col]: np.array(row.factors) for row in df.collect()}


def vectors_from_dimension_rows(rows, key_col):
    return rows.sort_values("dim").groupby(key_col).factor.apply(np.array).to_dict()


def assert_close(actual, expected, tolerance=1e-7):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), tolerance, tolerance
    )


def load_stored_game_factors(data_dir):
    return dict(run_sql_to_pandas(data_dir, f"WITH {FACTORS} FROM games").values)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_warm_start_matches_ten_numpy_iterations(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    games = load_stored_game_factors(data_dir)
    ratings = run_sql_to_pandas(data_dir, RATINGS_SQL)
    ratings = ratings[ratings.game.isin(games)]
    for _ in range(10):
        users = solve_normal_equations(ratings, "user_id", games)
        games = solve_normal_equations(ratings, "game", users)
    result = factor_training.refit_factors_warm_start(
        spark, data_dir, tmp_path
    ).toPandas()
    assert_close(vectors_from_dimension_rows(result, "game"), games)
    assert (result.n_ratings == result.game.map(ratings.game.value_counts())).all()
    assert_close(
        collect_factors(Store(spark, tmp_path).read("user_factors"), "user_id"), users
    )


def test_fold_in_solves_factors_for_new_users_only(spark, awkward, any_limits):
    games = load_stored_game_factors(awkward)
    known_users = run_sql_to_pandas(awkward, f"WITH {FACTORS} FROM users").user_id
    ratings = run_sql_to_pandas(awkward, RATINGS_SQL)
    ratings = ratings[ratings.game.isin(games) & ~ratings.user_id.isin(known_users)]
    result = stored_factors.fold_in_new_users(spark, awkward).toPandas()
    assert_close(
        vectors_from_dimension_rows(result, "user_id"),
        solve_normal_equations(ratings, "user_id", games),
    )
    assert (
        result.n_ratings == result.user_id.map(ratings.user_id.value_counts())
    ).all()


def test_split_preserves_all_ratings_and_holds_out_20_percent(spark, sample, tmp_path):
    result = factor_training.split_ratings(spark, sample, tmp_path)
    assert_same_rows(
        result.drop("held_out"),
        spark.createDataFrame(run_sql_to_pandas(sample, RATINGS_SQL)),
    )
    for _, n, n_held_out in (
        result.rollup("game").agg(F.count("*"), F.count_if("held_out")).collect()
    ):
        assert abs(n_held_out - 0.2 * n) <= 3 * math.sqrt(n)
    assert_same_rows(Store(spark, tmp_path).read("test"), result.where("held_out"))


def test_split_ignores_row_order_and_hours_scale_and_splits_duplicates(
    spark, any_limits
):
    ratings = spark.range(3000).selectExpr(
        "least(id, 1000) AS user_id", "'A' AS game", "double(id % 2) AS hours"
    )
    split = mark_held_out(ratings)
    assert 330 < split.where("user_id = 1000 AND held_out").count() < 470
    shuffled = (
        ratings.orderBy(F.rand(1))
        .repartition(5)
        .withColumn("hours", F.col("hours") * 2)
    )
    assert_same_rows(
        mark_held_out(shuffled).withColumn("hours", F.col("hours") / 2), split
    )


def test_implicit_job_recommends_unplayed_games_and_writes_reports(
    spark, sample, tmp_path
):
    recs = factor_training.recommend_games_als(spark, sample, tmp_path).toPandas()
    split = factor_training.split_ratings(spark, sample).toPandas()
    train = split[~split.held_out]
    assert set(recs.user_id) <= set(train.user_id) and set(recs.game) <= set(train.game)
    assert recs.merge(split, on=["user_id", "game"]).empty
    assert recs["rank"].between(1, 15).all() and np.isfinite(recs.score).all()
    assert recs.sort_values("rank").groupby("user_id").score.diff().max() <= 0
    n_dropped = 15 - recs.user_id.value_counts().reindex(
        train.user_id.unique(), fill_value=0
    )
    assert (n_dropped <= split.groupby("user_id").game.nunique()[n_dropped.index]).all()
    assert (n_dropped > 0).mean() > 0.8

    store = Store(spark, tmp_path)
    held_out = split[split.held_out]
    counts = held_out.user_id.value_counts()
    assert (
        dict(collect_sorted_rows(store.read("active_held_out_users")))
        == counts[counts > 2].to_dict()
    )
    is_scored = held_out.user_id.isin(train.user_id) & held_out.game.isin(train.game)
    # Scores are near 0 and 1, so their RMSE against hours is roughly the RMS of the hours.
    rms_hours = pytest.approx(np.sqrt((held_out.hours[is_scored] ** 2).mean()), abs=1)
    assert tuple(store.read("held_out_error").first()) == (
        len(held_out),
        is_scored.sum(),
        rms_hours,
    )
    assert_same_rows(
        store.read("top_games"), play_stats.top_played_games(spark, sample)
    )


def top_k_without_played(scores, ratings, k):
    ranked = scores.sort_values(["score", "game"], ascending=[False, True])
    ranked["rank"] = ranked.groupby("user_id").cumcount() + 1
    ranked = ranked[ranked["rank"] <= k].merge(ratings, how="left")
    return ranked[ranked.rating.isna()]


def assert_same_recommendations(actual, expected):
    actual, expected = (
        recs.sort_values(["user_id", "rank"]) for recs in (actual, expected)
    )
    columns = ["user_id", "rank", "game"]
    assert (
        len(expected)
        and actual[columns].values.tolist() == expected[columns].values.tolist()
    )
    np.testing.assert_allclose(actual.score, expected.score, atol=1e-4)


def expected_rmse(predictions, label_col):
    return pytest.approx(
        np.sqrt(((predictions.score - predictions[label_col]) ** 2).mean()), rel=1e-4
    )


def test_explicit_factors_reconstruct_ratings(spark, sample):
    fitted = (
        factor_training.fit_explicit_factors(spark, sample)
        .toPandas()
        .set_index("entity")
    )
    users, games = (fitted[fitted.kind == kind] for kind in ("user", "game"))
    ratings = run_sql_to_pandas(sample, RATINGS_SQL).astype({"user_id": str})
    assert users.n_rows.to_dict() == ratings.user_id.value_counts().to_dict()
    assert games.n_rows.to_dict() == ratings.game.value_counts().to_dict()
    products = np.stack(users.factors[ratings.user_id]) * np.stack(
        games.factors[ratings.game]
    )
    assert products.shape[1] == 100
    assert (
        np.sqrt(((products.sum(axis=1) - ratings.rating) ** 2).mean())
        < ratings.rating.std() / 2
    )


def test_implicit_factors_score_played_games_above_median(spark, sample):
    fitted = (
        factor_training.fit_implicit_factors(spark, sample)
        .toPandas()
        .set_index("entity")
    )
    users, games = (fitted[fitted.kind == kind] for kind in ("user", "game"))
    plays = run_sql_to_pandas(sample, PLAYS_SQL).astype({"user_id": str})
    assert users.n_rows.to_dict() == plays.user_id.value_counts().to_dict()
    assert games.n_rows.to_dict() == plays.game.value_counts().to_dict()
    scores = np.stack(users.factors) @ np.stack(games.factors).T
    user_idx = users.index.get_indexer(plays.user_id)
    game_idx = games.index.get_indexer(plays.game)
    played_scores = scores[user_idx, game_idx]
    scores[user_idx, game_idx] = np.nan
    assert (played_scores > np.nanmedian(scores, axis=1)[user_idx])[
        plays.hours > 0
    ].mean() > 0.95


def solve_exactly(plays, entity_col, fixed_factors):
    """Solve the rank-2 implicit-feedback normal equations using exact rational arithmetic."""
    other_col = "game" if entity_col == "user_id" else "user_id"
    fixed_factors = {
        key: np.array(list(map(Fraction, vector)))
        for key, vector in fixed_factors.items()
    }
    solved = {}
    for key, rows in plays.groupby(entity_col):
        observed = [
            (Fraction(hours), fixed_factors[other])
            for hours, other in zip(rows.hours, rows[other_col])
        ]
        lhs = sum(
            w * np.outer(y, y)
            for w, y in [*observed, *((1, y) for y in fixed_factors.values())]
        )
        (a, b), (c, d) = lhs + np.diag([Fraction(len(rows), 100)] * 2)
        rhs_0, rhs_1 = sum((1 + w) * y for w, y in observed)
        numerators = np.array([d * rhs_0 - b * rhs_1, a * rhs_1 - c * rhs_0])
        solved[key] = (numerators / (a * d - b * c)).astype(float)
    return solved


def test_downstream_job_reads_published_factors(spark, awkward, tmp_path):
    fitted = factor_training.fit_explicit_factors(
        spark, awkward, tmp_path, als=FAST_ALS_SETTINGS
    )
    source = Locations(published={"user_factors": tmp_path, "game_factors": tmp_path})
    recs = stored_factors.top_games_stored_factors(
        spark, source, rank=FAST_ALS_SETTINGS.rank
    )
    assert recs.count() == 15 * fitted.where("kind = 'user'").count()


def test_explicit_model_fits_training_set_and_skips_cold_start_rows(spark, sample):
    result = factor_training.als_holdout_predictions(spark, sample)
    predictions = result.toPandas()
    train = predictions[~predictions.held_out]
    is_known = predictions.user_id.isin(train.user_id) & predictions.game.isin(
        train.game
    )
    assert (np.isfinite(predictions.prediction) == is_known).all()
    assert (
        np.sqrt(((train.prediction - train.rating) ** 2).mean())
        < predictions.rating.std() / 4
    )
    expected = RegressionEvaluator(labelCol="rating").evaluate(result.dropna())
    assert result.agg(rmse("rating")).first()[0] == pytest.approx(expected)


def test_tuning_selects_lowest_test_rmse(spark, awkward):
    trials = (
        factor_training.tune_explicit_als(spark, awkward).toPandas().set_index("trial")
    )
    grid = trials.sort_index()[["n_factors", "regularization"]].values.tolist()
    assert grid == [[10, 0.01], [10, 0.1], [100, 0.01], [100, 0.1]]
    assert trials.train_rmse[1] < trials.train_rmse[2]
    assert trials.train_rmse[3] < trials.train_rmse[4]
    assert list(trials.index[trials.is_best]) == [trials.test_rmse.idxmin()]


def test_spot_check_uses_held_out_rows_only(spark, awkward):
    top_games = factor_training.best_held_out_with_favorites(
        spark, awkward, als=FAST_ALS_SETTINGS
    ).toPandas()
    held_out = (
        factor_training.split_ratings(spark, awkward).where("held_out").toPandas()
    )
    assert set(top_games["rank"]) == {1, 2, 3, 4, 5}
    assert set(zip(top_games.user_id, top_games.game)) <= set(
        zip(held_out.user_id, held_out.game)
    )
    assert (
        top_games.max_hours
        == top_games.user_id.map(held_out.groupby("user_id").hours.max())
    ).all()


def test_comparison_matches_reference_popularity_baseline(spark, awkward):
    report = comparisons.compare_game_recommenders(
        spark, awkward, als=FAST_ALS_SETTINGS
    ).toPandas()
    plays = run_sql_to_pandas(awkward, PLAYS_SQL)
    played = plays.groupby("user_id").game.agg(set).to_dict()
    games_by_popularity = (
        plays.game.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    feed_sql = "FROM play_feed WHERE behavior = 'play' AND user_id IS NOT NULL AND game IS NOT NULL"
    hits, recalls = [], []
    for user, games in (
        run_sql_to_pandas(awkward, feed_sql).groupby("user_id").game.agg(set).items()
    ):
        if new_games := games - played.get(user, games):
            recs = [game for game in games_by_popularity if game not in played[user]][
                :10
            ]
            hits.append(len(new_games.intersection(recs)))
            recalls.append(hits[-1] / len(new_games))
    assert (
        len(report) == 4
        and set(report.n_users) == {len(hits)}
        and (report.n_hits > 0).all()
    )
    baseline = report.set_index("recommender").loc[
        "popularity", ["precision", "recall"]
    ]
    assert list(baseline) == pytest.approx([np.mean(hits) / 10, np.mean(recalls)])


def test_top_unplayed_is_unchanged_when_users_exceed_group_row_limit(spark, awkward):
    model = read_factor_model(spark, awkward, 8)
    played = (
        spark.createDataFrame(run_sql_to_pandas(awkward, PLAYS_SQL))
        .select("user_id", "game")
        .distinct()
    )
    with session_settings(spark, {GROUP_ROWS.setting: 20}):
        actual = top_unplayed(model, played)
    assert_same_rows(actual, top_unplayed(model, played))


def test_blend_recommends_ten_unplayed_games_per_user(spark, awkward):
    recs = comparisons.blend_game_recommenders(
        spark, awkward, als=FAST_ALS_SETTINGS
    ).toPandas()
    plays = run_sql_to_pandas(awkward, PLAYS_SQL)
    assert recs.groupby("user_id").game.nunique().to_dict() == dict.fromkeys(
        plays.user_id, 10
    )
    assert recs.merge(plays, on=["user_id", "game"]).empty
    assert recs.item_based_rank.notna().any() and recs.factor_rank.notna().any()


@pytest.mark.parametrize("solver", ["sums", "mllib"])
def test_empty_log_returns_no_recommendations(spark, empty, solver):
    recs = factor_training.recommend_games_als(
        spark, empty, als=AlsSettings(solver=solver)
    )
    assert recs.isEmpty()
