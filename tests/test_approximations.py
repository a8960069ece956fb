"""Test the approximate jobs against exact results."""

import numpy as np
import pandas as pd
import pytest

from nextpick.operators import cells as cell_operators
from nextpick.operators import sampled_similarity
from nextpick.operators.sampled_similarity import estimated_similarity
from nextpick.operators.similarity import PAIR_COLUMNS, item_similarity
from nextpick.operators.vector_search import (
    approx_top_k_by_shortlist,
    nearest_neighbors,
)
from nextpick.plans.common_sql import FACTORS, LOG, MOVIE_VECTORS, PLAYS
from nextpick.plans.movie_search import approx_similar_movies
from nextpick.plans.neighborhoods import approx_game_similarity
from nextpick.plans.neighborhoods_sql import GAME_SIMILARITY
from nextpick.plans.play_stats import approx_game_audience
from nextpick.plans.stored_factors import approx_top_games_stored_factors
from nextpick.runtime import materialize
from tests.support import assert_same_rows, run_sql_to_pandas, run_sql


def check_and_measure_recall(top_k, queries, items, k, skip_self=False):
    """Assert that top-k lists are complete, sorted and exactly scored, then return recall@k.

    ``queries`` and ``items`` are Series of vectors whose index names match columns of ``top_k``.
    """
    top_k = top_k.sort_values([queries.index.name, "rank"])
    query_idx = queries.index.get_indexer(top_k[queries.index.name])
    item_idx = items.index.get_indexer(top_k[items.index.name])
    query_matrix = np.stack(queries)
    item_matrix = np.stack(items)
    assert list(top_k["rank"]) == list(range(1, k + 1)) * len(queries)
    assert len(set(zip(query_idx, item_idx))) == len(top_k)
    assert not (skip_self and (query_idx == item_idx).any())
    np.testing.assert_allclose(
        top_k.score,
        (query_matrix[query_idx] * item_matrix[item_idx]).sum(axis=1),
        atol=1e-12,
    )
    assert np.diff(top_k.score.round(6).values.reshape(-1, k)).max() <= 0
    kth = -k - skip_self
    thresholds = [
        np.partition(batch @ item_matrix.T, kth)[:, kth].copy()
        for batch in np.array_split(query_matrix, 30)
    ]
    return (
        top_k.score.round(6) >= np.concatenate(thresholds)[query_idx].round(6)
    ).mean()


def to_vector_series(matrix, index_name):
    labels = pd.Index([f"{n:05d}" for n in range(len(matrix))], name=index_name)
    return pd.Series(list(matrix), labels, name="vector")


def test_audience_estimates_are_within_tolerance(spark, large_sample):
    estimates = (
        approx_game_audience(spark, large_sample)
        .toPandas()
        .set_index("game")
        .sort_index()
    )
    plays_by_game = run_sql_to_pandas(
        large_sample, f"WITH {LOG}, {PLAYS} FROM plays"
    ).groupby("game")
    player_counts = plays_by_game.user_id.nunique()
    assert (estimates.n_plays == plays_by_game.size()).all()
    assert (
        (estimates.n_players - player_counts).abs()
        <= np.maximum(0.05 * player_counts, 2)
    ).all()
    for game, hours in plays_by_game.hours:
        hours, tolerance = hours.values, 0.01 * len(hours) + 1
        for quantile, column in {0.5: "median_hours", 0.9: "p90_hours"}.items():
            value = estimates.at[game, column]
            min_rank = (hours < value).sum() + 1
            max_rank = (hours <= value).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(hours)
                <= max_rank + tolerance
            )


def test_similarity_falls_back_to_exact_when_trial_is_inconclusive(spark, awkward):
    expected = run_sql(awkward, f"FROM ({GAME_SIMILARITY}) WHERE support > 10")
    assert_same_rows(approx_game_similarity(spark, awkward), expected)


def assert_within_tolerance(estimated, exact):
    joined = estimated.merge(exact, on=list(PAIR_COLUMNS), suffixes=("", "_true"))
    assert len(joined) == len(estimated) and joined.support.min() > 10
    assert (joined.support_true > 20).sum() >= 0.95 * (exact.support > 20).sum()
    errors = (joined.score - joined.score_true).abs(), (
        joined.support / joined.support_true - 1
    ).abs()
    assert ((errors[0] <= 0.05) & (errors[1] <= 0.25)).mean() >= 0.95


def make_cells_df(spark, ownership):
    users, games = np.nonzero(ownership)
    rating = np.random.default_rng(1).uniform(2, 5, len(users))
    columns = {"game": games.astype(str), "n": 1, "total": rating, "squares": rating**2}
    return materialize(
        spark.createDataFrame(pd.DataFrame({"user_id": users} | columns))
    )


def test_sample_similarity_is_within_tolerance(spark, large_sample):
    estimated = approx_game_similarity(spark, large_sample).toPandas()
    assert_within_tolerance(estimated, run_sql_to_pandas(large_sample, GAME_SIMILARITY))


def test_sampling_reduces_pair_count_for_heavy_users(spark, monkeypatch):
    # Each of 100 game series has 120 owners, and three heavy users own all 2,400 games.
    ownership = np.arange(12_000)[:, None] % 100 == np.arange(2400) % 100
    ownership[:3] = True
    pair_counts = []
    original_pairs = sampled_similarity.co_rated_pairs

    def pairs_spy(tiles):
        pair_counts.append(original_pairs(tiles).count())
        return original_pairs(tiles)

    monkeypatch.setattr(sampled_similarity, "co_rated_pairs", pairs_spy)
    cells = make_cells_df(spark, ownership)
    games_per_user = ownership.sum(axis=1)
    exact = item_similarity(cells, 10).toPandas()
    assert_within_tolerance(estimated_similarity(cells, 10).toPandas(), exact)
    pairs_per_user = games_per_user * (games_per_user - 1) // 2
    assert sum(pair_counts) - pairs_per_user[3:].sum() < 0.3 * pairs_per_user[:3].sum()


def test_users_providing_all_support_are_not_downsampled(spark):
    cells = make_cells_df(spark, np.ones((25, 300), bool))
    assert (
        estimated_similarity(cells, 10).where("support = 25").count() == 300 * 299 // 2
    )


def test_shortlist_search_has_high_recall(spark, large_sample):
    users = (
        run_sql_to_pandas(large_sample, f"WITH {FACTORS} FROM users")
        .set_index("user_id")
        .u
    )
    games = (
        run_sql_to_pandas(large_sample, f"WITH {FACTORS} FROM games")
        .set_index("game")
        .g
    )
    top_k = approx_top_games_stored_factors(spark, large_sample).toPandas()
    assert 0.95 < check_and_measure_recall(top_k, users, games, 15) < 1


def test_shortlist_search_falls_back_to_exact_when_recall_is_low(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(4000, 40))
    queries = to_vector_series(
        np.vstack([random_vectors, np.ones((2000, 40)), np.zeros((50, 40))]), "query"
    )
    items = to_vector_series(rng.normal(size=(3000, 40)), "item")
    tables = (
        materialize(spark.createDataFrame(vectors.reset_index()))
        for vectors in (queries, items)
    )
    assert (
        check_and_measure_recall(
            approx_top_k_by_shortlist(*tables, 15).toPandas(), queries, items, 15
        )
        > 0.95
    )


def test_top_games_have_high_recall_with_few_users(spark, awkward):
    users = (
        run_sql_to_pandas(awkward, f"WITH {FACTORS} FROM users").set_index("user_id").u
    )
    games = run_sql_to_pandas(awkward, f"WITH {FACTORS} FROM games").set_index("game").g
    top_k = approx_top_games_stored_factors(spark, awkward).toPandas()
    assert check_and_measure_recall(top_k, users, games, 15) > 0.95


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_similar_movies_have_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    dedup_sql = "SELECT title, arg_min(vector, description) AS vector FROM embedded GROUP BY title"
    vectors = (
        run_sql_to_pandas(data_dir, f"WITH {MOVIE_VECTORS} {dedup_sql}")
        .set_index("title")
        .vector
    )
    norms = vectors.map(np.linalg.norm)
    unit_vectors = vectors[norms > 0] / norms[norms > 0]
    top_k = approx_similar_movies(spark, data_dir).toPandas()
    assert (
        check_and_measure_recall(
            top_k,
            unit_vectors,
            unit_vectors.rename_axis("neighbor"),
            30,
            skip_self=True,
        )
        > 0.98
    )


def test_cell_sizes_are_bounded_in_multi_layer_tree(spark, monkeypatch):
    monkeypatch.setattr(cell_operators, "_LEVELS_PER_LAYER", 2)
    points = to_vector_series(np.random.default_rng(0).normal(size=(6400, 5)), "title")
    df = materialize(spark.createDataFrame(points.reset_index()))
    sizes = (
        cell_operators.Cells.fit(df, 6400, 200).place(df).toPandas().cell.value_counts()
    )
    assert len(sizes) == 32 and sizes.sum() == 6400 and sizes.max() < 400


@pytest.mark.parametrize("levels_per_layer", [12, 1])
def test_exact_search_has_full_recall_with_duplicate_vectors(
    spark, monkeypatch, levels_per_layer
):
    monkeypatch.setattr(cell_operators, "_LEVELS_PER_LAYER", levels_per_layer)
    rng = np.random.default_rng(0)
    near_duplicates = 1 + 1e-4 * rng.normal(size=(1000, 5))
    matrix = np.vstack(
        [rng.normal(size=(3000, 5)), near_duplicates, np.ones((2000, 5))]
    )
    unit_vectors = to_vector_series(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), "title"
    )
    top_k = nearest_neighbors(
        spark.createDataFrame(unit_vectors.reset_index()), "title", 10
    ).toPandas()
    assert (
        check_and_measure_recall(
            top_k,
            unit_vectors,
            unit_vectors.rename_axis("neighbor"),
            10,
            skip_self=True,
        )
        == 1
    )


def test_empty_catalog_has_no_neighbors(spark, empty):
    assert approx_similar_movies(spark, empty).isEmpty()
