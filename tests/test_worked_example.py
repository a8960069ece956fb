"""Tests for the game operators using a play log small enough to verify by hand."""

import pytest

from nextpick.operators import factors, profiles
from nextpick.operators.dictionary import decode_items, index_items, item_dictionary
from nextpick.operators.evaluation import evaluate_recommendations, rmse
from nextpick.operators.filters import filter_complete_plays
from nextpick.operators.item_based import recommend_item_based
from nextpick.operators.lists import fuse_by_reciprocal_rank, exclude_played
from nextpick.operators.ratings import (
    derive_non_null_ratings,
    liked_items,
    aggregate_user_item_ratings,
)
from nextpick.operators.similarity import (
    meets_thresholds,
    item_neighbors,
    item_similarity,
    find_neighbor_pairs,
)
from nextpick.runtime import materialize
from nextpick.settings import Thresholds
from tests.support import make_df, collect_sorted_rows

PLAYS = {
    1: {"A": 9, "B": 3},
    2: {"A": 4, "B": 4, "C": 1},
    3: {"A": 1, "C": 6, "D": 2},
    4: {"B": 2, "C": 2, "D": 8},
}
PURCHASES = [(1, "A"), (1, "B"), (1, "C"), (5, "E")]
RECOMMENDATIONS_SCHEMA = "user_id bigint, rank int, game string"


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (user, game, "play", hours)
        for user in PLAYS
        for game, hours in PLAYS[user].items()
    ]
    rows += [(user, game, "purchase", 1) for user, game in PURCHASES]
    return make_df(
        spark, "user_id bigint, game string, behavior string, hours double", rows
    )


@pytest.fixture(scope="module")
def cells(log):
    return materialize(aggregate_user_item_ratings(derive_non_null_ratings(log, "all")))


@pytest.fixture(scope="module")
def model(spark):
    user_factors = {1: [1, 0], 2: [0.5, 0.5]}
    item_factors = {"A": [4, 0], "B": [2, 2], "C": [0, 6], "D": [1, 1]}
    return factors.FactorModel(
        make_df(spark, "user_id bigint, factors array<float>", user_factors.items()),
        make_df(spark, "game string, factors array<float>", item_factors.items()),
        rank=2,
    )


@pytest.mark.parametrize(
    ("mean_over", "expected"), [("all", [5.0, 3.0]), ("play", [4.5, 1.5])]
)
def test_user_mean_includes_purchases_only_when_mean_over_is_all(
    log, mean_over, expected
):
    ratings_df = (
        derive_non_null_ratings(log, mean_over)
        .filter("user_id = 1")
        .select("game", "rating")
    )
    assert collect_sorted_rows(ratings_df) == list(zip("AB", expected))


def test_liked_items_includes_rating_of_exactly_four(cells):
    likes = collect_sorted_rows(liked_items(cells).select("user_id", "game"))
    assert likes == [(1, "A"), (2, "A"), (2, "B"), (3, "C"), (4, "D")]


def test_item_ids_are_ordered_by_frequency_then_name_and_round_trip(log):
    dictionary_df = item_dictionary(log)
    assert collect_sorted_rows(dictionary_df.select("game_id", "game")) == list(
        enumerate("ABCDE")
    )
    decoded_df = decode_items(
        index_items(log, dictionary_df).drop("game"), dictionary_df
    )
    assert collect_sorted_rows(decoded_df.select(*log.columns)) == collect_sorted_rows(
        log
    )


def test_favorites_keep_ties(log):
    plays_df = filter_complete_plays(log)
    favorites = [
        row[:2] for row in collect_sorted_rows(profiles.favorite_items(plays_df))
    ]
    second_favorites = [
        row[:2] for row in collect_sorted_rows(profiles.second_favorite_items(plays_df))
    ]
    assert favorites == [(1, "A"), (2, "A"), (2, "B"), (3, "C"), (4, "D")]
    assert second_favorites == [(1, "B"), (2, "C"), (3, "D"), (4, "B"), (4, "C")]


def test_cosine_similarity_uses_only_common_raters(cells):
    assert collect_sorted_rows(
        item_similarity(cells).select("game_a", "game_b", "support", "score")
    ) == [
        ("A", "B", 2, 0.968277),
        ("A", "C", 2, 0.428086),
        ("A", "D", 1, 1.0),
        ("B", "C", 2, 0.811534),
        ("B", "D", 1, 1.0),
        ("C", "D", 2, 0.622524),
    ]


def test_score_and_support_thresholds_are_exclusive(spark):
    rows = [(0.9, 10), (0.9, 11), (0.7, 11), (0.7000004, 11), (0.700001, 11)]
    pairs_df = make_df(spark, "score double, support bigint", rows)
    assert collect_sorted_rows(pairs_df.filter(meets_thresholds(Thresholds()))) == [
        (0.700001, 11),
        (0.9, 11),
    ]


@pytest.mark.parametrize(
    ("score_above", "exclude", "expected"),
    [
        (0.7, "liked", "1B 2C 3B"),
        (0.7, "played", "3B"),
        (0.3, "liked", "1B 1C 2C 3B 3D 3A 4C"),
        (0.3, "played", "1C 3B"),
    ],
)
def test_recommendations(cells, score_above, exclude, expected):
    liked_df = liked_items(cells)
    neighbors_df = item_neighbors(
        find_neighbor_pairs(cells, Thresholds(score_above, support_above=1))
    )
    recommendations = collect_sorted_rows(
        recommend_item_based(liked_df if exclude == "liked" else cells, neighbors_df)
    )
    assert [f"{user}{game}" for user, _, game, _ in recommendations] == expected.split()
    assert all(score == 0.811534 for user, _, _, score in recommendations if user == 2)


def test_rmse_excludes_cold_start_users(spark, model):
    rows = [(1, "A", 5), (2, "C", 1), (9, "A", 3)]
    ratings_df = make_df(spark, "user_id bigint, game string, rating double", rows)
    predictions_df = factors.predict(model, ratings_df)
    assert [row[-1] for row in collect_sorted_rows(predictions_df)] == [4.0, 3.0, None]
    assert collect_sorted_rows(predictions_df.agg(rmse("rating"))) == [(1.581139,)]


def test_exclude_played_leaves_rank_gaps_and_top_unplayed_fills_them(log, model):
    top_n_df = factors.top_n_for_users(model, 3)
    assert "".join(row[2] for row in collect_sorted_rows(top_n_df)) == "ABD" + "CAB"
    played_df = filter_complete_plays(log)
    assert collect_sorted_rows(exclude_played(top_n_df, played_df)) == [
        (1, 3, "D", 1.0)
    ]
    unplayed_rows = collect_sorted_rows(factors.top_unplayed(model, played_df, 2))
    assert unplayed_rows == [(1, 1, "D", 1.0), (1, 2, "C", 0.0), (2, 1, "D", 1.0)]


def test_evaluation_includes_users_without_recommendations(spark):
    recommendations_df = make_df(
        spark, RECOMMENDATIONS_SCHEMA, [(1, 1, "A"), (1, 2, "B"), (2, 1, "A")]
    )
    ground_truth_df = make_df(
        spark, "user_id bigint, game string", zip([1, 1, 1, 2, 3], "ACDAB")
    )
    metrics_df = evaluate_recommendations(
        recommendations_df, ground_truth_df, 2, n_games=5
    )
    assert collect_sorted_rows(metrics_df) == [(3, 2, 0.333333, 0.444444, 0.4)]


def test_reciprocal_rank_fusion_ranks_shared_items_first(spark):
    first_df = make_df(spark, RECOMMENDATIONS_SCHEMA, [(1, 1, "B"), (1, 2, "C")])
    second_df = make_df(
        spark,
        RECOMMENDATIONS_SCHEMA,
        [(1, 1, "A"), (1, 2, "D"), (1, 3, "C"), (2, 1, "A")],
    )
    assert collect_sorted_rows(
        fuse_by_reciprocal_rank({"one": first_df, "other": second_df}, 3).drop("score")
    ) == [
        (1, 1, "C", 2, 3),
        (1, 2, "A", None, 1),
        (1, 3, "B", 1, None),
        (2, 1, "A", None, 1),
    ]
