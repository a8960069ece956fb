"""Test that explanations shuffle few game pairs and do not depend on the broadcast limit."""

import pytest

from nextpick.operators.item_based import _select_hot_games, explain_recommendations
from nextpick.operators.similarity import item_neighbors
from nextpick.runtime import BROADCAST_BYTES, materialize, session_settings
from tests.support import make_df, collect_sorted_rows
from tests.test_lean_plans import NO_BROADCAST, get_shuffle_write_bytes


@pytest.mark.parametrize("limit", [BROADCAST_BYTES.default, 300_000])
def test_avoids_shuffling_recommended_and_liked_game_pairs(spark, limit):
    recs = spark.range(3000).selectExpr(
        "id div 10 AS user_id", "md5(string(id % 10)) AS game"
    )
    liked = spark.range(30_000).selectExpr(
        "id div 100 AS user_id", "string(id % 100) AS game"
    )
    # The lower limit fits the neighbor lists of the recommended games, but not the other 30.
    neighbors = spark.range(4000).selectExpr(
        "md5(string(id div 100)) game",
        "string(id % 100) neighbor",
        "0.8D score",
        "11L support",
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, NO_BROADCAST | {BROADCAST_BYTES.setting: limit}):
        explanations = materialize(explain_recommendations(recs, liked, neighbors))
    assert get_shuffle_write_bytes(spark) - bytes_before < 2 * 3000 * 100
    assert explanations.filter("because_of = '0' AND n_reasons = 100").count() == 3000


@pytest.mark.parametrize(
    "room, expected", [(9, ""), (10, "3"), (29, "23"), (99, "123")]
)
def test_broadcasts_only_complete_neighbor_lists_within_limit(spark, room, expected):
    recs = spark.range(1, 16).selectExpr(
        "id AS user_id", "string(floor(sqrt(id))) AS game"
    )
    neighbors = spark.range(40).selectExpr("string(id % 4) AS game")
    assert collect_sorted_rows(_select_hot_games(recs, neighbors, room)) == [
        (game,) for game in expected
    ]


@pytest.mark.parametrize("limit", [BROADCAST_BYTES.default, 600, 0])
def test_handles_ties_nulls_and_duplicates_under_any_broadcast_limit(spark, limit):
    user_game_schema = "user_id long, game string"
    null_rows = [(1, None), (None, "A"), (None, "X")]
    recs = make_df(
        spark,
        user_game_schema,
        [(1, "X"), (1, ""), (2, "X"), (2, "X"), (3, "X"), (1, "Z"), *null_rows],
    )
    liked = make_df(
        spark,
        user_game_schema,
        [(1, "A"), (1, "B"), (1, "B"), (2, "B"), (4, "A"), *null_rows],
    )
    pairs = [("A", "X", 0.9, 11), ("B", "X", 0.9 + 1e-9, 12), ("", "A", 0.8, 13)]
    pairs += [(None, "X", 1.0, 14), (None, "A", 1.0, 15)]
    pair_schema = "game_a string, game_b string, score double, support long"
    neighbors = item_neighbors(make_df(spark, pair_schema, pairs))
    with session_settings(spark, {BROADCAST_BYTES.setting: limit}):
        explanations = collect_sorted_rows(
            explain_recommendations(recs, liked, neighbors)
        )
        assert (
            collect_sorted_rows(
                explain_recommendations(recs.limit(0), liked, neighbors)
            )
            == []
        )
        assert (
            collect_sorted_rows(
                explain_recommendations(recs, liked, neighbors.limit(0))
            )
            == []
        )
    assert explanations == [
        (1, "", 0.8, "A", 13, 1),
        (1, "X", 0.9, "A", 11, 3),
        (2, "X", 0.9, "B", 12, 2),
    ]
