"""Test that wide or exploded rows are not shuffled and intermediate models are cleaned up."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextpick.operators import factors
from nextpick.operators.item_based import predict_from_neighbors
from nextpick.operators.ratings import mark_held_out
from nextpick.operators.similarity import item_similarity
from nextpick.operators.similarity_updates import update_pair_sums
from nextpick.plans import comparisons, factor_training, play_stats
from nextpick.runtime import (
    GROUP_ROWS,
    materialize,
    session_settings,
)
from nextpick.settings import AlsSettings
from tests.support import assert_same_rows, collect_sorted_rows

FAST_ALS_SETTINGS = AlsSettings(rank=4, iterations=1)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def make_id_product_model(spark, rank):
    """Build a factor model whose score for user u and game g is ``rank * u * g``."""
    factors_expr = f"array_repeat(float(id), {rank}) AS factors"
    users = spark.range(1, 30).selectExpr("id AS user_id", factors_expr)
    games = spark.range(1, 7).selectExpr("string(id) AS game", factors_expr)
    return factors.FactorModel(materialize(users), materialize(games), rank)


def leftover_scratch_tables(job, spark, source, checkpoint_dir: Path, **job_kwargs):
    """Run a job and return the scratch tables it leaves on disk."""
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": checkpoint_dir}):
            assert job(spark, source, als=FAST_ALS_SETTINGS, **job_kwargs).count()
    tables = [
        spark.read.parquet(str(path))
        for path in checkpoint_dir.glob("nextpick-scratch-*/*")
    ]
    assert tables
    return tables


def leftover_scratch_columns(job, spark, source, checkpoint_dir: Path, **job_kwargs):
    """Run a job and return the column names of the scratch tables it leaves on disk."""
    tables = leftover_scratch_tables(job, spark, source, checkpoint_dir, **job_kwargs)
    return {name for table in tables for name in table.columns}


def test_predict_avoids_shuffling_high_rank_factors_per_row(spark, capsys):
    pairs = spark.range(16).selectExpr("id div 4 AS user_id", "string(id % 4) AS game")
    with session_settings(spark, NO_BROADCAST):
        predictions = factors.predict(make_id_product_model(spark, 20), pairs)
        assert "hashpartitioning(game" not in get_query_plan(predictions, capsys)
        expected = [(u, str(g), 20 * u * g or None) for u in range(4) for g in range(4)]
        assert collect_sorted_rows(predictions) == expected


def test_recommendation_job_leaves_no_scratch_copy_of_user_factors(spark, tmp_path):
    play_log = spark.range(900).selectExpr(
        "id div 3 AS user_id",
        "string(id % 31) AS game",
        "'play' AS behavior",
        "'2' AS hours",
    )
    play_log.withColumn("zeros", F.lit("0")).write.parquet(
        str(tmp_path / "play_log.parquet")
    )
    tables = leftover_scratch_tables(
        factor_training.recommend_games_als, spark, tmp_path, tmp_path
    )
    assert not any({"user_id", "factors"} <= set(table.columns) for table in tables)


def test_split_shuffles_only_duplicate_ratings(spark):
    ratings = spark.range(41_000).selectExpr(
        "id % 40000 div 4 AS user_id",
        "sha2(string(id % 40000), 256) AS game",
        "1D * id AS hours",
    )

    def split_and_measure_shuffle(row_limit):
        with session_settings(spark, {GROUP_ROWS.setting: row_limit}):
            bytes_before = get_shuffle_write_bytes(spark)
            return (
                materialize(mark_held_out(ratings)),
                get_shuffle_write_bytes(spark) - bytes_before,
            )

    (expected, baseline_bytes), (actual, actual_bytes) = split_and_measure_shuffle(
        100_000
    ), split_and_measure_shuffle(10_000)
    assert actual_bytes < baseline_bytes / 2
    assert_same_rows(actual, expected)


def test_holdout_rmse_cleans_up_intermediate_models(spark, awkward, tmp_path):
    job = factor_training.als_holdout_rmse
    assert "factors" not in leftover_scratch_columns(job, spark, awkward, tmp_path)


def test_comparison_cleans_up_intermediate_models(spark, awkward, tmp_path):
    job = comparisons.compare_game_recommenders
    assert "factors" not in leftover_scratch_columns(job, spark, awkward, tmp_path)


def test_top_unplayed_does_not_shuffle_after_top_k_search(spark, capsys):
    played = spark.range(60).selectExpr(
        "id div 2 AS user_id", "string(6 - id % 2 * 2) AS game"
    )
    recs = factors.top_unplayed(make_id_product_model(spark, 2), played, 2)
    assert "Exchange" not in get_query_plan(recs, capsys).split("MapInArrow")[0]
    top_games = [(1, 5), (2, 3)]
    assert collect_sorted_rows(recs) == [
        (u, n, str(g), 2 * u * g) for u in range(1, 30) for n, g in top_games
    ]


def test_tuning_cleans_up_intermediate_models(spark, awkward, tmp_path):
    job = factor_training.tune_explicit_als
    grid = {"ranks": [2], "regularizations": [0.1]}
    assert "factors" not in leftover_scratch_columns(
        job, spark, awkward, tmp_path, **grid
    )


def test_pairs_of_candidate_and_rated_games_are_not_shuffled(spark):
    user_games = spark.range(60_000).selectExpr(
        "id div 300 AS user_id", "id % 300 AS number"
    )
    user_games = user_games.withColumn("game", F.md5(F.col("number").cast("string")))
    candidates = materialize(user_games.filter("number < 150").drop("number"))
    rating_stats = materialize(
        user_games.filter("number >= 150").selectExpr("*", "2L n", "1D * number total")
    )
    neighbors = spark.range(300).selectExpr(
        "md5(string(id)) AS game", "md5(string(299 - id)) AS neighbor", "0.5D AS score"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, NO_BROADCAST):
        ranked = predict_from_neighbors(candidates, rating_stats, neighbors)
        assert (
            ranked.filter("n_ratings = 2 AND prediction = (300 - rank) / 2").count()
            == 30_000
        )
    assert get_shuffle_write_bytes(spark) - bytes_before < 2 * 200 * 150 * 150


def test_spot_check_does_not_score_training_rows(spark, awkward, monkeypatch):
    original_predict = factors.predict
    held_out_flags = set()

    def predict_spy(model, rows):
        held_out_flags.update(collect_sorted_rows(rows.select("held_out")))
        return original_predict(model, rows)

    monkeypatch.setattr(factors, "predict", predict_spy)
    assert factor_training.best_held_out_with_favorites(
        spark, awkward, als=FAST_ALS_SETTINGS
    ).count()
    assert held_out_flags == {(True,)}


def test_updated_pairs_are_shuffled_by_name_only_to_merge_with_stored_pairs(spark):
    def make_rating_stats(rating_expr):
        game_expr = "concat(sha2(string(id), 512), sha2(string(-id - 1), 512)) AS game"
        stat_exprs = (
            "1L AS n",
            f"{rating_expr} AS total",
            f"pow({rating_expr}, 2) AS squares",
        )
        return materialize(
            spark.range(200).selectExpr("1L AS user_id", game_expr, *stat_exprs)
        )

    old_stats = make_rating_stats("id % 5 + 1D")
    new_stats = make_rating_stats("id % 3 + 1D")
    stored = materialize(item_similarity(old_stats))
    with session_settings(spark, NO_BROADCAST):
        bytes_before = get_shuffle_write_bytes(spark)
        materialize(stored.repartition("game_a", "game_b"))
        baseline_bytes = get_shuffle_write_bytes(spark) - bytes_before
        updated = update_pair_sums(stored, old_stats, new_stats, new_stats)
    assert (
        get_shuffle_write_bytes(spark) - bytes_before - baseline_bytes
        < 3.5 * baseline_bytes
    )
    assert_same_rows(updated, item_similarity(new_stats).select(updated.columns))


def test_liked_games_filters_before_aggregating(spark, awkward, capsys):
    plan = get_query_plan(play_stats.liked_games(spark, awkward), capsys)
    assert "rint(" in plan.split("partial_max")[1]
