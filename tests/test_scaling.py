"""Tests for data skew handling, query plan efficiency, and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from nextpick.cli import JOBS
from nextpick.kernels import components
from nextpick.operators.families import connected_families
from nextpick.operators.profiles import with_user_favorites
from nextpick.operators.ranking import with_group_row_number, top_k, with_global_index
from nextpick.operators.ratings import derive_ratings, aggregate_user_item_ratings
from nextpick.operators.similarity import build_library_tiles
from nextpick.operators.taste import build_training_examples
from nextpick.runtime import (
    GROUP_ROWS,
    TILE_GAMES,
    materialize,
    scratch_scope,
    session_settings,
    get_shared_folder,
)
from tests.support import make_df, collect_sorted_rows


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_user_mean_join_splits_skewed_partition(spark, capsys):
    log_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS user_id",
        "string(id) AS game",
        "'play' AS behavior",
        "double(id % 17) AS hours",
    )
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_config):
        total_df = aggregate_user_item_ratings(derive_ratings(log_df, "all")).agg(
            F.sum("n")
        )
        assert total_df.collect()[0][0] == 90_000
        assert "skew=true" in get_query_plan(total_df, capsys)


def test_top_k_applies_group_limit_before_shuffle(spark, capsys):
    df = spark.range(0, 1000, 1, 4).withColumn("group", F.col("id") % 2)
    plan = get_query_plan(top_k(df, ["group"], ["id"], 3), capsys)
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_large_library_is_split_into_bounded_tiles_across_partitions(spark):
    ratings_df = spark.range(2000).selectExpr(
        "1L AS user_id", "string(id) AS game", "1L AS n", "1D AS total", "1D AS squares"
    )
    with session_settings(spark, {TILE_GAMES.setting: 100}):
        tiles_df = build_library_tiles(materialize(ratings_df)).selectExpr(
            "size(xs) AS a", "size(ys) AS b"
        )
    max_tile_size, pair_count = tiles_df.selectExpr(
        "max(greatest(a, b))", "sum(a * b)"
    ).first()
    assert max_tile_size < 150
    assert pair_count == 2000**2
    assert largest_partition_fraction(tiles_df) < 0.25


def test_global_index_is_contiguous_across_partitions(spark):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        indexed_df = with_global_index(df, [F.desc("value")], "position")
    assert len(indexed_df.inputFiles()) == 8
    assert indexed_df.filter("position = 4999 - value").count() == 5000


def test_skewed_group_of_duplicates_is_numbered_across_partitions(spark):
    df = spark.range(6000).selectExpr("least(id div 10, 100) AS group", "0 AS value")
    settings = {
        GROUP_ROWS.setting: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        numbered_df = with_group_row_number(df, ["group"], ["value"], "number")
        assert largest_partition_fraction(numbered_df) < 0.6
    sizes = [10] * 100 + [5000]
    expected = [
        (group, 0, n + 1) for group, size in enumerate(sizes) for n in range(size)
    ]
    assert collect_sorted_rows(numbered_df) == expected


def test_skewed_user_with_all_tied_plays_is_dropped_before_join_fanout(spark):
    plays_df = spark.range(300_002).selectExpr(
        "id div 300000 AS user_id",
        "'A' AS game",
        "double(greatest(id, 299999)) AS hours",
    )
    assert with_user_favorites(materialize(plays_df)).count() == 2


def test_tied_favorites_fanout_is_distributed_across_partitions(spark):
    plays_df = spark.range(2400).selectExpr(
        "greatest(id div 2, 199) AS user_id", "'A' AS game", "double(id % 2) AS hours"
    )
    favorites_df = with_user_favorites(materialize(plays_df))
    assert favorites_df.count() == 400 * 200 * 200 + 2000
    assert largest_partition_fraction(favorites_df) < 0.25


def test_placeholder_title_fanout_is_distributed_across_partitions(spark):
    titles_df = spark.range(100_000).selectExpr("string(greatest(id, 2999)) AS title")
    examples_df = build_training_examples(
        titles_df, titles_df.withColumn("rating", F.lit(3.0))
    )
    assert examples_df.count() == 3000**2 + 97_000
    assert largest_partition_fraction(examples_df) < 0.25


@pytest.mark.parametrize(
    "name", ["recommend_games_item_based", "stream_game_popularity"]
)
def test_job_restores_session_config(spark, awkward, name):
    session = spark.newSession()
    for setting in session.conf.getAll:
        if setting.startswith(("spark.sql.adaptive", "spark.sql.shuffle")):
            session.conf.unset(setting)
    original_config = session.conf.getAll
    JOBS[name](session, awkward).count()
    assert session.conf.getAll == original_config


def test_connected_families_handles_long_chain_and_large_star_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_LINK_BYTES", 1)
    chain = [(f"c{n * 37 % 201:03d}", f"c{(n + 1) * 37 % 201:03d}") for n in range(200)]
    star = [(f"s{n:03d}", "s999") for n in range(100)]
    edges_df = make_df(
        spark, "game_a string, game_b string", map(sorted, [*chain, *star, ("x", "y")])
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        families_df = (
            connected_families(edges_df).groupBy("family", "family_size").count()
        )
    assert collect_sorted_rows(families_df) == [
        ("c000", 201, 201),
        ("s000", 101, 101),
        ("x", 2, 2),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    plan = get_query_plan(JOBS["top_played_games"](spark, sample), capsys)
    assert "EqualTo(behavior,play)" in plan
    assert "ReadSchema: struct<game:string,behavior:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "recommend_unplayed_games",
        "recommend_games_stored_factors",
        "score_movies_against_targets",
    ],
)
def test_scoring_jobs_avoid_cross_joins_and_row_wise_python_udfs(
    spark, awkward, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, awkward), capsys)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    outer_path = create_scratch_file()
    with scratch_scope(spark):
        inner_path = create_scratch_file()
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.exists()
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert outer_path.is_relative_to(shared_dir) and inner_path.is_relative_to(
        shared_dir
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
