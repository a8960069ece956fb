"""Tests that updates limit scans of stored tables and preserve edge-case rows."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from nextpick.cli import JOBS
from nextpick.operators.item_based import recommend_item_based
from nextpick.runtime import BROADCAST_BYTES, GROUP_ROWS, materialize, session_settings
from nextpick.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    get_job_sql,
)

# Make even small change sets exceed the broadcast threshold, and avoid truncating paths in plans.
LARGE_FEED_CONFIG = {
    BROADCAST_BYTES.setting: 1000,
    "spark.sql.maxMetadataStringLength": 1000,
}


def get_file_scans(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line]


@contextmanager
def scans_behind_writes():
    scans = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, path):
        scans.extend(get_file_scans(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
        yield scans


@pytest.mark.parametrize(
    "name, most", [("refresh_game_similarity", 3), ("refresh_game_recommendations", 5)]
)
def test_refresh_limits_play_log_scans(spark, awkward, name, most):
    with session_settings(spark, LARGE_FEED_CONFIG), scans_behind_writes() as scans:
        result_df = JOBS[name](spark, awkward)
    assert 0 < sum("/play_log]" in scan for scan in scans) <= most
    assert_same_rows(result_df, run_sql(awkward, get_job_sql(name)))


def test_recommendations_scan_owned_games_once(spark):
    games = [(1, "A"), (1, "A"), (1, None), (2, "A"), (2, "B"), (3, ""), (None, "A")]
    owned_df = make_df(spark, "user_id long, game string", games).withColumn(
        "rating", F.lit(5.0)
    )
    owned_df = materialize(owned_df)
    neighbor_rows = [("A", "B", 0.9), ("A", "C", 0.8), ("B", "A", 0.9), ("C", "A", 0.8)]
    neighbors_df = make_df(
        spark, "game string, neighbor string, score double", neighbor_rows
    )
    recommendations_df = recommend_item_based(owned_df, neighbors_df, 1)
    assert len(get_file_scans(recommendations_df)) == 1
    assert collect_sorted_rows(recommendations_df) == [
        (1, 1, "B", 0.9),
        (2, 1, "C", 0.8),
    ]
    with session_settings(spark, {GROUP_ROWS.setting: 1}):
        assert_same_rows(
            recommend_item_based(owned_df, neighbors_df, 1), recommendations_df
        )


def test_table_is_scanned_once_after_large_upsert(spark, tmp_path):
    base_df = spark.range(1000).withColumn("value", F.lit("old"))
    updates_df = base_df.filter("id >= 100").withColumn("value", F.lit("new"))
    with session_settings(spark, LARGE_FEED_CONFIG), Store(
        spark, tmp_path
    ).publish() as release:
        release.restart("pairs", base_df)
        release.upsert("pairs", updates_df, ["id"], removed=base_df.filter("id < 10"))
        result_df = release.read("pairs")
        assert sum("/pairs]" in scan for scan in get_file_scans(result_df)) == 1
    assert collect_sorted_rows(result_df.groupBy("value").count()) == [
        ("new", 900),
        ("old", 90),
    ]
