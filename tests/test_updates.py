"""Tests that incremental, late-arriving, and replayed feeds match a full rebuild."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextpick.cli import JOBS
from nextpick.plans.common_sql import RECOMMENDATIONS_FROM_LOG
from nextpick.plans.updates import extend_game_dictionary, refresh_game_similarity
from nextpick.plans.updates_sql import MERGE_FEED_INTO_LOG
from nextpick.sources.store import Store
from nextpick.sources.tables import Locations
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_job_sql,
    write_tables,
)


@pytest.fixture
def halves(awkward, tmp_path):
    """Return two edge-case sources: one with the newer half of the feed, one with the older."""
    feed = pq.read_table(awkward / "play_feed.parquet").sort_by(
        [("reported_at", "descending")]
    )
    write_tables(tmp_path, newer=feed[: len(feed) // 2], older=feed[len(feed) // 2 :])
    return [
        Locations(awkward, {"play_feed": f"{tmp_path}/{half}.parquet"})
        for half in ("newer", "older")
    ]


@pytest.mark.parametrize("name", ["merge_feed_into_log", "refresh_game_similarity"])
def test_late_and_replayed_feeds_match_full_rebuild(
    spark, awkward, halves, tmp_path, name
):
    output_dir = tmp_path / "output"
    for source in [*halves, awkward]:
        result_df = JOBS[name](spark, source, output_dir).drop("outcome")
    assert_same_rows(
        result_df, run_sql(awkward, get_job_sql(name)).select(result_df.columns)
    )
    assert Store(spark, output_dir).latest().number == 2


def test_refreshed_recommendations_match_full_rebuild_after_replay(
    spark, awkward, halves, tmp_path
):
    output_dir = tmp_path / "output"
    for source in [*halves, awkward]:
        JOBS["refresh_game_recommendations"](spark, source, output_dir)
    sql = f"WITH merged AS ({MERGE_FEED_INTO_LOG}), log AS (FROM merged), {RECOMMENDATIONS_FROM_LOG}"
    current_df = spark.read.parquet(f"{output_dir}/current/recommendations")
    assert_same_rows(current_df, run_sql(awkward, f"{sql} FROM recommended"))
    assert Store(spark, output_dir).latest().number == 2


def test_dictionary_ids_remain_stable_and_contiguous(spark, awkward, halves, tmp_path):
    first, second, third = (
        collect_sorted_rows(extend_game_dictionary(spark, source, tmp_path / "output"))
        for source in [*halves, awkward]
    )
    assert set(first) <= set(second) and second == third
    assert sorted(game_id for _, game_id, _ in third) == list(range(len(third)))


def test_refresh_recovers_from_precision_loss_caused_by_extreme_rating(spark, tmp_path):
    plays = [(user, "A", str(1 + user)) for user in range(12)]
    plays += [(user, "B", str(1 + 2 * user)) for user in range(12)]
    # This user's near-zero mean hours give game A a rating of about -1e11.
    plays += [(99, "A", "-1"), (99, "B", "1.0000000001")]
    users, games, hours = zip(*plays)
    log = {"user_id": users, "game": games, "behavior": ["play"] * 26, "hours": hours}
    feed = {
        "event_id": [1],
        "user_id": [99],
        "game": ["A"],
        "behavior": ["play"],
        "hours": ["2"],
    }
    feed["reported_at"] = pa.nulls(1, pa.timestamp("us", "UTC"))
    write_tables(tmp_path, play_log=log, play_feed=feed)
    expected = run_sql(tmp_path, get_job_sql("refresh_game_similarity"))
    assert expected.num_rows == 1
    assert_same_rows(refresh_game_similarity(spark, tmp_path), expected)
