"""Jobs that incrementally update stored tables from the play feed.

The first run for an ``output`` bootstraps the table from the log. Every run, including the first,
then publishes only the changes from the feed, so applying a feed is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.operators import similarity
from nextpick.operators.dictionary import item_dictionary, build_new_dictionary_entries
from nextpick.operators.feed import LOG_KEY, apply_feed, feed_changes, tracked_log
from nextpick.operators.filters import user_history
from nextpick.operators.item_based import recommend_item_based
from nextpick.operators.lists import diff_recommendations
from nextpick.operators.ratings import (
    derive_non_null_ratings,
    liked_items,
    aggregate_user_item_ratings,
)
from nextpick.operators.sieve import split_by_possible_match
from nextpick.operators.similarity import PAIR_COLUMNS
from nextpick.operators.similarity_updates import update_pair_sums
from nextpick.plans.common import materialize_neighbors
from nextpick.runtime import map_concurrently, materialize
from nextpick.settings import Thresholds
from nextpick.sources.store import Output, Release, Store, hash_partition_expr
from nextpick.sources.tables import Source, read_feed, read_interactions


def merge_feed_into_log(
    spark: SparkSession, source: Source, output: Output = None, *, table_parts: int = 16
) -> DataFrame:
    """Upsert the feed's latest hours per user, game and behavior into the stored log.

    The log is hash-partitioned by user into ``table_parts`` partitions. Change detection reads only
    the partitions that contain the feed's users.
    """
    store = Store(spark, output)
    feed = read_feed(spark, source)
    if store.latest() is None:
        with store.publish() as release:
            log = tracked_log(read_interactions(spark, source))
            release.restart(
                "play_log", log, hash_partition_expr("user_id", table_parts)
            )
    changes = materialize(
        feed_changes(store.latest().read("play_log", near=feed), feed)
    )
    if not changes.isEmpty():
        with store.publish() as release:
            release.upsert("play_log", changes, LOG_KEY)
    return store.read("play_log").select(*LOG_KEY, "hours", "outcome")


def extend_game_dictionary(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Assign ids to new games in the feed. Ids already in the stored dictionary never change."""

    def select_entries(dictionary: DataFrame, is_new: bool) -> DataFrame:
        return dictionary.select("game", "game_id", F.lit(is_new).alias("is_new"))

    store = Store(spark, output)
    if store.latest() is None:
        with store.publish() as release:
            initial_entries = item_dictionary(read_interactions(spark, source))
            release.restart("dictionary", select_entries(initial_entries, is_new=False))
    events = read_feed(spark, source).select("event_id", "game").distinct()
    new_entries = build_new_dictionary_entries(store.read("dictionary"), events)
    if not new_entries.isEmpty():
        with store.publish() as release:
            release.append("dictionary", select_entries(new_entries, is_new=True))
    return store.read("dictionary")


def _build_rating_cells(log: DataFrame) -> DataFrame:
    return aggregate_user_item_ratings(derive_non_null_ratings(log, mean_over="all"))


def refresh_game_similarity(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Update the stored similarities, recomputing pairs only for users affected by the feed.

    All pairs are stored with their sums, including those below the thresholds, since a later feed
    may make them qualify. Returns the pairs that meet the thresholds, identical to a full rebuild.
    """
    store, ratings = Store(spark, output), None
    if store.latest() is None:
        with store.publish() as release:
            log = release.restart(
                "play_log", tracked_log(read_interactions(spark, source))
            )
            ratings = materialize(_build_rating_cells(log))
            release.restart("similarity", similarity.item_similarity(ratings))

    # A rating depends only on its user's rows, so a single scan of the log is enough.
    feed = read_feed(spark, source)
    old_rows = materialize(
        split_by_possible_match(store.read("play_log"), feed, ["user_id"])[0]
    )
    changes, new_rows = apply_feed(old_rows, feed)
    if not changes.isEmpty():
        affected_users = changes.select("user_id").distinct()
        candidate_ratings = (
            _build_rating_cells(old_rows)
            if ratings is None
            else split_by_possible_match(ratings, changes, ["user_id"])[0]
        )
        with store.publish() as release:
            release.upsert("play_log", changes, LOG_KEY)
            new_log = release.read("play_log")
            affected_ratings = [
                user_history(df, affected_users)
                for df in (candidate_ratings, _build_rating_cells(new_rows))
            ]
            old_ratings, new_ratings = map_concurrently(
                spark, materialize, affected_ratings
            )
            sums = update_pair_sums(
                store.read("similarity"),
                old_ratings,
                new_ratings,
                _build_rating_cells(new_log),
            )
            rescored = sums.filter("support > 0").withColumn(
                "score", similarity.cosine_score()
            )
            release.upsert(
                "similarity", rescored, PAIR_COLUMNS, removed=sums.filter("support = 0")
            )

    similar_pairs = store.read("similarity").filter(
        similarity.meets_thresholds(thresholds)
    )
    return similar_pairs.select(*PAIR_COLUMNS, "score", "support")


def refresh_game_recommendations(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    thresholds: Thresholds = Thresholds(),
    length: int = 10,
) -> DataFrame:
    """Apply the feed to the stored log, republish item-based recommendations, and return the diff.

    New ratings change the similarities, which also affects users who are not in the feed, so all
    recommendations are recomputed. A feed with no changes leaves them and the previous diff intact.
    """

    def publish_recommendations(release: Release, log: DataFrame) -> DataFrame:
        ratings = materialize(_build_rating_cells(log))
        neighbors = materialize_neighbors(ratings, thresholds)
        recs = recommend_item_based(liked_items(ratings), neighbors, length)
        return release.write("recommendations", recs)

    store = Store(spark, output)
    if store.latest() is None:
        with store.publish() as release:
            log = release.restart(
                "play_log", tracked_log(read_interactions(spark, source))
            )
            initial_recs = publish_recommendations(release, log)
            release.write(
                "changes", diff_recommendations(initial_recs, initial_recs).limit(0)
            )
    log_changes, merged_log = apply_feed(
        store.read("play_log"), read_feed(spark, source)
    )
    if not log_changes.isEmpty():
        with store.publish() as release:
            old_recs = release.read("recommendations")
            release.upsert("play_log", log_changes, LOG_KEY)
            release.write(
                "changes",
                diff_recommendations(
                    old_recs, publish_recommendations(release, merged_log)
                ),
            )
    return store.read("changes")
