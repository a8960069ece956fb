"""Streaming jobs that incrementally maintain tables derived from the play log and play feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.operators.feed import latest_events
from nextpick.operators.filters import (
    PLAY,
    USER_AND_GAME,
    filter_behavior,
    filter_not_null,
    user_history,
)
from nextpick.operators.lists import flatten_recommendations, nest_recommendations
from nextpick.operators.ranking import top_k
from nextpick.operators.ratings import liked_items, hours_to_rating
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize
from nextpick.settings import StreamSettings
from nextpick.sources.files import LOG_LAYOUT, filter_inbox_lines, parse_lines
from nextpick.sources.store import Output, Release, Store, hash_partition_expr
from nextpick.sources.tables import Source, stream_table, cast_interactions
from nextpick.streaming.runner import deduplicate_stream, run_stream

_SECONDS_PER_DAY = 24 * 60 * 60


def stream_ingest_play_log(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append valid log lines to a typed table and malformed lines to a quarantine table.

    Return the accepted and rejected line counts per file.
    """

    def route_lines(batch_df: DataFrame, release: Release) -> None:
        lineage_cols = ("file_name", "line_no")
        valid_df = batch_df.filter("NOT malformed")
        release.append(
            "play_log",
            valid_df.select("user_id", "game", "behavior", "hours", *lineage_cols),
        )
        release.append(
            "quarantine",
            batch_df.filter("malformed").select(*lineage_cols, "line_text"),
        )

    store = Store(spark, output)
    inbox = stream_table(spark, source, "inbox_lines", pace.files_per_batch)
    run_stream(
        parse_lines(filter_inbox_lines(inbox, LOG_LAYOUT), LOG_LAYOUT),
        store,
        route_lines,
        pace,
    )
    lines = store.read("play_log").unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        F.count_if(F.col("line_text").isNull()).alias("n_accepted"),
        F.count("line_text").alias("n_rejected"),
    )


def stream_game_popularity(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the play count and total hours per game as log rows arrive."""
    log = cast_interactions(
        stream_table(spark, source, "play_log", pace.files_per_batch)
    )
    totals = (
        filter_not_null(filter_behavior(log), "game")
        .groupBy("game")
        .agg(F.count("*").alias("n_plays"), F.sum("hours").alias("total_hours"))
    )

    def upsert_totals(batch_df: DataFrame, release: Release) -> None:
        release.upsert("popularity", batch_df, ["game"])

    store = Store(spark, output)
    run_stream(totals, store, upsert_totals, pace)
    return store.read("popularity")


def stream_upsert_latest_hours(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert the latest hours per user and game. Late events never overwrite newer ones."""
    feed = cast_interactions(
        stream_table(spark, source, "play_feed", pace.files_per_batch)
    )
    plays = filter_not_null(filter_behavior(feed), *USER_AND_GAME, "hours")

    def upsert_hours(batch_df: DataFrame, release: Release) -> None:
        release.upsert("latest_hours", batch_df, USER_AND_GAME)

    store = Store(spark, output)
    run_stream(latest_events(plays, USER_AND_GAME, "hours"), store, upsert_hours, pace)
    return store.read("latest_hours")


def stream_liked_games(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain each user's liked games. New rows change their mean hours and may retract likes."""
    log = cast_interactions(
        stream_table(spark, source, "play_log", pace.files_per_batch)
    )
    play_hours = F.when(F.col("behavior") == PLAY, F.col("hours"))
    totals = (
        filter_not_null(log, *USER_AND_GAME, "hours")
        .groupBy(*USER_AND_GAME)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("hours").alias("hours"),
            F.min(play_hours).alias("least_played"),
            F.max(play_hours).alias("most_played"),
        )
    )

    def update_likes(batch_df: DataFrame, release: Release) -> None:
        users = batch_df.select("user_id").distinct()
        partition_expr = hash_partition_expr("user_id", pace.table_parts)
        release.upsert("hour_totals", batch_df, USER_AND_GAME, part_by=partition_expr)
        likes = materialize(
            _liked_games_from_totals(
                user_history(release.read("hour_totals", users), users)
            )
        )
        previous_likes = user_history(
            release.read_or_empty("likes", like=likes, near=users), users
        )
        retracted_likes = previous_likes.join(likes, USER_AND_GAME, "left_anti")
        release.upsert("likes", likes, USER_AND_GAME, retracted_likes, partition_expr)

    store = Store(spark, output)
    run_stream(totals, store, update_likes, pace)
    return store.read("likes")


def _liked_games_from_totals(totals: DataFrame) -> DataFrame:
    means = totals.groupBy("user_id").agg(
        (F.sum("hours") / F.sum("n_rows")).alias("mean")
    )
    # If the mean is negative, the play with the fewest hours has the highest rating.
    rating_bounds = (
        hours_to_rating(F.col(name), F.col("mean"))
        for name in ("least_played", "most_played")
    )
    ratings = skew_join(totals, means, "user_id").withColumn(
        "rating", F.greatest(*rating_bounds)
    )
    return liked_items(ratings)


def stream_daily_top_games(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    pace: StreamSettings = StreamSettings(),
    length: int = 10,
) -> DataFrame:
    """Maintain the most played games per UTC day. Late events update their event date's ranking."""
    feed = stream_table(spark, source, "play_feed", pace.files_per_batch)
    utc_day = F.floor(F.unix_seconds(F.col("reported_at")) / _SECONDS_PER_DAY).cast(
        "int"
    )
    events = filter_not_null(filter_behavior(feed), "game", "reported_at").select(
        "event_id", F.date_from_unix_date(utc_day).alias("play_date"), "game"
    )

    def update_daily_rankings(batch_df: DataFrame, release: Release) -> None:
        key_cols = ["play_date", "game"]
        batch_counts = materialize(
            batch_df.groupBy(*key_cols).agg(F.count("*").alias("n_events"))
        )
        previous_counts = release.read_or_empty(
            "daily_counts", like=batch_counts, near=batch_counts
        )
        daily_counts = (
            batch_counts.unionByName(previous_counts)
            .groupBy(*key_cols)
            .agg(F.sum("n_events").alias("n_events"))
        )
        updated_counts = daily_counts.join(batch_counts, key_cols, "left_semi")
        release.upsert(
            "daily_counts", updated_counts, key_cols, part_by="unix_date(play_date)"
        )
        top_games = top_k(
            daily_counts, ["play_date"], [F.desc("n_events"), "game"], length
        )
        release.upsert(
            "daily_top_games",
            nest_recommendations(top_games, "play_date"),
            ["play_date"],
        )

    store = Store(spark, output)
    run_stream(deduplicate_stream(events), store, update_daily_rankings, pace)
    return flatten_recommendations(store.read("daily_top_games"))
