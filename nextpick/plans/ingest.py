"""Jobs that ingest raw files, prepare tables for modeling, and report on data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nextpick.operators import quality
from nextpick.operators.catalog import drop_incomplete
from nextpick.operators.dictionary import index_items, item_dictionary
from nextpick.operators.filters import filter_behavior
from nextpick.sources.files import (
    CATALOG_LAYOUT,
    LOG_LAYOUT,
    RATINGS_LAYOUT,
    Layout,
    filter_inbox_lines,
    parse_lines,
    read_lines,
)
from nextpick.sources.store import Output, Store, publish_table
from nextpick.sources.tables import (
    Source,
    read_catalog,
    read_interactions,
    read_ratings,
    read_table,
)


def _read_parsed_lines(
    spark: SparkSession, source: Source, layout: Layout, files: str | None
) -> DataFrame:
    """Parse lines from the inbox (tagged with ``line_id``) or a directory (with ``file_name``)."""
    if files is None:
        lineage_column = "line_id"
        lines = filter_inbox_lines(read_table(spark, source, "inbox_lines"), layout)
    else:
        lineage_column = "file_name"
        lines = read_lines(spark.read, files, layout)
    return parse_lines(lines, layout).select(
        lineage_column, *layout.fields, "malformed"
    )


def ingest_play_log_files(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load play-log lines from the inbox, or from ``files``, flagging malformed ones."""
    parsed = _read_parsed_lines(spark, source, LOG_LAYOUT, files).drop("zeros")
    return publish_table(parsed, output, "play_log")


def ingest_catalog_files(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load tab-separated catalog lines into 22 string columns, by position rather than header."""
    return publish_table(
        _read_parsed_lines(spark, source, CATALOG_LAYOUT, files),
        output,
        "movie_catalog",
    )


def ingest_rating_files(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load (title, rating) lines from the inbox, or from ``files``, flagging malformed ones."""
    return publish_table(
        _read_parsed_lines(spark, source, RATINGS_LAYOUT, files),
        output,
        "personal_ratings",
    )


def game_dictionary(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Assign each game a zero-based id, ordered by descending frequency in the log."""
    return publish_table(
        item_dictionary(read_interactions(spark, source)), output, "dictionary"
    )


def prepare_play_table(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the typed play rows with game ids, and the dictionary that maps ids to names."""
    log = read_interactions(spark, source)
    with Store(spark, output).publish() as release:
        plays = index_items(
            filter_behavior(log), release.write("dictionary", item_dictionary(log))
        )
        return release.write(
            "plays", plays.select("user_id", "game_id", "game", "hours")
        )


def clean_movie_catalog(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Publish deduplicated catalog rows with no nulls in ``required`` columns (default: all)."""
    cleaned = drop_incomplete(read_catalog(spark, source), required).distinct()
    return publish_table(cleaned, output, "movie_catalog")


def play_log_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the log rows that the game jobs would skip or double-count, by problem type."""
    return quality.count_log_problems(read_table(spark, source, "play_log"))


def catalog_missing_field_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct catalog rows where each column is null, and where it is the only null."""
    return quality.count_missing_fields(read_catalog(spark, source))


def rating_title_match_report(spark: SparkSession, source: Source) -> DataFrame:
    """Classify rated titles as unknown, incomplete (dropped by cleaning), matched or ambiguous."""
    return quality.count_title_matches(
        read_ratings(spark, source), read_catalog(spark, source)
    )
