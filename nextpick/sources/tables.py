"""Input table locations, with batch and streaming readers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from os import PathLike

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick import filesystem
from nextpick.functions.numbers import finite_number, whole_number
from nextpick.sources.files import (
    CATALOG_LAYOUT,
    LOG_LAYOUT,
    RATINGS_LAYOUT,
    read_files,
)
from nextpick.sources.store import Store

TEXT_LAYOUTS = {
    "play_log": LOG_LAYOUT,
    "movie_catalog": CATALOG_LAYOUT,
    "personal_ratings": RATINGS_LAYOUT,
}
# Explicit schemas let a stream start before its first file arrives.
_STREAM_SCHEMAS = {
    "play_log": "user_id bigint, game string, behavior string, hours string",
    "play_feed": (
        "event_id bigint, user_id bigint, game string, behavior string, hours string, "
        "reported_at timestamp"
    ),
    "inbox_lines": "file_name string, kind string, line_no bigint, line_text string",
    "movie_catalog": ", ".join(f"{name} string" for name in CATALOG_LAYOUT.fields),
}
_TARGET_TYPES = {"user_id": "bigint", "game": "string", "title": "string"}


@dataclass(frozen=True)
class Locations:
    """The location of each input table.

    Tables are read from ``<folder>/<table>.parquet`` by default. Override this per table with
    ``parquet`` (another path), ``text`` (delimited files) or ``published`` (a job's output folder).
    """

    folder: str | None = None
    parquet: Mapping[str, str] = field(default_factory=dict)
    text: Mapping[str, str] = field(default_factory=dict)
    published: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_tables := set(self.text) - set(TEXT_LAYOUTS):
            raise ValueError(f"no text layout for {', '.join(sorted(unknown_tables))}")

    def path_of(self, table: str) -> str:
        if table in self.parquet:
            return self.parquet[table]
        if self.folder is None:
            raise ValueError(f"no location given for the table {table}")
        return f"{self.folder}/{table}.parquet"


Source = str | PathLike | Locations


def _to_locations(source: Source) -> Locations:
    return source if isinstance(source, Locations) else Locations(str(source))


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a raw input table from its configured location."""
    locations = _to_locations(source)
    if table in locations.text:
        return read_files(spark.read, locations.text[table], TEXT_LAYOUTS[table])
    if table in locations.published:
        return Store(spark, locations.published[table]).read(table)
    return spark.read.parquet(locations.path_of(table))


def stream_table(
    spark: SparkSession, source: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    locations = _to_locations(source)
    if table in locations.published:
        raise ValueError(f"the published table {table} cannot be read as a stream")
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table in locations.text:
        return read_files(
            reader, _as_glob_pattern(locations.text[table]), TEXT_LAYOUTS[table]
        )
    return reader.schema(_STREAM_SCHEMAS[table]).parquet(
        _as_glob_pattern(locations.path_of(table))
    )


def _as_glob_pattern(path: str) -> str:
    """Return a glob matching only ``path``, since streaming sources reject single-file paths."""
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def cast_interactions(interactions: DataFrame) -> DataFrame:
    """Cast user ids and hours in log or feed rows to numeric types. Invalid values become null."""
    numeric_columns = {"hours": finite_number(F.col("hours").cast("string"))}
    if dict(interactions.dtypes)["user_id"] != "bigint":
        numeric_columns["user_id"] = whole_number(F.col("user_id").cast("string"))
    return interactions.withColumns(numeric_columns).drop("zeros")


def read_interactions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the typed play log: ``user_id``, ``game``, ``behavior`` and ``hours``."""
    return cast_interactions(read_table(spark, source, "play_log"))


def read_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the typed play feed: the log's columns plus ``event_id`` and ``reported_at``."""
    return cast_interactions(read_table(spark, source, "play_feed"))


def read_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Read the movie catalog's 22 string columns."""
    return read_table(spark, source, "movie_catalog").select(*CATALOG_LAYOUT.fields)


def read_ratings(
    spark: SparkSession, source: Source, table: str = "personal_ratings"
) -> DataFrame:
    """Read movie ratings by ``title``, casting ``rating`` to double."""
    ratings = read_table(spark, source, table)
    viewer_columns = ["viewer_id"] if table == "viewer_ratings" else []
    return ratings.select(*viewer_columns, "title", F.col("rating").cast("double"))


def read_stop_words(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's stop words, falling back to Spark's English list if the table is absent."""
    locations = _to_locations(source)
    if "stop_words" in {*locations.parquet, *locations.published} or (
        locations.folder is not None
        and filesystem.exists(spark, locations.path_of("stop_words"))
    ):
        return read_table(spark, source, "stop_words")
    return _single_column_df(
        spark, "word", "string", StopWordsRemover.loadDefaultStopWords("english")
    )


def read_targets(
    spark: SparkSession, source: Source, column: str, values: Sequence | None = None
) -> DataFrame:
    """Return the distinct, non-null target users, games or titles.

    Uses ``values`` if provided, and otherwise the ``lookup_targets`` table.
    """
    if values is None:
        targets = read_table(spark, source, "lookup_targets").select(column)
    else:
        targets = _single_column_df(spark, column, _TARGET_TYPES[column], values)
    return targets.filter(F.col(column).isNotNull()).distinct()


def _single_column_df(
    spark: SparkSession, name: str, data_type: str, values: Sequence
) -> DataFrame:
    return spark.tvf.explode(F.lit(list(values)).cast(f"array<{data_type}>")).toDF(name)
