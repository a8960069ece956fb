"""Input preparation shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.functions.text import concat_text
from nextpick.operators import catalog, text
from nextpick.operators.filters import filter_complete_plays
from nextpick.operators.ratings import (
    derive_non_null_ratings,
    aggregate_user_item_ratings,
)
from nextpick.operators.similarity import item_neighbors, find_neighbor_pairs
from nextpick.runtime import materialize
from nextpick.settings import Thresholds, WordVectorSettings
from nextpick.sources.tables import (
    Source,
    read_catalog,
    read_interactions,
    read_stop_words,
    read_table,
)

DIMENSIONS = WordVectorSettings.dimensions


def read_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the log into user-item ratings, materialized because pairing rereads them."""
    ratings = derive_non_null_ratings(read_interactions(spark, source), mean_over="all")
    return materialize(aggregate_user_item_ratings(ratings))


def materialize_neighbors(
    ratings: DataFrame, thresholds: Thresholds, involving: DataFrame | None = None
) -> DataFrame:
    """Materialize the item pairs that meet the thresholds and return them in both directions."""
    return item_neighbors(
        materialize(find_neighbor_pairs(ratings, thresholds, involving))
    )


def read_played(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``n_plays`` per user and game, including users whose hours yield no ratings."""
    plays = filter_complete_plays(read_interactions(spark, source))
    return materialize(
        plays.groupBy("user_id", "game").agg(F.count("*").alias("n_plays"))
    )


def embed_with_stored_vectors(
    source: Source, df: DataFrame, dimensions: int
) -> DataFrame:
    """Replace ``description`` with its embedding. The other columns must uniquely identify it."""
    spark = df.sparkSession
    tokenized = text.with_tokens(df, read_stop_words(spark, source)).drop("description")
    return text.embed_items(
        tokenized, read_table(spark, source, "word_vectors"), dimensions
    )


def read_movie_vectors(
    spark: SparkSession, source: Source, dimensions: int
) -> DataFrame:
    """Return each movie's ``movie_id``, ``row_index``, ``title``, token counts and ``vector``."""
    complete_rows = catalog.drop_incomplete(read_catalog(spark, source))
    movies = catalog.with_movie_id(complete_rows, "row_index", "title", "description")
    return embed_with_stored_vectors(source, movies, dimensions)


def read_tokenized_movies(
    spark: SparkSession, source: Source, text_columns: Sequence[str] = ("description",)
) -> DataFrame:
    """Return ``movie_id``, ``row_index``, ``title``, combined ``text`` and ``tokens`` per movie."""
    text_expr = concat_text(text_columns).alias("text")
    movies = catalog.clean_movies(
        read_catalog(spark, source), "row_index", "title", text_expr
    )
    return text.with_tokens(movies, read_stop_words(spark, source), "text")
