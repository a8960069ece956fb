"""Movie catalog cleaning and categorical encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.functions.text import fingerprint, concat_text
from nextpick.functions.vectors import one_hot_vector
from nextpick.operators.dictionary import number_by_frequency
from nextpick.operators.filters import filter_not_null
from nextpick.operators.skew import skew_join

ENRICHED_TEXT_COLUMNS = ("genre", "writer_1", "description")


def drop_incomplete(
    catalog: DataFrame, required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``, which defaults to all columns."""
    return filter_not_null(catalog, *(required_cols or catalog.columns))


def with_movie_id(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and a ``movie_id`` computed as a fingerprint of all catalog columns."""
    return catalog.select(fingerprint(catalog.columns).alias("movie_id"), *columns)


def distinct_catalog(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate on all columns, shuffling and returning only ``movie_id`` and ``columns``."""
    return with_movie_id(catalog, *columns).distinct()


def clean_movies(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop duplicates and rows containing nulls, returning ``movie_id`` and ``columns``."""
    return distinct_catalog(drop_incomplete(catalog), *columns)


def compose_text(
    catalog: DataFrame, columns: Sequence[str] = ENRICHED_TEXT_COLUMNS
) -> DataFrame:
    """Add ``full_description``: the columns joined by spaces, or null if any is null."""
    return catalog.withColumn("full_description", concat_text(columns))


def one_hot(df: DataFrame, column: str) -> DataFrame:
    """One-hot encode ``column``, adding a frequency-ordered ``index`` and its ``vector``.

    The vector has length ``vector_size`` with a 1 at ``hot_position``. The last category is
    encoded as all zeros, which keeps the features linearly independent.
    """
    categories = number_by_frequency(df, column, "index").drop("n_rows")
    index, size = F.col("index"), F.col("vector_size")
    encoded = (
        categories.withColumn("vector_size", F.lit(categories.count() - 1))
        .withColumn("hot_position", F.when(index < size, index))
        .withColumn("vector", one_hot_vector(size, F.col("hot_position")))
    )
    return skew_join(df, encoded, column)
