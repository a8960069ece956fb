"""Dictionary encoding of names as dense integer ids.

The ids match those of MLlib's ``StringIndexer``, but the dictionary is a DataFrame applied with a
join, so its cardinality isn't limited by one machine's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.operators.ranking import with_global_index
from nextpick.operators.skew import skew_join


def number_by_frequency(
    df: DataFrame, column: str, id_column: str, first: int = 0
) -> DataFrame:
    """Return each distinct non-null value with its id and ``n_rows``.

    Ids start at ``first`` and are assigned by descending frequency, with ties broken by value.
    """
    non_null = df.filter(F.col(column).isNotNull())
    counts = non_null.groupBy(column).agg(F.count("*").alias("n_rows"))
    indexed = with_global_index(counts, [F.desc("n_rows"), column], id_column)
    dense_id = (F.col(id_column) + first).cast("int")
    return indexed.select(column, dense_id.alias(id_column), "n_rows")


def item_dictionary(interactions: DataFrame) -> DataFrame:
    """Build a dictionary of ``game``, ``game_id`` and ``n_rows`` across all behavior types."""
    return number_by_frequency(interactions, "game", "game_id")


def build_new_dictionary_entries(dictionary: DataFrame, df: DataFrame) -> DataFrame:
    """Build entries for games missing from ``dictionary``, continuing from its last id."""
    new_games = skew_join(df.select("game"), dictionary, "game", "left_anti")
    return number_by_frequency(new_games, "game", "game_id", first=dictionary.count())


def index_items(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up ``game_id`` by name. Rows with unknown games are dropped."""
    return skew_join(df, dictionary.select("game", "game_id"), "game")


def decode_items(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up ``game`` by id. Rows with unknown ids are dropped."""
    return skew_join(df, dictionary.select("game", "game_id"), "game_id")
