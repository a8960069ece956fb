"""Fixed-width surrogate keys that replace game names in the largest shuffles.

Hash keys need no lookup join and halve the cost of aggregating by name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def game_key(column: str = "game") -> Column:
    return F.xxhash64(column).alias("game_key")


def build_game_lookup(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Build a lookup table from ``game_key`` to ``game``. Fails on a hash collision."""
    collision_error = F.raise_error(
        F.concat(F.lit("another game has the 64-bit key of "), F.min("game"))
    )
    games = (
        df.groupBy("game").agg(*aggregates)
        if aggregates
        else df.select("game").distinct()
    )
    return games.groupBy(game_key()).agg(
        F.when(F.count("*") == 1, F.min("game"))
        .otherwise(collision_error)
        .alias("game"),
        *(F.first(name).alias(name) for name in games.columns[1:]),
    )
