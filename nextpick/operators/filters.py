"""Row filters for completeness, behavior and user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.operators.skew import skew_join

PLAY = "play"
PURCHASE = "purchase"

USER_AND_GAME = ["user_id", "game"]


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_behavior(log: DataFrame, behavior: str = PLAY) -> DataFrame:
    """Keep rows that match ``behavior`` exactly, including case and whitespace."""
    return log.filter(F.col("behavior") == behavior)


def filter_plays_with_game(log: DataFrame) -> DataFrame:
    """Keep play rows with a non-null ``game``, regardless of user and hours."""
    return filter_not_null(filter_behavior(log), "game")


def filter_complete_plays(log: DataFrame) -> DataFrame:
    """Select ``user_id``, ``game`` and ``hours`` from play rows where all three are non-null."""
    return filter_not_null(filter_behavior(log), *USER_AND_GAME, "hours").select(
        *USER_AND_GAME, "hours"
    )


def unplayed_purchases(log: DataFrame) -> DataFrame:
    """Return the user-game pairs with a purchase row but no play row, regardless of hours."""
    owned = filter_not_null(log, *USER_AND_GAME).filter(
        F.col("behavior").isin(PLAY, PURCHASE)
    )
    play_status = owned.groupBy(*USER_AND_GAME).agg(
        F.bool_or(F.col("behavior") == PLAY).alias("played")
    )
    return play_status.filter("NOT played").drop("played")


def user_history(df: DataFrame, users: DataFrame | None) -> DataFrame:
    """Return the rows for the given users, or all rows if ``users`` is None."""
    if users is None:
        return df
    return skew_join(df, users.select("user_id"), "user_id", "left_semi")
