"""Filtering, merging and reshaping recommendation lists.

A list is a few rows per ``user_id``, each with a ``rank`` and a ``game``. Lists are short, so all
of a user's lists always fit in one task.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.operators.filters import USER_AND_GAME
from nextpick.operators.ranking import top_k

LIST_COLUMNS = ("user_id", "rank", "game", "score")

# The damping constant of reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
_RRF_RANK_OFFSET = 60


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, prepending each table's key as ``label_col``."""
    labeled = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled)


def exclude_played(recommendations: DataFrame, played: DataFrame) -> DataFrame:
    """Remove played games from the recommendations without renumbering the ranks."""
    distinct_played = played.select(*USER_AND_GAME).distinct()
    return recommendations.join(distinct_played, USER_AND_GAME, "left_anti").select(
        *recommendations.columns
    )


def backfill_recommendations(
    recommendations: DataFrame, fallback: DataFrame, length: int = 10
) -> DataFrame:
    """Fill short lists with the user's other games from ``fallback``, which get a null score."""
    offset_fallback = fallback.withColumn("rank", F.col("rank") + length)
    merged = (
        recommendations.unionByName(offset_fallback, allowMissingColumns=True)
        .repartition("user_id")
        .groupBy(*USER_AND_GAME)
        .agg(F.min("rank").alias("place"), F.max("score").alias("score"))
    )
    return top_k(merged, ["user_id"], ["place"], length).select(*LIST_COLUMNS)


def fuse_by_reciprocal_rank(
    rankings: Mapping[str, DataFrame], length: int = 10
) -> DataFrame:
    """Merge rankings with reciprocal rank fusion, which does not require comparable scores.

    Games that appear in several rankings score higher. ``<name>_rank`` holds the rank in each one.
    """
    sources = {
        f"{name}_rank": df.select(*USER_AND_GAME, "rank")
        for name, df in rankings.items()
    }
    ranks = [
        F.min(F.when(F.col("list") == name, F.col("rank"))).alias(name)
        for name in sources
    ]
    score = sum(
        F.coalesce(1 / (F.col(name) + _RRF_RANK_OFFSET), F.lit(0.0)) for name in sources
    )
    merged = (
        union_with_label(sources, "list")
        .repartition("user_id")
        .groupBy(*USER_AND_GAME)
        .agg(*ranks)
    )
    top_games = top_k(
        merged.withColumn("score", score),
        ["user_id"],
        [F.desc("score"), "game"],
        length,
    )
    return top_games.select(*LIST_COLUMNS, *sources)


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return games whose ``old_rank`` and ``new_rank`` differ, as "added", "dropped" or "moved"."""
    sources = {"old_rank": old, "new_rank": new}
    old, new = (
        df.select(*USER_AND_GAME, df["rank"].alias(name))
        for name, df in sources.items()
    )
    change = F.when(F.isnull("old_rank"), "added").when(F.isnull("new_rank"), "dropped")
    changed_rows = old.join(new, USER_AND_GAME, "full").filter(
        "old_rank IS DISTINCT FROM new_rank"
    )
    return changed_rows.select(
        *USER_AND_GAME, change.otherwise("moved").alias("change"), *sources
    )


def nest_recommendations(
    recommendations: DataFrame, group_col: str = "user_id"
) -> DataFrame:
    """Collect the entries for each ``group_col`` into a rank-ordered ``recommendations`` array."""
    entry = F.struct(*recommendations.drop(group_col, "rank").columns).alias("entry")
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", entry)))
    return recommendations.groupBy(group_col).agg(
        sorted_entries["entry"].alias("recommendations")
    )


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """Explode ``recommendations`` into one row per entry, with a 1-based ``rank``."""
    other_cols = nested.drop("recommendations").columns
    entries = nested.select(
        *other_cols, F.posexplode("recommendations").alias("place", "entry")
    )
    return entries.select(*other_cols, (F.col("place") + 1).alias("rank"), "entry.*")
