"""Game families, defined as the connected components of the similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.operators.components import connected_components
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize


def connected_families(pairs: DataFrame) -> DataFrame:
    """Return ``game``, ``family`` and ``family_size`` for every game in ``pairs``."""
    components = connected_components(materialize(pairs.select("game_b", "game_a")))
    members = (
        components.union(components.select("root", "root"))
        .distinct()
        .toDF("game", "family")
    )
    family_sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    return skew_join(members, family_sizes, "family").select(
        "game", "family", "family_size"
    )
