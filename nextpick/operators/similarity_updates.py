"""Incrementally update pair sums: subtract changed users' old contributions and add the new ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.operators.similarity import (
    PAIR_KEY_COLUMNS,
    PAIR_COLUMNS,
    SUM_COLUMNS,
    item_neighbors,
    item_similarity,
    compute_pair_sums,
    with_game_names,
)
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize

# A sum that drops below this fraction of its stored value has lost too much precision.
_CANCELLATION_TOLERANCE = 1e-9


def update_pair_sums(
    stored_sums: DataFrame,
    old_stats: DataFrame,
    new_stats: DataFrame,
    all_stats: DataFrame,
) -> DataFrame:
    """Return updated sums for pairs affected by users changing from ``old_stats`` to ``new_stats``.

    A pair with no remaining raters has support 0. ``all_stats`` holds all users' aggregated ratings
    after the change, and is read only to recompute the rare pairs with catastrophic cancellation.
    """

    def pack_sums(
        pairs: DataFrame, keys: tuple[str, str], struct_name: str
    ) -> DataFrame:
        return pairs.select(*keys, F.struct(*SUM_COLUMNS).alias(struct_name))

    def align_to_name_order(struct_name: str) -> Column:
        swapped = f"struct({struct_name}.support, {struct_name}.xy, {struct_name}.yy AS xx, {struct_name}.xx AS yy)"
        return F.expr(f"if(game_x < game_y, {struct_name}, {swapped})").alias(
            struct_name
        )

    def get_sum(struct_name: str, field: str) -> Column:
        return F.coalesce(F.col(struct_name)[field], F.lit(0))

    has_other_raters = get_sum("stored", "support") > get_sum("old", "support")
    sum_exprs = {
        name: F.when(
            has_other_raters, get_sum("stored", name) - get_sum("old", name)
        ).otherwise(0)
        + get_sum("new", name)
        for name in SUM_COLUMNS
    }
    xx_imprecise, yy_imprecise = (
        F.col(name) < get_sum("stored", name) * _CANCELLATION_TOLERANCE
        for name in ("xx", "yy")
    )
    # Both sides are already partitioned by pair key, so join on it and look up game names once.
    old_sums = pack_sums(compute_pair_sums(old_stats), PAIR_KEY_COLUMNS, "old")
    new_sums = pack_sums(compute_pair_sums(new_stats), PAIR_KEY_COLUMNS, "new")
    games = old_stats.select("game").union(new_stats.select("game"))
    updated_sums = materialize(
        with_game_names(old_sums.join(new_sums, list(PAIR_KEY_COLUMNS), "full"), games)
        .select(*PAIR_COLUMNS, align_to_name_order("old"), align_to_name_order("new"))
        .join(
            pack_sums(stored_sums, PAIR_COLUMNS, "stored"), list(PAIR_COLUMNS), "left"
        )
        .withColumns(sum_exprs)
        .select(
            *PAIR_COLUMNS,
            *SUM_COLUMNS,
            (has_other_raters & (xx_imprecise | yy_imprecise)).alias("cancelled"),
        )
    )
    valid_sums = updated_sums.filter(~F.col("cancelled")).drop("cancelled")
    imprecise_pairs = updated_sums.filter("cancelled").select(*PAIR_COLUMNS)
    if imprecise_pairs.isEmpty():
        return valid_sums
    affected_stats = materialize(
        skew_join(all_stats, item_neighbors(imprecise_pairs), "game", "left_semi")
    )
    recomputed_sums = item_similarity(affected_stats).join(
        imprecise_pairs, list(PAIR_COLUMNS), "left_semi"
    )
    return valid_sums.unionByName(recomputed_sums.select(*PAIR_COLUMNS, *SUM_COLUMNS))
