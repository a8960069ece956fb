"""Estimate game similarity by sampling pairs within each large user library.

Each library is hashed into groups of about ``size`` games, and pairs are generated only within a
group. With ``g`` groups, each pair is sampled with probability ``1 / g`` and weighted by ``g``, so
the sums are unbiased and the cost per library is ``length * size`` instead of ``length ** 2``.

The minimum usable group size depends on how much support comes from large libraries. All candidate
sizes are therefore first evaluated against exact results on a random eighth of the games.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import hash_bucket
from nextpick.operators.similarity import (
    PAIR_COLUMNS,
    co_rated_pairs,
    cosine_score,
    build_library_tiles,
    replace_keys_with_names,
    pair_sum_aggregates,
)
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize
from nextpick.settings import Tolerance

_TRIAL_ONE_GAME_IN = 8
_SMALLEST_GROUP = 32


def estimated_similarity(
    rating_stats: DataFrame, support_above: int, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return ``game_a`` and ``game_b`` with their estimated ``score`` and ``support``.

    A pair is included only if its unweighted count of sampled rating pairs exceeds
    ``support_above``, so a few heavily weighted samples are not enough to qualify.
    """
    library_sizes = rating_stats.groupBy("user_id").agg(F.count("*").alias("length"))
    rating_stats = materialize(skew_join(rating_stats, library_sizes, "user_id"))
    pair_sums = _sampled_sums(
        rating_stats,
        [_choose_group_size(rating_stats, support_above, tolerance)],
        support_above,
    )
    return replace_keys_with_names(pair_sums, rating_stats).select(
        *PAIR_COLUMNS, "score", "support"
    )


def _sampled_sums(
    rating_stats: DataFrame, group_sizes: Sequence[int], support_above: int
) -> DataFrame:
    """Compute weighted pair sums for each group ``size``, treating each group as a separate user."""
    n_groups = F.ceil(F.col("length") / F.col("size"))
    group_key = F.struct(
        "user_id",
        "size",
        n_groups.alias("weight"),
        hash_bucket(n_groups, "user_id", "game"),
    )
    bucketed = rating_stats.withColumn(
        "size", F.explode(F.lit(list(group_sizes)))
    ).withColumn("user_id", group_key)
    return (
        co_rated_pairs(build_library_tiles(bucketed, support_above))
        .groupBy(
            "user_id.size", F.expr("x.game_key AS key_x"), F.expr("y.game_key AS key_y")
        )
        .agg(F.expr("sum(x.n * y.n) AS drawn"), *pair_sum_aggregates("user_id.weight"))
        .filter(F.col("drawn") > support_above)
        .withColumn("score", cosine_score())
    )


def _choose_group_size(
    rating_stats: DataFrame, support_above: int, tolerance: Tolerance
) -> int:
    """Return the smallest group size within tolerance, or the largest library size (no sampling)."""
    max_library_size = rating_stats.agg(F.max("length")).first()[0] or 1
    candidate_sizes = [
        size
        for step in range(16)
        if (size := _SMALLEST_GROUP * 4**step) < max_library_size
    ]
    trial_sample = rating_stats.filter(
        hash_bucket(_TRIAL_ONE_GAME_IN, F.lit("trial"), "game") == 0
    )
    pair_sums = materialize(
        _sampled_sums(trial_sample, [*candidate_sizes, max_library_size], support_above)
    )
    ground_truth = pair_sums.filter(F.col("size") == max_library_size).selectExpr(
        "key_x", "key_y", "score AS true_score", "support AS true_support"
    )
    has_high_support = F.col("true_support") > 2 * support_above
    is_within_tolerance = (
        F.abs(F.col("score") - F.col("true_score")) <= tolerance.score
    ) & (F.abs(F.col("support") / F.col("true_support") - 1) <= tolerance.support)
    metrics = pair_sums.join(ground_truth, ["key_x", "key_y"]).groupBy("size")
    metrics = metrics.agg(
        F.count("*"), F.count_if(is_within_tolerance), F.count_if(has_high_support)
    ).collect()
    n_expected = max((n_recalled for *_, n_recalled in metrics), default=0)
    # Add one failure as a pseudocount so that a trial with too few pairs cannot pass.
    passing_sizes = (
        size
        for size, n_pairs, n_accurate, n_recalled in metrics
        if min(n_accurate / (n_pairs + 1), n_recalled / (n_expected + 1))
        >= tolerance.share
    )
    return min(passing_sizes, default=max_library_size)
