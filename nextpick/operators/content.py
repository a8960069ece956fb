"""Content-based movie search using the cosine similarity of description vectors.

``movies`` has ``movie_id``, ``title``, ``row_index`` and ``vector``, and is read more than once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.functions.vectors import clip_cosine, unit_vector
from nextpick.operators.filters import filter_not_null
from nextpick.operators.ranking import by_score, top_k
from nextpick.operators.skew import skew_join
from nextpick.operators.vector_search import find_top_k, score_vector_pairs
from nextpick.runtime import materialize


def normalize_vectors(movies: DataFrame) -> DataFrame:
    """Scale each ``vector`` to unit length. All-zero vectors become null."""
    return movies.withColumn("vector", unit_vector(F.col("vector")))


def filter_by_titles(movies: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the movies whose title exactly matches one in ``titles``."""
    return skew_join(movies, titles, "title", "left_semi")


def _get_targets_and_candidates(
    movies: DataFrame, titles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    targets = filter_by_titles(movies, titles).select(
        F.col("title").alias("target"),
        F.col("row_index").alias("target_index"),
        "movie_id",
        "vector",
    )
    candidates = movies.select("title", "row_index", "vector")
    return normalize_vectors(targets), normalize_vectors(candidates)


def pair_with_targets(movies: DataFrame, titles: DataFrame) -> DataFrame:
    """Score every movie against each target. ``score`` is null if either vector is all zeros."""
    targets, candidates = _get_targets_and_candidates(movies, titles)
    pairs = score_vector_pairs(materialize(targets), candidates).drop("movie_id")
    return pairs.withColumn("score", clip_cosine(F.col("score")))


def similar_by_content(
    movies: DataFrame, titles: DataFrame, k: int = 30, least_similar: bool = False
) -> DataFrame:
    """Return the ``k`` most (or least) similar movies for each title.

    The target movie is itself a candidate. If several movies share a title, their pairs are ranked
    together in a single list.
    """
    targets, candidates = (
        filter_not_null(df, "vector")
        for df in _get_targets_and_candidates(movies, titles)
    )
    # Keep at most k duplicates of a target; more would only repeat pairs that fill the top k.
    targets = top_k(targets, ["target", "vector"], ["movie_id"], k).drop("rank")
    sign = -1.0 if least_similar else 1.0
    targets = targets.withColumn("vector", F.transform("vector", lambda x: x * sign))
    pairs = find_top_k(materialize(targets), candidates, k).drop("rank")
    top_pairs = top_k(pairs, ["target"], by_score("title", "row_index"), k)
    score = clip_cosine(F.col("score") * sign).alias("score")
    return top_pairs.select("target", "rank", "title", "row_index", score)


def group_similarity(movies: DataFrame, dimensions: int) -> DataFrame:
    """Compute ``n_pairs`` and ``mean_score`` for distinct movies within and between ``genres``.

    Movie pairs are never materialized: the pairwise cosine similarities of two sets of unit vectors
    sum to the dot product of the sets' sums. A movie in both sets adds a self-pair with score 1,
    which is subtracted.
    """
    movies = filter_not_null(normalize_vectors(movies), "vector").withColumn(
        "genre_a", F.explode("genres")
    )
    vector_sum = F.array(*(F.sum(F.get("vector", dim)) for dim in range(dimensions)))
    genre_sums = movies.groupBy("genre_a").agg(
        F.count("*").alias("a"), vector_sum.alias("vector")
    )
    genre_sums = materialize(genre_sums)
    pair_keys = ["genre_a", "genre_b"]
    overlap_counts = (
        movies.withColumn("genre_b", F.explode("genres")).groupBy(*pair_keys).count()
    )
    mean_score = clip_cosine(F.expr("try_divide(score - count, n_pairs)"))
    return (
        score_vector_pairs(genre_sums, genre_sums.toDF("genre_b", "b", "vector"))
        .filter("genre_a <= genre_b")
        .join(overlap_counts, pair_keys, "left")
        .fillna({"count": 0})
        .withColumn("n_pairs", F.expr("a * b - count"))
        .filter("n_pairs > 0")
        .select(*pair_keys, "n_pairs", mean_score.alias("mean_score"))
    )
