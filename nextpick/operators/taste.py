"""Train content-based rating models on movie feature vectors.

``movies`` has ``title`` and ``vector`` columns; ``ratings`` has ``title`` and ``rating``. Each
movie joined to a finite rating by exact title match is one training example.
"""

import math
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import hash_bucket, is_finite
from nextpick.kernels.forest import predict_per_viewer
from nextpick.operators.blocks import block_cross_join, size_in_bytes
from nextpick.operators.filters import filter_not_null
from nextpick.operators.skew import product_join, skew_join
from nextpick.runtime import FOREST_EXAMPLES, map_concurrently, materialize, task_count
from nextpick.settings import ForestSettings

_MIN_EXAMPLES_PER_TASK = 500
_MAX_EXAMPLES_PER_TASK = 500_000
_SMALL_INPUT_TASKS = 8


def build_training_examples(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join movies to finite ratings on title. Duplicates on either side multiply the rows."""
    return product_join(movies, ratings.filter(is_finite("rating")), "title")


def build_weighted_examples(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return distinct training examples with their frequency in ``copies``.

    Both sides are aggregated before the join to avoid fan-out from duplicate rows.
    """
    movie_counts = movies.groupBy("title", "vector").agg(F.count("*").alias("n_movies"))
    rating_counts = ratings.groupBy(*ratings.columns).agg(
        F.count("*").alias("n_ratings")
    )
    copies = F.col("n_movies") * F.col("n_ratings")
    examples = build_training_examples(movie_counts, rating_counts).withColumn(
        "copies", copies
    )
    return examples.drop("n_movies", "n_ratings")


def unseen_items(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return movies whose title is absent from ``ratings``. A null rating still counts as seen."""
    return skew_join(movies, ratings.select("title").distinct(), "title", "left_anti")


def _with_features(df: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0; the indexer would otherwise treat them as two categories.
    return df.withColumn(
        "features", array_to_vector(F.transform("vector", lambda x: x + 0.0))
    )


def _build_indexer(max_categories: int) -> VectorIndexer:
    return VectorIndexer(
        inputCol="features",
        outputCol="indexed",
        maxCategories=max_categories,
        handleInvalid="keep",
    )


def index_vector_features(df: DataFrame, max_categories: int = 4) -> DataFrame:
    """Explode ``vector`` to one row per ``dim``, encoding low-cardinality dimensions as categories.

    For a ``categorical`` dimension, ``indexed`` is a zero-based category index: zero first, then
    the other values in ascending order. For other dimensions it is the original value.
    """
    keys = df.drop("vector").columns
    values = F.col("vector").cast("array<double>")
    categorical_dims = []
    if not df.isEmpty():
        df = _with_features(df)
        model = _build_indexer(max_categories).fit(df)
        df = model.transform(df)
        values = vector_to_array("indexed")
        categorical_dims = list(model.categoryMaps)
    position = F.col("place")
    return df.select(*keys, F.posexplode(values).alias("place", "indexed")).select(
        *keys,
        (position + 1).alias("dim"),
        position.isin(categorical_dims).alias("categorical"),
        "indexed",
    )


def fit_taste_model(
    examples: DataFrame, settings: ForestSettings = ForestSettings()
) -> PipelineModel:
    """Fit the indexer and a random forest on the output of ``build_weighted_examples``.

    The input is read several times. Predictions are clipped to the range of the training ratings,
    and are null if there are no examples.
    """
    n_examples, rating_sum, min_rating, max_rating = examples.selectExpr(
        "sum(copies)", "sum(rating * copies)", "min(rating)", "max(rating)"
    ).first()
    if n_examples is None:
        return PipelineModel([_prediction_stage("CAST(NULL AS DOUBLE)")])

    # Center the labels so that a tree with an empty bootstrap sample predicts the mean, not zero.
    mean = rating_sum / n_examples
    regressor = RandomForestRegressor(
        featuresCol="indexed",
        labelCol="deviation",
        predictionCol="estimate",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        seed=settings.seed,
    )
    clip_stage = _prediction_stage(
        f"least(greatest(estimate + {mean!r}D, {min_rating!r}D), {max_rating!r}D)"
    )
    stages = [_build_indexer(settings.max_categories), regressor, clip_stage]
    training_data = _expand_examples(examples, n_examples).withColumn(
        "deviation", F.col("rating") - mean
    )
    return Pipeline(stages=stages).fit(_with_features(training_data))


def _expand_examples(examples: DataFrame, n_examples: int) -> DataFrame:
    """Expand weighted examples to ``n_examples`` rows with deterministic partitioning and order.

    Bootstrap sampling depends on row position, so this makes it reproducible on any cluster and
    safe to retry.
    """
    min_partitions = min(
        math.ceil(n_examples / _MIN_EXAMPLES_PER_TASK), _SMALL_INPUT_TASKS
    )
    n_partitions = max(min_partitions, math.ceil(n_examples / _MAX_EXAMPLES_PER_TASK))
    chunk_size = F.ceil(F.sqrt("copies"))
    partition_keys = ["title", "vector", "rating", "first"]
    chunk_end = F.least(F.col("first") + chunk_size - 1, "copies")
    return (
        examples.withColumn(
            "first", F.explode(F.sequence(F.lit(1), "copies", chunk_size))
        )
        .repartition(n_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .select("vector", "rating", F.explode(F.sequence("first", chunk_end)))
    )


def _prediction_stage(expression: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS prediction FROM __THIS__"
    )


def predict_taste(model: PipelineModel, movies: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` of each movie's rating."""
    return model.transform(_with_features(movies)).select(*movies.columns, "prediction")


def cross_val_predict(
    movies: DataFrame,
    ratings: DataFrame,
    n_folds: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return every example with its ``fold`` and out-of-fold ``prediction``.

    Folds are assigned by title so that duplicate movies cannot leak between training and test sets.
    """
    fold = (hash_bucket(n_folds, F.lit(settings.seed), "title") + 1).cast("int")
    examples = materialize(
        build_weighted_examples(movies, ratings).withColumn("fold", fold)
    )

    def predict_fold(fold_id: int) -> DataFrame:
        model = fit_taste_model(examples.filter(F.col("fold") != fold_id), settings)
        held_out = examples.filter(F.col("fold") == fold_id).select(
            "title", "vector", "fold"
        )
        return materialize(predict_taste(model, held_out.distinct()))

    fold_predictions = map_concurrently(
        movies.sparkSession, predict_fold, range(1, n_folds + 1)
    )
    scored = skew_join(
        movies, reduce(DataFrame.unionByName, fold_predictions), ["title", "vector"]
    )
    return build_training_examples(scored, ratings)


def predict_for_viewers(
    movies: DataFrame,
    ratings: DataFrame,
    target_movies: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest per ``viewer_id`` and predict a rating for each title in ``target_movies``.

    A title's ``prediction`` is the maximum over movies with that title. Each tree samples from all
    of its viewer's examples and is seeded by viewer and tree index. For viewers with many examples,
    trees are trained in batches across tasks, which does not affect the predictions.
    """
    spark = movies.sparkSession
    examples = materialize(
        build_weighted_examples(movies, filter_not_null(ratings, "viewer_id"))
    )
    n_batches = F.least(
        F.ceil(F.count("*") / FOREST_EXAMPLES.of(spark)), F.lit(settings.trees)
    )
    viewer_stats = examples.groupBy("viewer_id").agg(
        F.sum("copies").alias("n_examples"),
        n_batches.alias("lots"),
        F.min("rating").alias("low"),
        F.max("rating").alias("high"),
    )
    replicated_examples = (
        skew_join(
            examples.drop("title"),
            viewer_stats.select("viewer_id", "lots"),
            "viewer_id",
        )
        .withColumn("first_tree", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        .withColumn("lot", F.concat_ws("/", "viewer_id", "first_tree"))
        .withColumn("seed", F.xxhash64(F.lit(settings.seed), "viewer_id"))
    )
    candidates = target_movies.select(
        "title", F.xxhash64("vector").alias("movie"), "vector"
    ).distinct()
    schema = replicated_examples.select("viewer_id").schema.toNullable()
    schema.add("title", "string").add("movie", "long").add("prediction", "double")
    kernel = partial(
        predict_per_viewer, settings.trees, settings.depth, settings.max_categories
    )
    n_partitions = task_count(spark, examples.count(), _MAX_EXAMPLES_PER_TASK)
    # Clip for rounding error, the only way a mean of ratings can fall outside their range.
    clipped_prediction = F.least(F.greatest("prediction", "low"), "high").alias(
        "prediction"
    )
    return (
        block_cross_join(
            replicated_examples,
            candidates,
            size_in_bytes(candidates),
            kernel,
            schema,
            ["lot"],
            n_partitions,
        )
        .groupBy("viewer_id", "title", "movie")
        .agg(F.sum("prediction").alias("prediction"))
        .groupBy("viewer_id", "title")
        .agg(F.max("prediction").alias("prediction"))
        .join(viewer_stats, "viewer_id")
        .select("viewer_id", "title", "n_examples", clipped_prediction)
    )
