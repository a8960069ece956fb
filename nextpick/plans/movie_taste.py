"""Content-based jobs that model a viewer's preferences from the descriptions of rated movies."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.functions.numbers import is_finite
from nextpick.functions.vectors import vector_columns
from nextpick.operators import catalog, taste
from nextpick.operators.content import filter_by_titles
from nextpick.operators.filters import filter_not_null
from nextpick.operators.ranking import top_overall
from nextpick.operators.skew import skew_join
from nextpick.operators.text import with_learned_vectors
from nextpick.plans.common import (
    DIMENSIONS,
    embed_with_stored_vectors,
    read_movie_vectors,
    read_tokenized_movies,
)
from nextpick.runtime import materialize
from nextpick.settings import ForestSettings, WordVectorSettings
from nextpick.sources.store import Output, Store, publish_table
from nextpick.sources.tables import Source, read_catalog, read_ratings, read_targets


def recommend_movies_by_taste(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    text_columns: Sequence[str] = ("description",),
    words: WordVectorSettings = WordVectorSettings(),
    forest: ForestSettings = ForestSettings(),
    length: int = 20,
) -> DataFrame:
    """Publish a single viewer's top-N unrated movies by predicted rating.

    The job cleans the catalog, trains word vectors on ``text_columns``, and fits a random forest
    to predict ratings from movie embeddings. The result is empty if no movies are rated.
    """
    ratings = read_ratings(spark, source)
    tokenized = materialize(read_tokenized_movies(spark, source, text_columns))
    movies = materialize(
        with_learned_vectors(tokenized, words).select("title", "text", "vector")
    )
    model = taste.fit_taste_model(
        materialize(taste.build_weighted_examples(movies, ratings)), forest
    )
    predictions = taste.predict_taste(
        model, taste.unseen_items(movies, ratings).distinct()
    )
    top_movies = top_overall(
        predictions, [F.desc("prediction"), "title", "text"], length
    )
    text_alias = text_columns[0] if len(text_columns) == 1 else "full_description"
    recs = filter_not_null(top_movies, "prediction").select(
        "rank",
        "title",
        F.col("text").alias(text_alias),
        F.col("prediction").alias("score"),
    )
    return publish_table(recs, output, "recommendations")


def recommend_movies_enriched_text(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    text_columns: Sequence[str] = catalog.ENRICHED_TEXT_COLUMNS,
    words: WordVectorSettings = WordVectorSettings(),
    forest: ForestSettings = ForestSettings(),
    length: int = 20,
) -> DataFrame:
    """Run ``recommend_movies_by_taste`` on the concatenated genre, first writer and description."""
    return recommend_movies_by_taste(
        spark,
        source,
        output,
        text_columns=text_columns,
        words=words,
        forest=forest,
        length=length,
    )


def movie_training_set(
    spark: SparkSession, source: Source, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Build a training set by joining a single viewer's ratings to movie embeddings on title."""
    movies = read_movie_vectors(spark, source, dimensions)
    examples = taste.build_training_examples(movies, read_ratings(spark, source))
    return examples.select(
        "title", "rating", *vector_columns(F.col("vector"), dimensions)
    )


def unseen_movies(
    spark: SparkSession, source: Source, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return an embedding for each distinct (title, description) the viewer has not rated."""
    movies = catalog.drop_incomplete(read_catalog(spark, source)).select(
        "title", "description"
    )
    unseen = catalog.with_movie_id(
        taste.unseen_items(movies, read_ratings(spark, source)), "*"
    )
    embedded = embed_with_stored_vectors(source, unseen, dimensions)
    return embedded.select("title", *vector_columns(F.col("vector"), dimensions))


def predict_movie_taste(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    dimensions: int = DIMENSIONS,
    forest: ForestSettings = ForestSettings(),
    saved_model: str | None = None,
) -> DataFrame:
    """Predict a single viewer's rating for every movie, including those already rated.

    The fitted model is published as ``taste_model``. Pass that directory as ``saved_model`` to
    score another catalog without retraining.
    """
    ratings = read_ratings(spark, source)
    movies = materialize(read_movie_vectors(spark, source, dimensions))
    if saved_model is None:
        model = taste.fit_taste_model(
            materialize(taste.build_weighted_examples(movies, ratings)), forest
        )
        with Store(spark, output).publish() as release:
            model.save(release.path_of("taste_model"))
    else:
        model = PipelineModel.load(saved_model)
    rating_counts = ratings.filter(is_finite("rating")).groupBy("title").count()
    return skew_join(
        taste.predict_taste(model, movies), rating_counts, "title", "left"
    ).select(
        "row_index",
        "title",
        F.coalesce("count", F.lit(0)).alias("n_examples"),
        "prediction",
    )


def cross_validate_taste_model(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: int = DIMENSIONS,
    forest: ForestSettings = ForestSettings(),
    folds: int = 5,
) -> DataFrame:
    """Return out-of-fold predictions, with folds grouped by title, to evaluate generalization."""
    movies = materialize(read_movie_vectors(spark, source, dimensions))
    predictions = taste.cross_val_predict(
        movies, read_ratings(spark, source), folds, forest
    )
    return predictions.select("title", "rating", "fold", "prediction")


def taste_models_per_viewer(
    spark: SparkSession,
    source: Source,
    *,
    titles: Sequence[str] | None = None,
    dimensions: int = DIMENSIONS,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest per viewer and score the target titles that viewer has not rated."""
    ratings = read_ratings(spark, source, "viewer_ratings")
    movies = materialize(read_movie_vectors(spark, source, dimensions))
    targets = read_targets(spark, source, "title", titles)
    target_movies = materialize(filter_by_titles(movies, targets))
    rated_pairs = skew_join(ratings, targets, "title", "left_semi").select(
        "viewer_id", "title"
    )
    predictions = taste.predict_for_viewers(movies, ratings, target_movies, forest)
    return predictions.join(rated_pairs.distinct(), ["viewer_id", "title"], "left_anti")
