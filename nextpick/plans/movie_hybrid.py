"""Hybrid movie recommendation job that combines viewer ratings with description embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.functions.numbers import is_finite
from nextpick.operators import hybrid
from nextpick.operators.evaluation import rmse
from nextpick.operators.factors import FactorModel, top_unplayed
from nextpick.operators.filters import USER_AND_GAME, filter_not_null
from nextpick.operators.ratings import mark_held_out
from nextpick.operators.skew import skew_join
from nextpick.operators.text import embed_items, with_learned_vectors
from nextpick.plans.common import DIMENSIONS, read_tokenized_movies
from nextpick.runtime import map_concurrently, materialize
from nextpick.settings import HybridSettings, SplitSettings, WordVectorSettings
from nextpick.sources.store import Output, Store
from nextpick.sources.tables import Source, read_ratings, read_table

# Down-weight pretrained word vectors: they fit the catalog worse than learned ones (weight 1).
_IMPORTED_WEIGHT = 0.3
_MOVIE_NAMES = {"user_id": "viewer_id", "game": "title"}
_MODEL_NAMES = {"viewer_id": "user_id", "title": "game"}


def recommend_movies_hybrid(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    words: WordVectorSettings = WordVectorSettings(dimensions=9, passes=2),
    shrink: HybridSettings = HybridSettings(),
    split: SplitSettings = SplitSettings(),
    length: int = 20,
    saved_model: str | None = None,
) -> DataFrame:
    """Publish the top-N unrated titles per viewer, including cold-start titles with no ratings.

    The release also contains the model and its held-out RMSE, compared with a per-viewer mean
    baseline. Pass a previous training run's output as ``saved_model`` to score without retraining.
    """
    ratings = read_ratings(spark, source, "viewer_ratings").withColumnsRenamed(
        _MODEL_NAMES
    )
    ratings = filter_not_null(ratings, *USER_AND_GAME)
    movies = materialize(
        read_tokenized_movies(spark, source).select("movie_id", "title", "tokens")
    )
    catalog_titles = movies.select(F.col("title").alias("game")).distinct()
    examples = skew_join(
        ratings.filter(is_finite("rating")), catalog_titles, "game", "left_semi"
    )
    examples = materialize(mark_held_out(examples, split, value="rating"))
    if saved_model is None:
        model, tables = _train_model(source, movies, examples, words, shrink)
    else:
        model, tables = _load_model(Store(spark, saved_model)), {}

    recs = top_unplayed(
        model, materialize(ratings.select(*USER_AND_GAME).distinct()), length
    )
    recs_with_counts = skew_join(recs, examples.groupBy("game").count(), "game", "left")
    tables["recommendations"] = recs_with_counts.select(
        *recs.columns, F.coalesce("count", F.lit(0)).alias("n_ratings")
    )
    with Store(spark, output).publish() as release:
        output_tables = {
            name: df.withColumnsRenamed(_MOVIE_NAMES) for name, df in tables.items()
        }
        return release.write_all(output_tables)["recommendations"]


def _train_model(
    source: Source,
    movies: DataFrame,
    examples: DataFrame,
    words: WordVectorSettings,
    shrink: HybridSettings,
) -> tuple[FactorModel, dict[str, DataFrame]]:
    spark = movies.sparkSession
    pretrained = embed_items(
        movies, read_table(spark, source, "word_vectors"), DIMENSIONS
    )
    learned, pretrained = map_concurrently(
        spark, materialize, [with_learned_vectors(movies, words), pretrained]
    )
    pretrained = hybrid.title_features(pretrained, DIMENSIONS, _IMPORTED_WEIGHT).toDF(
        "game", "more"
    )
    features = hybrid.title_features(learned, words.dimensions, 1.0).join(
        pretrained, "game"
    )
    features = features.select("game", F.concat("features", "more").alias("features"))

    training = examples.filter("NOT held_out")
    held_out = examples.filter("held_out")
    eval_model, final_model = map_concurrently(
        spark,
        lambda ratings: hybrid.fit_hybrid(
            ratings, features, words.dimensions + DIMENSIONS, shrink
        ),
        [training, examples],
    )
    metrics = hybrid.with_baseline(eval_model, training, held_out).agg(
        F.count("*").alias("n_held_out"),
        F.count("prediction").alias("n_scored"),
        rmse("rating").alias("rmse"),
        rmse("rating", prediction="mean").alias("viewer_mean_rmse"),
    )
    factor_tables = {
        "viewer_factors": final_model.users,
        "title_factors": final_model.games,
    }
    return final_model, factor_tables | {"held_out_error": metrics}


def _load_model(store: Store) -> FactorModel:
    viewers, titles = (
        store.read(table_name).withColumnsRenamed(_MODEL_NAMES)
        for table_name in ("viewer_factors", "title_factors")
    )
    return FactorModel(viewers, titles, titles.agg(F.max(F.size("factors"))).first()[0])
