"""Movie similarity search jobs based on the cosine similarity of description embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.operators import content
from nextpick.operators.catalog import drop_incomplete, with_movie_id
from nextpick.operators.filters import filter_not_null
from nextpick.operators.text import with_learned_vectors
from nextpick.operators.vector_search import nearest_neighbors
from nextpick.plans.common import (
    DIMENSIONS,
    embed_with_stored_vectors,
    read_movie_vectors,
    read_tokenized_movies,
)
from nextpick.runtime import materialize
from nextpick.settings import WordVectorSettings
from nextpick.sources.store import Output, publish_table
from nextpick.sources.tables import Source, read_catalog, read_targets


def find_similar_movies(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    titles: Sequence[str] | None = None,
    words: WordVectorSettings = WordVectorSettings(),
    length: int = 30,
    least_similar: bool = False,
) -> DataFrame:
    """Clean the catalog, train word vectors, and publish the most similar movies per target."""
    tokenized = materialize(read_tokenized_movies(spark, source).drop("text"))
    movies = materialize(with_learned_vectors(tokenized, words))
    targets = read_targets(spark, source, "title", titles)
    similar_movies = content.similar_by_content(movies, targets, length, least_similar)
    return publish_table(similar_movies, output, "similar_movies")


def similar_movies_stored_vectors(
    spark: SparkSession,
    source: Source,
    *,
    titles: Sequence[str] | None = None,
    dimensions: int = DIMENSIONS,
    length: int = 30,
) -> DataFrame:
    """Find the exact nearest neighbors of each target title using the stored word vectors."""
    movies = materialize(read_movie_vectors(spark, source, dimensions))
    targets = read_targets(spark, source, "title", titles)
    return content.similar_by_content(movies, targets, length)


def least_similar_movies(
    spark: SparkSession,
    source: Source,
    *,
    titles: Sequence[str] | None = None,
    dimensions: int = DIMENSIONS,
    length: int = 30,
) -> DataFrame:
    """Find the movies least similar to each target title, for viewers who want variety."""
    movies = materialize(read_movie_vectors(spark, source, dimensions))
    targets = read_targets(spark, source, "title", titles)
    return content.similar_by_content(movies, targets, length, least_similar=True)


def score_movies_against_targets(
    spark: SparkSession,
    source: Source,
    *,
    titles: Sequence[str] | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Compute the cosine similarity between each target and every movie in the catalog."""
    movies = materialize(read_movie_vectors(spark, source, dimensions))
    return content.pair_with_targets(
        movies, read_targets(spark, source, "title", titles)
    )


def approx_similar_movies(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: int = DIMENSIONS,
    length: int = 30,
    reach: float = 0.75,
) -> DataFrame:
    """Find the approximate nearest neighbors of every title using a pruned candidate set.

    Titles are deduplicated by keeping the first description in alphabetical order. A ``reach`` of
    1 makes the search exact; lower values trade recall for speed.
    """
    valid_movies = drop_incomplete(read_catalog(spark, source))
    titles = valid_movies.groupBy("title").agg(
        F.min("description").alias("description")
    )
    vectors = embed_with_stored_vectors(source, titles, dimensions).select(
        "title", "vector"
    )
    unit_vectors = filter_not_null(
        materialize(content.normalize_vectors(vectors)), "vector"
    )
    neighbors = nearest_neighbors(unit_vectors, "title", length, reach)
    return neighbors.select("title", "rank", "neighbor", "score")


def genre_similarity_report(
    spark: SparkSession, source: Source, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Report mean similarity within and between genres as a sanity check on the embeddings."""
    movies = with_movie_id(
        drop_incomplete(read_catalog(spark, source)), "genre", "description"
    )
    genres = F.array_remove(F.array_distinct(F.split("genre", r"\|")), "")
    embedded = materialize(embed_with_stored_vectors(source, movies, dimensions))
    return content.group_similarity(embedded.withColumn("genres", genres), dimensions)
