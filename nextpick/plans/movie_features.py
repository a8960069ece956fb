"""Jobs that extract text, token and vector features from the movie catalog.

A movie is a distinct catalog row with no nulls. ``dimensions`` is the size of the stored word
vectors; vectors with a different size or non-finite values are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.functions.vectors import vector_columns
from nextpick.operators import catalog, text
from nextpick.plans.common import DIMENSIONS, read_movie_vectors, read_tokenized_movies
from nextpick.runtime import materialize
from nextpick.settings import WordVectorSettings
from nextpick.sources.store import Output, publish_table
from nextpick.sources.tables import Source, read_catalog, read_stop_words


def compose_movie_text(
    spark: SparkSession,
    source: Source,
    *,
    text_columns: Sequence[str] = catalog.ENRICHED_TEXT_COLUMNS,
) -> DataFrame:
    """Concatenate ``text_columns`` per catalog row (default: genre, first writer, description)."""
    composed = catalog.compose_text(read_catalog(spark, source), text_columns)
    return composed.select("row_index", "title", "full_description")


def one_hot_lead_cast(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish each movie's lead actor as a sparse one-hot vector, and return the scalar columns."""
    columns = ("row_index", "title", "cast_1")
    movies = materialize(catalog.clean_movies(read_catalog(spark, source), *columns))
    encoded = catalog.one_hot(movies, "cast_1").select(
        *columns,
        F.col("index").alias("cast_index"),
        "vector_size",
        "hot_position",
        "vector",
    )
    return publish_table(encoded, output, "lead_cast").drop("vector")


def tokenize_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize each movie's description, returning tokens before and after stop word removal."""
    movies = catalog.clean_movies(
        read_catalog(spark, source), "row_index", "title", "description"
    )
    tokens = text.remove_stop_words(
        text.tokenize(movies), read_stop_words(spark, source)
    )
    return tokens.select("row_index", "title", "token_raw", "tokens")


def description_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute term and document frequencies, to size a word-vector model before training."""
    return text.vocabulary(read_tokenized_movies(spark, source))


def learn_word_vectors(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    words: WordVectorSettings = WordVectorSettings(),
) -> DataFrame:
    """Train word vectors on the descriptions, and publish them for downstream embedding jobs."""
    corpus = materialize(
        read_tokenized_movies(spark, source).select("movie_id", "tokens")
    )
    return publish_table(text.fit_word_vectors(corpus, words), output, "word_vectors")


def learn_movie_vectors(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    words: WordVectorSettings = WordVectorSettings(),
) -> DataFrame:
    """Train word vectors, and publish each movie's mean word vector as an array column."""
    movies = materialize(read_tokenized_movies(spark, source).drop("text"))
    embedded = text.with_learned_vectors(movies, words)
    result = embedded.select(
        "row_index", "title", "n_tokens", F.col("vector").alias("embedding")
    )
    return publish_table(result, output, "movie_vectors")


def embed_movies_stored_vectors(
    spark: SparkSession, source: Source, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Average the stored word vectors per description. Out-of-vocabulary tokens count as zeros."""
    return read_movie_vectors(spark, source, dimensions).select(
        "row_index",
        "title",
        "n_tokens",
        "n_known",
        *vector_columns(F.col("vector"), dimensions),
    )
