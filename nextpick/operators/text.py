"""Tokenize descriptions, train word vectors and compute document embeddings."""

import math
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import hash_bucket
from nextpick.functions.text import split_tokens
from nextpick.functions.vectors import is_vector
from nextpick.kernels.skip_gram import TrainingSettings, train_shards
from nextpick.operators.blocks import collect_batch
from nextpick.operators.skew import skew_join
from nextpick.runtime import BROADCAST_BYTES, materialize, task_count
from nextpick.settings import WordVectorSettings

# Literal lists are embedded in the query plan, so cap them at a small fraction of the broadcast limit.
_PLAN_BYTES_PER_WORD = 32 * 1024
_TOKENS_PER_SHARD = 1_000_000
_SHARDS_PER_TASK = 16
_ANCHOR_WORDS = 20_000
# Embedding values are quantized to multiples of this, so sums do not depend on summation order.
_RESOLUTION = 2.0**-24
_TRAINED = (
    "word string, occurrences long, embedding array<double>, context array<double>"
)


def tokenize(rows: DataFrame, text: str = "description") -> DataFrame:
    """Tokenize the ``text`` column into ``token_raw``."""
    return rows.withColumn("token_raw", split_tokens(F.col(text)))


def remove_stop_words(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``tokens`` by removing stop words from ``token_raw``, preserving order and duplicates."""
    max_inline_words = BROADCAST_BYTES.of(rows.sparkSession) // _PLAN_BYTES_PER_WORD
    words = [
        row.word
        for row in stop_words.select("word").dropna().take(max_inline_words + 1)
    ]
    if len(words) <= max_inline_words:
        return rows.withColumn(
            "tokens", F.filter("token_raw", lambda token: ~token.isin(words))
        )

    # Too many stop words to inline, so use a join to find those in each document.
    keyed = rows.withColumn("text_key", F.sha2(F.to_json("token_raw"), 256))
    document_words = keyed.select(
        "text_key", F.explode(F.array_distinct("token_raw")).alias("word")
    )
    matches = skew_join(document_words, stop_words, "word", "left_semi")
    matches = matches.groupBy("text_key").agg(F.collect_set("word").alias("stops"))
    document_stop_words = F.coalesce("stops", F.array())
    tokens = F.filter(
        "token_raw", lambda token: ~F.array_contains(document_stop_words, token)
    )
    return skew_join(keyed, matches, "text_key", "left").select(
        *rows.columns, tokens.alias("tokens")
    )


def with_tokens(
    rows: DataFrame, stop_words: DataFrame, text: str = "description"
) -> DataFrame:
    """Add ``tokens`` by tokenizing the ``text`` column and removing stop words."""
    return remove_stop_words(tokenize(rows, text), stop_words).drop("token_raw")


def vocabulary(documents: DataFrame) -> DataFrame:
    """Count ``occurrences`` and document frequency (``n_movies``) for each ``word`` in ``tokens``."""
    # Append each document's distinct words to its tokens so one aggregation computes both counts.
    exploded_words = F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
        "place", "word"
    )
    is_token = F.col("place") < F.col("n_tokens")
    return (
        documents.select("tokens", F.size("tokens").alias("n_tokens"))
        .select("n_tokens", exploded_words)
        .groupBy("word")
        .agg(
            F.count_if(is_token).alias("occurrences"),
            F.count_if(~is_token).alias("n_movies"),
        )
    )


def embed_items(
    documents: DataFrame, word_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Replace ``tokens`` with ``n_tokens``, ``n_known`` and ``vector``, the mean token embedding.

    A token without a valid ``embedding`` counts as a zero vector. The remaining columns must
    identify a document. Rows sharing that key are deduplicated by the aggregation, which avoids
    a separate shuffle to deduplicate the input.
    """
    keys = documents.drop("tokens").columns
    valid_vectors = word_vectors.filter(is_vector(F.col("embedding"), dimensions))
    tokens = documents.select(
        *keys, F.posexplode_outer("tokens").alias("place", "word")
    )
    n_copies = F.count_if(F.coalesce("place", F.lit(0)) == 0)
    means = [
        F.expr(f"coalesce(try_divide(sum(get(embedding, {i})), count(word)), 0)")
        for i in range(dimensions)
    ]
    return (
        skew_join(tokens, valid_vectors.select("word", "embedding"), "word", "left")
        .groupBy(*keys)
        .agg(
            (F.count("word") / n_copies).cast("int").alias("n_tokens"),
            (F.count("embedding") / n_copies).cast("int").alias("n_known"),
            F.array(*means).alias("vector"),
        )
    )


def fit_word_vectors(
    documents: DataFrame, settings: WordVectorSettings = WordVectorSettings()
) -> DataFrame:
    """Train skip-gram vectors on ``tokens`` and return ``word``, ``occurrences`` and ``embedding``.

    Documents are hashed by ``movie_id`` into fixed-size shards that are trained independently, and
    each word's vectors are then averaged, weighted by occurrences. No single machine has to hold
    the full vocabulary, and the result does not depend on the cluster. One shard is trained first
    and its most frequent words warm-start the others, which aligns their embedding spaces. Words
    below ``min_count`` are used as context but excluded from the output.
    """
    spark = documents.sparkSession
    documents = documents.select("movie_id", "tokens").filter(F.size("tokens") > 0)
    n_shards = math.ceil(
        (documents.agg(F.sum(F.size("tokens"))).first()[0] or 1) / _TOKENS_PER_SHARD
    )
    documents = documents.withColumn("shard", hash_bucket(n_shards, "movie_id"))
    training_settings = TrainingSettings(
        settings.dimensions, settings.window, settings.passes, settings.seed
    )

    def train(
        rows: DataFrame, n_partitions: int, initial_vectors: Broadcast | None
    ) -> DataFrame:
        ordered = rows.repartition(n_partitions, "shard").sortWithinPartitions(
            "shard", "movie_id"
        )
        return ordered.mapInArrow(
            partial(train_shards, training_settings, initial_vectors), _TRAINED
        )

    first_shard = documents.agg(F.min("shard")).first()[0] if n_shards > 1 else 0
    shard_vectors = train(documents.filter(F.col("shard") == first_shard), 1, None)
    if n_shards > 1:
        shard_vectors = materialize(shard_vectors)
        anchor_words = shard_vectors.orderBy(F.desc("occurrences"), "word").limit(
            _ANCHOR_WORDS
        )
        initial_vectors = spark.sparkContext.broadcast(collect_batch(anchor_words))
        n_partitions = task_count(spark, n_shards, _SHARDS_PER_TASK)
        shard_vectors = shard_vectors.union(
            train(
                documents.filter(F.col("shard") != first_shard),
                n_partitions,
                initial_vectors,
            )
        )

    def compute_weighted_mean(dim: int) -> Column:
        quantized_sum = F.sum(
            F.rint(F.get("embedding", dim) / _RESOLUTION) * F.col("occurrences")
        )
        return F.rint(quantized_sum / F.sum("occurrences")) * _RESOLUTION

    word_vectors = shard_vectors.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"),
        F.array(*map(compute_weighted_mean, range(settings.dimensions))).alias(
            "embedding"
        ),
    )
    return word_vectors.filter(F.col("occurrences") >= settings.min_count)


def with_learned_vectors(
    documents: DataFrame, settings: WordVectorSettings = WordVectorSettings()
) -> DataFrame:
    """Train word vectors and replace ``tokens`` with ``n_tokens`` and their mean ``vector``."""
    word_vectors = materialize(fit_word_vectors(documents, settings))
    document_vectors = embed_items(
        documents.select("movie_id", "tokens"), word_vectors, settings.dimensions
    )
    return documents.drop("tokens").join(document_vectors.drop("n_known"), "movie_id")
