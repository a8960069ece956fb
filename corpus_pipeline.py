"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return a subset of the rows of ``docs``, with values and schema unchanged. Null text is
treated as empty, and empty input produces empty output. The deduplication and decontamination
stages drop rows with a null ``doc_id`` and keep one row per id; the other two stages process each
row independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.llm import bpe
from nextpick.llm.decontamination import drop_contaminated
from nextpick.llm.exact_dedup import drop_exact_duplicates
from nextpick.llm.jaccard import SimilaritySettings, drop_near_duplicates
from nextpick.llm.queries import load_default_vocabulary, fit_toxicity_chain
from nextpick.llm.toxicity import drop_toxic
from nextpick.runtime import materialize
from nextpick.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity_chain(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster by 5-gram Jaccard similarity (threshold 0.8) and keep each cluster's lowest id."""
    return drop_near_duplicates(docs, SimilaritySettings(words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with benchmark passages reaches 5% of their words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and checksums of the ids and decoded text."""
    return bpe.round_trip(docs, load_default_vocabulary()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
