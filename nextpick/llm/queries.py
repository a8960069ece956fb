"""Queries that run each operator with its production settings on a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.llm import bpe, chat
from nextpick.llm.decontamination import find_contamination
from nextpick.llm.exact_dedup import exact_duplicates
from nextpick.llm.jaccard import SimilaritySettings, near_duplicate_components
from nextpick.llm.language import fit_language_model, identify_languages
from nextpick.llm.licenses import fit_license_model, scan_licenses
from nextpick.llm.line_dedup import dedup_lines
from nextpick.llm.sharding import assign_shards
from nextpick.llm.toxicity import ClassifierChain, fit_classifier_chain, score_toxicity
from nextpick.sources.tables import Source, read_table


def load_default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the 50,256 byte-level BPE ranks from ``folder``, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return bpe.Vocabulary.read(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def fit_toxicity_chain(spark: SparkSession, source: Source) -> ClassifierChain:
    """Fit a classifier chain on the ``labels`` table: low quality first, then toxicity."""
    labels = read_table(spark, source, "labels")
    labels = labels.select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"
    )
    docs = read_table(spark, source, "documents")
    return fit_classifier_chain(docs, labels, ["low_quality", "toxic"])


def chat_examples(
    spark: SparkSession, source: Source, *, keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per assistant reply in ``conversations``."""
    turns = read_table(spark, source, "conversations")
    return chat.build_prefix_target_examples(turns, keep_unanswered=keep_unanswered)


def chat_format_audit(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then summarize each conversation using only the formatted examples.

    ``n_turns`` and ``turns_sha256`` cover the parsed turns, serialized as role and text, each
    followed by a line feed. ``loss_chars`` and ``loss_sha256`` cover all text under the loss masks.
    """
    examples = chat.build_prefix_target_examples(turns, keep_unanswered=True)
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    replies = F.sort_array(F.collect_list(F.struct("example_no", "trained")))
    return (
        examples.withColumn(
            "turns", F.when(F.col("is_last"), chat.parse_turns(F.col("text")))
        )
        .select(
            "conv_id",
            "example_no",
            F.array_size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            chat.extract_target_text().alias("trained"),
            F.length("text").alias("chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.sum(F.length("trained")).alias("loss_chars"),
            F.sha2(F.array_join(replies["trained"], ""), 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
    )


def token_round_trip(
    spark: SparkSession, source: Source, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and both checksums."""
    docs = read_table(spark, source, "documents")
    return bpe.round_trip(docs, load_default_vocabulary(tokenizer_folder)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, source, "documents"))


def exact_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, source, "documents"))


def balanced_shards(
    spark: SparkSession, source: Source, *, shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    The sharding strategy (``law``) is ``bytes``. It makes no guarantee about assignments when
    a shard is added, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, source, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_components(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on word 4-grams."""
    return near_duplicate_components(
        read_table(spark, source, "documents"), SimilaritySettings(4, 0.85)
    )


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Report the amount and location of each document's word 13-gram overlap with the benchmark."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def language_id(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, training on the 75% that are not ``held_out``."""
    docs = read_table(spark, source, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities, with a ``toxic`` flag."""
    scores = score_toxicity(
        read_table(spark, source, "documents"), fit_toxicity_chain(spark, source)
    )
    return scores.withColumnRenamed("rejected", "toxic")


def license_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Detect each document's license and the paragraphs that state it."""
    docs = read_table(spark, source, "documents")
    return scan_licenses(docs, fit_license_model(docs))
