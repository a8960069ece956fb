"""Helpers to normalize and deduplicate documents, and to filter them without shuffling text."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.operators.blocks import lookup_join
from nextpick.runtime import materialize, session_settings

TEXT_BATCH_BYTES = 4 * 1024 * 1024


def limit_text_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes for actions that run inside the context.

    Spark's default of 10,000 rows per batch suits narrow rows. With documents, such a batch takes
    tens of megabytes, and the executor and its Python worker hold several copies off-heap.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": TEXT_BATCH_BYTES}
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per ``doc_id``, for operators whose output is keyed by document.

    Rows with a null ID are dropped. Among duplicates, the row with the longest text is kept, with
    ties going to the text that sorts last. Only rows with duplicate IDs are shuffled.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return docs
    duplicate_ids = materialize(duplicate_ids)
    row = F.struct("*")
    sort_key = F.struct(F.length(text_or_empty()), text_or_empty(), row.cast("string"))
    deduplicated = (
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(F.max_by(row, sort_key).alias("row"))
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated.select("row.*"))


def filter_by_ids(docs: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``materialized_ids``."""
    return _join_on_ids(docs, materialized_ids, "left_semi")


def exclude_ids(docs: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``materialized_ids``."""
    return _join_on_ids(docs, materialized_ids, "left_anti")


def _join_on_ids(docs: DataFrame, materialized_ids: DataFrame, how: str) -> DataFrame:
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(packed, materialized_ids.select("doc_id"), "doc_id", how).select(
        "row.*"
    )
