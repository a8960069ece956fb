"""Incremental exact deduplication of a corpus, one batch at a time.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each
batch's new texts form an immutable snapshot, with one binary fuse filter per bucket of 64-bit
digests. Later batches are prefiltered with those filters. Only filter hits are joined to the
snapshot's entries, and texts are fetched and compared byte by byte only when digests match. New
texts are also grouped by their bytes within the batch, so digest collisions never merge texts.

Null and duplicate ids within a batch are handled as in ``documents.deduplicate_by_id``. An id must
not reappear in a later batch with a different text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextpick.functions.numbers import hash_bucket
from nextpick.llm.documents import (
    deduplicate_by_id,
    filter_by_ids,
    select_texts,
    exclude_ids,
)
from nextpick.llm.kernels import fuse
from nextpick.operators.blocks import match_within
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize, task_count

_DIGESTS_PER_FILTER = 1_000_000
_FILTERS = "bucket long, seed long, segment_bits long, fingerprints binary"


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of distinct texts, with a digest index (``entries``) and its filters."""

    texts: DataFrame
    entries: DataFrame
    filters: DataFrame
    buckets: int

    def write(self, folder: str) -> None:
        """Write the snapshot to a new folder. Filters are written last to mark it complete."""
        filter_by_ids(self.texts, self.entries).write.parquet(f"{folder}/texts")
        self.entries.write.parquet(f"{folder}/entries")
        self.filters.withColumn("buckets", F.lit(self.buckets)).write.parquet(
            f"{folder}/filters"
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Snapshot":
        tables = ("texts", "entries", "filters")
        texts, entries, filters = (
            spark.read.parquet(f"{folder}/{table}") for table in tables
        )
        num_buckets = filters.agg(F.max("buckets")).first()[0] or 1
        return cls(texts, entries, filters.drop("buckets"), num_buckets)

    def positives(self, digests: DataFrame) -> DataFrame:
        """Return the ``digests`` that pass the filters: all members and 1 in 256 non-members."""
        bucketed = digests.withColumn("bucket", F.pmod("digest", F.lit(self.buckets)))
        return match_within(
            bucketed,
            self.filters,
            ["bucket"],
            fuse.screen,
            digests.schema,
            self.buckets,
        )


def ingest(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Assign each document in ``batch`` a ``group_id``: the id of its text's first occurrence.

    Within a batch, the smallest id counts as first. ``is_new`` flags documents that introduce a new
    text. The other columns are ``doc_id``, ``n_chars``, ``text_sha256`` and ``digest``.
    """
    return _ingest(deduplicate_by_id(select_texts(batch)), snapshots)


def take_snapshot(batch: DataFrame, ingested: DataFrame) -> Snapshot:
    """Build a snapshot of the new texts in ``batch`` from its ``ingest`` result."""
    return _build_snapshot(deduplicate_by_id(select_texts(batch)), ingested)


def exact_duplicates(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    The corpus is ingested in ``num_batches`` batches, each checked against the earlier snapshots.
    The result doesn't depend on the batch count: each duplicate group keeps the text with the most
    code points, breaking ties by smallest id.
    """
    return _find_duplicates(deduplicate_by_id(select_texts(docs)), num_batches)


def drop_exact_duplicates(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Return the rows of ``docs`` that ``exact_duplicates`` marks as kept."""
    docs = deduplicate_by_id(docs)
    duplicates = _find_duplicates(select_texts(docs), num_batches).filter(
        ~F.col("kept")
    )
    return exclude_ids(docs, materialize(duplicates.select("doc_id")))


def _find_duplicates(texts: DataFrame, num_batches: int) -> DataFrame:
    if num_batches < 1:
        raise ValueError("batches must be positive")
    snapshots, ingested_batches = [], []
    for batch_index in range(num_batches):
        batch = texts.filter(hash_bucket(num_batches, "doc_id") == batch_index)
        ingested_batches.append(_ingest(batch, snapshots))
        if batch_index < num_batches - 1:
            snapshots.append(_build_snapshot(batch, ingested_batches[-1]))
    members = reduce(DataFrame.union, ingested_batches)
    groups = members.groupBy("group_id").agg(
        F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    joined = skew_join(members, groups, "group_id")
    return joined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def _strip_whitespace() -> Column:
    return F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")


def _digest(sha256: Column) -> Column:
    return F.xxhash64(sha256)


def _get_normalized_texts(texts: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    return filter_by_ids(texts, materialized_ids).select(
        "doc_id", _strip_whitespace().alias("body")
    )


def _ingest(texts: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    sha256 = F.sha2(_strip_whitespace(), 256).alias("text_sha256")
    doc_hashes = texts.select("doc_id", F.length("text").alias("n_chars"), sha256)
    doc_hashes = materialize(
        doc_hashes.withColumn("digest", _digest(F.col("text_sha256")))
    )
    digest_counts = doc_hashes.groupBy("digest").count()

    candidate_digests = digest_counts.filter(F.col("count") > 1).select("digest")
    known_texts = texts.limit(0).toDF("doc_id", "body")
    for snapshot in snapshots:
        filter_hits = snapshot.positives(digest_counts.select("digest"))
        entries = materialize(snapshot.entries.join(filter_hits, "digest", "left_semi"))
        candidate_digests = candidate_digests.union(entries.select("digest"))
        known_texts = known_texts.union(_get_normalized_texts(snapshot.texts, entries))

    candidate_ids = materialize(
        skew_join(doc_hashes, candidate_digests, "digest", "left_semi").select("doc_id")
    )
    matches = _verify_candidates(
        materialize(_get_normalized_texts(texts, candidate_ids)), known_texts
    )
    group_id = F.coalesce("known_id", "first_id", "doc_id")
    is_new = F.col("known_id").isNull() & (group_id == F.col("doc_id"))
    ingested = doc_hashes.join(matches, "doc_id", "left")
    return materialize(
        ingested.select(
            *doc_hashes.columns, group_id.alias("group_id"), is_new.alias("is_new")
        )
    )


def _verify_candidates(candidates: DataFrame, known_texts: DataFrame) -> DataFrame:
    """Find each candidate's exact match in snapshots (``known_id``) and the batch (``first_id``)."""
    batch_groups = candidates.groupBy("body").agg(F.min("doc_id").alias("first_id"))
    known_groups = known_texts.groupBy("body").agg(F.min("doc_id").alias("known_id"))
    return skew_join(
        candidates, batch_groups.join(known_groups, "body", "left"), "body"
    ).drop("body")


def _build_snapshot(texts: DataFrame, ingested: DataFrame) -> Snapshot:
    entries = ingested.filter("is_new").select("digest", "doc_id")
    num_buckets = task_count(texts.sparkSession, entries.count(), _DIGESTS_PER_FILTER)
    bucketed = entries.select(
        "digest", F.pmod("digest", F.lit(num_buckets)).alias("bucket")
    )
    filters = bucketed.groupBy("bucket").applyInArrow(fuse.filter_of_bucket, _FILTERS)
    return Snapshot(texts, entries, materialize(filters), num_buckets)
