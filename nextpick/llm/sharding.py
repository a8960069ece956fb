"""Size-balanced sharding that co-locates groups of documents.

Uses longest-processing-time scheduling (Graham, 1969): groups are assigned, largest first, to the
least loaded shard, so shard sizes differ by at most the size of the largest group. Equal-sized
groups are interchangeable, so the heap only needs the group count per size and outputs how many go
to each shard. A corpus of ``n`` bytes has fewer than ``sqrt(2n)`` distinct sizes, which are
streamed through a single task. Groups and documents are indexed with distributed range sorts.

A document's size is its UTF-8 byte length plus one for a separator; null text counts as empty. Null
and duplicate ids are handled as in ``documents.deduplicate_by_id``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.llm.documents import deduplicate_by_id, text_or_empty
from nextpick.llm.expressions import content_key
from nextpick.llm.kernels.loads import plan_runs
from nextpick.operators.ranking import with_group_index
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize

_PLAN_SCHEMA = "group_size long, takers array<int>, stops array<long>"


def assign_shards(docs: DataFrame, n_shards: int, together: str = "text") -> DataFrame:
    """Assign each document to a shard and a zero-based slot within it.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``. Documents with the same
    value in the ``together`` column share a shard and have adjacent slots. Null and the empty
    string count as the same value.
    """
    if n_shards < 1:
        raise ValueError("shards must be positive")
    group_key = F.coalesce(F.col(together).cast("string"), F.lit(""))
    doc_metadata = materialize(
        deduplicate_by_id(docs).select(
            "doc_id",
            (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
            content_key(group_key).alias("group"),
        )
    )
    groups = materialize(
        doc_metadata.groupBy("group").agg(F.sum("size").alias("group_size"))
    )
    assigned = materialize(
        skew_join(doc_metadata, _assign_groups_to_shards(groups, n_shards), "group")
    )
    return with_group_index(assigned, ["shard"], ["group", "doc_id"], "slot").drop(
        "group"
    )


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    size_counts = groups.groupBy("group_size").count().repartition(1)
    plan = size_counts.sortWithinPartitions(F.desc("group_size")).mapInArrow(
        partial(plan_runs, n_shards), _PLAN_SCHEMA
    )
    ranked = with_group_index(groups, ["group_size"], ["group"], "rank")
    range_index = F.size(F.filter("stops", lambda stop: stop <= F.col("rank")))
    shard = F.get("takers", range_index).alias("shard")
    return skew_join(ranked, plan, "group_size").select("group", shard)


def write_shards(docs: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet to a new folder, partitioned by shard.

    A large shard is written by multiple tasks; reading its files by name preserves slot order.
    """
    texts = deduplicate_by_id(docs).select("doc_id", "text")
    sharded_docs = assignment.select("shard", "slot", "doc_id").join(texts, "doc_id")
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)
