"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark
n-grams are located by backward search, and overlapping or adjacent matches are merged into spans.
Documents are not shuffled as long as the benchmark fits within the broadcast limit; larger
benchmarks are joined to them in blocks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null or
empty text has no words. Benchmark items with a null ID produce matches but are omitted from
``item_ids``, and duplicate item IDs are reported once. Null and duplicate document IDs are handled
as in ``documents.deduplicate_by_id``.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextpick.llm.documents import (
    deduplicate_by_id,
    limit_text_batch_size,
    text_or_empty,
    select_texts,
    exclude_ids,
)
from nextpick.llm.kernels.phrases import find_windows
from nextpick.operators.blocks import lookup_join, block_cross_join, size_in_bytes
from nextpick.runtime import materialize

_SPAN_BOUNDS_TYPE = "array<struct<word: long, char: long>>"
_MATCHES_SCHEMA = f"doc_id long, n_words long, item_ids array<string>, opens {_SPAN_BOUNDS_TYPE}, closes {_SPAN_BOUNDS_TYPE}"
# Approximate memory use of a benchmark item's n-grams, as a multiple of its text size.
_WINDOW_OVERHEAD = 10


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for n-gram contamination detection.

    A word is matched if it is part of ``window`` consecutive words that also occur in a benchmark
    item. Shorter items must match in full. A document is contaminated if it has matched words and
    their fraction is at least ``share``. ``shard_bytes`` sets the text size per index and does not
    affect results.
    """

    window: int = 13
    share: float = 0.05
    shard_bytes: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.window < 1 or self.shard_bytes < 1 or not 0 <= self.share <= 1:
            raise ValueError(
                "window and shard_bytes must be positive, and share from 0 to 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, which has ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.
    ``item_ids`` is a sorted array of strings. Each span is a run of matched words, with zero-based
    ``start`` and ``end`` code point offsets and a ``words`` count.
    """
    return _build_report(deduplicate_by_id(select_texts(docs)), benchmark, rule)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    docs = deduplicate_by_id(docs)
    contaminated = _build_report(select_texts(docs), benchmark, rule).filter(
        "contaminated"
    )
    with limit_text_batch_size(docs.sparkSession):
        return exclude_ids(docs, materialize(contaminated.select("doc_id")))


def remove_spans(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with the spans reported by ``find_contamination`` removed."""
    spans = report.filter("n_hit > 0").select("doc_id", "spans.start", "spans.end")
    clean_segments = F.zip_with(
        F.array_prepend("end", F.lit(0).cast("long")),
        F.array_append("start", F.length("text").cast("long")),
        lambda start, end: F.substr("text", start + 1, end - start),
    )
    clean_text = F.coalesce(F.array_join(clean_segments, ""), "text").alias("text")
    texts = deduplicate_by_id(select_texts(docs))
    return lookup_join(texts, materialize(spans), "doc_id", "left").select(
        "doc_id", clean_text
    )


def _build_report(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    # Add a placeholder item that matches nothing, so words are counted even for an empty benchmark.
    items = items.union(texts.sparkSession.sql("SELECT '', ''"))
    matcher = partial(find_windows, rule.window, rule.shard_bytes)
    estimated_bytes = _WINDOW_OVERHEAD * size_in_bytes(items)
    matches = block_cross_join(
        texts, items, estimated_bytes, matcher, StructType.fromDDL(_MATCHES_SCHEMA)
    )
    matches_by_doc = matches.groupBy("doc_id", "n_words").agg(
        *(
            F.sort_array(F.flatten(F.collect_list(name))).alias(name)
            for name in ("item_ids", "opens", "closes")
        )
    )
    n_hit = F.aggregate(
        "spans.words", F.lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    item_ids = F.array_compact(F.array_distinct("item_ids"))
    threshold = Fraction(rule.share).limit_denominator()
    meets_threshold = (
        F.col("n_hit") * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return (
        matches_by_doc.withColumns({"spans": _merge_spans(), "item_ids": item_ids})
        .select("doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans")
        .withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
    )


def _merge_spans() -> Column:
    """Merge spans across all benchmark blocks. Requires sorted ``opens`` and ``closes``."""

    def has_gap_before(idx: Column) -> Column:
        has_gap = F.get("opens", idx)["word"] > F.get("closes", idx - 1)["word"]
        return F.coalesce(has_gap, F.lit(True))

    return F.zip_with(
        F.filter("opens", lambda _, idx: has_gap_before(idx)),
        F.filter("closes", lambda _, idx: has_gap_before(idx + 1)),
        lambda start, end: F.struct(
            start["char"].alias("start"),
            end["char"].alias("end"),
            (end["word"] - start["word"]).alias("words"),
        ),
    )
