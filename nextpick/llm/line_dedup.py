"""Exact and fuzzy line-level deduplication across a corpus, keeping the earliest occurrence.

Near duplicates are found with a partition-based similarity join (Li et al., "Pass-Join", 2011).
Each line is split into ``max_edits + 1`` segments, and any similar line must contain one of them
unchanged at nearly the same position. Segments are indexed by line length and segment number, each
line probes its own length and those just below it, and candidate pairs are verified with a banded
bit-parallel edit distance. Only hashes are shuffled for the full corpus; text is shuffled only for
candidate lines.

Lines are split on line feeds and ordered by ``place``: ``doc_id``, then zero-based ``line_no``.
Blank lines are formatting and are always kept. A null or empty text has no lines. Null and
duplicate ids are handled as in ``documents.deduplicate_by_id``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.llm.documents import deduplicate_by_id, select_texts
from nextpick.llm.edit_distance import MAX_EDITS, bounded_edit_distance
from nextpick.llm.expressions import content_key, let
from nextpick.operators.blocks import lookup_join
from nextpick.operators.skew import product_join, skew_join
from nextpick.runtime import materialize

_LINK = "struct<line_no: int, earlier_doc_id: long, earlier_line_no: int, edits: int>"
# Index buckets with more lines than this are split before generating candidate pairs.
_CROWD = 8
# Maximum number of bits a single edit can flip in each word of ``_parity_signatures``.
_FLIPS_PER_EDIT = (2, 4, 4)


@dataclass(frozen=True)
class LineMatchSettings:
    """Lines match if equal, or if both have at least ``min_chars`` and are within ``max_edits``.

    Shorter lines must match exactly, since one edit can change the meaning ("Step 1" vs. "Step 2").
    """

    max_edits: int = 2
    min_chars: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_EDITS or self.min_chars <= self.max_edits:
            raise ValueError(
                f"max_edits must be from 0 to {MAX_EDITS}, and below min_chars"
            )


def dedup_lines(
    docs: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Remove lines that match an earlier line in the corpus.

    Returns ``doc_id``, ``n_lines``, ``dropped_lines`` (line numbers) and the remaining ``text``.
    ``near_links`` holds the pairs from ``find_similar_lines`` whose later line is in this document.
    """
    texts = deduplicate_by_id(select_texts(docs))
    similar_pairs = _find_similar_pairs(_explode_lines(texts), match)
    link = (
        F.struct("place.line_no", "earlier_place.*", "edits").cast(_LINK).alias("link")
    )
    duplicates = _find_duplicates(_explode_lines(texts), similar_pairs).select(
        "place.*"
    )
    duplicates_by_doc = materialize(
        duplicates.unionByName(
            similar_pairs.select("place.doc_id", link), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("cut"),
            F.sort_array(F.collect_list("link")).alias("links"),
        )
    )

    def rebuild_text(lines: Column) -> Column:
        kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cut")
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
        )

    lines = F.split("text", "\n")
    return lookup_join(texts, duplicates_by_doc, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("text") == "", 0)
        .otherwise(F.size(lines))
        .cast("long")
        .alias("n_lines"),
        F.coalesce("cut", F.array()).alias("dropped_lines"),
        F.coalesce("links", F.array()).alias("near_links"),
        F.when(F.col("cut").isNull(), F.col("text"))
        .otherwise(let(lines, rebuild_text))
        .alias("text"),
    )


def find_duplicate_lines(
    docs: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return the ``place`` of each duplicate line, with its earliest match as ``original``."""
    lines = _explode_lines(deduplicate_by_id(select_texts(docs)))
    return _find_duplicates(lines, _find_similar_pairs(lines, match))


def find_similar_lines(
    docs: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return all matching pairs of distinct lines, each located at its first occurrence.

    The columns are ``place``, ``line``, ``earlier_place``, ``earlier_line`` and ``edits``.
    """
    return _find_similar_pairs(
        _explode_lines(deduplicate_by_id(select_texts(docs))), match
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S")).select(
        F.struct("doc_id", "line_no").alias("place"),
        "line",
        F.xxhash64("line").alias("handle"),
    )


def _find_duplicates(lines: DataFrame, similar_pairs: DataFrame) -> DataFrame:
    key = content_key("line").alias("key")
    occurrences = materialize(lines.select(key, "place"))
    originals = (
        occurrences.union(similar_pairs.select(key, "earlier_place"))
        .groupBy("key")
        .agg(F.min("place").alias("original"), F.count("*").alias("matches"))
        .filter(F.col("matches") > 1)
    )
    duplicates = skew_join(occurrences, originals, "key").filter(
        F.col("original") < F.col("place")
    )
    return duplicates.select("place", "original")


def _find_similar_pairs(lines: DataFrame, match: LineMatchSettings) -> DataFrame:
    lines = lines.filter(F.substring("line", match.min_chars, 1) != "")
    buckets = materialize(_find_candidate_buckets(lines, match.max_edits))
    # A hash collision on ``handle`` fetches both lines, which only adds candidates.
    candidate_hashes = materialize(buckets.select("handle").distinct())
    candidate_lines = materialize(
        lookup_join(lines, candidate_hashes, "handle", "left_semi")
        .groupBy("handle", "line")
        .agg(F.min("place").alias("place"))
        .withColumn(
            "codes", F.transform(F.split("line", ""), lambda char: F.ascii(char))
        )
        .withColumns(
            {
                "traces": _subalphabet_hashes(match.max_edits),
                "parities": _parity_signatures(),
            }
        )
        .drop("codes")
    )
    texts = candidate_lines.select("place", "line")
    pairs = skew_join(
        _candidates(buckets, candidate_lines, match.max_edits), texts, "place"
    )
    pairs = skew_join(
        pairs, texts.toDF("earlier_place", "earlier_line"), "earlier_place"
    )
    edits = bounded_edit_distance(F.col("line"), F.col("earlier_line"), match.max_edits)
    # Explode evaluates the distance once; a filter plus a projection would evaluate it twice.
    verified = F.explode(F.array_compact(F.array(edits))).alias("edits")
    return materialize(
        pairs.select("place", "line", "earlier_place", "earlier_line", verified)
    )


def _iter_probe_buckets(max_edits: int) -> Iterator[tuple[Column, bool]]:
    """Yield each index bucket a line must probe, and whether the line is also indexed in it.

    At least one unchanged segment has no more edits on either side than it has segments on that
    side, which bounds its shift. Substrings are taken from the line's fixed-width ``utf32``
    encoding, so locating a character needs no scan.
    """
    for length_diff in range(max_edits + 1):
        length = F.expr("length(utf32) div 4") - length_diff
        for segment in range(max_edits + 1):
            start, end = (
                F.floor(length * n / (max_edits + 1)) for n in (segment, segment + 1)
            )
            n_after = max_edits - segment
            min_shift = max(-segment, length_diff - n_after)
            max_shift = min(segment, length_diff + n_after)
            for shift in range(min_shift, max_shift + 1):
                substring = F.substr(
                    "utf32", 4 * (start + shift) + 1, 4 * (end - start)
                )
                yield F.xxhash64(
                    length, F.lit(segment), substring
                ), length_diff == shift == 0


def _find_candidate_buckets(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``bucket`` shared by distinct lines, with a row per probing or ``indexed`` line.

    Probes are joined to per-bucket aggregates, so large buckets do not expand into pairs here.
    """
    probes = {
        f"probe_{i}": probe for i, probe in enumerate(_iter_probe_buckets(max_edits))
    }
    hashed_lines = (
        lines.withColumn("utf32", F.encode("line", "UTF-32"))
        .select("handle", *(bucket.alias(name) for name, (bucket, _) in probes.items()))
        .distinct()
    )

    def make_entry(bucket_col: str, hash_col: str, indexed: Column) -> Column:
        return F.struct(
            F.col(bucket_col).alias("bucket"),
            F.col(hash_col).alias("handle"),
            indexed.alias("indexed"),
        )

    index_cols = [name for name, (_, is_indexed) in probes.items() if is_indexed]
    index = (
        hashed_lines.select(F.explode(F.array(*index_cols)).alias("bucket"), "handle")
        .groupBy("bucket")
        .agg(
            F.min("handle").alias("first"),
            (F.min("handle") < F.max("handle")).alias("several"),
        )
    )
    entries = (make_entry(name, "handle", F.lit(name in index_cols)) for name in probes)
    probe_rows = hashed_lines.select(F.inline(F.array(*entries)))
    matched_probes = skew_join(probe_rows, index, "bucket").filter(
        "several OR first != handle"
    )
    # Emit both sides: a bucket's only indexed line is found only through another line's probe.
    both_sides = F.array(
        make_entry("bucket", "handle", F.col("indexed")),
        make_entry("bucket", "first", F.lit(True)),
    )
    return matched_probes.select(F.inline(both_sides)).distinct()


def _subalphabet_hashes(max_edits: int) -> Column:
    """Hash a line's ``codes`` restricted to each of ``2 * max_edits + 1`` subalphabets.

    The subalphabets are disjoint and an edit affects at most two, so matching lines share a hash.
    """
    n_alphabets = 2 * max_edits + 1
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_alphabets - 1)),
        lambda i: F.xxhash64(
            i, F.filter("codes", lambda code: code % n_alphabets == i)
        ),
    )


def _parity_signatures() -> Column:
    """Build 64-bit parity signatures in which each character, or each bigram, flips one bit."""

    def flip_bit(acc: Column, bit: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))

    def hash_bigrams(seed: int) -> Column:
        return F.transform(
            "codes", lambda code, i: F.hash(F.lit(seed), code, F.get("codes", i + 1))
        )

    bit_positions = (F.col("codes"), hash_bigrams(1), hash_bigrams(2))
    return F.array(
        *(F.aggregate(bits, F.lit(0).cast("long"), flip_bit) for bits in bit_positions)
    )


def _candidates(
    buckets: DataFrame, candidate_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return position pairs whose lines share a bucket and have similar parity signatures.

    Templated lines skew the buckets of their fixed segments. Oversized buckets are split by
    subalphabet hash, and the remaining pairs are filtered in tiles by the Hamming distance of
    their signatures. Neither step drops a true match.
    """
    oversized_buckets = (
        buckets.groupBy("bucket").count().filter(F.col("count") > _CROWD)
    )
    split_keys = F.when(F.col("count").isNull(), F.array(F.lit(0))).otherwise(
        F.col("traces")
    )
    members = materialize(
        skew_join(buckets, oversized_buckets, "bucket", "left")
        .join(candidate_lines.drop("line"), "handle")
        .withColumn("part", F.explode(split_keys))
        .select(
            F.xxhash64("bucket", "part").alias("cell"), "indexed", "place", "parities"
        )
    )
    indexed = (
        members.filter("indexed")
        .drop("indexed")
        .toDF("cell", "other", "other_parities")
    )
    # Two indexed lines match in both directions, so keep only one.
    pair_filter = F.expr("if(indexed, other < place, other != place)")
    pairs = product_join(members, indexed, "cell").filter(pair_filter)
    for i, max_flips in enumerate(_FLIPS_PER_EDIT):
        differing_bits = F.get("parities", i).bitwiseXOR(F.get("other_parities", i))
        pairs = pairs.filter(F.bit_count(differing_bits) <= max_flips * max_edits)
    ordered = pairs.select(F.greatest("place", "other"), F.least("place", "other"))
    return ordered.toDF("place", "earlier_place").distinct()
