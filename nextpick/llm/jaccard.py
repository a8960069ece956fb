"""Near-duplicate detection by Jaccard similarity of word n-grams, with no false negatives.

Overlaps are the product of the document-by-n-gram incidence matrix and its transpose. Bounds
derived from the set sizes prune that product down to small blocks:

1. Documents with identical n-gram sets are deduplicated into one row.
2. A matching row can have only a few n-grams unique to it. Counting those in one block of columns
   prunes most rows at a fraction of the shuffle cost.
3. Prefix filtering: with columns sorted by ascending frequency, matching rows share a prefix column,
   so each row joins only the blocks of its prefix. Boilerplate sorts last and adds no candidates.
4. Each block is multiplied in bounded-size tiles, which return connected components, not pairs.
   Rows that are already connected are not compared across tiles, so a large cluster of near
   duplicates takes linear work.

Words are split on ASCII whitespace, with A to Z lowercased. A text with too few words forms a single
n-gram. A null or blank text has an empty set and matches nothing. N-grams are compared by 64-bit
hash. Null and duplicate ids are handled as in ``documents.deduplicate_by_id``.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextpick.functions.numbers import hash_bucket
from nextpick.llm.documents import (
    deduplicate_by_id,
    filter_by_ids,
    limit_text_batch_size,
    select_texts,
    exclude_ids,
)
from nextpick.llm.kernels import overlaps, shingles
from nextpick.operators.components import connected_components
from nextpick.operators.ranking import top_k
from nextpick.operators.skew import skew_join
from nextpick.runtime import GROUP_ROWS, materialize, eager_shuffle_cleanup

# Width of the first column block, as a multiple of the fraction of unique n-grams a row may have.
_SCREEN_MARGIN = 1.6
# Minimum cell count charged per row, which bounds a tile's row count as well as its cell count.
_LEAST_ROW_CELLS = 256
# Number of rows replicated to every stripe of a block, so components can merge across stripes.
_ANCHORS = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their ``words``-grams is >= ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def near_duplicate_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id)."""
    return _find_components(deduplicate_by_id(select_texts(docs)), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each connected component."""
    docs = deduplicate_by_id(docs)
    duplicates = _find_components(select_texts(docs), similarity).filter(
        "doc_id != component_id"
    )
    return exclude_ids(docs, materialize(duplicates.select("doc_id")))


def _find_components(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    spark = texts.sparkSession
    describe_sets = partial(shingles.describe_sets, similarity.words)
    shingle_sets = texts.mapInArrow(
        describe_sets, "doc_id long, size long, key binary, handle long"
    )
    with limit_text_batch_size(spark):
        shingle_sets = materialize(shingle_sets)
    distinct_sets = materialize(
        shingle_sets.filter("size > 0")
        .groupBy("key", "handle", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    read_rows = partial(shingles.whole_rows, similarity.words)
    with eager_shuffle_cleanup(spark), limit_text_batch_size(spark):
        candidates = materialize(_filter_candidates(texts, distinct_sets, similarity))
        rows = filter_by_ids(texts, candidates).mapInArrow(
            read_rows, "doc_id long, grams array<long>"
        )
        rows = materialize(rows)
        members = _assign_blocks(rows, candidates, similarity.fraction)
        roots = connected_components(_find_edges(rows, members, similarity.fraction))

    duplicate_roots = (
        distinct_sets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("key", F.coalesce("root", "doc_id").alias("root"))
    )
    return skew_join(shingle_sets, duplicate_roots, "key", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def _meets_overlap_threshold(count: Column, min_fraction: Fraction) -> Column:
    return count * min_fraction.denominator >= F.col("size") * min_fraction.numerator


def _filter_candidates(
    texts: DataFrame, distinct_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``doc_id`` and ``size`` for the rows not pruned by the first column block."""
    column_fraction = _SCREEN_MARGIN * (1 - similarity.threshold)
    read_cells = partial(shingles.leading_cells, similarity.words, column_fraction)
    unique_gram_counts = (
        texts.mapInArrow(read_cells, "handle long, gram long")
        .groupBy("gram")
        .agg(F.min("handle").alias("handle"), F.max("handle").alias("last"))
        .filter("handle = last")
        .groupBy("handle")
        .agg(F.count("*").alias("alone"))
    )
    # Sets whose handles collide have their counts combined, so they can't be safely pruned.
    has_collision = F.count("*").over(Window.partitionBy("handle")) > 1
    may_match = _meets_overlap_threshold(
        F.col("size") - F.coalesce("alone", F.lit(0)), similarity.fraction
    )
    flagged = distinct_sets.join(unique_gram_counts, "handle", "left").withColumn(
        "goes_on", has_collision | may_match
    )
    return flagged.filter("goes_on").select("doc_id", "size")


def _assign_blocks(rows: DataFrame, sizes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``doc_id`` to its blocks and compute the number of ``stripes`` per ``block``.

    A column's block is the smallest id containing it. For two matching rows, each suffix (``tail``)
    from their first shared column is at least as long as their overlap. The overlap is a larger
    fraction of the smaller row, and ``leads`` flags rows whose suffix meets that stricter bound.
    """
    cells = rows.select("doc_id", F.explode("grams").alias("gram"))
    gram_stats = cells.groupBy("gram").agg(
        F.count("*").alias("uses"), F.min("doc_id").alias("block")
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("uses"), F.desc("block")
    )
    members = materialize(
        skew_join(cells, gram_stats.filter("uses > 1"), "gram")
        .groupBy("doc_id", "uses", "block")
        .count()
        .withColumn("tail", F.sum("count").over(suffix_window))
        .groupBy("doc_id", "block")
        .agg(F.max("tail").alias("tail"))
        .join(sizes, "doc_id")
        .filter(_meets_overlap_threshold(F.col("tail"), threshold))
        .withColumn(
            "leads",
            _meets_overlap_threshold(F.col("tail"), 2 * threshold / (1 + threshold)),
        )
    )
    blocks = members.groupBy("block").agg(
        _count_stripes(members, F.lit(True)).alias("stripes"),
        (F.bool_or("leads") & (F.count("*") > 1)).alias("may_link"),
    )
    members = skew_join(members, blocks.filter("may_link"), "block")
    return materialize(members.select("block", "doc_id", "size", "leads", "stripes"))


def _count_stripes(members: DataFrame, condition: Column) -> Column:
    """Count the bounded-size stripes needed for a group's rows that satisfy ``condition``."""
    num_cells = F.sum(F.when(condition, F.greatest("size", F.lit(_LEAST_ROW_CELLS))))
    return F.least(
        F.ceil(num_cells / GROUP_ROWS.of(members.sparkSession)), F.count_if(condition)
    )


def _assign_stripe(stripe_count_col: str) -> Column:
    return hash_bucket(F.col(stripe_count_col), "doc_id")


def _explode_stripes(stripe_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(stripe_count_col) - 1))


def _find_edges(rows: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges that give the same connected components as the full similarity graph."""
    striped = members.filter("stripes > 1")
    anchors = top_k(striped, ["block"], ["doc_id"], _ANCHORS).drop("rank")
    diagonal_tiles = (
        members.withColumn("stripe", _assign_stripe("stripes"))
        .union(anchors.withColumn("stripe", _explode_stripes("stripes")))
        .withColumn("tile", F.xxhash64("block", "stripe"))
        .withColumns({"is_left": F.lit(True), "is_right": F.lit(True)})
    )
    edges = _multiply(rows, diagonal_tiles, threshold)
    if striped.count():
        edges = edges.union(
            _multiply(
                rows,
                _replicate_to_tiles(_find_pending_products(striped, edges)),
                threshold,
            )
        )
    return edges.filter("doc_id != root").select("doc_id", "root")


def _find_pending_products(members: DataFrame, found: DataFrame) -> DataFrame:
    """Return both sides of each ``product`` still needed after comparing rows within stripes.

    A new edge needs a ``leads`` row and an outlier (a row outside the block's largest component).
    So ``leads`` outliers are compared to all rows, and other outliers to that component's ``leads``.
    """
    roots = found.groupBy("block", "doc_id").agg(F.min("root").alias("root"))
    with_roots = materialize(members.join(roots, ["block", "doc_id"]))
    largest_component = F.max(F.struct("count", "root"))["root"].alias("largest")
    largest_component = (
        with_roots.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(largest_component)
    )
    leads = F.col("leads")
    is_outlier = F.col("root") != F.col("largest")

    def build_side(product_id: int, is_left: Column) -> Column:
        return F.struct(F.lit(product_id).alias("product"), is_left.alias("is_left"))

    sides = F.array(
        build_side(0, F.lit(False)),
        F.when(leads & is_outlier, build_side(0, F.lit(True))).when(
            leads | is_outlier, build_side(1, leads)
        ),
    )
    with_roots = skew_join(with_roots, largest_component, "block")
    return materialize(
        with_roots.select("block", "doc_id", "size", F.inline(F.array_compact(sides)))
    )


def _replicate_to_tiles(sides: DataFrame) -> DataFrame:
    """Replicate each row to the tiles that pair its stripe with every stripe of the other side."""
    product_keys = ["block", "product"]
    is_left = F.col("is_left")
    stripe_counts = sides.groupBy(*product_keys).agg(
        _count_stripes(sides, is_left).alias("lefts"),
        _count_stripes(sides, ~is_left).alias("rights"),
    )
    sides = skew_join(
        sides, stripe_counts.filter("lefts > 0 AND rights > 0"), product_keys
    )
    left = sides.filter(is_left).select(
        "*", _assign_stripe("lefts").alias("x"), _explode_stripes("rights").alias("y")
    )
    right = sides.filter(~is_left).select(
        "*", _explode_stripes("lefts"), _assign_stripe("rights")
    )
    tile_id = F.xxhash64(*product_keys, "x", "y")
    return left.union(right).withColumns({"tile": tile_id, "is_right": ~is_left})


def _multiply(rows: DataFrame, tiles: DataFrame, threshold: Fraction) -> DataFrame:
    return materialize(
        skew_join(
            tiles.select("tile", "block", "doc_id", "is_left", "is_right"),
            rows,
            "doc_id",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(
            partial(overlaps.link_tiles, threshold),
            "block long, doc_id long, root long",
        )
    )
