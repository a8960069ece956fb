"""Test blocked Jaccard clustering against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from nextpick.llm import jaccard, queries, queries_sql
from nextpick.llm.jaccard import SimilaritySettings, near_duplicate_components
from nextpick.llm.kernels.overlaps import count_overlaps
from nextpick.runtime import GROUP_ROWS, session_settings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_words,
    texts_by_id,
)
from tests.support import TIGHT_LIMITS, assert_same_rows, collect_sorted_rows, run_sql


def brute_force_clusters(rows, similarity):
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + similarity.words]) for start in starts
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for (left_id, x), (right_id, y) in itertools.combinations(shingles.items(), 2):
        if (overlap := len(x & y)) and overlap >= similarity.fraction * (
            len(x) + len(y) - overlap
        ):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [(doc_id, len(shingles[doc_id]), root) for doc_id, root in roots.items()]


def families(seed):
    """Generate near-duplicate groups close to the threshold, some sharing a long footer."""
    rng = random.Random(seed)
    footer = random_words(rng, 60)
    texts = ["One", "one", "one two", "ONE  two", "É", "é"]
    for _ in range(25):
        variants = [random_words(rng, rng.randint(1, 120)) + footer * rng.randint(0, 1)]
        for _ in range(rng.choice([1, 3, 25])):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 3), random_words(rng, 9)
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate([*texts, f"{LONG_TEXT} and more"])]


def test_count_overlaps_sums_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((60, 4000)) < rng.choice([0.02, 0.8], 4000)
    left, right = rng.random((2, 60)) < 0.7
    counts = count_overlaps(pa.array(list(map(np.flatnonzero, matrix))), left, right)
    assert (counts == matrix[left].astype(int) @ matrix[right].T).all()


@pytest.mark.parametrize(
    ("similarity", "limits"),
    [
        (SimilaritySettings(), {}),
        (SimilaritySettings(4, 0.85), TIGHT_LIMITS | {GROUP_ROWS.setting: 1000}),
        (SimilaritySettings(1, 0.5), {GROUP_ROWS.setting: 3000}),
        (SimilaritySettings(2, 1.0), {}),
    ],
)
def test_components_match_brute_force(spark, similarity, limits):
    rows = families(similarity.words)
    with session_settings(spark, limits):
        actual = collect_sorted_rows(
            near_duplicate_components(documents(spark, rows), similarity)
        )
    assert actual == brute_force_clusters(rows, similarity)


def test_similarity_threshold_is_inclusive(spark):
    spans = {1: (0, 20), 2: (3, 20), 3: (100, 120), 4: (104, 120)}
    rows = [
        (doc_id, " ".join(map(str, range(*span)))) for doc_id, span in spans.items()
    ]
    components = near_duplicate_components(
        documents(spark, rows), SimilaritySettings(1, 0.85)
    )
    assert collect_sorted_rows(components) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 20, 3),
        (4, 16, 4),
    ]


@pytest.fixture
def tile_sizes(spark, monkeypatch):
    """Record the row count of each multiplied tile, with a limit of about 100 rows per side."""
    sizes, original_multiply = [], jaccard._multiply

    def multiply_spy(rows, tiles, threshold):
        sizes.extend(tiles.groupBy("tile").count().toPandas()["count"])
        return original_multiply(rows, tiles, threshold)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    with session_settings(spark, {GROUP_ROWS.setting: 25_000}):
        yield sizes


def test_large_near_duplicate_cluster_scales_linearly_with_small_tiles(
    spark, tile_sizes
):
    base = " ".join(random_words(random.Random(0), 100))
    docs = documents(spark, [(doc_id, f"{base} {doc_id}") for doc_id in range(3000)])
    assert near_duplicate_components(docs).where("component_id = 0").count() == 3000
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3300


def test_shared_passage_below_threshold_scales_linearly(spark, tile_sizes):
    passage = " ".join(random_words(random.Random(0), 100))
    suffix_lengths = {doc_id: 10 if doc_id == 77 else 20 for doc_id in range(3000)} | {
        2999: 14
    }
    texts = (
        passage + "".join(f" {n}-{word}" for word in range(suffix_lengths[n]))
        for n in suffix_lengths
    )
    components = near_duplicate_components(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(components.where("doc_id != component_id")) == [
        (2999, 110, 77)
    ]
    assert sum(tile_sizes) < 6300


def test_sample_components_match_sql(spark, sample):
    expected = run_sql(sample, queries_sql.JACCARD_COMPONENTS)
    assert_same_rows(queries.jaccard_components(spark, sample), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).isEmpty()
